"""Writing tables, manifests, ID lists and sheet-sized CSV reports.

Every writer is a distributed write; manifests are one-row aggregates over
what was actually written, read back from storage.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Most data rows one worksheet holds (one row is left for the header).
SHEET_ROWS = 1_048_575


def write_parquet(df: DataFrame, path: str) -> None:
    df.write.parquet(path)


def write_json_table(df: DataFrame, path: str) -> None:
    """JSON Lines in UTF-8; non-ASCII text is written as is, not escaped."""
    df.write.option("encoding", "UTF-8").json(path)


def write_ordered_json(df: DataFrame, order: Sequence[str], path: str) -> None:
    """JSON Lines whose part files, taken in name order, follow ``order``.

    A range-partitioned sort keeps the ordering distributed.
    """
    write_json_table(df.orderBy(*order), path)


def write_manifest(spark: SparkSession, written: DataFrame, path: str,
                   run_time: str | None = None) -> DataFrame:
    """One-row manifest: ``count`` of the rows of ``written``, a table read back
    from storage, and the run time (now, unless given)."""
    stamp = F.lit(run_time) if run_time is not None else F.date_format(
        F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss"
    )
    manifest = written.agg(F.count("*").alias("count")).withColumn("run_time", stamp)
    manifest.coalesce(1).write.json(path)
    return spark.read.schema(manifest.schema).json(path)


def write_id_lines(numbered: DataFrame, path: str, seq: str = "seq", column: str = "order_id") -> None:
    """One ID per line in ``seq`` order, with nothing else on the line. Line
    breaks inside an ID are written as \\n and \\r, and a backslash as two."""
    line = F.col(column)
    for mark, written in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        line = F.replace(line, F.lit(mark), F.lit(written))
    numbered.orderBy(seq).select(line.alias(column)).write.text(path)


def write_report(lines: DataFrame, columns: Sequence[str], headers: Sequence[str], path: str,
                 order: Sequence[str] | None = None, max_rows: int = SHEET_ROWS) -> None:
    """CSV files a spreadsheet can open: one header row, at most ``max_rows``
    data rows per file, UTF-8, text neither trimmed nor padded.

    CSV has no cell types, so a spreadsheet must import ID columns as text or
    it rounds 18-digit order IDs.
    """
    shown = lines.select(*[F.col(c).alias(h) for c, h in zip(columns, headers)],
                         *([F.col(c) for c in order] if order else []))
    if order:
        shown = shown.orderBy(*order).drop(*[c for c in order if c not in headers])
    (
        shown.write.option("header", True)
        .option("escape", '"')
        .option("encoding", "UTF-8")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("maxRecordsPerFile", max_rows)
        .csv(path)
    )
