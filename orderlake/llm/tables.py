"""Reading the text tables of a landed folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def bound_batches(spark: SparkSession) -> None:
    """Ask for smaller Arrow batches than Spark's default of 10,000 rows.
    Rows here are whole texts, and each Python worker holds several batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", "16m")


def unused(table: DataFrame, *names: str) -> list[str]:
    """Names for helper columns: ``names``, lengthened where ``table`` has them."""
    taken, free = {c.lower() for c in table.columns}, []
    for name in names:
        while name.lower() in taken:
            name += "_"
        taken.add(name.lower())
        free.append(name)
    return free


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    bound_batches(spark)
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
