"""Contiguous shards of nearly equal bytes.

Rows are put in order by range partitions. Every partition's total goes into a
table of one row per partition, whose prefix sums say how many bytes lie
before it; a window inside the partition adds the row's own place. The global
prefix is then cut at equal targets, each row going to the shard that holds
its middle byte, so a shard is off its target by less than its largest row.

Defined results: rows with equal keys, repeated rows included, stand side by
side in any order; a row larger than a shard's target fills one shard and may
leave a neighbour empty; a null size counts as zero; all rows of size zero go
to the first shard; an empty table gives an empty one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.plans.workspace import shared_root


def shard_by_bytes(rows: DataFrame, shards: int, size: str, order: list[str]) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1, never falling along
    ``order``) and ``slot``, the row's place in its shard from 0.

    Pass ids and sizes rather than texts: every column is shuffled twice.
    Columns named ``shard`` and ``slot`` are replaced.
    """
    shared_root(rows.sparkSession)
    # A struct holds the caller's columns, so no name can clash with those below.
    columns = [F.col("row")[c].alias(c) for c in rows.columns if c.lower() not in ("shard", "slot")]
    rows = rows.select(F.struct("*").alias("row"))
    keys = [*(F.col("row")[c] for c in order), F.col("_tie")]
    ranged = (
        rows.withColumns({"_tie": F.monotonically_increasing_id(),
                          "_bytes": F.coalesce(F.col("row")[size].cast("long"), F.lit(0))})
        .repartitionByRange(*keys).withColumn("_part", F.spark_partition_id()).checkpoint()
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranged.groupBy("_part").agg(F.sum("_bytes").alias("b"), F.count("*").alias("n")).select(
        "_part",
        F.coalesce(F.sum("b").over(before), F.lit(0)).alias("_bytes_before"),
        F.coalesce(F.sum("n").over(before), F.lit(0)).alias("_rows_before"),
        F.greatest(F.sum("b").over(Window.partitionBy()), F.lit(1)).alias("_total"))
    inside = Window.partitionBy("_part").orderBy(*keys)
    # Twice the row's middle byte, to stay with whole numbers.
    middle = 2 * (F.col("_bytes_before") + F.sum("_bytes").over(inside)) - F.col("_bytes")
    placed = (
        ranged.join(F.broadcast(starts), "_part")
        .withColumns({"_middle": middle,
                      "_row": F.col("_rows_before") + F.row_number().over(inside) - 1})
        .withColumn("shard", F.least(F.lit(shards - 1), F.expr(f"_middle * {shards} div (2 * _total)")).cast("int"))
    )
    firsts = placed.groupBy("shard").agg(F.min("_row").alias("_first"))
    return (placed.join(F.broadcast(firsts), "shard")
            .withColumn("slot", F.col("_row") - F.col("_first"))
            .select(*columns, "shard", "slot"))
