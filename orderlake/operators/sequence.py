"""Gap-free global numbering of rows in a total order, without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Here rows are range-partitioned on the ordering key, numbered inside each
range, and shifted by the row counts of all earlier ranges. The table of
per-range counts has one row per partition, so broadcasting it is bounded by
the partition count, not by the data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.plans.workspace import shared_root


def number_rows(df: DataFrame, order: list[str | Column], name: str = "seq",
                start: int = 1, partitions: int | None = None) -> DataFrame:
    """``df`` with ``name`` = ``start`` + the row's 0-based position in ``order``.

    Rows are range-partitioned and sorted on ``order`` once, each row takes
    its position inside its range, and the result is checkpointed to the
    shared checkpoint folder, so the range sizes and the numbering read the
    same partitions and a lost executor recomputes nothing upstream.
    ``order`` must identify rows uniquely, so that the numbering is
    deterministic. ``partitions`` fixes the number of ranges; by default it
    is ``spark.sql.shuffle.partitions``, merged by adaptive execution when
    ranges are small.
    """
    shared_root(df.sparkSession)
    keys = [F.col(k) if isinstance(k, str) else k for k in order]
    # Without an explicit count, adaptive execution may merge adjacent small
    # ranges; merged ranges stay in key order, so the offsets stay right.
    spread = df.repartitionByRange(partitions, *keys) if partitions else df.repartitionByRange(*keys)
    ranged = (
        spread
        .sortWithinPartitions(*keys)
        .withColumn("_range", F.spark_partition_id())
        # Inside a sorted partition the generated id counts rows in order;
        # the partition index sits in its upper bits.
        .withColumn("_local", F.monotonically_increasing_id()
                    - F.col("_range").cast("bigint") * F.lit(1 << 33))
        .checkpoint(eager=True)
    )
    sizes = ranged.groupBy("_range").agg(F.count("*").alias("_size"))
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        "_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset")
    )
    return (
        ranged.join(F.broadcast(offsets), "_range")
        .withColumn(name, (F.col("_offset") + F.col("_local") + F.lit(start)).cast("bigint"))
        .drop("_range", "_local", "_offset")
    )


def _add(earlier: Column, here: Column) -> Column:
    return F.coalesce(earlier + here, earlier, here)


#: Totals that can be carried from one range to the next, and how.
_TOTALS = {"sum": (F.sum, _add), "min": (F.min, F.least), "max": (F.max, F.greatest)}


def running(df: DataFrame, group: str, order: Column, value: str, name: str, total: str = "sum") -> DataFrame:
    """``df`` with ``name`` = the sum, min or max of ``value`` over the rows of
    the same group up to and including each row in ``order``.

    A group's rows need not fit one task: they are dealt into ranges of the
    order, totalled inside each range, and joined with what the group's earlier
    ranges add up to, a table with one row per range and group in it. ``order``
    must be unique within a group.
    """
    shared_root(df.sparkSession)
    combine, carry = _TOTALS[total]
    # A struct is equal to another one even where it holds nulls.
    ranged = (df.withColumn("_group", F.struct(group)).repartitionByRange("_group", order)
              .withColumn("_range", F.spark_partition_id()).checkpoint())
    before = Window.partitionBy("_group").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    earlier = (ranged.groupBy("_range", "_group").agg(combine(value).alias("_total"))
               .select("_range", "_group", combine("_total").over(before).alias("_earlier")))
    inside = Window.partitionBy("_range", "_group").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.withColumn("_inside", combine(value).over(inside)).join(earlier, ["_range", "_group"])
            .select(*df.columns, carry(F.col("_earlier"), F.col("_inside")).alias(name)))


def rank_small(df: DataFrame, order: list[str | Column], name: str = "position") -> DataFrame:
    """1-based ``row_number`` over a result that is small by construction
    (distinct labels, distinct page numbers), where one task is enough."""
    keys = [F.col(k) if isinstance(k, str) else k for k in order]
    return df.withColumn(name, F.row_number().over(Window.orderBy(*keys)).cast("bigint"))
