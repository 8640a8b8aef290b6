"""Status counts, rankings and repeated captures.

Labels are few, so the per-label tables are tiny; they are computed with one
partial-then-final hash aggregation over the orders and everything after that
works on the small result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake import schemas as S
from orderlake.operators.orders import ORDER_SLIM_SQL, STATUS_INDEX_SQL
from orderlake.operators.sequence import rank_small


# DuckDB SQL stating what status_histogram returns (detail rows are the good orders).
STATUS_HISTOGRAM_SQL = f"""
with slim as ({ORDER_SLIM_SQL})
select status_name, count(*) as n from slim group by status_name
"""

# DuckDB SQL stating what status_statistics returns.
STATUS_STATISTICS_SQL = f"""
with idx as ({STATUS_INDEX_SQL})
select status_name, count(*) as n, false as is_total from idx group by status_name
union all
select null, count(*), true from idx
"""

# DuckDB SQL stating what feed_status_statistics returns.
FEED_STATUS_STATISTICS_SQL = f"""
with idx as ({STATUS_INDEX_SQL}), fed as (
  select i.*, c.feed from idx i join page_captures c using (run_file, entry_pos)
)
select feed, status_name, count(*) as n, false as is_total from fed group by feed, status_name
union all
select feed, null, count(*), true from fed group by feed
"""

# DuckDB SQL stating what rank_statuses returns.
RANK_STATUSES_SQL = f"""
with idx as ({STATUS_INDEX_SQL}), counts as (
  select status_name, count(*) as n,
         min({{'f': run_file, 'e': entry_pos, 'r': row_pos}}) as first
  from idx group by status_name
)
select row_number() over (order by n desc, first) as position, status_name, n from counts
"""

# DuckDB SQL stating what repeated_order_ids returns.
REPEATED_ORDER_IDS_SQL = f"""
with slim as ({ORDER_SLIM_SQL})
select order_id, count(*) as captures, count(distinct run_file) as runs,
       count(distinct status_key) as statuses, count(distinct status_key) > 1 as status_changed
from slim where order_id <> '' group by order_id having count(*) >= 2
"""

def status_histogram(detail: DataFrame) -> DataFrame:
    """Rows of the order detail per status label, '' and ID-less rows included."""
    return detail.groupBy(F.col("status.name").alias("status_name")).agg(
        F.count("*").alias("n")
    )


def with_totals(counts: DataFrame, keys: list[str]) -> DataFrame:
    """Per-label counts plus total rows (label null, ``is_total`` true).

    Totals are summed from the small per-label table. With no grouping key
    left the global aggregate still yields one row, so empty input gives a
    total of 0.
    """
    parts = counts.select(*keys, "status_name", "n", F.lit(False).alias("is_total"))
    totals = counts.groupBy(*keys).agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n"))
    totals = totals.select(
        *keys, F.lit(None).cast("string").alias("status_name"), "n", F.lit(True).alias("is_total")
    )
    return parts.unionByName(totals)


def status_statistics(index: DataFrame) -> DataFrame:
    """Rows of the status index per label, plus a total row."""
    counts = index.groupBy("status_name").agg(F.count("*").alias("n"))
    return with_totals(counts, [])


def feed_status_statistics(index_with_feed: DataFrame) -> DataFrame:
    """Status index rows per feed and label, plus a total row per feed."""
    counts = index_with_feed.groupBy("feed", "status_name").agg(F.count("*").alias("n"))
    return with_totals(counts, ["feed"])


def rank_statuses(index: DataFrame) -> DataFrame:
    """Labels by count, descending; ties keep the order of first arrival."""
    counts = index.groupBy("status_name").agg(
        F.count("*").alias("n"), F.min(F.struct(*S.ARRIVAL)).alias("first")
    )
    ranked = rank_small(counts, [F.col("n").desc(), F.col("first")])
    return ranked.select("position", "status_name", "n")


def repeated_order_ids(slim: DataFrame) -> DataFrame:
    """Order IDs captured at least twice, with capture, run and status counts."""
    groups = slim.where(F.col("order_id") != "").groupBy("order_id").agg(
        F.count("*").alias("captures"),
        F.count_distinct("run_file").alias("runs"),
        F.count_distinct("status_key").alias("statuses"),
    )
    return groups.where(F.col("captures") >= 2).withColumn(
        "status_changed", F.col("statuses") > 1
    )
