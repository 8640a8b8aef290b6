"""What repeated captures and saved progress say about orders over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake import schemas as S
from orderlake.operators.orders import DECODED_ORDERS_CTE, ORDER_SLIM_SQL
from orderlake.sources.progress import API_PAGE_LIMIT

# DuckDB SQL stating what order_status_history returns.
ORDER_STATUS_HISTORY_SQL = f"""
with captures as (
  select s.*, c.fetched_at, {{'f': c.fetched_at, 'r': run_file, 'e': entry_pos, 'p': row_pos}} as arrival
  from ({ORDER_SLIM_SQL}) s join page_captures c using (run_file, entry_pos) where order_id <> ''
), marked as (
  select *, case when status_key = lag(status_key) over (partition by order_id order by arrival) then 0 else 1 end as starts
  from captures
), numbered as (
  select *, sum(starts) over (partition by order_id order by arrival) as period from marked
), periods as (
  select order_id, cast(period as integer) as period, any_value(status_key) as status_key,
         arg_max(status_name, arrival) as status_name, min(fetched_at) as valid_from, count(*) as captures
  from numbered group by order_id, period
)
select order_id, period, status_key, status_name, valid_from,
       lead(valid_from) over (partition by order_id order by period) as valid_to, captures
from periods
"""

# DuckDB SQL stating what lost_order_ids returns with a limit of 30.
LOST_ORDER_IDS_SQL = DECODED_ORDERS_CTE + """
, latest as (
  select feed, order_ids from fetch_progress
  join (select feed, max(saved_at) as saved_at from fetch_progress group by feed) using (feed, saved_at)
), listed as (
  select feed, unnest(order_ids) as order_id, generate_subscripts(order_ids, 1) as pos from latest
), firsts as (
  select feed, order_id, min(pos) as fetch_pos from listed where order_id <> '' group by feed, order_id
), captured as (
  select distinct feed, json_extract_string(e, '$.orderInfo.orderId') as order_id from decoded where is_order
)
select feed, order_id, fetch_pos, (fetch_pos - 1) // 30 + 1 as page
from firsts anti join captured using (feed, order_id)
"""


def order_status_history(orders: DataFrame) -> DataFrame:
    """One row per period that an order spent in a status, with its captures.

    ``orders`` are slim orders with ``fetched_at``; those with an empty ID are
    left out. A status that returns later starts a new period. Windows hold
    the captures of one order, never more.
    """
    at = F.struct("fetched_at", *S.ARRIVAL)
    captures = orders.where("order_id != ''").select(
        "order_id", "status_key", "status_name", "fetched_at", at.alias("at"))
    by_time = Window.partitionBy("order_id").orderBy("at")
    starts = F.when(F.col("status_key") == F.lag("status_key").over(by_time), 0).otherwise(1)
    periods = captures.withColumn("starts", starts).withColumn("period", F.sum("starts").over(by_time)).groupBy(
        "order_id", "period").agg(
        F.max_by(F.struct("status_key", "status_name"), "at").alias("s"),
        F.min("at").alias("first"), F.count("*").alias("captures"))
    following = Window.partitionBy("order_id").orderBy("period")
    return periods.select(
        "order_id", F.col("period").cast("int").alias("period"), "s.status_key", "s.status_name",
        F.col("first.fetched_at").alias("valid_from"),
        F.lead("first.fetched_at").over(following).alias("valid_to"), "captures")


def lost_order_ids(progress: DataFrame, captured: DataFrame, limit: int = API_PAGE_LIMIT) -> DataFrame:
    """Order IDs that a feed's latest saved progress lists but none of its
    captured pages holds, with the page to fetch again.

    ``captured`` has feed and order_id. Blank IDs are skipped; an ID captured
    by another feed only is still lost.
    """
    newest = progress.groupBy("feed").agg(F.max("saved_at").alias("saved_at"))
    listed = progress.join(newest, ["feed", "saved_at"]).select(
        "feed", F.posexplode("order_ids").alias("pos", "order_id")).where("order_id != ''")
    firsts = listed.groupBy("feed", "order_id").agg((F.min("pos") + 1).cast("bigint").alias("fetch_pos"))
    return firsts.join(captured, ["feed", "order_id"], "left_anti").select(
        "feed", "order_id", "fetch_pos", F.expr(f"(fetch_pos - 1) div {int(limit)} + 1").alias("page"))
