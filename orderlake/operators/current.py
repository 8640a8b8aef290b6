"""One current row per order ID from overlapping captures.

The merge is a commutative, associative reduction (latest capture wins,
capture counts add up), so merging archives one at a time, in any order,
gives the same table as a full rebuild. The winner is the greatest struct of
(fetched_at, run_file, entry_pos, row_pos, ...): local fetch times are
fixed-width text, so text order is time order, and the capture position
breaks ties.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.operators.orders import ORDER_SLIM_SQL

# DuckDB SQL stating what current_orders_upsert returns after a full rebuild.
CURRENT_ORDERS_UPSERT_SQL = f"""
with slim as ({ORDER_SLIM_SQL}), fetched as (
  select s.*, c.fetched_at from slim s join page_captures c using (run_file, entry_pos)
  where s.order_id <> ''
), best as (
  select order_id,
         arg_max({{'run_file': run_file, 'entry_pos': entry_pos, 'row_pos': row_pos,
                  'fetched_at': fetched_at, 'status_name': status_name, 'status_key': status_key,
                  'paid_price': paid_price}},
                 {{'f': fetched_at, 'r': run_file, 'e': entry_pos, 'p': row_pos}}) as w,
         count(*) as capture_count
  from fetched group by order_id
)
select order_id, w.run_file, w.entry_pos, w.row_pos, w.fetched_at, w.status_name, w.status_key,
       w.paid_price, capture_count
from best
"""

CURRENT_COLUMNS = [
    "order_id", "run_file", "entry_pos", "row_pos", "fetched_at", "status_name",
    "status_key", "paid_price", "capture_count",
]
CURRENT_ORDERS = (
    "order_id string, run_file string, entry_pos int, row_pos int, fetched_at string, status_name string, "
    "status_key string, paid_price decimal(18,2), capture_count bigint"
)
_CAPTURE = ["fetched_at", "run_file", "entry_pos", "row_pos", "status_name", "status_key",
            "paid_price"]


def _reduce(rows: DataFrame) -> DataFrame:
    best = rows.groupBy("order_id").agg(
        F.max(F.struct(*_CAPTURE)).alias("c"),
        F.sum("capture_count").cast("bigint").alias("capture_count"),
    )
    return best.select("order_id", *[F.col("c." + k).alias(k) for k in _CAPTURE[1:4]],
                       F.col("c.fetched_at").alias("fetched_at"),
                       *[F.col("c." + k).alias(k) for k in _CAPTURE[4:]], "capture_count"
                       ).select(*CURRENT_COLUMNS)


def capture_rows(orders: DataFrame) -> DataFrame:
    """Good captured orders with a non-empty ID, each counting as one capture.

    ``orders`` needs the slim columns and ``fetched_at``.
    """
    return orders.where(F.col("order_id") != "").select(
        "order_id", *_CAPTURE, F.lit(1).cast("bigint").alias("capture_count")
    )


def latest_capture(orders: DataFrame, columns: list[str]) -> DataFrame:
    """The current capture of every non-empty order ID: the columns of the
    current-orders table but its count, and ``columns``."""
    best = orders.where(F.col("order_id") != "").groupBy("order_id").agg(
        F.max(F.struct(*_CAPTURE, *columns)).alias("c"))
    return best.select("order_id", "c.*")


def merge_current_orders(current: DataFrame | None, batch: DataFrame) -> DataFrame:
    """The current-orders table after merging a batch of captured orders."""
    incoming = _reduce(capture_rows(batch))
    return incoming if current is None else join_current_orders(current, incoming)


def join_current_orders(one: DataFrame, other: DataFrame) -> DataFrame:
    """One current-orders table from two that count different captures."""
    return _reduce(one.select(*CURRENT_COLUMNS).unionByName(other.select(*CURRENT_COLUMNS)))
