"""Sales totals over captured orders: per product, seller, buyer and day, and an
audit of what the products' prices stand for.

Everything but the buyers' scores is one or two aggregations with map-side partial sums, so a
product or seller that recurs across all data collapses before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import json as J
from orderlake.functions.times import DEFAULT_TZ, epoch_text_to_date
from orderlake.operators.current import CURRENT_ORDERS_UPSERT_SQL, latest_capture
from orderlake.operators.orders import DECODED_ORDERS_CTE, ORDER_SLIM_SQL, good_orders
from orderlake.operators.reports import ORDER_LINES_SQL
from orderlake.operators.sequence import running
from orderlake.plans.workspace import shared_root

# The one status that the order display shows as shipped.
SHIPPED = "WAIT_BUYER_CONFIRM_GOODS"

# DuckDB SQL stating what product_sales returns.
PRODUCT_SALES_SQL = f"""
select product_name, cast(sum(quantity) as bigint) as units, cast(sum(line_amount) as decimal(38,2)) as amount
from ({ORDER_LINES_SQL}) group by product_name
"""

# DuckDB SQL stating what seller_totals returns.
SELLER_TOTALS_SQL = f"""
select seller_name, count(*) as order_count, cast(sum(paid_price) as decimal(28,2)) as paid_total,
       count(*) filter (where status_key = '{SHIPPED}') / count(*) as shipped_share
from ({ORDER_SLIM_SQL}) group by seller_name
"""

# DuckDB SQL stating what daily_sales returns in the default zone.
DAILY_SALES_SQL = f"""
with current_orders as ({CURRENT_ORDERS_UPSERT_SQL}), timed as (
  select c.paid_price, case when regexp_full_match(s.created_at, '[0-9]+')
                                 and try_cast(s.created_at as bigint) <= 253402387199
                            then timezone('Asia/Shanghai', to_timestamp(try_cast(s.created_at as bigint))) end as local
  from current_orders c join ({ORDER_SLIM_SQL}) s using (run_file, entry_pos, row_pos)
)
select case when year(local) between 1 and 9999 then cast(local as date) end as order_date,
       count(*) as order_count, cast(sum(paid_price) as decimal(28,2)) as paid_total
from timed group by 1
"""

# DuckDB SQL stating what buyer_segments returns in the default zone.
BUYER_SEGMENTS_SQL = DECODED_ORDERS_CTE + f"""
, current_orders as ({CURRENT_ORDERS_UPSERT_SQL}), timed as (
  select json_extract_string(g.e, '$.orderInfo.buyer.id') as buyer_id, c.paid_price,
         case when regexp_full_match(s.created_at, '[0-9]+') and try_cast(s.created_at as bigint) <= 253402387199
              then timezone('Asia/Shanghai', to_timestamp(try_cast(s.created_at as bigint))) end as local
  from current_orders c join ({ORDER_SLIM_SQL}) s using (run_file, entry_pos, row_pos)
  join good g on g.run_file = c.run_file and g.entry_pos = c.entry_pos and g.row_pos = c.row_pos
), buyers as (
  select buyer_id, count(*) as order_count, cast(sum(paid_price) as decimal(28,2)) as paid_total,
         max(case when year(local) between 1 and 9999 then cast(local as date) end) as last_order_date
  from timed where buyer_id <> '' group by buyer_id
)
select *, cast(1 + 5 * (rank() over (order by last_order_date nulls first) - 1) // count(*) over () as integer),
       cast(1 + 5 * (rank() over (order by order_count) - 1) // count(*) over () as integer),
       cast(1 + 5 * (rank() over (order by paid_total) - 1) // count(*) over () as integer)
from buyers
"""

# DuckDB SQL stating what price_basis_audit returns.
PRICE_BASIS_AUDIT_SQL = DECODED_ORDERS_CTE + """
, priced as (
  select cast(json_extract_string(p, '$.uintPrice') as decimal(18,2)) as unit,
         cast(json_extract_string(p, '$.price') as decimal(18,2)) as price,
         cast(json_extract_string(p, '$.amount') as integer) as amount
  from (select unnest(json_extract(e, '$.products[*]')) as p from good where json_type(e, '$.products') = 'ARRAY')
), judged as (
  select *, case when price = unit then 'unit' when price = unit * amount then 'line_total' else 'other' end as basis
  from priced where amount >= 2 and unit is not null and price is not null
)
select basis, count(*) as line_count, cast(sum(price * amount) as decimal(38,2)) as report_amount,
       cast(case when basis = 'line_total' then sum(price * amount) - sum(price) else 0 end as decimal(38,2)) as overstated
from judged group by basis
"""


def product_sales(products: DataFrame) -> DataFrame:
    """Units and amount per product name, over slim products.

    A line's amount is price x amount, as in the line-item report; repeated
    captures of an order count each time.
    """
    line_amount = (F.col("price") * F.col("amount").cast("decimal(10,0)")).cast("decimal(28,2)")
    return products.groupBy("product_name").agg(
        F.sum("amount").cast("bigint").alias("units"), F.sum(line_amount).cast("decimal(38,2)").alias("amount"))


def seller_totals(slim: DataFrame) -> DataFrame:
    """Orders, paid amount and share of shipped orders per seller name."""
    return slim.groupBy("seller_name").agg(
        F.count("*").alias("order_count"), F.sum("paid_price").cast("decimal(28,2)").alias("paid_total"),
        (F.count_if(F.col("status_key") == SHIPPED) / F.count("*")).alias("shipped_share"))


def daily_sales(orders: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Orders and paid amount per local order date, each order ID counted once
    with its current capture. Orders without a readable time share a null date."""
    current = latest_capture(orders, ["created_at"])
    return current.groupBy(epoch_text_to_date(F.col("created_at"), tz).alias("order_date")).agg(
        F.count("*").alias("order_count"), F.sum("paid_price").cast("decimal(28,2)").alias("paid_total"))


def buyer_segments(orders: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Orders, paid amount and latest order date per buyer ID, each rated from 1
    to 5 by the share of buyers with a smaller value. Equal values rate alike; a
    buyer without any readable date rates below all dates.

    Each order ID counts once with its current capture. Ranks come from the
    number of buyers per distinct value, so no task sees all buyers.
    """
    shared_root(orders.sparkSession)
    current = latest_capture(orders, ["created_at", "buyer_id"]).where("buyer_id != ''")
    buyers = current.groupBy("buyer_id").agg(
        F.count("*").alias("order_count"), F.sum("paid_price").cast("decimal(28,2)").alias("paid_total"),
        F.max(epoch_text_to_date(F.col("created_at"), tz)).alias("last_order_date")).checkpoint()
    total, rated = buyers.count(), buyers
    for value, score in (("last_order_date", "recency_score"), ("order_count", "frequency_score"),
                         ("paid_total", "value_score")):
        alike = buyers.groupBy(F.col(value).alias("same")).agg(F.count("*").alias("n")).withColumn("table", F.lit("buyers"))
        below = running(alike, "table", F.col("same"), "n", "upto").select(
            "same", F.expr(f"cast(1 + 5 * (upto - n) div {max(total, 1)} as int)").alias(score))
        rated = rated.join(below, F.col(value).eqNullSafe(F.col("same"))).drop("same")
    return rated


def price_basis_audit(decoded: DataFrame) -> DataFrame:
    """Whether prices of products bought twice or more are unit prices or line
    totals, and by how much price x amount overstates the latter."""
    products = good_orders(decoded).select(
        F.explode(J.get(F.col("element"), "$.products", "array<variant>")).alias("p"))
    priced = products.select(
        J.get(F.col("p"), "$.uintPrice", "decimal(18,2)").alias("unit"),
        J.get(F.col("p"), "$.price", "decimal(18,2)").alias("price"),
        J.get(F.col("p"), "$.amount", "int").cast("decimal(10,0)").alias("amount"),
    ).where("amount >= 2 and unit is not null and price is not null")
    basis = (F.when(F.col("price") == F.col("unit"), "unit")
             .when(F.col("price") == F.col("unit") * F.col("amount"), "line_total").otherwise("other"))
    shown = F.sum((F.col("price") * F.col("amount")).cast("decimal(28,2)")).cast("decimal(38,2)")
    return priced.groupBy(basis.alias("basis")).agg(
        F.count("*").alias("line_count"), shown.alias("report_amount"), F.sum("price").alias("paid"),
    ).select("basis", "line_count", "report_amount", F.when(
        F.col("basis") == "line_total", F.col("report_amount") - F.col("paid")).otherwise(0)
        .cast("decimal(38,2)").alias("overstated"))
