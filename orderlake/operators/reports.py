"""The line-item report and its summaries.

The logistics join happens at order grain, before products are exploded, so
the shuffle carries one row per order rather than one per product (Catalyst
does not move a join below an explode on its own).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake import schemas as S
from orderlake.functions.times import DEFAULT_TZ, epoch_text_to_local
from orderlake.operators.logistics import enrich_logistics
from orderlake.operators.orders import DECODED_ORDERS_CTE

LINE_COLUMNS = [
    "run_file", "entry_pos", "row_pos", "line_pos", "order_id", "order_time", "status",
    "express_no", "company_name", "product_name", "quantity", "unit_price", "line_amount",
]

# Headers of the exported report, one per column from order_id to line_amount.
REPORT_HEADERS = ["订单编号", "下单日期", "状态", "快递单号", "快递公司", "商品名称", "数量", "单价", "金额"]


def order_lines_sql(tracking: str) -> str:
    """DuckDB SQL stating what order_lines returns in the default zone, with
    tracking numbers from ``tracking``, SQL giving one (order_id, express_no,
    company_name) row per order ID."""
    return DECODED_ORDERS_CTE + f"""
, latest as ({tracking}), orders as (
  select run_file, entry_pos, row_pos, e,
         coalesce(json_extract_string(e, '$.orderInfo.orderId'), '') as order_id,
         coalesce(json_extract_string(e, '$.orderInfo.createdAt'), '') as created_at,
         coalesce(json_extract_string(e, '$.orderInfo.status.name'), '') as status
  from good
), timed as (
  select *, case when regexp_full_match(created_at, '[0-9]+')
                      and try_cast(created_at as bigint) <= 253402387199
                 then timezone('Asia/Shanghai', to_timestamp(try_cast(created_at as bigint))) end as local
  from orders
), lines as (
  select t.*, cast(j as integer) as line_pos, json_extract(e, '$.products[' || j || ']') as p
  from (select *, unnest(range(coalesce(json_array_length(e, '$.products'), 0)::bigint)) as j
        from timed where json_type(e, '$.products') = 'ARRAY') t
), priced as (
  select *, coalesce(cast(json_extract_string(p, '$.price') as decimal(18,2)), 0.00::decimal(18,2)) as price,
         coalesce(cast(json_extract_string(p, '$.amount') as integer), 1) as amount
  from lines
)
select l.run_file, l.entry_pos, l.row_pos, l.line_pos, l.order_id,
       case when year(l.local) between 1 and 9999 then strftime(l.local, '%Y-%m-%d %H:%M:%S')
            else l.created_at end as order_time,
       l.status, coalesce(g.express_no, '') as express_no, coalesce(g.company_name, '') as company_name,
       coalesce(json_extract_string(l.p, '$.productName'), '') as product_name,
       l.amount as quantity, l.price as unit_price,
       cast(l.price * l.amount as decimal(28,2)) as line_amount
from priced l left join latest g on l.order_id = g.order_id
"""


# DuckDB SQL stating what order_lines returns.
ORDER_LINES_SQL = order_lines_sql("""
  select coalesce(order_id, '') as order_id,
         arg_max(coalesce(express_no, ''), pos) as express_no,
         arg_max(coalesce(company_name, ''), pos) as company_name
  from logistics_results
  group by coalesce(order_id, '')
""")

# DuckDB SQL stating what export_summary returns.
EXPORT_SUMMARY_SQL = f"""
with lines as ({ORDER_LINES_SQL})
select (select count(*) from lines) as line_count,
       (select count(distinct order_id) from lines) as order_count,
       (select count(distinct coalesce(order_id, '')) from logistics_results) as logistics_keys
"""


def order_lines(orders: DataFrame, latest: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """One report line per purchased product; orders without products give none.

    ``orders`` are good orders carrying ``products``, or a slim order table;
    ``latest`` has one logistics row per order ID. ``unit_price`` is the
    product's ``price`` and ``line_amount`` = price x amount, exact. If
    ``price`` were really a line total, multi-unit lines would be overstated;
    the captures do not settle which it is.
    """
    # A slim table's prices are doubles, exact to the cent.
    price = F.col("p.price").cast("decimal(18,2)")
    # Only what a line shows goes through the join.
    products = F.transform("products", lambda p: F.struct(p["product_name"], p["amount"], p["price"]))
    enriched = enrich_logistics(
        orders.select(*S.ARRIVAL, "order_id", "created_at", "status_name", products.alias("products")), latest
    )
    # A plain explode would make Spark infer a non-empty-list filter, move it
    # below the decoder and decode every product twice.
    lines = enriched.select(
        *S.ARRIVAL, "order_id", "created_at", "status_name", "express_no", "company_name",
        F.posexplode_outer("products").alias("line_pos", "p"),
    ).where("line_pos is not null")
    return lines.select(
        *S.ARRIVAL, "line_pos", "order_id",
        epoch_text_to_local(F.col("created_at"), tz).alias("order_time"),
        F.col("status_name").alias("status"),
        "express_no", "company_name",
        F.col("p.product_name").alias("product_name"),
        F.col("p.amount").alias("quantity"),
        price.alias("unit_price"),
        (price * F.col("p.amount").cast("decimal(10,0)")).cast("decimal(28,2)")
        .alias("line_amount"),
    )


def export_summary(lines: DataFrame, logistics: DataFrame) -> DataFrame:
    """Line count, distinct orders among the lines, distinct logistics order IDs.

    Both inputs are stacked and summarised by a single aggregation, so no
    join is needed and each distinct count gets Spark's two-phase plan.
    """
    stacked = lines.select(
        F.col("order_id").alias("line_order"), F.lit(None).cast("string").alias("logistics_order"),
        F.lit(1).alias("is_line"),
    ).unionByName(logistics.select(
        F.lit(None).cast("string").alias("line_order"),
        F.coalesce("order_id", F.lit("")).alias("logistics_order"), F.lit(0).alias("is_line"),
    ))
    return stacked.agg(
        F.coalesce(F.sum("is_line"), F.lit(0)).cast("bigint").alias("line_count"),
        F.count_distinct("line_order").alias("order_count"),
        F.count_distinct("logistics_order").alias("logistics_keys"),
    )


# Relative standard deviation asked of the HyperLogLog++ sketches; the
# estimates stay within a few percent of the exact counts.
APPROX_RSD = 0.01


def approx_export_summary(lines: DataFrame, logistics: DataFrame,
                          rsd: float = APPROX_RSD) -> DataFrame:
    """Exact line count with sketched distinct order and logistics counts."""
    stacked = lines.select(
        F.col("order_id").alias("line_order"), F.lit(None).cast("string").alias("logistics_order"),
        F.lit(1).alias("is_line"),
    ).unionByName(logistics.select(
        F.lit(None).cast("string").alias("line_order"),
        F.coalesce("order_id", F.lit("")).alias("logistics_order"), F.lit(0).alias("is_line"),
    ))
    return stacked.agg(
        F.coalesce(F.sum("is_line"), F.lit(0)).cast("bigint").alias("line_count"),
        F.approx_count_distinct("line_order", rsd).cast("double").alias("order_count"),
        F.approx_count_distinct("logistics_order", rsd).cast("double").alias("logistics_keys"),
    )


def approx_distinct_order_ids(ids_with_feed: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """Sketched distinct order IDs per feed, plus an all-feeds row (feed null)
    merged from the same sketches rather than summed."""
    rolled = ids_with_feed.rollup("feed").agg(
        F.approx_count_distinct("order_id", rsd).cast("double").alias("est"),
        F.grouping("feed").alias("_all"),
    )
    return rolled.select(F.when(F.col("_all") == 1, F.lit(None)).otherwise(F.col("feed"))
                         .cast("string").alias("feed"), "est")
