"""Browsing slim orders: filters, totals, facets and paging.

Filters are plain predicates, so Catalyst folds unset terms away and pushes
what it can into the scan. A display page is found by counting the filtered
orders of every archive, so that only the archives it lies in are read and
sorted, however late the page.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal, InvalidOperation

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake import schemas as S
from orderlake.functions.text import strip_unicode_space
from orderlake.operators.orders import DECODED_ORDERS_CTE, ORDER_SLIM_SQL
from orderlake.operators.sequence import number_rows, rank_small, running
from orderlake.plans.workspace import shared_root


def _slim_sql(columns: str) -> str:
    return f"with slim as ({ORDER_SLIM_SQL}) select {columns} from slim"


# DuckDB SQL stating what the filters return with their arguments unset.
FILTER_STATUS_SQL = _slim_sql("run_file, entry_pos, row_pos, order_id, status_name")
SEARCH_ORDERS_SQL = _slim_sql("run_file, entry_pos, row_pos, order_id, buyer_name, seller_name")
FILTER_PAGE_SQL = _slim_sql("run_file, entry_pos, row_pos, order_id, page")
FILTER_ORDERS_SQL = _slim_sql("run_file, entry_pos, row_pos, order_id, status_name, page, paid_price")

# DuckDB SQL stating what filter_order_scope returns with no scope.
FILTER_ORDER_SCOPE_SQL = DECODED_ORDERS_CTE + """
select run_file, entry_pos, row_pos,
       coalesce(json_extract_string(e, '$.orderInfo.orderId'), '') as order_id,
       json_extract_string(e, '$.orderInfo.status.key') as status_key,
       json_extract_string(e, '$.orderInfo.buyer.id') as buyer_id,
       json_extract_string(e, '$.orderInfo.seller.id') as seller_id
from good
"""

# DuckDB SQL stating what order_totals returns with no filter and 30 rows a page.
ORDER_TOTALS_SQL = _slim_sql(
    "count(*) as order_count, cast(greatest(1, ceil(count(*) / 30)) as bigint) as display_pages, "
    "cast(coalesce(sum(paid_price), 0) as decimal(28,2)) as paid_total")

# DuckDB SQL stating what status_facet returns.
STATUS_FACET_SQL = f"""
with slim as ({ORDER_SLIM_SQL}), firsts as (
  select status_name, min({{'f': run_file, 'e': entry_pos, 'r': row_pos}}) as first
  from slim where status_name <> '' group by status_name
)
select row_number() over (order by first) as position, status_name from firsts
"""

# DuckDB SQL stating what page_facet returns.
PAGE_FACET_SQL = f"""
with slim as ({ORDER_SLIM_SQL})
select row_number() over (order by page) as position, page
from (select distinct page from slim where page is not null)
"""

# DuckDB SQL stating what page_slice returns for display page 1 of 30 rows, unfiltered.
PAGE_SLICE_SQL = f"""
with slim as ({ORDER_SLIM_SQL}), numbered as (
  select row_number() over (order by run_file, entry_pos, row_pos) as display_pos,
         run_file, entry_pos, row_pos, order_id
  from slim
), pages as (
  select cast(greatest(1, ceil(count(*) / 30)) as bigint) as total_pages from slim
)
select display_pos, run_file, entry_pos, row_pos, order_id, total_pages,
       false as has_prev, 1 < total_pages as has_next
from numbered, pages where display_pos <= 30
"""

# DuckDB SQL stating what keyset_page returns from the start with a limit of 30.
KEYSET_PAGE_SQL = f"""
with slim as ({ORDER_SLIM_SQL}), ranked as (
  select cast(row_number() over (order by length(order_id) desc, order_id desc, run_file,
                                 entry_pos, row_pos) as integer) as rank,
         order_id, run_file, entry_pos, row_pos
  from slim where regexp_full_match(order_id, '[0-9]+')
)
select * from ranked where rank <= 30
"""

DISPLAY_PAGE_SIZE = 30
API_PAGE_LIMIT = 30


def _blank(value: str | None) -> bool:
    return value is None or value == ""


def status_predicate(label: str | None) -> Column:
    """Exact label match; an empty or null label matches everything."""
    if _blank(label):
        return F.lit(True)
    return F.col("status_name") == F.lit(label)


def search_predicate(term: str | None) -> Column:
    """Case-insensitive literal substring of order ID, buyer name or seller name.

    The term loses surrounding white space of any script, then both sides are
    lower-cased by Spark; '%' and '_' are ordinary characters.
    """
    t = strip_unicode_space(term)
    if t == "":
        return F.lit(True)
    needle = F.lower(F.lit(t))
    hits = [F.lower(F.col(c)).contains(needle) for c in ("order_id", "buyer_name", "seller_name")]
    return F.coalesce(hits[0] | hits[1] | hits[2], F.lit(False))


def page_predicate(page: str | None) -> Column:
    """Capture page equal to the trimmed text read as a decimal number.

    '3', ' 3 ', '03' and '3.0' all select page 3; text that is not a number
    selects nothing; an empty or null argument selects everything.
    """
    if _blank(page):
        return F.lit(True)
    try:
        wanted = Decimal(strip_unicode_space(page))
    except InvalidOperation:
        return F.lit(False)
    if not wanted.is_finite() or abs(wanted) >= 2 ** 31 or wanted != int(wanted):
        return F.lit(False)
    return F.coalesce(F.col("page") == int(wanted), F.lit(False))


def filter_status(slim: DataFrame, label: str | None = None) -> DataFrame:
    return slim.where(status_predicate(label))


def search_orders(slim: DataFrame, term: str | None = None) -> DataFrame:
    return slim.where(search_predicate(term))


def filter_page(slim: DataFrame, page: str | None = None) -> DataFrame:
    return slim.where(page_predicate(page))


def filter_orders(slim: DataFrame, label: str | None = None, term: str | None = None,
                  page: str | None = None) -> DataFrame:
    """All three filters together, always from the full table; unset terms restrict nothing."""
    return slim.where(status_predicate(label) & search_predicate(term) & page_predicate(page))


def filter_order_scope(orders: DataFrame, statuses: Sequence[str] | None = None,
                       buyers: Sequence[str] | None = None,
                       sellers: Sequence[str] | None = None) -> DataFrame:
    """Orders inside a request scope: each non-empty list must hold the order's
    status key, buyer ID or seller ID. An absent field passes only an empty list.

    The lists come from request parameters and are small; a scope held in a
    table should be applied with a left-semi join instead.
    """
    keep = F.lit(True)
    for values, column in ((statuses, "status_key"), (buyers, "buyer_id"), (sellers, "seller_id")):
        if values:
            keep = keep & F.coalesce(F.col(column).isin(list(values)), F.lit(False))
    return orders.where(keep)


def order_totals(filtered: DataFrame, size: int = DISPLAY_PAGE_SIZE) -> DataFrame:
    """Row count, display pages (at least 1) and the exact sum of paid prices."""
    totals = filtered.agg(
        F.count("*").alias("order_count"),
        F.coalesce(F.sum("paid_price"), F.lit(0)).cast("decimal(28,2)").alias("paid_total"),
    )
    return totals.select(
        "order_count",
        F.greatest(F.lit(1), F.ceil(F.col("order_count") / F.lit(size))).cast("bigint")
        .alias("display_pages"),
        "paid_total",
    )


def status_facet(slim: DataFrame) -> DataFrame:
    """Distinct non-empty labels ranked by their first arrival."""
    firsts = slim.where(F.col("status_name") != "").groupBy("status_name").agg(
        F.min(F.struct(*S.ARRIVAL)).alias("first")
    )
    return rank_small(firsts, ["first"]).select("position", "status_name")


def page_facet(slim: DataFrame) -> DataFrame:
    """Distinct capture page numbers in ascending order."""
    pages = slim.where(F.col("page").isNotNull()).select("page").distinct()
    return number_rows(pages, ["page"], "position").select("position", "page")


def page_slice(filtered: DataFrame, p: int = 1, size: int = DISPLAY_PAGE_SIZE) -> DataFrame:
    """Rows at positions (p-1)*size+1 .. p*size in arrival order, with paging flags.

    ``display_pos`` is the 1-based position in the filtered set; ``total_pages``,
    ``has_prev`` and ``has_next`` repeat on every row. p past the end gives no rows.
    The orders are counted when this is called.
    """
    if p < 1:
        raise ValueError(f"display page must be at least 1, got {p}")
    if size < 1:
        raise ValueError(f"page size must be at least 1, got {size}")
    # Arrival order goes by archive first, so running totals over archives tell where each one's orders stand.
    shared_root(filtered.sparkSession)
    counts = filtered.groupBy("run_file").agg(F.count("*").alias("n")).withColumn("table", F.lit("orders")).checkpoint()
    total = counts.agg(F.sum("n")).first()[0] or 0
    ends = running(counts, "table", F.col("run_file"), "n", "end")
    total_pages, first = max(1, -(-total // size)), (p - 1) * size
    # An archive listed here holds an order of the page, so there are at most ``size``.
    start = F.col("end") - F.col("n")
    archives = ends.where((F.col("end") > first) & (start < first + size)).select("run_file", start.alias("start")).collect()
    before = min((a["start"] for a in archives), default=0)
    rows = filtered.where(F.col("run_file").isin([a["run_file"] for a in archives])).orderBy(*S.ARRIVAL)
    return rows.offset(first - before if archives else 0).limit(size).select(
        (F.row_number().over(Window.orderBy(*S.ARRIVAL)) + F.lit(first)).cast("bigint").alias("display_pos"),
        *filtered.columns, F.lit(total_pages).cast("bigint").alias("total_pages"),
        F.lit(p > 1).alias("has_prev"), F.lit(p < total_pages).alias("has_next"),
    )


def _id_key(order_id: Column) -> Column:
    return F.struct(F.length(order_id).alias("n"), order_id.alias("id"))


def keyset_page(slim: DataFrame, last_id: str | None = None,
                limit: int = API_PAGE_LIMIT) -> DataFrame:
    """The next ``limit`` orders after ``last_id`` in descending numeric ID order.

    Candidates have an all-digit ID; a longer ID is larger and equal lengths
    compare as text. Ties on ID keep arrival order. ``rank`` counts from 1.
    """
    candidates = slim.where(F.col("order_id").rlike(r"^[0-9]+\z"))
    if not _blank(last_id):
        candidates = candidates.where(_id_key(F.col("order_id")) < _id_key(F.lit(last_id)))
    order = [F.length("order_id").desc(), F.col("order_id").desc(), *[F.col(c) for c in S.ARRIVAL]]
    top = candidates.orderBy(*order).limit(limit)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
