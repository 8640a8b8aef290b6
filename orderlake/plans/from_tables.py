"""Table-level entry points: each runs one job over a folder of landed tables.

Every function takes a ``SparkSession`` and ``tables_dir``, the folder
holding ``page_captures.parquet``, ``run_archives.parquet``,
``tracking_replies.parquet``, ``logistics_results.parquet``,
``request_captures.parquet`` and ``fetch_progress.parquet``; optional
parameters have the defaults of the interactive tools they replace. Jobs that
write outputs write them under a fresh folder of the cluster's shared
checkpoint location and return what they wrote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas as S
from orderlake.functions.times import DEFAULT_TZ
from orderlake.operators import explore as X
from orderlake.operators import gaps as G
from orderlake.operators import history as H
from orderlake.operators import logistics as L
from orderlake.operators import orders as O
from orderlake.operators import pages as P
from orderlake.operators import quality as Q
from orderlake.operators import reports as R
from orderlake.operators import sales as SA
from orderlake.operators import statuses as ST
from orderlake.operators import walk as W
from orderlake.operators.display import order_display as _order_display
from orderlake.operators.display import product_display as _product_display
from orderlake.plans import jobs
from orderlake.plans.workspace import new_folder
from orderlake.sources import progress as PR
from orderlake.sources import requests as RQ
from orderlake.sources import tracking as TR
from orderlake.sources.captures import read_captures
from orderlake.sources.tables import read_optional_table, read_table


def _decoded(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.decoded_orders(read_captures(spark, tables_dir))


def _slim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.order_slim(_decoded(spark, tables_dir))


def _archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_archives")


def _replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.scan_express_responses(TR.read_tracking_replies(spark, tables_dir))


# Capture pages and orders.

def merge_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.merge_pages(read_captures(spark, tables_dir))


def flatten_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.flatten_pages(_decoded(spark, tables_dir))


def order_slim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _slim(spark, tables_dir)


def products_slim(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.products_slim(_decoded(spark, tables_dir))


def order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.order_ids(_decoded(spark, tables_dir))


def number_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.number_page_ids(read_captures(spark, tables_dir))


def status_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.status_index(_decoded(spark, tables_dir))


def page_cursors(spark: SparkSession, tables_dir: str, limit: int = P.API_PAGE_LIMIT) -> DataFrame:
    return P.page_cursors(read_captures(spark, tables_dir), limit)


def run_summary(spark: SparkSession, tables_dir: str, limit: int = P.API_PAGE_LIMIT) -> DataFrame:
    return P.run_summary(read_captures(spark, tables_dir), limit)


def scan_order_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.scan_order_responses(read_captures(spark, tables_dir))


def scan_run_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.scan_run_archives(_archives(spark, tables_dir), read_captures(spark, tables_dir))


def archive_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.archive_audit(_archives(spark, tables_dir), read_captures(spark, tables_dir))


def merge_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    captures = read_captures(spark, tables_dir)
    return P.merge_summary(_archives(spark, tables_dir), captures,
                           O.flatten_pages(O.decoded_orders(captures)))


# Quality.

def quarantine_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    captures = read_captures(spark, tables_dir)
    return Q.quarantine_records(O.order_units(captures))


def classify_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.classify_responses(read_captures(spark, tables_dir))


def reconcile_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Q.reconcile_counts(_decoded(spark, tables_dir))


# Browsing.

def filter_status(spark: SparkSession, tables_dir: str, label: str | None = None) -> DataFrame:
    return X.filter_status(_slim(spark, tables_dir), label).select(
        *S.ARRIVAL, "order_id", "status_name")


def search_orders(spark: SparkSession, tables_dir: str, term: str | None = None) -> DataFrame:
    return X.search_orders(_slim(spark, tables_dir), term).select(
        *S.ARRIVAL, "order_id", "buyer_name", "seller_name")


def filter_page(spark: SparkSession, tables_dir: str, page: str | None = None) -> DataFrame:
    return X.filter_page(_slim(spark, tables_dir), page).select(*S.ARRIVAL, "order_id", "page")


def filter_orders(spark: SparkSession, tables_dir: str, label: str | None = None,
                  term: str | None = None, page: str | None = None) -> DataFrame:
    return X.filter_orders(_slim(spark, tables_dir), label, term, page).select(
        *S.ARRIVAL, "order_id", "status_name", "page", "paid_price")


def filter_order_scope(spark: SparkSession, tables_dir: str,
                       statuses: Sequence[str] | None = None,
                       buyers: Sequence[str] | None = None,
                       sellers: Sequence[str] | None = None) -> DataFrame:
    good = O.good_orders(_decoded(spark, tables_dir)).select(
        *S.ARRIVAL, "order_id", F.col("raw_status_key").alias("status_key"),
        "buyer_id", "seller_id",
    )
    return X.filter_order_scope(good, statuses, buyers, sellers)


def order_totals(spark: SparkSession, tables_dir: str, label: str | None = None,
                 term: str | None = None, page: str | None = None,
                 size: int = X.DISPLAY_PAGE_SIZE) -> DataFrame:
    return X.order_totals(X.filter_orders(_slim(spark, tables_dir), label, term, page), size)


def status_facet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.status_facet(_slim(spark, tables_dir))


def page_facet(spark: SparkSession, tables_dir: str) -> DataFrame:
    return X.page_facet(_slim(spark, tables_dir))


def page_slice(spark: SparkSession, tables_dir: str, label: str | None = None,
               term: str | None = None, page: str | None = None, p: int = 1,
               size: int = X.DISPLAY_PAGE_SIZE) -> DataFrame:
    filtered = X.filter_orders(_slim(spark, tables_dir), label, term, page)
    return X.page_slice(filtered.select(*S.ARRIVAL, "order_id", "paid_price"), p, size).select(
        "display_pos", *S.ARRIVAL, "order_id", "total_pages", "has_prev", "has_next")


def keyset_page(spark: SparkSession, tables_dir: str, last_id: str | None = None,
                limit: int = X.API_PAGE_LIMIT) -> DataFrame:
    return X.keyset_page(_slim(spark, tables_dir), last_id, limit).select(
        F.col("rank").cast("int").alias("rank"), "order_id", *S.ARRIVAL)


def keyset_walk(spark: SparkSession, tables_dir: str, limit: int = X.API_PAGE_LIMIT) -> DataFrame:
    return W.keyset_walk(_slim(spark, tables_dir), limit)


def order_browser_view(spark: SparkSession, tables_dir: str, label: str | None = None,
                       term: str | None = None, page: str | None = None, p: int = 1,
                       size: int = X.DISPLAY_PAGE_SIZE, tz: str = DEFAULT_TZ) -> DataFrame:
    return jobs.order_browser_view(_decoded(spark, tables_dir), label, term, page, p, size, tz).cards


def order_display(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    good = O.good_orders(_decoded(spark, tables_dir))
    return _order_display(good, tz)


def product_display(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _product_display(O.products_slim(_decoded(spark, tables_dir)))


# Statuses.

def order_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return O.order_detail(_decoded(spark, tables_dir))


def status_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.status_histogram(O.order_detail(_decoded(spark, tables_dir)))


def status_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.status_statistics(O.status_index(_decoded(spark, tables_dir)))


def rank_statuses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.rank_statuses(O.status_index(_decoded(spark, tables_dir)))


def feed_status_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.feed_status_statistics(O.status_index(_decoded(spark, tables_dir), with_feed=True))


def repeated_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ST.repeated_order_ids(_slim(spark, tables_dir))


# Logistics and shipments.

def scan_logistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TR.scan_logistics(spark, tables_dir)


def latest_logistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.latest_logistics(TR.scan_logistics(spark, tables_dir))


def enrich_logistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = L.latest_logistics(TR.scan_logistics(spark, tables_dir))
    return L.enrich_logistics(_slim(spark, tables_dir).select(*S.ARRIVAL, "order_id"), latest)


def scan_express_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _replies(spark, tables_dir)


def shipment_worklist(spark: SparkSession, tables_dir: str,
                      template: str = L.DEFAULT_LOOKUP_TEMPLATE) -> DataFrame:
    return L.shipment_worklist(O.status_index(_decoded(spark, tables_dir)), template)


def resolve_shipments(spark: SparkSession, tables_dir: str) -> DataFrame:
    worklist = L.shipment_worklist(O.status_index(_decoded(spark, tables_dir)))
    return L.resolve_shipments(worklist, _replies(spark, tables_dir))


def shipment_success_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.shipment_success_rate(resolve_shipments(spark, tables_dir))


def upsert_logistics(spark: SparkSession, tables_dir: str, stored: str | None = None) -> DataFrame:
    """Merge freshly resolved shipments into the logistics table at ``stored``,
    or into a new one that starts with the landed lookup results."""
    landed = L.latest_logistics(TR.scan_logistics(spark, tables_dir))
    return jobs.logistics_merge(spark, resolve_shipments(spark, tables_dir), stored or new_folder(spark, "logistics"), landed)


def parcel_timelines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.parcel_timelines(TR.parcel_events(TR.read_tracking_replies(spark, tables_dir)))


# Sales and history.

def product_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SA.product_sales(O.products_slim(_decoded(spark, tables_dir)))


def seller_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SA.seller_totals(_slim(spark, tables_dir))


def daily_sales(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    return SA.daily_sales(O.good_orders(_decoded(spark, tables_dir)), tz)


def buyer_segments(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    return SA.buyer_segments(O.good_orders(_decoded(spark, tables_dir)), tz).select(
        "buyer_id", "order_count", "paid_total", "last_order_date", "recency_score", "frequency_score", "value_score")


def capture_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.capture_gaps(read_captures(spark, tables_dir))


def price_basis_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SA.price_basis_audit(_decoded(spark, tables_dir))


def order_status_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.order_status_history(O.good_orders(_decoded(spark, tables_dir)))


def lost_order_ids(spark: SparkSession, tables_dir: str, limit: int = P.API_PAGE_LIMIT) -> DataFrame:
    captured = _decoded(spark, tables_dir).where("is_order").select("feed", F.col("raw_order_id").alias("order_id"))
    return H.lost_order_ids(PR.read_fetch_progress(spark, tables_dir), captured, limit)


# Reports.

def order_lines(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    latest = L.latest_logistics(TR.scan_logistics(spark, tables_dir))
    return R.order_lines(O.good_orders(_decoded(spark, tables_dir)), latest, tz)


def tracked_line_report(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Line-item report whose tracking columns come from the logistics table
    after merging in freshly resolved shipments."""
    return R.order_lines(O.good_orders(_decoded(spark, tables_dir)),
                         upsert_logistics(spark, tables_dir), tz)


def export_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.export_summary(order_lines(spark, tables_dir),
                            read_optional_table(spark, tables_dir, "logistics_results"))


def approx_export_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return R.approx_export_summary(order_lines(spark, tables_dir),
                                   read_optional_table(spark, tables_dir, "logistics_results"))


def approx_distinct_order_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    decoded = _decoded(spark, tables_dir)
    ids = decoded.where(F.col("is_order") & F.col("raw_order_id").isNotNull()).select(
        "feed", F.col("raw_order_id").alias("order_id"))
    return R.approx_distinct_order_ids(ids)


def current_orders_upsert(spark: SparkSession, tables_dir: str, stored: str | None = None) -> DataFrame:
    """Merge the captured archives into the current-orders table at ``stored``,
    or into a new one."""
    return jobs.current_orders_merge(spark, read_captures(spark, tables_dir), stored or new_folder(spark, "current_orders"))


# Requests and progress.

def scan_request_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return RQ.scan_request_captures(RQ.read_request_captures(spark, tables_dir))


def scan_progress(spark: SparkSession, tables_dir: str, limit: int = P.API_PAGE_LIMIT) -> DataFrame:
    return PR.scan_progress(PR.read_fetch_progress(spark, tables_dir), limit)


# Jobs that write their outputs.

def capture_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_folder(spark, "capture_merge")
    return jobs.capture_merge(spark, read_captures(spark, tables_dir),
                              _archives(spark, tables_dir), out).pages


def slim_orders_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_folder(spark, "slim_orders")
    return jobs.slim_orders_build(spark, read_captures(spark, tables_dir),
                                  _archives(spark, tables_dir), out).slim


def response_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Message, number of orders and number per status of every captured
    response that lists orders; their details are written beside it."""
    result = jobs.response_extract(spark, read_captures(spark, tables_dir), new_folder(spark, "response_extract"))
    return result.summary.select("run_file", "entry_pos", "message", "total_orders", "status_counts")


def size_reduction(spark: SparkSession, tables_dir: str, written: list[str] | str) -> DataFrame:
    """Bytes of the landed archives against those of the Parquet files under
    ``written``, the slim table's folders."""
    return Q.size_reduction(_archives(spark, tables_dir), Q.file_lengths(spark, written, "*.parquet"))


def order_id_export(spark: SparkSession, tables_dir: str, run_time: str | None = None) -> DataFrame:
    out = new_folder(spark, "order_ids")
    return jobs.order_id_export(spark, read_captures(spark, tables_dir), out, run_time).ids


def status_index_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_folder(spark, "status_index")
    return jobs.status_index_build(spark, read_captures(spark, tables_dir), out).index


def scan_status_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the status document of the captures, then read its orders list back."""
    out = new_folder(spark, "status_index")
    build = jobs.status_index_build(spark, read_captures(spark, tables_dir), out)
    return jobs.read_status_document(spark, build.document_dir)


def shipment_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = new_folder(spark, "shipment_lookup")
    return jobs.shipment_lookup(spark, read_captures(spark, tables_dir),
                                TR.read_tracking_replies(spark, tables_dir), out).resolved


def line_item_report(spark: SparkSession, tables_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    out = new_folder(spark, "line_items")
    return jobs.line_item_report(spark, read_captures(spark, tables_dir),
                                 TR.scan_logistics(spark, tables_dir), out, tz).lines
