"""End-to-end jobs over the landed tables: read, transform, write, read back.

Each job writes its outputs under ``out`` and returns the written tables as
DataFrames read back from storage, which also cuts the lineage of whatever
runs after it. Outputs are never replaced: a job fails when the folder already
holds an earlier run's.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas as S
from orderlake.functions import json as J
from orderlake.functions.times import DEFAULT_TZ
from orderlake.operators import current as C
from orderlake.operators import explore as X
from orderlake.operators import logistics as L
from orderlake.operators import orders as O
from orderlake.operators import pages as P
from orderlake.operators import quality as Q
from orderlake.operators import reports as R
from orderlake.operators import statuses as ST
from orderlake.operators.display import order_display
from orderlake.operators.sequence import number_rows
from orderlake.sinks import writers as W
from orderlake.sinks.keyed import KeyedTable
from orderlake.sources.archive_files import read_archive_files, read_logistics_document
from orderlake.sources.array_documents import read_array_documents
from orderlake.sources.progress import scan_status_index
from orderlake.sources.tracking import scan_express_responses


# DuckDB SQL stating what the jobs return, built on the operators' statements.
ORDER_ID_EXPORT_SQL = f"select seq, order_id from ({P.NUMBER_ORDERS_SQL})"
STATUS_INDEX_BUILD_SQL = O.STATUS_INDEX_SQL
SCAN_STATUS_INDEX_SQL = f"""
select row_number() over (order by run_file, entry_pos, row_pos) - 1 as pos, order_id, status_name
from ({O.STATUS_INDEX_SQL})
"""
SHIPMENT_LOOKUP_SQL = L.RESOLVE_SHIPMENTS_SQL
LINE_ITEM_REPORT_SQL = R.ORDER_LINES_SQL
UPSERT_LOGISTICS_SQL = f"""
with target as ({L.LATEST_LOGISTICS_SQL}), resolved as ({L.RESOLVE_SHIPMENTS_SQL}), batch as (
  select order_id, arg_max(express_no, pos) as express_no, arg_max(company_name, pos) as company_name
  from resolved group by order_id
)
select order_id, express_no, company_name, false as from_batch
from target where order_id not in (select order_id from batch)
union all
select order_id, express_no, company_name, true from batch
"""
TRACKED_LINE_REPORT_SQL = R.order_lines_sql(
    f"select order_id, express_no, company_name from ({UPSERT_LOGISTICS_SQL})"
)


@dataclass
class MergeResult:
    pages: DataFrame
    summary: DataFrame


def capture_merge(spark: SparkSession, captures: DataFrame, archives: DataFrame,
                  out: str) -> MergeResult:
    """Merge all capture entries into one page table and write a merge summary.

    Archives are read with an explicit schema. The merged pages are written
    where they were read, without deduplication and without a shuffle of the
    bodies; their order is that of the columns run_file and entry_pos.
    """
    W.write_parquet(P.capture_merge(captures).sortWithinPartitions("run_file", "entry_pos"), f"{out}/pages")
    pages = spark.read.parquet(f"{out}/pages")
    flattened = O.flatten_pages(O.decoded_orders(pages))
    summary = P.merge_summary(archives, captures, flattened)
    W.write_json_table(summary.coalesce(1), f"{out}/summary")
    return MergeResult(pages, spark.read.json(f"{out}/summary"))


@dataclass
class SlimBuild:
    slim: DataFrame
    rejects: DataFrame
    reconcile: DataFrame
    size: DataFrame


def slim_orders_build(spark: SparkSession, captures: DataFrame, archives: DataFrame,
                      out: str) -> SlimBuild:
    """Flatten captured pages into the slim order table, with quarantine.

    Bodies are decoded once, into a staging table of orders, rejects and other
    elements. The slim table, the rejects, the reconciliation of raw and kept
    counts and the sizes before and after all come from what is written.
    """
    W.write_parquet(O.order_units(captures), f"{out}/units")
    units = spark.read.parquet(f"{out}/units")
    W.write_parquet(units.where("unit = 'order'").drop("unit", "reason", "raw"), f"{out}/slim")
    W.write_parquet(Q.quarantine_records(units), f"{out}/rejects")
    slim = spark.read.parquet(f"{out}/slim")
    reconcile = Q.reconcile_counts(units.where("row_pos is not null"), slim)
    W.write_json_table(reconcile.coalesce(1), f"{out}/reconcile")
    size = Q.size_reduction(archives, Q.file_lengths(spark, f"{out}/slim", "*.parquet"))
    W.write_json_table(size.coalesce(1), f"{out}/size")
    # JSON leaves nulls out, so the schemas are given, not inferred.
    return SlimBuild(slim, spark.read.parquet(f"{out}/rejects"),
                     spark.read.schema(reconcile.schema).json(f"{out}/reconcile"),
                     spark.read.schema(size.schema).json(f"{out}/size"))


@dataclass
class IdExport:
    ids: DataFrame
    manifest: DataFrame


def order_id_export(spark: SparkSession, captures: DataFrame, out: str,
                    run_time: str | None = None) -> IdExport:
    """Number every captured order ID and write one ID per line, plus a manifest."""
    numbered = P.number_page_ids(captures)
    W.write_parquet(numbered.select("seq", "order_id"), f"{out}/numbered")
    written = spark.read.parquet(f"{out}/numbered")
    W.write_id_lines(written, f"{out}/ids")
    manifest = W.write_manifest(spark, written, f"{out}/manifest", run_time)
    return IdExport(written, manifest)


@dataclass
class StatusBuild:
    index: DataFrame
    statistics: DataFrame
    ranking: DataFrame
    document_dir: str


def status_index_build(spark: SparkSession, captures: DataFrame, out: str) -> StatusBuild:
    """Index orders by status label and write the status document.

    The document is a folder: ``orders`` holds the (position, orderId,
    statusName) list in arrival order as JSON Lines, and ``summary`` holds
    ``total_orders`` and the per-label ``status_statistics``; the label
    ranking is written beside it.
    """
    index = O.status_index(O.decoded_orders(captures))
    W.write_parquet(index, f"{out}/index")
    index = spark.read.parquet(f"{out}/index")
    numbered = number_rows(index, S.ARRIVAL, "pos", start=0)
    document = f"{out}/status_document"
    W.write_ordered_json(
        numbered.select("pos", F.col("order_id").alias("orderId"),
                        F.col("status_name").alias("statusName")),
        ["pos"], f"{document}/orders",
    )
    statistics = ST.status_statistics(index)
    counts = statistics.where(~F.col("is_total"))
    summary = counts.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_orders"),
        F.map_from_entries(F.collect_list(F.struct("status_name", "n"))).alias("status_statistics"),
    )
    W.write_json_table(summary.coalesce(1), f"{document}/summary")
    ranking = ST.rank_statuses(index)
    W.write_parquet(ranking, f"{out}/ranking")
    return StatusBuild(index, statistics, spark.read.parquet(f"{out}/ranking"), document)


def read_status_document(spark: SparkSession, document_dir: str) -> DataFrame:
    return scan_status_index(spark, document_dir)


@dataclass
class ShipmentLookup:
    resolved: DataFrame
    worklist: DataFrame
    success_rate: DataFrame


def shipment_lookup(spark: SparkSession, captures: DataFrame, replies: DataFrame,
                    out: str, template: str = L.DEFAULT_LOOKUP_TEMPLATE) -> ShipmentLookup:
    """Resolve tracking numbers for all orders awaiting receipt from the reply
    log; write the logistics results in pos order and the success rate."""
    worklist = L.shipment_worklist(O.status_index(O.decoded_orders(captures)), template)
    W.write_parquet(worklist, f"{out}/worklist")
    worklist = spark.read.parquet(f"{out}/worklist")
    resolved = L.resolve_shipments(worklist, scan_express_responses(replies))
    W.write_parquet(resolved, f"{out}/resolved")
    resolved = spark.read.parquet(f"{out}/resolved")
    W.write_json_table(
        resolved.orderBy("pos").select("order_id", "express_no", "company_name"),
        f"{out}/logistics_results",
    )
    rate = L.shipment_success_rate(resolved)
    W.write_json_table(rate, f"{out}/success_rate")
    return ShipmentLookup(resolved, worklist, spark.read.schema(rate.schema).json(f"{out}/success_rate"))


@dataclass
class LineReport:
    lines: DataFrame
    summary: DataFrame
    csv_dir: str


def line_item_report(spark: SparkSession, captures: DataFrame, logistics: DataFrame,
                     out: str, tz: str = DEFAULT_TZ) -> LineReport:
    """The line-item report: latest logistics per order, one line per product,
    written as sheet-sized CSV files with the report headers, and summarised."""
    latest = L.latest_logistics(logistics)
    good = O.good_orders(O.decoded_orders(captures))
    lines = R.order_lines(good, latest, tz)
    W.write_parquet(lines, f"{out}/lines")
    lines = spark.read.parquet(f"{out}/lines")
    W.write_report(lines, R.LINE_COLUMNS[4:], R.REPORT_HEADERS, f"{out}/csv",
                   order=["run_file", "entry_pos", "row_pos", "line_pos"])
    summary = R.export_summary(lines, logistics)
    W.write_json_table(summary, f"{out}/summary")
    return LineReport(lines, spark.read.schema(summary.schema).json(f"{out}/summary"), f"{out}/csv")


def report_from_files(spark: SparkSession, archives: str | Sequence[str], logistics: str | None, out: str,
                      tz: str = DEFAULT_TZ, run_file: Column | None = None) -> LineReport:
    """The line-item report from run archive files and a lookup document, if
    there is one. Archives that cannot be read are listed in ``rejects``."""
    files = read_archive_files(spark, archives, run_file)
    W.write_parquet(files.rejects, f"{out}/rejects")
    results = (read_logistics_document(spark, logistics) if logistics is not None else spark.createDataFrame(
        [], "pos long, order_id string, express_no string, company_name string"))
    return line_item_report(spark, files.captures, results, out, tz)


@dataclass
class SlimLoad:
    slim: DataFrame
    rejects: DataFrame


def slim_documents_load(spark: SparkSession, documents: str | Sequence[str], out: str,
                        run_file: Column | None = None) -> SlimLoad:
    """Load slim order documents, each a JSON array of orders, into the slim
    order table, from which filters, display and reports can start.

    ``run_file`` names a document from its ``source_file`` (by default its file
    name), and an order's place in it is ``row_pos``. Rejects are documents
    that hold no JSON array, and elements that are no slim order.
    """
    read = read_array_documents(spark, documents)
    name = run_file if run_file is not None else F.url_decode(F.substring_index("source_file", "/", -1))
    elements = read.elements.select(
        name.alias("run_file"), F.lit("").alias("feed"), F.lit(0).alias("entry_pos"),
        J.get(F.col("element"), "$.page", "int").alias("page"), F.lit(None).cast("string").alias("fetched_at"),
        F.lit(None).cast("int").alias("http_status"), F.col("pos").alias("row_pos"), "element")
    W.write_parquet(O.element_units(elements), f"{out}/units")
    units = spark.read.parquet(f"{out}/units")
    W.write_parquet(units.where("reason is null").drop("reason", "raw"), f"{out}/slim")
    unread = read.rejects.select(name.alias("run_file"), F.lit("not_array").alias("reason"))
    W.write_parquet(units.where("reason is not null").select("run_file", "row_pos", "reason", "raw").unionByName(
        unread, allowMissingColumns=True), f"{out}/rejects")
    return SlimLoad(spark.read.parquet(f"{out}/slim"), spark.read.parquet(f"{out}/rejects"))


@dataclass
class ResponseExtract:
    orders: DataFrame
    rejects: DataFrame
    summary: DataFrame


def response_extract(spark: SparkSession, responses: DataFrame, out: str, run_time: str | None = None) -> ResponseExtract:
    """Extract the orders of single response documents into order details.

    ``responses`` has the columns of captured pages, one document per row. The
    summary holds, per document, when it was extracted, its message, how many
    orders it gave and how many of each status. Rejected are documents that do
    not parse and elements that are no orders.
    """
    W.write_parquet(O.response_orders(responses), f"{out}/units")
    units = spark.read.parquet(f"{out}/units")
    W.write_parquet(units.where("detail is not null").select(*S.ARRIVAL, "detail.*"), f"{out}/orders")
    W.write_parquet(Q.rejected(units), f"{out}/rejects")
    stamp = F.lit(run_time) if run_time is not None else F.date_format(F.current_timestamp(), "yyyy-MM-dd'T'HH:mm:ss")
    W.write_parquet(O.response_summary(units).withColumn("extracted_at", stamp), f"{out}/summary")
    return ResponseExtract(*(spark.read.parquet(f"{out}/{name}") for name in ("orders", "rejects", "summary")))


def current_orders_table(spark: SparkSession, stored: str) -> KeyedTable:
    return KeyedTable(spark, stored, C.CURRENT_ORDERS, ["order_id"])


def current_orders_merge(spark: SparkSession, captures: DataFrame, stored: str) -> DataFrame:
    """Merge captured archives into the current-orders table at ``stored``, one
    row per order ID; the first merge creates it.

    Archives that were merged before are skipped undecoded, so repeating a
    batch changes nothing, counts included; an archive must therefore arrive
    whole. Only buckets with changed orders are written.
    """
    table = current_orders_table(spark, stored)
    merged = table.beside("run_file string")
    captures = captures.join(merged, "run_file", "left_anti")
    archives = captures.select("run_file").distinct().checkpoint()
    if archives.isEmpty():
        return table.read()
    orders = C.merge_current_orders(None, O.good_orders(O.decoded_orders(captures)))
    return table.merge(orders, C.join_current_orders, beside=archives)


def logistics_merge(spark: SparkSession, batch: DataFrame, stored: str, first: DataFrame | None = None) -> DataFrame:
    """Merge a batch of lookup results into the logistics table at ``stored``.

    A table that does not exist yet starts with the rows of ``first``.
    Repeating a batch changes nothing, and only buckets with changed rows are
    written.
    """
    table = KeyedTable(spark, stored, "order_id string, express_no string, company_name string, from_batch boolean", ["order_id"])
    if first is not None and table.read().isEmpty():
        table.replace(first.select("order_id", "express_no", "company_name", F.lit(False).alias("from_batch")))
    return table.merge(batch, L.upsert_logistics)


@dataclass
class BrowserView:
    cards: DataFrame
    totals: DataFrame
    status_facet: DataFrame
    page_facet: DataFrame


def order_browser_view(decoded: DataFrame, label: str | None = None, term: str | None = None,
                       page: str | None = None, p: int = 1, size: int = X.DISPLAY_PAGE_SIZE,
                       tz: str = DEFAULT_TZ) -> BrowserView:
    """One display page of the order browser with totals and facets.

    The filtered orders feed both the totals and the page; the facets come
    from the unfiltered table.
    """
    good = O.good_orders(decoded).select(*S.SLIM_ORDER_COLUMNS, "products")
    filtered = X.filter_orders(good, label, term, page)
    sliced = X.page_slice(filtered, p, size)
    cards = order_display(sliced, tz, extra=["display_pos"])
    slim = good.select(*S.SLIM_ORDER_COLUMNS)
    return BrowserView(
        cards, X.order_totals(filtered, size), X.status_facet(slim), X.page_facet(slim),
    )
