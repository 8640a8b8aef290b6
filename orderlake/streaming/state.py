"""Stateful streams: fetch progress, status statistics, response triage and
current tracking numbers.

Each keeps a checkpointed aggregation (one row per feed, label, outcome or
order ID) and merges the rows that a micro-batch changed into a stored table
with that key. The state is per key, not per row, so it grows with the number of keys only; the IDs
themselves stay in the captured tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.operators import orders as O
from orderlake.operators import pages as P
from orderlake.operators import statuses as ST
from orderlake.operators.orders import STATUS_INDEX_SQL
from orderlake.operators.pages import PAGE_CURSORS_SQL
from orderlake.operators.quality import CLASSIFY_RESPONSES_SQL, response_outcome
from orderlake.sinks.keyed import KeyedTable
from orderlake.sources.captures import parse_pages
from orderlake.sources.tracking import scan_express_responses
from orderlake.streaming.archives import (
    read_archive_stream,
    read_reply_stream,
    run_until_caught_up,
)

# DuckDB SQL stating the final tables of the streams once every archive or
# reply has been processed.
INGEST_PROGRESS_SQL = f"""
with cursors as ({PAGE_CURSORS_SQL}), fed as (
  select c.*, p.feed from cursors c join page_captures p using (run_file, entry_pos)
)
select feed, cast(sum(id_count) as bigint) as id_count,
       arg_max(last_id, {{'r': run_file, 'e': entry_pos}}) filter (where id_count > 0) as last_id,
       cast(sum(id_count) // 30 + 1 as bigint) as next_page,
       arg_max(id_count < 30, {{'r': run_file, 'e': entry_pos}}) as is_completed
from fed group by feed
"""

STREAMING_STATUS_STATISTICS_SQL = f"""
with idx as ({STATUS_INDEX_SQL})
select status_name, count(*) as n, false as is_total from idx group by status_name
union all
select null, count(*), true from idx
"""

STREAMING_RESPONSE_TRIAGE_SQL = f"""
with triaged as ({CLASSIFY_RESPONSES_SQL})
select p.feed, t.outcome, count(*) as n
from triaged t join page_captures p using (run_file, entry_pos)
group by p.feed, t.outcome
"""

STREAMING_SHIPMENT_RESOLUTION_SQL = """
with replies as (
  select order_id, seq,
         case when json_valid(body) and json_type(body::json) = 'OBJECT' then body::json end as doc
  from tracking_replies where order_id is not null
), newest as (
  select r.order_id, r.seq, any_value(r.doc) as doc
  from replies r join (select order_id, max(seq) as seq from replies group by order_id) m
    using (order_id, seq)
  group by r.order_id, r.seq
), parcels as (
  select order_id, seq,
         list_filter(case when json_type(doc, '$.data') = 'ARRAY' then json_extract(doc, '$.data[*]')
                          else []::json[] end, lambda x: json_type(x) = 'OBJECT') as ps
  from newest
)
select order_id, seq, coalesce(json_extract_string(ps[1], '$.expressNo'), '') as express_no,
       coalesce(json_extract_string(ps[1], '$.companyName'), '') as company_name
from parcels
"""

PROGRESS_LIMIT = 30


def _publish(aggregated: DataFrame, output_dir: str, checkpoint_dir: str, name: str, key: list[str],
             buckets: int | None = None) -> DataFrame:
    """Merge the rows that each micro-batch changed into the keyed table at
    ``output_dir``, until the stream has caught up. Repeating a micro-batch
    after a restart changes nothing."""
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in aggregated.schema)

    def merge(batch: DataFrame, batch_id: int) -> None:
        KeyedTable(batch.sparkSession, output_dir, schema, key, buckets).replace(batch)

    run_until_caught_up(
        aggregated.writeStream.outputMode("update").foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir).queryName(name).trigger(availableNow=True).start())
    return KeyedTable(aggregated.sparkSession, output_dir, schema, key).read()


def progress_state(entries: DataFrame, limit: int = PROGRESS_LIMIT) -> DataFrame:
    """Running fetch progress per feed over a stream (or table) of capture entries.

    ``id_count`` adds up the IDs of every parsed page (overlapping runs count
    again); ``last_id`` is the last ID of the latest page, in (run_file,
    entry_pos) order, that has one; ``is_completed`` says whether the latest
    page, IDs or not, held fewer than ``limit`` IDs.
    """
    pages = P.page_ids(entries).select(
        "feed", F.struct("run_file", "entry_pos").alias("at"),
        F.size("ids").alias("n"), F.try_element_at("ids", F.lit(-1)).alias("last"),
    )
    state = pages.groupBy("feed").agg(
        F.sum("n").cast("bigint").alias("id_count"),
        F.max_by("last", F.when(F.col("n") > 0, F.col("at"))).alias("last_id"),
        F.max_by(F.col("n") < limit, "at").alias("is_completed"),
    )
    return state.select(
        "feed", "id_count", "last_id",
        (F.floor(F.col("id_count") / F.lit(limit)) + 1).cast("bigint").alias("next_page"),
        "is_completed",
    )


def ingest_progress(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
                    output_dir: str, limit: int = PROGRESS_LIMIT, fmt: str = "json") -> DataFrame:
    state = progress_state(read_archive_stream(spark, landing_dir, fmt), limit)
    return _publish(state, output_dir, checkpoint_dir, "ingest_progress", ["feed"], buckets=1)


def streaming_status_statistics(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
                                output_dir: str, fmt: str = "json") -> DataFrame:
    """Status statistics kept current while archives stream in."""
    index = O.status_index(O.decoded_orders(read_archive_stream(spark, landing_dir, fmt)))
    counts = index.groupBy("status_name").agg(F.count("*").alias("n"))

    return ST.with_totals(_publish(counts, output_dir, checkpoint_dir, "streaming_status_statistics", ["status_name"], buckets=1), [])


def streaming_response_triage(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
                              output_dir: str, fmt: str = "json") -> DataFrame:
    """Running outcome counts per feed as responses land."""
    parsed = parse_pages(read_archive_stream(spark, landing_dir, fmt))
    counts = parsed.select(
        "feed", response_outcome(F.col("http_status"), F.col("body"), F.col("doc")).alias("outcome")
    ).groupBy("feed", "outcome").agg(F.count("*").alias("n"))
    return _publish(counts, output_dir, checkpoint_dir, "streaming_response_triage", ["feed", "outcome"], buckets=1)


def shipment_state(replies: DataFrame) -> DataFrame:
    """Per order ID, the largest seq and the first parcel of that reply.

    Repeated log lines share seq and content, so they count once; a reply
    arriving later with a smaller seq never replaces the current row.
    """
    decoded = scan_express_responses(replies).where(F.col("order_id").isNotNull())
    first = F.get(F.col("parcels"), 0)
    return decoded.groupBy("order_id").agg(
        F.max_by(F.struct(
            F.col("seq"),
            F.coalesce(first["express_no"], F.lit("")).alias("express_no"),
            F.coalesce(first["company_name"], F.lit("")).alias("company_name"),
        ), "seq").alias("r")
    ).select("order_id", "r.seq", "r.express_no", "r.company_name")


def streaming_shipment_resolution(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
                                  output_dir: str, fmt: str = "json") -> DataFrame:
    """Each order's current tracking number, kept as replies stream into the log."""
    state = shipment_state(read_reply_stream(spark, landing_dir, fmt))
    return _publish(state, output_dir, checkpoint_dir, "streaming_shipment_resolution", ["order_id"])
