"""Shipments: latest lookup results, enrichment, worklist and reply resolution.

Per-order deduplication is a aggregation with a map-side partial
``max_by``, so a hot order ID is collapsed before the shuffle. Joins to the
per-order tables are plain equi-joins; adaptive execution turns them into
broadcast joins at run time only when the measured side is below the
broadcast threshold, and splits skewed partitions otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake import schemas as S
from orderlake.functions import json as J
from orderlake.functions.text import percent
from orderlake.operators.orders import ORDER_SLIM_SQL, STATUS_INDEX_SQL
from orderlake.operators.sequence import number_rows

AWAITING_RECEIPT = "待买家收货"
DEFAULT_LOOKUP_TEMPLATE = '{"orderId":"","expressNumber":"","expressCompany":""}'


# DuckDB SQL stating what latest_logistics returns.
LATEST_LOGISTICS_SQL = """
select coalesce(order_id, '') as order_id,
       max(pos) as pos,
       arg_max(coalesce(express_no, ''), pos) as express_no,
       arg_max(coalesce(company_name, ''), pos) as company_name
from logistics_results
group by coalesce(order_id, '')
"""


# DuckDB SQL stating what enrich_logistics returns.
ENRICH_LOGISTICS_SQL = f"""
with slim as ({ORDER_SLIM_SQL}), latest as ({LATEST_LOGISTICS_SQL})
select s.run_file, s.entry_pos, s.row_pos, s.order_id,
       coalesce(l.express_no, '') as express_no, coalesce(l.company_name, '') as company_name
from slim s left join latest l on s.order_id = l.order_id
"""

_WORKLIST_CTE = f"""
with idx as ({STATUS_INDEX_SQL}), work as (
  select row_number() over (order by run_file, entry_pos, row_pos) - 1 as pos, order_id
  from idx where status_name = '待买家收货'
)"""

# DuckDB SQL stating what shipment_worklist returns with the default template.
SHIPMENT_WORKLIST_SQL = _WORKLIST_CTE + """
select pos, order_id,
       '{"expressCompany":"","expressNumber":"","orderId":' || to_json(order_id) || '}' as body
from work
"""

# DuckDB SQL stating what resolve_shipments returns.
RESOLVE_SHIPMENTS_SQL = _WORKLIST_CTE + """
, replies as (
  select order_id, seq,
         case when json_valid(body) and json_type(body::json) = 'OBJECT' then body::json end as doc
  from tracking_replies where order_id is not null
), newest as (
  select r.order_id, any_value(r.doc) as doc
  from replies r join (select order_id, max(seq) as seq from replies group by order_id) m
    using (order_id, seq)
  group by r.order_id
), parcels as (
  select order_id,
         list_filter(case when json_type(doc, '$.data') = 'ARRAY' then json_extract(doc, '$.data[*]')
                          else []::json[] end, lambda x: json_type(x) = 'OBJECT') as ps
  from newest
)
select w.pos, w.order_id,
       coalesce(json_extract_string(p.ps[1], '$.expressNo'), '') as express_no,
       coalesce(json_extract_string(p.ps[1], '$.companyName'), '') as company_name
from work w left join parcels p on w.order_id = p.order_id
"""

# DuckDB SQL stating what shipment_success_rate returns.
SHIPMENT_SUCCESS_RATE_SQL = f"""
with resolved as ({RESOLVE_SHIPMENTS_SQL})
select count(*) filter (where express_no <> '') as found, count(*) as total,
       case when count(*) > 0 then round_even(100.0 * count(*) filter (where express_no <> '')
                                              / count(*), 1)::double end as pct
from resolved
"""


# DuckDB SQL stating what parcel_timelines returns.
PARCEL_TIMELINES_SQL = """
with docs as (
  select distinct seq, case when json_valid(body) and json_type(body::json) = 'OBJECT' then body::json end as doc
  from tracking_replies
), parcels as (
  select seq, i, json_extract(doc, '$.data[' || i || ']') as p
  from (select *, unnest(range(json_array_length(doc, '$.data')::bigint)) as i
        from docs where json_type(doc, '$.data') = 'ARRAY')
), named as (
  select *, json_extract_string(p, '$.expressNo') as express_no
  from parcels where json_type(p, '$.expressNo') = 'VARCHAR' and json_extract_string(p, '$.expressNo') <> ''
), newest as (
  select express_no, arg_max(p, {'s': seq, 'i': -i}) as p from named group by express_no
), events as (
  select distinct express_no, json_extract_string(t, '$.time') as time,
         coalesce(json_extract_string(t, '$.desc'), '') as descr
  from (select express_no, unnest(json_extract(p, '$.traces[*]')) as t
        from named where json_type(p, '$.traces') = 'ARRAY')
  where json_type(t, '$.time') = 'VARCHAR'
    and regexp_full_match(json_extract_string(t, '$.time'), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
    and try_cast(json_extract_string(t, '$.time') as timestamp) is not null
), summed as (
  select express_no, count(*) as events, min(time) as first_time, max(time) as last_time,
         arg_max(descr, {'t': time, 'd': descr}) as last_desc
  from events group by express_no
)
select n.express_no, coalesce(json_extract_string(n.p, '$.companyName'), '') as company_name,
       case when json_type(n.p, '$.isArrived') = 'BOOLEAN' then cast(n.p->>'$.isArrived' as boolean) end as is_arrived,
       coalesce(s.events, 0) as events, s.first_time, s.last_time, s.last_desc,
       date_diff('second', cast(s.first_time as timestamp), cast(s.last_time as timestamp)) as transit_seconds
from newest n left join summed s using (express_no)
"""


def latest_logistics(logistics: DataFrame) -> DataFrame:
    """One row per order ID: the row with the largest ``pos``, even when blank."""
    latest = logistics.groupBy("order_id").agg(
        F.max_by(F.struct("pos", "express_no", "company_name"), "pos").alias("r")
    )
    return latest.select("order_id", "r.pos", "r.express_no", "r.company_name")


def enrich_logistics(slim: DataFrame, latest: DataFrame) -> DataFrame:
    """Every slim order with its latest tracking number and carrier ('' if none).

    ``latest`` has one row per order ID, so the left join never multiplies orders.
    """
    joined = slim.join(latest.select("order_id", "express_no", "company_name"),
                       "order_id", "left")
    return joined.select(
        *slim.columns,
        F.coalesce("express_no", F.lit("")).alias("express_no"),
        F.coalesce("company_name", F.lit("")).alias("company_name"),
    )


def shipment_worklist(index: DataFrame, template: str = DEFAULT_LOOKUP_TEMPLATE,
                      label: str = AWAITING_RECEIPT) -> DataFrame:
    """Status-index orders labelled ``label`` exactly, in arrival order, with
    ``pos`` from 0 and the tracking lookup body for each."""
    chosen = index.where(F.col("status_name") == F.lit(label))
    numbered = number_rows(chosen, S.ARRIVAL, "pos", start=0)
    return numbered.select(
        "pos", "order_id", J.set_key(F.lit(template), "orderId", F.col("order_id")).alias("body")
    )


def latest_replies(decoded_replies: DataFrame) -> DataFrame:
    """Per order ID, the first parcel of its reply with the largest ``seq``.

    Repeated log lines share their ``seq`` and content, so they count once.
    """
    first = F.get(F.col("parcels"), 0)
    return decoded_replies.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.max_by(
            F.struct(
                F.col("seq"),
                F.coalesce(first["express_no"], F.lit("")).alias("express_no"),
                F.coalesce(first["company_name"], F.lit("")).alias("company_name"),
            ),
            "seq",
        ).alias("r")
    ).select("order_id", "r.seq", "r.express_no", "r.company_name")


def resolve_shipments(worklist: DataFrame, decoded_replies: DataFrame) -> DataFrame:
    """Each worklist row with the first parcel of its latest reply, or blanks."""
    replies = latest_replies(decoded_replies)
    joined = worklist.join(replies.select("order_id", "express_no", "company_name"),
                           "order_id", "left")
    return joined.select(
        "pos", "order_id",
        F.coalesce("express_no", F.lit("")).alias("express_no"),
        F.coalesce("company_name", F.lit("")).alias("company_name"),
    )


def shipment_success_rate(resolved: DataFrame) -> DataFrame:
    """Lookups that found a tracking number, all lookups, and the percentage."""
    counts = resolved.agg(
        F.count_if(F.col("express_no") != "").alias("found"), F.count("*").alias("total")
    )
    return counts.select("found", "total", percent(F.col("found"), F.col("total")).alias("pct"))


def upsert_logistics(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a batch of lookup results into a table keyed by order ID.

    The batch is first reduced to one row per order ID (largest ``pos``). A
    batch row replaces the target row of its order ID, blank or not; target
    rows without a batch row stay. Re-applying the same batch changes nothing.
    """
    newest = batch.groupBy("order_id").agg(
        F.max_by(F.struct("express_no", "company_name"), "pos").alias("r")
    ).select("order_id", "r.express_no", "r.company_name", F.lit(True).alias("from_batch"))
    kept = target.join(newest.select("order_id"), "order_id", "left_anti").select(
        "order_id", "express_no", "company_name",
        (F.col("from_batch") if "from_batch" in target.columns else F.lit(False)).alias("from_batch"),
    )
    return kept.unionByName(newest)


def parcel_timelines(events: DataFrame) -> DataFrame:
    """One timeline per tracking number from the events of all logged replies.

    Repeated events count once; they collapse in a first aggregation, so a
    parcel that was asked for again and again is small before it is summed up.
    Carrier and arrival come from the parcel's latest mention.
    """
    latest = F.max(F.struct("mention", "company_name", "is_arrived"))
    distinct = events.groupBy("express_no", "time", "desc").agg(latest.alias("m"))
    parcels = distinct.groupBy("express_no").agg(
        F.max("m").alias("m"), F.count("time").alias("events"), F.min("time").alias("first_time"),
        F.max(F.when(F.col("time").isNotNull(), F.struct("time", "desc"))).alias("last"))
    first, last = (F.col(c).cast("timestamp_ntz") for c in ("first_time", "last.time"))
    return parcels.select(
        "express_no", "m.company_name", "m.is_arrived", "events", "first_time",
        F.col("last.time").alias("last_time"), F.col("last.desc").alias("last_desc"),
        F.timestamp_diff("SECOND", first, last).alias("transit_seconds"))
