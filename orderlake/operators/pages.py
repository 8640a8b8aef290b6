"""Capture pages and archives: merging, cursors, run summaries and archive scans.

Per-page work (cursor, ID count) is computed on the parsed order list with
array functions, without exploding it. Per-archive work runs on the small
one-row-per-archive tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import json as J
from orderlake.operators.sequence import number_rows, running
from orderlake.operators.orders import DECODED_ORDERS_CTE, ORDER_IDS_SQL
from orderlake.sources.captures import parse_pages

# DuckDB SQL over the landed tables stating what merge_pages returns.
MERGE_PAGES_SQL = """
select run_file, entry_pos, page, body
from page_captures
where page is not null or body is not null
"""

# DuckDB SQL stating what capture_merge returns.
CAPTURE_MERGE_SQL = """
select run_file, feed, entry_pos, page, fetched_at, http_status, body
from page_captures
where page is not null or body is not null
"""

# DuckDB SQL stating what page_cursors returns with a limit of 30.
PAGE_CURSORS_SQL = """
with parsed as (
  select run_file, entry_pos, page,
         case when json_valid(body) then body::json end as doc
  from page_captures
), pages as (
  select run_file, entry_pos, page, json_extract(doc, '$.data.rowList') as list
  from parsed
  where json_type(doc) = 'OBJECT' and json_type(doc, '$.data.rowList') = 'ARRAY'
), elements as (
  select run_file, entry_pos, unnest(range(json_array_length(list)::bigint)) as i, list
  from pages
), ids as (
  select run_file, entry_pos, i,
         case when json_type(list, '$[' || i || ']') = 'OBJECT'
                   and json_type(list, '$[' || i || '].orderInfo') = 'OBJECT'
                   and coalesce(json_type(list, '$[' || i || '].orderInfo.orderId'), 'NULL') <> 'NULL'
              then json_extract_string(list, '$[' || i || '].orderInfo.orderId') end as id
  from elements
)
select p.run_file, p.entry_pos, p.page,
       cast(count(ids.id) as integer) as id_count,
       arg_max(ids.id, ids.i) filter (where ids.id is not null) as last_id,
       count(ids.id) < 30 as is_final
from pages p left join ids on p.run_file = ids.run_file and p.entry_pos = ids.entry_pos
group by p.run_file, p.entry_pos, p.page
"""


# DuckDB SQL stating what run_summary returns with a limit of 30.
RUN_SUMMARY_SQL = f"""
with cursors as ({PAGE_CURSORS_SQL}), runs as (
  select c.run_file, min(p.feed) as feed, count(*) as pages, cast(sum(c.id_count) as bigint) as run_ids
  from cursors c join page_captures p using (run_file, entry_pos)
  group by c.run_file
), totals as (
  select *, cast(sum(run_ids) over (partition by feed order by run_file
                                   rows between unbounded preceding and current row) as bigint) as total_ids
  from runs
)
select run_file, feed, pages, run_ids, total_ids, total_ids % 30 <> 0 or total_ids = 0 as is_completed
from totals
"""

# DuckDB SQL stating what merge_summary returns.
MERGE_SUMMARY_SQL = f"""
with flat as ({DECODED_ORDERS_CTE}
  select json_extract_string(e, '$.orderInfo.orderId') as order_id from decoded
  where is_order and coalesce(json_type(e, '$.orderInfo.orderId'), 'NULL') <> 'NULL')
select (select count(*) from (select run_file from run_archives union select run_file from page_captures)) as files,
       (select count(*) from page_captures where page is not null or body is not null) as entries,
       (select count(distinct order_id) from flat) as distinct_order_ids
"""

# DuckDB SQL stating what number_orders returns.
NUMBER_ORDERS_SQL = f"""
with ids as ({ORDER_IDS_SQL})
select row_number() over (order by run_file, entry_pos, row_pos) as seq, run_file, entry_pos, row_pos, order_id
from ids
"""

# DuckDB SQL stating what scan_order_responses returns.
SCAN_ORDER_RESPONSES_SQL = """
with parsed as (
  select run_file, entry_pos,
         case when json_valid(body) and json_type(body::json) = 'OBJECT' then body::json end as doc
  from page_captures
), lists as (
  select run_file, entry_pos, json_extract_string(doc, '$.code') as code,
         json_extract(doc, '$.data.rowList') as list
  from parsed where json_type(doc, '$.data.rowList') = 'ARRAY'
), elements as (
  select run_file, entry_pos, code, cast(i as integer) as row_pos, json_extract(list, '$[' || i || ']') as e
  from (select *, unnest(range(json_array_length(list)::bigint)) as i from lists)
)
select run_file, entry_pos, row_pos, code, code is null or code <> '0' as warn,
       coalesce(json_type(e, '$.orderInfo') = 'OBJECT', false) as is_order,
       case when json_type(e, '$.orderInfo') = 'OBJECT'
            then json_extract_string(e, '$.orderInfo.orderId') end as order_id
from elements
"""


# DuckDB SQL stating what scan_run_archives returns (times as UTC wall clock).
SCAN_RUN_ARCHIVES_SQL = """
with files as (select run_file from run_archives union select run_file from page_captures),
ranked as (select run_file, row_number() over (order by run_file) as file_rank from files)
select c.run_file, r.file_rank, c.entry_pos, c.page, c.http_status,
       cast(a.landed_at as timestamp) as landed_at
from page_captures c join ranked r using (run_file) left join run_archives a using (run_file)
"""

# DuckDB SQL stating what archive_audit returns (times as UTC wall clock).
ARCHIVE_AUDIT_SQL = """
with entries as (select run_file, count(*) as n from page_captures group by run_file),
later as (
  select *, min(landed_at) over (partition by feed order by run_file desc
                                 rows between unbounded preceding and 1 preceding) as earliest_later
  from run_archives
)
select l.run_file, l.feed, cast(l.landed_at as timestamp) as landed_at, coalesce(e.n, 0) as entries,
       l.total_pages is null and l.total_order_ids is null and l.summary_ts is null
         and l.is_completed is null as cut_off,
       coalesce(l.earliest_later < l.landed_at, false) as landed_late
from later l left join entries e using (run_file)
"""


API_PAGE_LIMIT = 30


def capture_merge(captures: DataFrame) -> DataFrame:
    """Every capture entry that has a page or a body, repeated pages included."""
    return captures.where(F.col("page").isNotNull() | F.col("body").isNotNull()).select(
        "run_file", "feed", "entry_pos", "page", "fetched_at", "http_status", "body"
    )


#: Pages (some 100 bytes each) whose first numbers are broadcast.
PAGE_STARTS = 1_000_000


def merge_pages(captures: DataFrame) -> DataFrame:
    """UNION ALL of all runs' pages, keeping only page and response; nothing is
    deduplicated, since a page number never identifies a row."""
    return capture_merge(captures).select("run_file", "entry_pos", "page", "body")


def merge_summary(archives: DataFrame, captures: DataFrame, flattened: DataFrame) -> DataFrame:
    """Archive files seen, entries kept by the merge, exact distinct order IDs."""
    none = F.lit(None).cast("string")
    stacked = (
        archives.select(F.col("run_file").alias("file"), F.lit(0).alias("entry"),
                        none.alias("order_id"))
        .unionByName(captures.select(
            F.col("run_file").alias("file"),
            (F.col("page").isNotNull() | F.col("body").isNotNull()).cast("int").alias("entry"),
            none.alias("order_id")))
        .unionByName(flattened.select(none.alias("file"), F.lit(0).alias("entry"), "order_id"))
    )
    return stacked.agg(
        F.count_distinct("file").alias("files"),
        F.coalesce(F.sum("entry"), F.lit(0)).cast("bigint").alias("entries"),
        F.count_distinct("order_id").alias("distinct_order_ids"),
    )


def page_ids(captures: DataFrame) -> DataFrame:
    """Parsed pages (page number optional) with ``ids``: the order IDs of the
    list in order, from elements that are objects with a non-null
    ``orderInfo.orderId`` ('' counts)."""
    ids = F.filter(
        F.transform("row_list", lambda e: J.get(e, "$.orderInfo.orderId", "string")),
        lambda x: x.isNotNull(),
    )
    # Filtering on the parsed list directly would be pushed below the
    # projection and parse each body twice; the one-row outer generate keeps
    # the test on the parsed value.
    listed = F.inline_outer(F.array(F.struct(F.col("row_list").isNotNull().alias("listed"),
                                             ids.alias("ids"))))
    return parse_pages(captures).select("run_file", "feed", "entry_pos", "page", listed) \
        .where("listed").drop("listed")


def page_cursors(captures: DataFrame, limit: int = API_PAGE_LIMIT) -> DataFrame:
    """Per parsed page: ID count, the positionally last ID, and whether the
    page was final (fewer than ``limit`` IDs)."""
    return page_ids(captures).select(
        "run_file", "entry_pos", "page",
        F.size("ids").cast("int").alias("id_count"),
        F.try_element_at("ids", F.lit(-1)).alias("last_id"),
        (F.size("ids") < limit).alias("is_final"),
    )


def run_summary(captures: DataFrame, limit: int = API_PAGE_LIMIT) -> DataFrame:
    """Per run: pages, IDs in the run, IDs including earlier runs of its feed,
    and the modulo completion flag (wrong for a finished run of exactly a
    multiple of ``limit`` IDs, as the capture client computed it)."""
    per_run = page_ids(captures).groupBy("run_file").agg(
        F.min("feed").alias("feed"),
        F.count("*").alias("pages"),
        F.sum(F.size("ids")).cast("bigint").alias("run_ids"),
    )
    runs = running(per_run, "feed", F.asc("run_file"), "run_ids", "total_ids")
    return runs.select(
        "run_file", "feed", "pages", "run_ids", F.col("total_ids").cast("bigint").alias("total_ids"),
        ((F.col("total_ids") % limit != 0) | (F.col("total_ids") == 0)).alias("is_completed"),
    )


def number_page_ids(captures: DataFrame) -> DataFrame:
    """Every captured order ID of entries with a page, numbered from 1 in
    arrival order: run_file, entry_pos, row_pos and order_id, '' included.

    Only the number of IDs per page is put in order, over the whole table. Each
    page then numbers its own IDs, starting from what earlier pages hold, so
    the IDs stay where they are read unless there are more than ``PAGE_STARTS``
    pages. An entry occurs once in the captures.
    """
    found = F.filter(
        F.transform("row_list", lambda e, i: F.struct(
            i.alias("row_pos"), J.get(e, "$.orderInfo.orderId", "string").alias("order_id"))),
        lambda x: x["order_id"].isNotNull())
    pages = parse_pages(captures.where(F.col("page").isNotNull())).select("run_file", "entry_pos", found.alias("ids"))
    counts = pages.select(F.lit(0).alias("all"), "run_file", "entry_pos", F.coalesce(F.size("ids"), F.lit(0)).alias("n"))
    ends = running(counts, "all", F.struct("run_file", "entry_pos"), "n", "last").where("n > 0")
    starts = ends.select("run_file", "entry_pos", (F.col("last") - F.col("n")).alias("start")).checkpoint()
    few = starts.count() <= PAGE_STARTS
    numbered = pages.join(F.broadcast(starts) if few else starts, ["run_file", "entry_pos"])
    return numbered.select("run_file", "entry_pos", "start", F.posexplode_outer("ids").alias("at", "id")).select(
        (F.col("start") + F.col("at") + 1).cast("bigint").alias("seq"), "run_file", "entry_pos", "id.row_pos", "id.order_id")


def scan_order_responses(captures: DataFrame) -> DataFrame:
    """Every element of every parsed order list with the response code.

    A non-zero or missing code only sets ``warn``; a missing list gives nothing.
    """
    elements = parse_pages(captures).select(
        "run_file", "entry_pos", J.get(F.col("doc"), "$.code", "string").alias("code"),
        F.posexplode_outer("row_list").alias("row_pos", "e"),
    ).where(F.col("row_pos").isNotNull())
    is_order = J.is_json_object(J.get(F.col("e"), "$.orderInfo", "variant"))
    return elements.select(
        "run_file", "entry_pos", "row_pos", "code",
        (F.col("code").isNull() | (F.col("code") != "0")).alias("warn"),
        is_order.alias("is_order"),
        F.when(is_order, J.get(F.col("e"), "$.orderInfo.orderId", "string")).alias("order_id"),
    )


def _ranked_files(archives: DataFrame, captures: DataFrame) -> DataFrame:
    files = archives.select("run_file").unionByName(captures.select("run_file")).distinct()
    return number_rows(files, ["run_file"], "file_rank")


def scan_run_archives(archives: DataFrame, captures: DataFrame) -> DataFrame:
    """Every capture entry with its archive's file-name rank and landing time."""
    ranked = _ranked_files(archives, captures)
    landed = archives.select("run_file", "landed_at")
    return captures.select("run_file", "entry_pos", "page", "http_status").join(
        ranked, "run_file", "left"
    ).join(landed, "run_file", "left").select(
        "run_file", "file_rank", "entry_pos", "page", "http_status", "landed_at"
    )


def archive_audit(archives: DataFrame, captures: DataFrame) -> DataFrame:
    """Per archive: entry count, whether it was cut off (no summary), and
    whether a later-named archive of its feed landed before it."""
    entries = captures.groupBy("run_file").agg(F.count("*").alias("entries"))
    # The archive itself is among them, and it did not land before itself.
    audited = running(archives, "feed", F.desc("run_file"), "landed_at", "_earliest_later", "min")
    cut_off = (
        F.col("total_pages").isNull() & F.col("total_order_ids").isNull()
        & F.col("summary_ts").isNull() & F.col("is_completed").isNull()
    )
    return audited.join(entries, "run_file", "left").select(
        "run_file", "feed", "landed_at",
        F.coalesce("entries", F.lit(0)).cast("bigint").alias("entries"),
        cut_off.alias("cut_off"),
        F.coalesce(F.col("_earliest_later") < F.col("landed_at"), F.lit(False)).alias("landed_late"),
    )
