"""Stretches of capture pages that no run has fetched, and where to resume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.functions import json as J
from orderlake.operators.pages import SCAN_ORDER_RESPONSES_SQL
from orderlake.operators.quality import CLASSIFY_RESPONSES_SQL, response_outcome
from orderlake.operators.sequence import running
from orderlake.plans.workspace import shared_root
from orderlake.sources.captures import parse_pages

# DuckDB SQL stating what capture_gaps returns.
CAPTURE_GAPS_SQL = f"""
with ids as (
  select run_file, entry_pos, arg_max(order_id, row_pos) filter (where order_id <> '') as last_id
  from ({SCAN_ORDER_RESPONSES_SQL}) where order_id is not null group by run_file, entry_pos
), entries as (
  select c.feed, c.page, i.last_id, i.run_file is not null or o.outcome = 'empty' as fetched,
         {{'f': c.fetched_at, 'r': c.run_file, 'e': c.entry_pos}} as arrival
  from page_captures c left join ids i using (run_file, entry_pos)
  join ({CLASSIFY_RESPONSES_SQL}) o on o.run_file = c.run_file and o.entry_pos = c.entry_pos where c.page >= 1
), pages as (
  select feed, page, bool_or(fetched) as fetched, count(*) as attempts,
         arg_max(last_id, arrival) filter (where last_id is not null) as cursor
  from entries group by feed, page
), numbers as (
  select feed, unnest(range(1, max(page) + 1)) as page from pages group by feed
), missing as (
  select n.feed, n.page, p.attempts, n.page - row_number() over (partition by n.feed order by n.page) as stretch
  from numbers n left join pages p on p.feed = n.feed and p.page = n.page where not coalesce(p.fetched, false)
), gaps as (
  select feed, cast(min(page) as integer) as first_page, cast(max(page) as integer) as last_page,
         cast(coalesce(sum(attempts), 0) as bigint) as attempts
  from missing group by feed, stretch
)
select g.*, (select arg_max(p.cursor, p.page) from pages p
             where p.feed = g.feed and p.page < g.first_page and p.cursor is not null) as cursor
from gaps g
"""


def _fetched_pages(captures: DataFrame) -> DataFrame:
    """Per feed and page: whether it was ``fetched`` (it gave order IDs or was
    empty), the number of ``attempts``, and the last ID of its newest capture."""
    ids = F.filter(F.transform("row_list", lambda e: J.get(e, "$.orderInfo.orderId", "string")), lambda x: x.isNotNull())
    entries = parse_pages(captures.where("page >= 1")).select(
        "feed", "page", F.struct("fetched_at", "run_file", "entry_pos").alias("at"), ids.alias("ids"),
        response_outcome(F.col("http_status"), F.col("body"), F.col("doc")).alias("outcome"))
    last_id = F.try_element_at(F.filter("ids", lambda x: x != ""), F.lit(-1))
    return entries.select(
        "feed", "page", "at", last_id.alias("last_id"),
        (F.coalesce(F.size("ids") > 0, F.lit(False)) | (F.col("outcome") == "empty")).alias("fetched"),
    ).groupBy("feed", "page").agg(
        F.max("fetched").alias("fetched"), F.count("*").alias("attempts"),
        F.max(F.when(F.col("last_id").isNotNull(), F.struct("at", "last_id")))["last_id"].alias("cursor"))


def capture_gaps(captures: DataFrame) -> DataFrame:
    """One row per longest stretch of a feed's pages that no run has fetched:
    its first and last page, the attempts made, and the order ID to resume after.

    Every page learns the last fetched page before it from a running maximum,
    which spreads a feed over tasks. Pages that share it lie in one stretch,
    closed by the next fetched page or the feed's end.
    """
    shared_root(captures.sparkSession)
    pages = _fetched_pages(captures).checkpoint()
    ends = pages.groupBy("feed").agg((F.max("page").cast("long") + 1).alias("page"))
    looks = pages.select(
        "feed", F.struct(F.col("page").cast("long").alias("page"), F.lit(0).alias("step")).alias("at"),
        F.when(~F.col("fetched"), F.col("attempts")).alias("attempts"), F.col("fetched").alias("closes"),
    ).unionByName(ends.select("feed", F.struct("page", F.lit(0).alias("step")).alias("at"),
                              F.lit(None).cast("long").alias("attempts"), F.lit(True).alias("closes")))
    # A fetched page counts for later pages only, so it comes a step after its own look back.
    marks = pages.where("fetched").select(
        "feed", F.struct(F.col("page").cast("long").alias("page"), F.lit(1).alias("step")).alias("at"),
        F.col("page").cast("long").alias("mark"),
        F.when(F.col("cursor").isNotNull(), F.struct("page", "cursor")).alias("resume"))
    steps = looks.unionByName(marks, allowMissingColumns=True)
    for value, name in (("mark", "before"), ("resume", "latest")):
        steps = running(steps, "feed", F.col("at"), value, name, "max")
    return steps.where("at.step = 0").groupBy("feed", F.coalesce("before", F.lit(0)).alias("before")).agg(
        (F.max(F.when(F.col("closes"), F.col("at.page"))) - 1).cast("int").alias("last_page"),
        F.coalesce(F.sum("attempts"), F.lit(0)).alias("attempts"),
        F.max("latest")["cursor"].alias("cursor"),
    ).where("last_page > before").select(
        "feed", (F.col("before") + 1).cast("int").alias("first_page"), "last_page", "attempts", "cursor")
