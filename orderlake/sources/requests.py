"""Parsing saved HTTP request templates into method, URL, headers and query fields.

Each template is one text value; it is split into lines and parsed with
array functions inside the scan stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import json as J
from orderlake.sources.tables import read_table

# Header names (lower-cased) never copied out of a template: they carry credentials.
SECRET_HEADERS = ["authorization", "cookie"]
# Lower-cased header names containing this text are signatures and are dropped too.
SECRET_HEADER_PART = "sign"


def read_request_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "request_captures")


def _trim(c: Column) -> Column:
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def scan_request_captures(captures: DataFrame) -> DataFrame:
    """One parsed row per template.

    Lines end at CRLF or LF. The first line gives method and path; header
    lines run to the first blank line and split at their first colon into a
    trimmed name and value (lines without a colon are skipped; a name repeated
    with the same case keeps its last value). The host is the last header
    named host in any case; body joins the later lines, each trimmed. The URL
    is https when the host starts with 'api.' or ends with ':443'. Credential
    and signature headers are dropped. A template without a host, or with a blank one, gets error
    'missing_host' and no URL.
    """
    lines = F.split(F.col("raw_text"), "\r?\n")
    staged = captures.select(
        "capture_name", "feed", lines.alias("lines"),
        F.array_position(F.transform(lines, lambda x: _trim(x) == ""), True).alias("blank"),
    )
    n = F.size("lines")
    header_end = F.when(F.col("blank") > 0, F.col("blank") - 1).otherwise(n)
    header_lines = F.slice("lines", 2, F.greatest(header_end - 1, F.lit(0)))
    body_lines = F.when(
        F.col("blank") > 0, F.slice("lines", F.col("blank") + 1, F.greatest(n - F.col("blank"), F.lit(0)))
    ).otherwise(F.array().cast("array<string>"))
    first = F.array_remove(F.split(F.element_at("lines", 1), " "), "")
    pairs = F.transform(
        F.filter(header_lines, lambda x: x.contains(":")),
        lambda x: F.struct(
            _trim(F.substring_index(x, ":", 1)).alias("name"),
            _trim(F.substr(x, F.instr(x, ":") + 1)).alias("value"),
        ),
    )
    staged = staged.select(
        "capture_name", "feed",
        F.get(first, 0).alias("method"), F.get(first, 1).alias("path"),
        pairs.alias("pairs"),
        F.array_join(F.transform(body_lines, _trim), "").alias("body"),
    )
    last_of_name = F.filter(
        "pairs",
        lambda p, i: ~F.exists(F.slice("pairs", i + 2, F.size("pairs")),
                               lambda q: q["name"] == p["name"]),
    )
    hosts = F.filter("pairs", lambda p: F.lower(p["name"]) == "host")
    host = F.try_element_at(hosts, F.lit(-1))["value"]
    host = F.when(host != "", host)
    kept = F.filter(
        last_of_name,
        lambda p: ~F.lower(p["name"]).isin(SECRET_HEADERS)
        & ~F.lower(p["name"]).contains(SECRET_HEADER_PART),
    )
    scheme = F.when(host.startswith("api.") | host.endswith(":443"), F.lit("https")).otherwise(
        F.lit("http")
    )
    query = F.try_parse_json(F.col("body"))
    return staged.select(
        "capture_name", "feed", "method",
        F.when(host.isNotNull(), F.concat(scheme, F.lit("://"), host, F.col("path"))).alias("url"),
        F.map_from_entries(kept).alias("headers"),
        "body",
        J.get(query, "$.limit", "int").alias("query_limit"),
        J.get(query, "$.sellerIdList", "array<string>").alias("seller_ids"),
        J.get(query, "$.buyerIdList", "array<string>").alias("buyer_ids"),
        J.get(query, "$.statusList", "array<string>").alias("statuses"),
        F.when(host.isNull(), F.lit("missing_host")).alias("error"),
    )
