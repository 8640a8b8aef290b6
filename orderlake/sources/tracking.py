"""Decoding the logged replies of the parcel-tracking service."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas as S
from orderlake.functions import json as J
from orderlake.sources.tables import read_optional_table, read_table


# DuckDB SQL stating what scan_logistics returns.
SCAN_LOGISTICS_SQL = """
select pos, coalesce(order_id, '') as order_id, coalesce(express_no, '') as express_no,
       coalesce(company_name, '') as company_name
from logistics_results
"""


def read_tracking_replies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tracking_replies")


def scan_express_responses(replies: DataFrame) -> DataFrame:
    """One row per logged reply with its code and decoded parcels.

    ``code`` is the body's code as text (null when absent or when the body is
    not a JSON object). ``parcels`` lists the elements of ``data`` that are
    objects, in order; it is empty when ``data`` is absent, null or not an
    array, or when the body does not parse. ``http_status`` does not change
    decoding.
    """
    doc = J.parse_object(F.col("body"))
    staged = replies.select(
        "seq", "feed", "order_id", "http_status",
        J.get(doc, "$.code", "string").alias("code"),
        J.get(doc, "$.data", "array<variant>").alias("data"),
    )
    parcels = F.transform(
        F.filter(F.coalesce("data", F.array().cast("array<variant>")), J.is_json_object),
        lambda p: J.fields(p, S.PARCEL_SHAPE),
    )
    parcels = F.transform(parcels, lambda p: F.struct(
        J.get(p["companyCode"], "$", "string").alias("company_code"),
        J.get(p["expressNo"], "$", "string").alias("express_no"),
        J.get(p["companyName"], "$", "string").alias("company_name"),
    ))
    return staged.select(
        "seq", "feed", "order_id", "http_status", "code", parcels.alias("parcels")
    ).withColumn("parcel_count", F.size("parcels"))


def parcel_events(replies: DataFrame) -> DataFrame:
    """One row per event of every parcel with a tracking number, and one with a
    null ``time`` for a parcel without events.

    ``mention`` orders mentions of a parcel: by the reply's ``seq``, within a
    reply the first one is largest. An event is an object whose time is a valid
    ``yyyy-MM-dd HH:mm:ss`` text; an absent description is ''.
    """
    def text_of(v: Column) -> Column:
        return F.when(F.schema_of_variant(v) == "STRING", J.get(v, "$", "string"))

    data = J.get(J.parse_object(F.col("body")), "$.data", "array<variant>")
    parcels = replies.select("seq", F.posexplode(data).alias("place", "parcel")).select(
        "seq", "place", J.fields(F.col("parcel"), S.TRACED_PARCEL_SHAPE).alias("p"))
    named = parcels.select(
        text_of(F.col("p.expressNo")).alias("express_no"),
        F.struct("seq", -F.col("place")).alias("mention"),
        F.coalesce(J.get(F.col("p.companyName"), "$", "string"), F.lit("")).alias("company_name"),
        F.when(F.schema_of_variant("p.isArrived") == "BOOLEAN", J.get(F.col("p.isArrived"), "$", "boolean"))
        .alias("is_arrived"),
        F.transform(J.as_array(F.col("p.traces")), lambda t: J.fields(t, S.TRACE_SHAPE)).alias("traces"),
    ).where("express_no != ''")
    events = F.transform("traces", lambda t: F.struct(
        text_of(t["time"]).alias("time"),
        F.coalesce(J.get(t["desc"], "$", "string"), F.lit("")).alias("desc")))
    valid = F.filter(events, lambda e: e["time"].rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z")
                     & e["time"].try_cast("timestamp_ntz").isNotNull())
    return named.select("express_no", "mention", "company_name", "is_arrived",
                        F.explode_outer(valid).alias("e")).select("*", "e.time", "e.desc").drop("e")


def scan_logistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed lookup results with '' for null fields; no table, no rows."""
    results = read_optional_table(spark, tables_dir, "logistics_results")
    return results.select(
        "pos",
        F.coalesce("order_id", F.lit("")).alias("order_id"),
        F.coalesce("express_no", F.lit("")).alias("express_no"),
        F.coalesce("company_name", F.lit("")).alias("company_name"),
    )
