"""Saved fetch progress and written status documents, read back as tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.sources.tables import read_table

API_PAGE_LIMIT = 30

# Element of the orders list of a status document.
STATUS_DOCUMENT_ORDER = "pos bigint, orderId string, statusName string"


# DuckDB SQL stating what scan_progress returns with a limit of 30.
SCAN_PROGRESS_SQL = """
select feed,
       cast(len(arg_max(order_ids, saved_at)) as bigint) as id_count,
       arg_max(last_id, saved_at) as last_id,
       cast(len(arg_max(order_ids, saved_at)) // 30 + 1 as bigint) as next_page,
       len(arg_max(order_ids, saved_at)) > 0 as resume
from fetch_progress
group by feed
"""


def read_fetch_progress(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "fetch_progress")


def scan_progress(progress: DataFrame, limit: int = API_PAGE_LIMIT) -> DataFrame:
    """Where each feed resumes, from its latest saved snapshot.

    ``id_count`` is the length of the saved ID list (the stored count is not
    trusted); the next page is ``id_count div limit + 1``; a feed with no IDs
    starts afresh at page 1 without a cursor. Only the list length travels
    through the aggregation, never the list.
    """
    latest = progress.groupBy("feed").agg(
        F.max_by(F.struct(F.size("order_ids").cast("bigint").alias("id_count"), "last_id"),
                 "saved_at").alias("s")
    )
    return latest.select("feed", "s.id_count", "s.last_id").select(
        "feed", "id_count", "last_id",
        (F.floor(F.col("id_count") / F.lit(limit)) + 1).cast("bigint").alias("next_page"),
        (F.col("id_count") > 0).alias("resume"),
    )


def scan_status_index(spark: SparkSession, document_dir: str) -> DataFrame:
    """The orders list of a written status document: position, ID and label.

    The document's counts are ignored. A missing document is an error; lines
    that do not parse give no rows.
    """
    orders = (
        spark.read.schema(STATUS_DOCUMENT_ORDER).option("mode", "DROPMALFORMED")
        .json(f"{document_dir.rstrip('/')}/orders")
    )
    return orders.where(F.col("pos").isNotNull()).select(
        "pos", F.col("orderId").alias("order_id"), F.col("statusName").alias("status_name")
    )
