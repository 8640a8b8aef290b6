"""Reading the files that capture and lookup clients write.

A run archive is one JSON document ``{summary, responses}``, whose
``responses`` lists ``{page, timestamp, response}`` in the order of fetching. A
lookup run leaves one document ``{results}`` of ``{orderId, expressNo,
companyName}``. Each file is parsed whole by one task, so scale comes from many
archives; a file that does not parse, cut-off ones included, is set aside whole,
and so is an archive without ``responses``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions import json as J

RESPONSE_SHAPE = "struct<page:variant, timestamp:string, response:variant>"
RESULT_SHAPE = "struct<orderId:string, expressNo:string, companyName:string>"


@dataclass
class ArchiveFiles:
    captures: DataFrame
    rejects: DataFrame


def _documents(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    files = spark.read.option("recursiveFileLookup", True).text(
        paths if isinstance(paths, str) else list(paths), wholetext=True)
    return files.select(F.col("_metadata.file_path").alias("source_file"), J.parse_object(F.col("value")).alias("doc"))


def read_archive_files(spark: SparkSession, paths: str | Sequence[str],
                       run_file: Column | None = None) -> ArchiveFiles:
    """The responses of run archives as capture entries, and what could not be
    read: ``source_file``, ``entry_pos`` (null for a whole file) and a ``reason``,
    'not_json', 'no_responses', or 'bad_page' for an entry whose page is no
    whole number, which would otherwise lose its orders.

    ``run_file`` names an archive from its ``source_file``; by default it is the
    path's last folder and file name, the folder being the feed. ``entry_pos``
    is the position in ``responses``.
    """
    documents = _documents(spark, paths)
    name = run_file if run_file is not None else F.url_decode(F.regexp_extract("source_file", "([^/]+/[^/]+)$", 1))
    responses = J.get(F.col("doc"), "$.responses", "array<variant>")
    entries = documents.select(
        "source_file", name.alias("run_file"), F.posexplode(responses).alias("entry_pos", "entry"),
    ).withColumn("entry", F.try_variant_get("entry", "$", RESPONSE_SHAPE))
    page = J.get(F.col("entry.page"), "$", "int")
    captures = entries.select(
        "run_file", F.substring_index("run_file", "/", 1).alias("feed"), "entry_pos", page.alias("page"),
        F.col("entry.timestamp").alias("fetched_at"), F.lit(200).alias("http_status"),
        F.to_json("entry.response").alias("body"))
    unread = documents.select("source_file", F.lit(None).cast("int").alias("entry_pos"), F.when(
        F.col("doc").isNull(), "not_json").when(responses.isNull(), "no_responses").alias("reason"))
    wrong = entries.select("source_file", "entry_pos", F.when(
        ~J.absent_or_null(F.col("entry.page")) & page.isNull(), "bad_page").alias("reason"))
    return ArchiveFiles(captures, unread.unionByName(wrong).where("reason is not null"))


def read_logistics_document(spark: SparkSession, path: str) -> DataFrame:
    """The results of a lookup document, numbered by ``pos``, '' for absent fields."""
    results = _documents(spark, path).select(
        F.posexplode(J.get(F.col("doc"), "$.results", "array<variant>")).alias("pos", "result")
    ).withColumn("result", F.try_variant_get("result", "$", RESULT_SHAPE))
    return results.select(F.col("pos").cast("long").alias("pos"), *(
        F.coalesce(F.col(f"result.{field}"), F.lit("")).alias(column)
        for field, column in [("orderId", "order_id"), ("expressNo", "express_no"), ("companyName", "company_name")]))
