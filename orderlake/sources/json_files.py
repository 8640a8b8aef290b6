"""Reading files that each hold one top-level JSON array, keeping element order.

Merged-page and slim-order documents are single JSON arrays. Every element
becomes a row tagged with its file and position; large files are read by many
tasks (see ``array_documents``).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.sources.array_documents import read_array_documents

# Shape of an element of a merged-pages document.
MERGED_PAGE_SHAPE = "struct<page:int, response:variant>"


def scan_json_array(spark: SparkSession, paths: str | Sequence[str],
                    shape: str | None = None, recursive: bool = False) -> DataFrame:
    """One row per element of the top-level array of every file under ``paths``.

    Columns: ``source_file``, ``pos`` (0-based element index) and ``element``
    (VARIANT), plus the fields of ``shape`` (a ``struct<...>`` type) read from
    each element when given. A file that does not parse, or whose top level is
    not an array, gives no rows.
    """
    rows = read_array_documents(spark, paths, recursive).elements
    if shape is None:
        return rows
    return rows.withColumn("_fields", F.try_variant_get("element", "$", shape)).select(
        "source_file", "pos", "element", "_fields.*"
    )


def scan_merged_pages(spark: SparkSession, paths: str | Sequence[str],
                      recursive: bool = False) -> DataFrame:
    """Entries of merged-pages documents: file, position, page and response JSON."""
    pages = scan_json_array(spark, paths, MERGED_PAGE_SHAPE, recursive)
    return pages.select(
        "source_file", "pos", "page",
        F.when(~F.is_variant_null("response"), F.to_json("response")).alias("response"),
    )
