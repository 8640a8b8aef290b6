"""Streams of landed capture archives and tracking reply logs.

An archive lands as one or more JSON Lines files, one line per capture entry
with the page-capture columns; a reply log lands the same way with the
tracking-reply columns. Files must land atomically under new names (a Spark
write does: files are committed by rename), because the file source tracks
which paths it has processed in its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlake import schemas as S


def read_archive_stream(spark: SparkSession, landing_dir: str, fmt: str = "json",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Capture entries of newly landed archives, read with an explicit schema."""
    reader = spark.readStream.schema(S.PAGE_CAPTURES).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing_dir)


def read_reply_stream(spark: SparkSession, landing_dir: str, fmt: str = "json",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Newly landed tracking replies, read with an explicit schema."""
    reader = spark.readStream.schema(S.TRACKING_REPLIES).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(landing_dir)


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an available-now query to process everything landed, then stop."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {query.name} failed: {error}")
