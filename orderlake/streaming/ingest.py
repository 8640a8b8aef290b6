"""Resumable ingestion of capture archives into the slim order table.

The stream reuses the batch decoders unchanged; only the source and sink
differ. Restarting on the same checkpoint reads only archives not processed
yet, so no archive is ingested twice, and a new checkpoint and output folder
start afresh.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlake import schemas as S
from orderlake.operators import orders as O
from orderlake.operators import quality as Q
from orderlake.sources.captures import where_decoded
from orderlake.streaming.archives import read_archive_stream, run_until_caught_up


def ingest_units(entries: DataFrame) -> DataFrame:
    """The orders and rejects of capture entries, each decoded once."""
    return where_decoded(O.order_units(entries), F.col("unit") != "other")


def start_incremental_ingest(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
                             output_dir: str, available_now: bool = True,
                             fmt: str = "json") -> StreamingQuery:
    """Append the orders and rejects of newly landed archives to a Parquet
    table partitioned by ``unit``.

    The Parquet file sink keeps a commit log beside the data, and readers of
    ``output_dir`` see only committed files, so a batch replayed after a
    failure is written once, its rejects together with its orders.
    """
    units = ingest_units(read_archive_stream(spark, landing_dir, fmt))
    writer = (
        units.writeStream.format("parquet").partitionBy("unit")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", output_dir)
        .outputMode("append")
        .queryName("incremental_ingest")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _ingested(spark: SparkSession, output_dir: str, unit: str) -> DataFrame:
    """Rows of one kind, typed also where nothing has been ingested yet."""
    schema = O.order_units(spark.createDataFrame([], S.PAGE_CAPTURES)).schema
    return read_written(spark, output_dir, schema).where(F.col("unit") == unit)


def ingested_orders(spark: SparkSession, output_dir: str) -> DataFrame:
    """The slim order table that ``incremental_ingest`` keeps."""
    return _ingested(spark, output_dir, "order").drop("unit", "reason", "raw")


def ingested_rejects(spark: SparkSession, output_dir: str) -> DataFrame:
    """The bad units that ``incremental_ingest`` set aside."""
    return Q.quarantine_records(_ingested(spark, output_dir, "reject"))


def incremental_ingest(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
                       output_dir: str, fmt: str = "json") -> DataFrame:
    """Ingest whatever has landed since the last run, then return the slim table."""
    run_until_caught_up(start_incremental_ingest(spark, landing_dir, checkpoint_dir,
                                                 output_dir, True, fmt))
    return ingested_orders(spark, output_dir)


def start_streaming_quarantine(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
                               slim_dir: str, rejects_dir: str, available_now: bool = True,
                               fmt: str = "json") -> StreamingQuery:
    """Split each batch of landed archives into good slim orders and rejects.

    Each micro-batch writes both outputs into a folder named by its batch id,
    replacing that folder if the batch is replayed, so every unit lands in
    exactly one output, once.
    """
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        units = O.order_units(batch).persist()
        units.where("unit = 'order'").select(*S.SLIM_ORDER_COLUMNS).write.mode("overwrite").parquet(
            f"{slim_dir}/batch_id={batch_id}")
        Q.quarantine_records(units).write.mode("overwrite").parquet(f"{rejects_dir}/batch_id={batch_id}")
        units.unpersist()

    writer = (
        read_archive_stream(spark, landing_dir, fmt).writeStream
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .queryName("streaming_quarantine")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """A table that a stream writes; empty where it has written nothing yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if err.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def streaming_quarantine(spark: SparkSession, landing_dir: str, checkpoint_dir: str,
                         slim_dir: str, rejects_dir: str, fmt: str = "json") -> DataFrame:
    """Process newly landed archives and return the rejects table."""
    run_until_caught_up(start_streaming_quarantine(
        spark, landing_dir, checkpoint_dir, slim_dir, rejects_dir, True, fmt))
    return read_written(
        spark, rejects_dir, "run_file string, entry_pos int, row_pos int, reason string, raw string"
    ).select(*Q.REJECT_COLUMNS)
