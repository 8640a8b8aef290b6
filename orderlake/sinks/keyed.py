"""Stored tables with one row per key, into which batches are merged.

Rows are dealt into buckets by a hash of their key. A merge reads the buckets
that its batch touches and writes anew those whose rows changed; all others
keep their files. Written buckets go to a folder of their own, and a last
small write to ``merges`` makes them current at once, so readers never see half
a merge and a merge that fails leaves the table as it was. Nothing is ever deleted: folders
that no bucket points to any more can be removed between merges.

One merge at a time may run on a table.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans.workspace import shared_root

MERGES = "merge long, folder string, bucket int, buckets int"

#: The bucket number of what is stored beside the rows.
BESIDE = -1


class KeyedTable:
    """The table at ``path`` with the columns of ``schema``, one row for each
    value of ``key``. ``buckets`` counts for a new table only; by default it is
    the number of shuffle partitions. A bucket is written by one task."""

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str], buckets: int | None = None):
        self.spark, self.path, self.schema, self.key = spark, path.rstrip("/"), schema, list(key)
        self._buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))

    def _merges(self) -> DataFrame:
        merges = self.spark.read.schema(MERGES).parquet(f"{self.path}/merges")
        return merges

    def _current(self) -> dict[int, tuple[int, str, int]]:
        """Per bucket its last merge, the folder of that, and the number of buckets."""
        try:
            newest = self._merges().groupBy("bucket").agg(F.max(F.struct("merge", "folder", "buckets")).alias("m"))
            return {r.bucket: tuple(r.m) for r in newest.collect()}
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return {}

    def _rows(self, places: dict[int, tuple[int, str, int]]) -> DataFrame:
        folders = [f"{self.path}/rows/{folder}/bucket={bucket}" for bucket, (_, folder, _) in places.items() if bucket != BESIDE]
        return self.spark.read.schema(self.schema).parquet(*folders) if folders else self.spark.createDataFrame([], self.schema)

    def read(self) -> DataFrame:
        return self._rows(self._current())

    def beside(self, schema: str) -> DataFrame:
        """What all merges so far have stored beside the rows."""
        if BESIDE not in self._current():
            return self.spark.createDataFrame([], schema)
        folders = [r.folder for r in self._merges().where(F.col("bucket") == BESIDE).collect()]
        return self.spark.read.schema(schema).parquet(*[f"{self.path}/beside/{f}" for f in folders])

    def merge(self, batch: DataFrame, combine: Callable[[DataFrame, DataFrame], DataFrame],
              beside: DataFrame | None = None) -> DataFrame:
        """The table after merging a batch that has the key columns.

        ``combine`` gets the stored rows of all touched buckets and the batch,
        and returns those buckets' new rows, with all keys of both. ``beside`` is stored in the same step.
        """
        shared_root(self.spark)
        now = self._current()
        number = 1 + max((merge for merge, _, _ in now.values()), default=0)
        buckets = next((n for _, _, n in now.values()), self._buckets)
        bucket = F.pmod(F.xxhash64(*self.key), F.lit(buckets)).cast("int")
        batch = batch.checkpoint()
        touched = {r.bucket for r in batch.select(bucket.alias("bucket")).distinct().collect()}
        places = {b: place for b, place in now.items() if b in touched}
        stored = self._rows(places)
        rows, changed = combine(stored, batch).select(*stored.columns), sorted(touched)
        if places:
            rows = rows.checkpoint()
            changed = [r.bucket for r in rows.exceptAll(stored).select(bucket.alias("bucket")).distinct().collect()]
        folder = f"{number:08d}-{uuid.uuid4().hex[:8]}"
        if changed:
            rows.withColumn("bucket", bucket).where(F.col("bucket").isin(changed)).repartition("bucket").write.partitionBy(
                "bucket").parquet(f"{self.path}/rows/{folder}")
        if beside is not None:
            beside.write.parquet(f"{self.path}/beside/{folder}")
            changed.append(BESIDE)
        if changed:
            done = self.spark.createDataFrame([(number, folder, b, buckets) for b in changed], MERGES)
            done.coalesce(1).write.mode("append").parquet(f"{self.path}/merges")
        return self.read()

    def replace(self, batch: DataFrame) -> DataFrame:
        """Merge a batch whose rows take the place of stored rows with their key."""
        def combine(stored: DataFrame, new: DataFrame) -> DataFrame:
            same = [F.col(f"stored.{k}").eqNullSafe(F.col(f"new.{k}")) for k in self.key]
            kept = stored.alias("stored").join(new.select(*self.key).alias("new"), same, "left_anti")
            return kept.unionByName(new.select(*stored.columns))

        return self.merge(batch, combine)
