"""Merges into keyed tables, with rows made up for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from orderlake.sinks.keyed import KeyedTable

SCHEMA = "id long, name string"


def rows(table):
    return {r.id: r.name for r in table.collect()}


def test_only_buckets_with_changed_rows_are_written(spark, scratch_dir):
    table = KeyedTable(spark, f"{scratch_dir}/t", SCHEMA, ["id"], buckets=16)
    assert table.read().count() == 0
    first = table.replace(spark.range(200).select("id", F.lit("old").alias("name")))
    files = set(first.inputFiles())
    # Another session may ask for other buckets; the table keeps its own.
    later = KeyedTable(spark, f"{scratch_dir}/t", SCHEMA, ["id"], buckets=3)
    second = later.replace(spark.createDataFrame([(5, "new"), (6, "old"), (None, "none")], SCHEMA))
    want = {k: "old" for k in range(200)} | {5: "new", None: "none"}
    assert rows(second) == want and second.count() == 201
    assert len(files - set(second.inputFiles())) <= 2 and len(files) == 16
    again = later.replace(spark.createDataFrame([(5, "new"), (None, "none")], SCHEMA))
    assert set(again.inputFiles()) == set(second.inputFiles())


def test_a_failed_merge_leaves_the_table_as_it_was(spark, scratch_dir, monkeypatch):
    table = KeyedTable(spark, f"{scratch_dir}/t", SCHEMA, ["id"], buckets=2)
    table.replace(spark.createDataFrame([(1, "a")], SCHEMA))

    def lost(*args):
        raise OSError("made up: the session ends before the merge is noted")

    with monkeypatch.context() as patch:
        patch.setattr("pyspark.sql.SparkSession.createDataFrame", lost)
        with pytest.raises(OSError):
            table.replace(spark.range(1, 3).select("id", F.lit("b").alias("name")))
    assert rows(table.read()) == {1: "a"}
    assert rows(table.replace(spark.range(1, 3).select("id", F.lit("b").alias("name")))) == {1: "b", 2: "b"}


def test_rows_beside_the_table(spark, scratch_dir):
    table = KeyedTable(spark, f"{scratch_dir}/t", SCHEMA, ["id"], buckets=2)
    assert table.beside("n long").count() == 0
    for n in range(2):
        table.merge(spark.createDataFrame([], SCHEMA), lambda stored, new: stored, beside=spark.range(n, n + 1).toDF("n"))
    assert sorted(r.n for r in table.beside("n long").collect()) == [0, 1] and table.read().count() == 0
