from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

DATA_ROOT = os.environ.get("TEST_DATA_DIR")


def tables_dir(name: str) -> str:
    """A table folder under the test data root: 'sf0.001', 'sf0.01', 'odd' ..."""
    if DATA_ROOT is None:
        pytest.skip("set TEST_DATA_DIR to the folder of the test tables", allow_module_level=True)
    return os.path.join(DATA_ROOT, name)


def table_rows(folder: str, table: str) -> list[dict]:
    """Rows of a landed table read with pyarrow, independently of Spark."""
    return pq.read_table(os.path.join(tables_dir(folder), f"{table}.parquet")).to_pylist()


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="orderlake-tests-")
    session = (
        SparkSession.builder.master("local[4]")
        .appName("orderlake-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="orderlake-test-")


CAPTURE_SCHEMA = (
    "run_file string, feed string, entry_pos int, page int, fetched_at string, "
    "http_status int, body string"
)


@pytest.fixture
def captures_of(spark):
    """Build a page_captures DataFrame from (run_file, entry_pos, page, http_status, body) rows."""
    def build(rows, feed="feed_a", fetched_at="2026-01-01T00:00:00"):
        full = [(r[0], feed, r[1], r[2], fetched_at, r[3], r[4]) for r in rows]
        return spark.createDataFrame(full, CAPTURE_SCHEMA)
    return build
