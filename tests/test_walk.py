"""The distributed keyset walk against a literal page-by-page walk."""

from __future__ import annotations

import random

import pytest

from conftest import table_rows, tables_dir
import brute
from orderlake.operators.walk import keyset_walk
from orderlake.plans import from_tables as T

SLIM = "order_id string, run_file string, entry_pos int, row_pos int"


def _id_key(order_id):
    return (len(order_id), order_id)


def literal_walk(rows, limit):
    """rows: (order_id, run_file, entry_pos, row_pos). One keyset page per step:
    IDs strictly below the cursor, descending, ties in arrival order."""
    candidates = [r for r in rows if r[0] and r[0].isascii() and r[0].isdigit()]
    candidates.sort(key=lambda r: (r[1].encode(), r[2], r[3]))
    candidates.sort(key=lambda r: _id_key(r[0]), reverse=True)
    out, cursor, step = [], None, 0
    while True:
        step += 1
        page = [r for r in candidates if cursor is None or _id_key(r[0]) < _id_key(cursor)][:limit]
        out.extend((step, i + 1) + tuple(r) for i, r in enumerate(page))
        if len(page) < limit:
            return out
        cursor = page[-1][0]


def _walk(spark, rows, limit, block_ids=200_000, fan=256):
    slim = spark.createDataFrame(rows, SLIM)
    got = keyset_walk(slim, limit, block_ids, fan).select(
        "walk_page", "rank", "order_id", "run_file", "entry_pos", "row_pos")
    return sorted(tuple(r) for r in got.collect())


@pytest.mark.parametrize("limit,block_ids", [(3, 200_000), (3, 2), (4, 1), (1, 3)])
def test_walk_with_repeated_ids(spark, limit, block_ids):
    rng = random.Random(7)
    ids = [str(rng.choice([9, 10, 11, 99, 100, 101, 1000, 5])) for _ in range(40)]
    ids += ["", "12a", "007"]
    rows = [(oid, f"f/{i // 7:02d}.json", i % 7, 0) for i, oid in enumerate(ids)]
    assert _walk(spark, rows, limit, block_ids) == sorted(literal_walk(rows, limit))


@pytest.mark.parametrize("limit,block_ids,fan", [(4, 3, 2), (7, 5, 3), (30, 1, 4)])
def test_walk_over_a_tree_of_blocks(spark, limit, block_ids, fan):
    rng = random.Random(limit)
    rows = [(str(rng.randrange(95, 200)), f"f/{i // 50:02d}.json", i % 50, 0) for i in range(300)]
    rows += [("150", "g/0.json", i, 0) for i in range(100)]  # one ID on far more rows than a page holds
    assert _walk(spark, rows, limit, block_ids, fan) == sorted(literal_walk(rows, limit))


def test_walk_over_no_orders(spark):
    assert _walk(spark, [("", "f/a.json", 0, 0)], 3) == []


def test_walk_ends_with_empty_page_when_exact(spark):
    rows = [(str(100 + i), "f/a.json", i, 0) for i in range(6)]
    got = _walk(spark, rows, 3)
    assert got == sorted(literal_walk(rows, 3))
    assert max(r[0] for r in got) == 2


def test_walk_on_odd_tables(spark):
    slim = brute.order_slim(table_rows("odd", "page_captures"))
    rows = [(r[4], r[0], r[1], r[2]) for r in slim]
    got = sorted(tuple(r) for r in T.keyset_walk(spark, tables_dir("odd"), 30).select(
        "walk_page", "rank", "order_id", "run_file", "entry_pos", "row_pos").collect())
    assert got == sorted(literal_walk(rows, 30))


def test_walk_needs_no_package_on_workers(scratch_dir):
    """Python workers start in a folder where this package is not importable."""
    import os
    import subprocess
    import sys

    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    script = (
        "import sys\n"
        f"sys.path.insert(0, {repo!r})\n"
        "from pyspark.sql import SparkSession\n"
        "from orderlake.operators.walk import keyset_walk\n"
        "spark = SparkSession.builder.master('local[2]').config('spark.ui.enabled', 'false')"
        ".getOrCreate()\n"
        "rows = [(str(100 + i % 7), 'f/a.json', i, 0) for i in range(20)]\n"
        "df = spark.createDataFrame(rows, 'order_id string, run_file string, entry_pos int, row_pos int')\n"
        "print('rows', keyset_walk(df, 3, 2).count())\n"
    )
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", script], cwd=scratch_dir, env=env,
                          capture_output=True, text=True, timeout=600)
    assert "rows " in done.stdout, done.stderr[-2000:]
