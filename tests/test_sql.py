"""Queries against the DuckDB SQL that states their results."""

from __future__ import annotations

import duckdb
import pytest

from conftest import tables_dir
from orderlake.operators import (
     orders, pages, statuses,
)
from orderlake.plans import from_tables as T

TABLES = ["page_captures", "run_archives", "tracking_replies", "logistics_results",
          "request_captures", "fetch_progress"]


def _duck(folder):
    con = duckdb.connect()
    for table in TABLES:
        con.execute(f"create view {table} as select * from '{tables_dir(folder)}/{table}.parquet'")
    return con


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_products_match_sql(spark, folder):
    want = sorted(map(tuple, _duck(folder).execute(orders.PRODUCTS_SLIM_SQL).fetchall()), key=repr)
    got = T.products_slim(spark, tables_dir(folder)).drop("spec_values").collect()
    assert sorted(map(tuple, got), key=repr) == want
