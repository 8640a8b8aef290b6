"""Walking the whole slim order table by keyset pages, as the fetch loop did.

Step 1 takes the first ``limit`` candidates in descending numeric ID order;
every later step restarts strictly below the last ID of the previous page, so
further captures of a page-ending ID are skipped; the walk ends after the
first short page. Each page depends on the one before, so the walk is a scan
over distinct IDs in key order with a small state: the number of rows already
on the current page (0 to limit - 1).

The scan runs in parallel. Distinct IDs are numbered globally and cut into
blocks of consecutive IDs. Every block computes its transfer table: for each
entry state, the exit state and the pages it closes. The tables of ``FAN``
neighbours combine into one for their common span, those again, and so on up to
one span that holds the whole table. Back down the tree, each span passes its
entry state on to its parts, until every block knows its own and replays its
IDs from there. So no task handles more than ``FAN`` transfer tables or one
block, however long the table is.
Only the first ``limit`` captures of any ID can appear on a page, so a hot ID
adds at most ``limit`` rows to the final join.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake import schemas as S
from orderlake.operators.sequence import number_rows

# The per-block functions below are built by factories: nested functions are
# shipped to Python workers by value, so workers need numpy and pandas but not
# this package.
API_PAGE_LIMIT = 30
# Distinct IDs per block; a block's groups are replayed in one task.
BLOCK_IDS = 200_000
# Neighbouring spans whose transfer tables one task combines.
FAN = 256

_TRANSFER = "span bigint, s_in int, s_out int, pages bigint"
_ENTRY = "span bigint, s_in int, p_in bigint"
_PLACED = "order_id string, walk_page bigint, s_before int, take int"


def _transfer_table(limit: int):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        counts = block.sort_values("seq")["c"].to_numpy(dtype=np.int64)
        n, sums = len(counts), np.concatenate([[0], np.cumsum(counts)])
        # Where the page after one that starts at an ID starts: past the end if that one stays open.
        following = np.append(np.searchsorted(sums, sums[:n] + limit), n + 1)
        states = np.arange(limit)
        # All entry states walk at once, a page at a time, until the block ends.
        at = np.searchsorted(sums, limit - states, side="left")
        left, pages = states + sums[n], np.zeros(limit, dtype=np.int64)
        while (inside := at <= n).any():
            here = at[inside]
            pages[inside] += 1
            left[inside] = sums[n] - sums[here]
            at[inside] = following[here]
        return pd.DataFrame({"span": block["span"].iloc[0], "s_in": states.astype("int32"),
                             "s_out": left.astype("int32"), "pages": pages})
    return run


def _tables(limit: int):
    """The transfer tables of neighbouring spans in order: span, exit states, pages."""
    def tables(transfers: pd.DataFrame):
        rows = transfers.sort_values(["span", "s_in"])
        return zip(rows["span"].to_numpy()[::limit], rows["s_out"].to_numpy().reshape(-1, limit),
                   rows["pages"].to_numpy().reshape(-1, limit))
    return tables


def _combined(limit: int, fan: int):
    tables = _tables(limit)

    def run(transfers: pd.DataFrame) -> pd.DataFrame:
        states, pages = np.arange(limit), np.zeros(limit, dtype=np.int64)
        for _, out, closed in tables(transfers):
            pages += closed[states]
            states = out[states]
        return pd.DataFrame({"span": transfers["span"].iloc[0] // fan, "s_in": np.arange(limit, dtype="int32"),
                             "s_out": states.astype("int32"), "pages": pages})
    return run


def _entries(limit: int):
    tables = _tables(limit)

    def run(transfers: pd.DataFrame, entry: pd.DataFrame) -> pd.DataFrame:
        state, done, rows = int(entry["s_in"].iloc[0]), int(entry["p_in"].iloc[0]), []
        for span, out, closed in tables(transfers):
            rows.append((span, state, done))
            state, done = int(out[state]), done + int(closed[state])
        return pd.DataFrame(rows, columns=["span", "s_in", "p_in"])
    return run


def _replay(limit: int):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values("seq")
        state, done = int(block["s_in"].iloc[0]), int(block["p_in"].iloc[0])
        counts = block["c"].to_numpy(dtype=np.int64)
        n, sums = len(counts), np.concatenate([[0], np.cumsum(counts)])
        following = np.searchsorted(sums, sums[:n] + limit).tolist()
        starts, at = [0], int(np.searchsorted(sums, limit - state, side="left"))
        while at < n:
            starts.append(at)
            at = following[at]
        page = np.searchsorted(starts, np.arange(n), side="right") - 1
        before = sums[:n] - sums[np.array(starts)[page]] + np.where(page == 0, state, 0)
        return pd.DataFrame({"order_id": block["order_id"].to_numpy(), "walk_page": done + page + 1,
                             "s_before": before.astype("int32"),
                             "take": np.minimum(counts, limit - before).astype("int32")})
    return run


def _block_entries(transfers: DataFrame, blocks: int, limit: int, fan: int) -> DataFrame:
    """The entry state of each of ``blocks`` blocks, and the pages closed before it."""
    levels = [transfers.checkpoint()]
    while blocks > fan:
        levels.append(levels[-1].groupBy(F.expr(f"span div {fan}")).applyInPandas(
            _combined(limit, fan), _TRANSFER).checkpoint())
        blocks = -(-blocks // fan)
    entries = transfers.sparkSession.range(1).selectExpr("id as span", "0 as s_in", "0L as p_in")
    for level in reversed(levels):
        entries = level.groupBy(F.expr(f"span div {fan}").alias("above")).cogroup(
            entries.groupBy(F.col("span").alias("above"))).applyInPandas(_entries(limit), _ENTRY)
    return entries


def keyset_walk(slim: DataFrame, limit: int = API_PAGE_LIMIT,
                block_ids: int = BLOCK_IDS, fan: int = FAN) -> DataFrame:
    """Every row the walk returns, with its step (``walk_page``) and ``rank``."""
    if limit < 1:
        raise ValueError(f"limit must be at least 1, got {limit}")
    candidates = slim.where(F.col("order_id").rlike(r"^[0-9]+\z")).select("order_id", *S.ARRIVAL)
    groups = candidates.groupBy("order_id").agg(F.count("*").alias("c"))
    ordered = number_rows(groups, [F.length("order_id").desc(), F.col("order_id").desc()], "seq")
    ids = ordered.withColumn("span", F.expr(f"(seq - 1) div {block_ids}"))
    blocks = -(-(ids.agg(F.max("seq")).first()[0] or 0) // block_ids)
    transfers = ids.groupBy("span").applyInPandas(_transfer_table(limit), _TRANSFER)
    placed = ids.join(_block_entries(transfers, blocks, limit, fan), "span").groupBy("span").applyInPandas(
        _replay(limit), _PLACED)
    first_captures = candidates.withColumn(
        "r", F.row_number().over(Window.partitionBy("order_id").orderBy(*S.ARRIVAL))
    ).where(F.col("r") <= limit)
    rows = first_captures.join(placed, "order_id").where(F.col("r") <= F.col("take"))
    return rows.select(
        "walk_page", (F.col("s_before") + F.col("r")).cast("int").alias("rank"),
        "order_id", *S.ARRIVAL,
    )
