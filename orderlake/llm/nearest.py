"""Nearest neighbours by cosine, through multiprobe p-stable hashing.

Each table hashes a vector, scaled to length 1, by projections on a few
directions: the floor of (projection + offset) / width, one number per
direction, together a bucket. A query visits its own bucket and then buckets
that differ by one step in some directions, in order of estimated success: by
the sum of the squared distances from the query's projections to the
boundaries it has to cross. Candidates of all tables and buckets are ranked by
their exact cosine in double precision.

A bucket is searched in slices of about ``SLICE`` vectors, its queries in blocks
of about as many, and every slice returns the best few for each query of a
block; so no task holds more than that, whatever a bucket holds. Queries that found fewer than asked for are then compared with
all vectors, slice by slice, by the same steps.

The settings suit vectors without any structure, the hardest case: there the
nearest neighbours lie almost at right angles to the query and a recall above
0.9 takes a look at more than half of the table. Clustered vectors need fewer
probes.

Defined results: null vectors, zero vectors and vectors with null or
non-finite components take no part, and vectors of different lengths are never
compared; ties go to the smaller id; rows of one id are one candidate, at its
best score; an empty table gives an empty one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.plans.workspace import shared_root

TABLES, DIRECTIONS, WIDTH, PROBES = 2, 6, 3.0, 48

#: Vectors, and queries, that one search step compares with each other.
SLICE = 4096


def _projected(vectors: np.ndarray, table: int) -> np.ndarray:
    """Positions in units of a bucket's width. Directions are orthogonal and
    scaled so that projections of random vectors spread by about 1."""
    size = vectors.shape[1]
    rng = np.random.default_rng([table, size])
    directions = np.linalg.qr(rng.normal(size=(size, min(size, DIRECTIONS))))[0] * np.sqrt(size)
    unit = vectors / np.abs(vectors).max(1, keepdims=True)
    unit /= np.sqrt((unit ** 2).sum(1, keepdims=True))
    return (unit @ directions + rng.uniform(0, WIDTH, directions.shape[1])) / WIDTH


def _bucket(steps: np.ndarray) -> np.ndarray:
    """One number for each row of whole numbers between -500 and 500."""
    return (steps.astype(np.int64) + 500) @ (1000 ** np.arange(steps.shape[-1]))


def _hashed(probes: int):
    """Rows (size, table, bucket, id, vector) for each vector's own bucket, or
    for the ``probes`` buckets most likely to hold its neighbours."""
    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for size, part in pdf.groupby(pdf["vector"].map(len)):
                vectors = np.stack(part["vector"].to_numpy()).astype(float)
                for table in range(TABLES):
                    at = _projected(vectors, table)
                    home = np.floor(at)
                    moves = np.array(list(product((0, -1, 1), repeat=at.shape[1])))
                    # Squared distance to the boundary below and above, per direction.
                    down, up = (at - home) ** 2, (home + 1 - at) ** 2
                    cost = down @ (moves == -1).T + up @ (moves == 1).T
                    first = np.argsort(cost, axis=1, kind="stable")[:, :probes]
                    buckets = _bucket(home[:, None, :] + moves[first])
                    n = buckets.shape[1]
                    yield pd.DataFrame({
                        "size": size, "table": table, "bucket": buckets.ravel(),
                        "id": np.repeat(part["id"].to_numpy(), n),
                        "vector": [v for v in part["vector"] for _ in range(n)]})

    return rows


def _best(k: int):
    """The ``k`` best candidates of a slice for each of its queries."""
    def search(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(vectors) and len(queries):
            v, ids = np.stack(vectors["vector"].to_numpy()).astype(float), vectors["id"].to_numpy()
            lengths = np.sqrt((v * v).sum(1))
            for start in range(0, len(queries), 256):
                part = queries.iloc[start:start + 256]
                q, own = np.stack(part["vector"].to_numpy()).astype(float), part["id"].to_numpy()
                norms = np.sqrt((q * q).sum(1))
                # Rounded, so that equal vectors tie whatever their place.
                near = np.round((q @ v.T) / norms[:, None] / lengths, 12)
                near[own[:, None] == ids] = -np.inf
                for row in range(len(part)):
                    cut = np.partition(near[row], -k)[-k] if len(ids) > k else -np.inf
                    some = np.flatnonzero((near[row] >= cut) & (near[row] > -np.inf))
                    some = some[np.lexsort((ids[some], -near[row, some]))][:k]
                    score = (v[some] * q[row]).sum(1) / (lengths[some] * norms[row])
                    found.append((np.full(len(some), own[row]), ids[some], score))
        columns = [np.concatenate(x) for x in zip(*found)] if found else [[], [], []]
        return pd.DataFrame(dict(zip(["query_id", "vec_id", "score"], columns))).astype(
            {"query_id": "int64", "vec_id": "int64", "score": "float64"})

    return search


def _search(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """Per query its ``k`` best among the vectors of equal size, table and bucket."""
    keys = ["size", "table", "bucket"]
    def parts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy(keys).agg(F.ceil(F.count("*") / SLICE).cast("int").alias(name))

    def one_of(name: str) -> Column:
        return F.pmod(F.xxhash64("id", "vector"), name).cast("int")

    def each_of(name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(name) - 1))

    # Buckets that nobody asks for drop out here.
    sizes = parts(vectors, "slices").join(parts(queries, "blocks"), keys)
    dealt = vectors.join(sizes, keys).select(*keys, "id", "vector", one_of("slices").alias("slice"), each_of("blocks").alias("block"))
    asked = queries.join(sizes, keys).select(*keys, "id", "vector", each_of("slices").alias("slice"), one_of("blocks").alias("block"))
    place = [*keys, "slice", "block"]
    found = dealt.groupBy(place).cogroup(asked.groupBy(place)).applyInPandas(
        _best(k), "query_id long, vec_id long, score double")
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
            .withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no gaps, all finite, not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.coalesce(~bad & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 5, probes: int = PROBES) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` nearest vectors found for
    each query; both tables have ``id`` and ``vector``."""
    shared_root(vectors.sparkSession)
    vectors, queries = (t.select(F.col("id").cast("long"), "vector").where(usable(F.col("vector")) & F.col("id").isNotNull())
                        for t in (vectors, queries))
    kind = f"size int, table int, bucket long, id long, vector {vectors.schema['vector'].dataType.simpleString()}"
    found = _search(vectors.mapInPandas(_hashed(1), kind), queries.mapInPandas(_hashed(probes), kind), k).checkpoint()
    enough = found.where(F.col("rank") == k).select(F.col("query_id").alias("id"))
    short = queries.join(enough, "id", "left_anti")
    if not short.isEmpty():
        # One bucket for all; aliases, since both tables may share their columns.
        whole = [F.size("vector").alias("size"), F.lit(0).alias("table"), F.lit(0).cast("long").alias("bucket"),
                 F.col("id").alias("id"), F.col("vector").alias("vector")]
        rest = _search(vectors.select(whole), short.select(whole), k)
        found = found.join(enough, found.query_id == enough.id, "left_semi").unionByName(rest)
    return found.select("query_id", "rank", "vec_id", "score")
