"""Whitened vectors against a singular value decomposition of all rows at once,
on vectors made up for the test."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from orderlake.llm import whitening


def plain_whitening(rows):
    """Mean, variances and axes of the distinct rows, by falling variance."""
    distinct = np.unique(np.array(rows, float), axis=0)
    centred = distinct - distinct.mean(0)
    _, spread, axes = np.linalg.svd(centred, full_matrices=False)
    return distinct.mean(0), spread ** 2 / len(distinct), axes.T


def check(spark, rows, count, rank):
    table = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "id long, vector array<long>")
    model = whitening.fit_whitening(table, "vector", count)
    got = {r.id: r.w for r in table.select("id", model.whiten(F.col("vector"), count).alias("w")).collect()}
    mean, variances, axes = plain_whitening(rows)
    kept = min(count, rank)
    want = (np.array(rows) - mean) @ axes[:, :kept] / np.sqrt(variances[:kept])
    assert model.components.shape[0] == rank and model.identity_error < 1e-8
    assert np.allclose(model.variances, variances[:rank], rtol=1e-9)
    assert np.allclose(abs(np.array([got[i] for i in range(len(rows))])), abs(want), atol=1e-6)
    return model


def test_components_equal_those_of_the_covariance(spark):
    rng = np.random.default_rng(3)
    # Spreads from 1 to 100,000 about a mean far from zero; a third of the rows is one vector.
    rows = (rng.normal(size=(600, 8)) * 10.0 ** np.array([0, 1, 2, 3, 4, 5, 2.5, 0.5]) + 1_000_000).round().astype(int).tolist()
    rows += [rows[0]] * 300
    model = check(spark, rows, 5, 8)
    assert model.n == len({tuple(r) for r in rows}) and model.sums == np.unique(rows, axis=0).sum(0).tolist()


def test_directions_without_spread_give_no_component(spark):
    rng = np.random.default_rng(4)
    base = rng.integers(-50, 50, size=(40, 3))
    # The fourth column is a sum of others and the fifth never changes.
    rows = np.column_stack([base, base[:, 0] + base[:, 1], np.full(40, 7)]).tolist()
    check(spark, rows, 16, 3)
    check(spark, [[1, 5, 9], [4, 4, 1]], 16, 1)


def test_odd_vectors(spark):
    rows = [(0, [1.0, 2.0]), (1, [3.0, 1.0]), (2, [0.0, 9.0]), (3, None), (4, []), (5, [1.0, None]), (6, [float("nan"), 1.0]),
            (7, [float("inf"), 1.0]), (8, [1.0, 2.0, 3.0]), (0, [1.0, 2.0]), (None, [3.0, 1.0])]
    table = spark.createDataFrame(rows, "id long, vector array<double>")
    model = whitening.fit_whitening(table)
    assert model.n == 3 and len(model.components) == 2
    got = table.select("id", model.whiten(F.col("vector"), 16).alias("w")).collect()
    assert [r.w is None for r in got] == [False] * 3 + [True] * 2 + [False] * 3 + [True] + [False] * 2
    assert got[0].w == got[9].w
    assert whitening.fit_whitening(table.where("id = 3")) is None
    assert whitening.fit_whitening(table.where("false")) is None
    alone = whitening.fit_whitening(table.where("id = 0"))
    assert alone.n == 1 and len(alone.components) == 0
    assert table.where("id = 0").select(alone.whiten(F.col("vector"), 16).alias("w")).first().w == []
