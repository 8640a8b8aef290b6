"""Whitened embeddings, through shifted CholeskyQR.

The centred rows A are factored as A = QR without ever bringing them together:
each pass over them sums the Gram matrix of the rows so far, takes its
Cholesky factor, and the next pass solves the rows against all factors found.
The first matrix may be too nearly singular to be factored, so a small multiple
of the identity is added until it can be. Passes go on until Q's columns are
orthonormal; R is the product of all factors. The singular values of R are
those of A, and its right singular vectors are the principal components, found
to double precision because A's covariance itself is never decomposed.

Every distinct vector counts once in the fit. Means are exact for whole
numbers, and the rows are centred before anything is multiplied.

Defined results: null and empty vectors and vectors with null or non-finite
entries take no part; of vectors of different lengths only those of the most
frequent length do (the longer of two equally frequent ones); directions
without spread give no component, so equal rows, a single row and an empty
table give none; repeated rows get equal results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.plans.workspace import shared_root

#: Passes over the rows at most; three are the rule.
PASSES = 6

#: Spread of a component relative to the widest one, below which it is rounding.
LEAST_SPREAD = 1e-11


def finite(vector: Column) -> Column:
    """Whether a vector has entries, all of them finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x) < float("inf"))), F.lit(False))


def _gram(rows: DataFrame, solved: Callable[[np.ndarray], np.ndarray], width: int) -> np.ndarray:
    """The sum over all rows of the outer product of ``solved`` rows. Each
    task adds up its own rows; Spark adds the tasks' sums entry by entry."""
    upper = np.triu_indices(width)

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((width, width))
        for pdf in batches:
            if len(pdf):
                q = solved(np.stack(pdf["vector"].to_numpy()))
                total += q.T @ q
        if total.any():
            yield pd.DataFrame({"entries": [total[upper]]})

    sums = (rows.mapInPandas(partial, "entries array<double>").select(F.posexplode("entries").alias("at", "entry"))
            .groupBy("at").agg(F.sum("entry").alias("entry")).toPandas())
    gram = np.zeros((width, width))
    at = sums["at"].to_numpy(int)
    gram[upper[0][at], upper[1][at]] = sums["entry"]
    return gram + np.triu(gram, 1).T


def _shifted_cholesky(gram: np.ndarray) -> np.ndarray:
    """The upper factor of the matrix plus the least shift that allows one."""
    width = len(gram)
    shift = width * np.finfo(float).eps * np.trace(gram)
    while True:
        try:
            return np.linalg.cholesky(gram + shift * np.eye(width)).T
        except np.linalg.LinAlgError:
            shift *= 10


@dataclass
class Whitening:
    """Principal components of ``n`` distinct vectors whose entries add up to
    ``sums``: one row of ``components`` each, by falling ``variances``."""

    n: int
    sums: list
    components: np.ndarray
    variances: np.ndarray
    identity_error: float

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the total variance."""
        return self.variances / self.variances.sum()

    def keep(self, count: int) -> np.ndarray:
        return self.components[:count] / np.sqrt(self.variances[:count, None])

    def whiten(self, vector: Column, count: int) -> Column:
        """The vector's values on the first ``count`` components, each scaled
        to variance 1; null for a vector of another length."""
        width, centred, axes = len(self.sums), _centring(self.n, self.sums), self.keep(count).T

        def values(vectors: pd.Series) -> pd.Series:
            fits = [v is not None and len(v) == width for v in vectors]
            rows = iter(centred(np.stack(vectors[fits].to_numpy())) @ axes if any(fits) else [])
            return pd.Series([list(next(rows)) if fit else None for fit in fits], dtype=object)

        return F.pandas_udf(values, "array<double>")(vector)


def _centring(n: int, sums: list) -> Callable[[np.ndarray], np.ndarray]:
    """Takes the mean off rows: first its whole part, which leaves whole
    numbers exact, then the rest."""
    means = [Fraction(s) / n for s in sums]
    whole = np.array([float(m // 1) for m in means])
    rest = np.array([float(m % 1) for m in means])
    return lambda rows: (rows - whole) - rest


def fit_whitening(vectors: DataFrame, column: str = "vector", count: int = 16) -> Whitening | None:
    """All components of the distinct vectors in ``column``, or None when no
    vector takes part. ``identity_error`` is the largest difference between the
    identity and the covariance of the first ``count`` whitened components."""
    shared_root(vectors.sparkSession)
    rows = vectors.where(finite(F.col(column))).select(F.col(column).alias("vector")).distinct().checkpoint()
    length = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if length is None:
        return None
    width, n = length
    rows = rows.where(F.size("vector") == width)
    totals = rows.select(F.posexplode("vector").alias("at", "entry")).groupBy("at").agg(F.sum("entry").alias("s"))
    sums = [r.s for r in sorted(totals.collect())]
    centred = _centring(n, sums)

    factors: list[np.ndarray] = []

    def solved(part: np.ndarray) -> np.ndarray:
        columns = centred(part).T
        for factor in factors:
            columns = np.linalg.solve(factor.T, columns)
        return columns.T

    r = np.eye(width)
    while True:
        gram = _gram(rows, solved, width)
        values, axes = np.linalg.eigh(gram)
        # Orthonormal columns, but for directions in which the rows have no spread.
        if np.minimum(abs(values), abs(values - 1)).max() < 1e-9 or len(factors) == PASSES:
            break
        factors.append(_shifted_cholesky(gram))
        r = factors[-1] @ r
    # What the last pass left of Q's lengths goes into R as well.
    r = np.sqrt(np.maximum(values, 0))[:, None] * (axes.T @ r)
    _, spread, components = np.linalg.svd(r)
    kept = spread > LEAST_SPREAD * max(spread[0], np.finfo(float).tiny)
    components = components[kept]
    # Either sign is right; the largest entry is made positive.
    components *= np.sign(components[np.arange(len(components)), abs(components).argmax(1)])[:, None]
    model = Whitening(n, sums, components, spread[kept] ** 2 / n, 0.0)
    some = min(count, len(components))
    if some:
        axes = model.keep(some).T
        covariance = _gram(rows, lambda part: centred(part) @ axes, some) / n
        model.identity_error = float(abs(covariance - np.eye(some)).max())
    return model
