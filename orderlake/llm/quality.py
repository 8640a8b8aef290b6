"""Text quality scores learned from trusted positives and unlabelled text.

The classifier minimises the non-negative unbiased risk of positive-unlabelled
learning: with a class prior p, positives P, unlabelled text U and logistic
loss l,

    p * E_P[l(g)] + max(0, E_U[l(-g)] - p * E_P[l(-g)])

Where the second part turns negative, the model has begun to fit the sample
of U rather than its distribution, and the step is taken the other way. The
model is linear in features of the whole text's make-up (which characters,
how much repetition), so it scores any language and any length.

P are documents labelled good; U are documents of the whole corpus, whatever
their label. Labels of bad documents are never read. The prior, the share of
good ones in U, is estimated by comparing how P and U spread over the scores of
a first model: no range of scores can hold less of U than the prior times what
it holds of P.

Training reads at most ``TRAINING_ROWS`` documents of each kind, the ones with
the smallest hash of their id; scoring covers every document.

Defined results: null and empty texts get a score like any other text (that of
a text without characters); documents without usable labels anywhere give the
score 0.5 to every text; repeated rows get equal scores.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Most documents of either kind, good or unlabelled, that a model is fitted on.
TRAINING_ROWS = 20_000

PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def _featurizer() -> Callable[[str | None], np.ndarray]:
    """A function of one text; built inside a function so that executors get
    it by value and do not need this package."""
    marks = np.frombuffer(PUNCTUATION, np.uint8)

    def features(text: str | None) -> np.ndarray:
        raw = (text or "").encode("utf-8", "replace")
        n = max(len(raw), 1)
        seen = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
        upper, lower = seen[65:91].sum(), seen[97:123].sum()
        words, lines = raw.split(), raw.split(b"\n")
        shape = [
            upper / max(upper + lower, 1), seen[48:58].sum() / n, seen[32] / n, seen[10] / n,
            seen[128:].sum() / n, seen[:9].sum() / n, np.log1p(len(raw)) / 10,
            np.log1p(len(words)) / 10, len(raw) / max(len(words), 1) / 100,
            len(set(words)) / max(len(words), 1), len(set(lines)) / len(lines),
        ]
        return np.concatenate([np.log1p(1000 * seen[marks] / n), shape]).astype(np.float32)

    return features


def text_features(text: Column) -> Column:
    """The features of each whole text as an array of floats."""
    features = _featurizer()

    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t) for t in texts], dtype=object)

    return F.pandas_udf(of, "array<float>")(text)


def fit_positive_unlabelled(positive: np.ndarray, unlabelled: np.ndarray, prior: float,
                            steps: int = 1500, rate: float = 0.05, decay: float = 1e-4) -> np.ndarray:
    """Weights (the last is the offset) that minimise the non-negative risk."""
    def grown(x):
        return np.hstack([x, np.ones((len(x), 1))])

    def sigmoid(z):
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))

    p, u = grown(positive), grown(unlabelled)
    w = np.zeros(p.shape[1])
    first, second = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        on_p, on_u = p @ w, u @ w
        # d l(g)/dg = sigmoid(g) - 1 and d l(-g)/dg = sigmoid(g) for the logistic loss.
        as_negative = np.logaddexp(0, on_u).mean() - prior * np.logaddexp(0, on_p).mean()
        of_negative = u.T @ sigmoid(on_u) / len(u) - prior * (p.T @ sigmoid(on_p)) / len(p)
        if as_negative >= 0:
            slope = prior * (p.T @ (sigmoid(on_p) - 1)) / len(p) + of_negative
        else:
            slope = -of_negative
        slope[:-1] += decay * w[:-1]
        first = 0.9 * first + 0.1 * slope
        second = 0.999 * second + 0.001 * slope * slope
        w -= rate * (first / (1 - 0.9 ** step)) / (np.sqrt(second / (1 - 0.999 ** step)) + 1e-8)
    return w


def class_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """The share of positives among the unlabelled rows: the least ratio of both
    kinds' shares above any score. The ratio with the lowest upper bound (two
    standard errors) is taken, less one error: too high a prior would let bad
    rows pass as good, too low a one only lowers all scores a little. Every
    other row fits the scores, the rest are counted."""
    weights = fit_positive_unlabelled(positive[::2], unlabelled[::2], 0.5, steps=500)
    on_p, on_u = (np.sort(x[1::2] @ weights[:-1]) for x in (positive, unlabelled))
    of_p = np.arange(1, 21) / 20
    cuts = np.quantile(on_p, 1 - of_p)
    above_p, above_u = (1 - np.searchsorted(x, cuts) / len(x) for x in (on_p, on_u))
    ratio = above_u / above_p
    error = ratio * np.sqrt((1 - above_u) / np.maximum(above_u * len(on_u), 1) + (1 - above_p) / (above_p * len(on_p)))
    best = np.argmin(ratio + 2 * error)
    return float(np.clip(ratio[best] - error[best], 0.01, 0.99))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> dict:
    """A model from documents and the labels that may be learned from.

    ``docs`` has doc_id and text, ``labels`` doc_id and quality. Only labels of
    quality 1 teach anything. Fewer than two documents of either kind give a
    model that scores every text 0.5.
    """
    def some(ids: DataFrame, good: int) -> DataFrame:
        return (ids.where("doc_id is not null").select("doc_id").distinct()
                .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows).withColumn("good", F.lit(good)))

    # At most two rows of an id and a flag for each document to learn from.
    chosen = some(labels.where("quality = 1"), 1).unionByName(some(docs, 0)).groupBy("doc_id").agg(
        F.collect_set("good").alias("kinds"))
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("doc_id", "kinds", text_features(F.col("text")).alias("x")).toPandas().sort_values("doc_id"))
    good, any_doc = (np.array([kind in kinds for kinds in rows["kinds"]], bool) for kind in (1, 0))
    width = len(_featurizer()(""))
    if good.sum() < 2 or any_doc.sum() < 2:
        return {"mean": np.zeros(width), "scale": np.ones(width), "weights": np.zeros(width + 1)}
    x = np.stack(rows["x"].to_numpy()).astype(float)
    mean, scale = x[any_doc].mean(0), x[any_doc].std(0) + 0.05
    z = (x - mean) / scale
    return {"mean": mean, "scale": scale,
            "weights": fit_positive_unlabelled(z[good], z[any_doc], class_prior(z[good], z[any_doc]))}


def quality_score(text: Column, model: dict) -> Column:
    """The probability, 0 to 1, that a whole text is of good quality."""
    features = _featurizer()
    mean, scale, weights = model["mean"], model["scale"], model["weights"]

    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            if not len(texts):
                yield pd.Series([], dtype="float64")
                continue
            z = (np.stack([features(t) for t in texts]) - mean) / scale
            yield pd.Series(1 / (1 + np.exp(-np.clip((z * weights[:-1]).sum(1) + weights[-1], -30, 30))))

    # The iterator type hints are attached by hand: annotations are strings here.
    score.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return F.pandas_udf(score, "double")(text)
