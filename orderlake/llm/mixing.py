"""Sampling documents so that a corpus meets target shares of tokens.

Token totals of every (source, language, topic) cell are raked by iterative
proportional fitting: the cells' weights are scaled to one target after the
other until the shares of sources, languages and topics all meet theirs. No
weight may exceed the cell's own total, so scarce cells are kept whole and
others make up for them. A cell's weight over its total is the probability
with which each of its documents stays. The draw is a hash of a document's id
and text, so a repeated run keeps the same documents.

A target names the categories that matter and the share of each; all others
form one further category, so the table of cells on the driver never has more
than the product of the targets' lengths plus one. The others' share may be None: they
keep their present share, and the named ones are scaled to the rest. A target
that does not list the others wants none of them. ``NoneAbove`` caps the present
share of any single category and spreads the excess over the rest; only those
large enough to exceed the cap in the sample are told apart. A number instead of shares
stands for the present shares raised to that power: below 1 it lifts small
topics.

Tokens are estimated as a quarter of the text's UTF-8 bytes, at least one, so
null and empty texts weigh one token. Null categories belong to the others.
Targets of categories without documents are left out and the rest scaled up.
Repeated rows are kept or dropped together. An empty table gives an empty one.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.tables import unused
from orderlake.plans.workspace import shared_root

OTHER = "*"


@dataclass(frozen=True)
class NoneAbove:
    """Present shares, but no single category above ``share``."""

    share: float


Target = dict[str, float | None] | float | NoneAbove

TOPICS = 8

#: Share of all tokens that stays.
KEEP = 0.6

#: Shares of tokens for a general corpus: no single crawl source above a sixth,
#: English three fifths of the named languages and all others as they are,
#: topics closer to even than they are.
TARGETS: dict[str, Target] = {
    "source": NoneAbove(1 / 6),
    "lang": {"en": 0.6, "de": 0.16, "fr": 0.14, "es": 0.1, OTHER: None},
    "topic": 0.7,
}


def _profile(text: str | None, width: int = 32) -> np.ndarray:
    """Hashed word counts, damped, as a vector of length 1 (zeros without words)."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    counts = np.bincount(np.fromiter(map(zlib.crc32, words), np.int64, len(words)) % width,
                         minlength=width)
    return np.sqrt(counts / max(len(words), 1))


def _nearest(profiles: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((centres ** 2).sum(1) - 2 * profiles @ centres.T).argmin(1)


def profile_of(text: Column) -> Column:
    """The word profile of each whole text."""
    def profiles(texts: pd.Series) -> pd.Series:
        return pd.Series([_profile(t) for t in texts], dtype=object)

    return F.pandas_udf(profiles, "array<double>")(text)


def fit_topics(vectors: DataFrame, topics: int = TOPICS, rounds: int = 5) -> np.ndarray:
    """Centres of groups of documents with similar words, by k-means over the
    column ``profile`` of all documents. Each round sends one sum per topic and
    partition on, and the driver gets one per topic."""
    vectors = vectors.select("profile")
    first = (vectors.groupBy(F.xxhash64("profile").alias("h")).agg(F.first("profile").alias("v"))
             .orderBy("h").limit(topics).toPandas()["v"])
    centres = np.stack([np.asarray(v) for v in first]) if len(first) else _profile("")[None, :]

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total, n = np.zeros_like(centres), np.zeros(len(centres))
        for pdf in batches:
            if len(pdf):
                values = np.stack(pdf["profile"].to_numpy())
                topic = _nearest(values, centres)
                np.add.at(total, topic, values)
                n += np.bincount(topic, minlength=len(centres))
        yield pd.DataFrame({"topic": range(len(n)), "n": n, "total": list(total)})

    for _ in range(rounds):
        found = (vectors.mapInPandas(sums, "topic int, n double, total array<double>")
                 .select("topic", "n", F.posexplode("total"))
                 .groupBy("topic", "pos").agg(F.sum("n"), F.sum("col")).toPandas().to_numpy())
        centres = centres.copy()
        for topic, place, n, total in found:
            if n:
                centres[int(topic), int(place)] = total / n
    return centres


def topic_of(value: Column, centres: np.ndarray, profiled: bool = False) -> Column:
    """The number of the topic nearest to each whole text, or to each profile
    if ``profiled``, as a string."""
    def nearest(values: pd.Series) -> pd.Series:
        return pd.Series([str(_nearest((v if profiled else _profile(v))[None, :], centres)[0]) for v in values],
                         dtype=object)

    return F.pandas_udf(nearest, "string")(value)


def rake(cells: np.ndarray, targets: list[np.ndarray], keep: float, rounds: int = 500) -> np.ndarray:
    """The part of every cell to keep, so that ``keep`` of the total stays and
    its margin along each axis has the target's shares, as far as the cells
    hold enough."""
    wanted = keep * cells.sum()
    fitted = cells * keep
    for _ in range(rounds):
        before = fitted
        for axis, target in enumerate(targets):
            margin = fitted.sum(tuple(k for k in range(fitted.ndim) if k != axis))
            scale = np.divide(target * wanted, margin, out=np.zeros_like(margin), where=margin > 0)
            fitted = np.minimum(cells, fitted * scale.reshape(
                [-1 if k == axis else 1 for k in range(fitted.ndim)]))
        if np.abs(fitted - before).max() <= 1e-9 * wanted:
            break
    return fitted


def _told_apart(docs: DataFrame, name: str, target: Target, keep: float) -> list[str] | None:
    """The categories of column ``name`` that do not count as others (None: all).
    A sample of ``keep`` raises a share to at most 1 / ``keep`` times itself, so
    only the largest few can exceed a cap."""
    if isinstance(target, NoneAbove) and name != "topic":
        value = F.col(name).cast("string")
        largest = (docs.where(value.isNotNull()).groupBy(value.alias("value")).agg(F.sum("tokens").alias("tokens"))
                   .orderBy(F.desc("tokens"), "value").limit(int(1 / (target.share * keep)) + 1))
        return [r["value"] for r in largest.collect()]
    return [k for k in target if k != OTHER] if isinstance(target, dict) else None


def _category(value: Column, named: list[str] | None) -> Column:
    """The category that a value counts under: itself, or the others."""
    value = value.cast("string")
    if named is not None:
        value = F.when(value.isin(named), value)
    return F.coalesce(value, F.lit(OTHER))


def _shares(target: dict[str, float | None], values: list[str], now: np.ndarray) -> np.ndarray:
    """The share that each value shall have, from the ``now`` present ones."""
    wanted = np.array([target.get(v, 0.0) for v in values], float)
    free = np.isnan(wanted)
    named = wanted[~free].sum()
    return np.where(free, now, wanted * (1 - now[free].sum()) / named if named else 0.0)


def _capped(now: np.ndarray, single: np.ndarray, cap: float, keep: float) -> np.ndarray:
    """The ``now`` present shares with the ``single`` ones cut to ``cap`` and
    all others scaled up, as far as a sample of ``keep`` can hold them. The cap
    rises to the lowest one with which the sample can be filled."""
    def shares(factor: float, cap: float) -> np.ndarray:
        return np.minimum(now * factor, np.where(single, cap, 1.0))

    def least(low: float, high: float, filled: Callable[[float], np.ndarray]) -> float:
        for _ in range(60):
            middle = (low + high) / 2
            low, high = (middle, high) if filled(middle).sum() < 1 else (low, middle)
        return high

    cap = least(cap, 1.0, lambda c: shares(1 / keep, c))
    return shares(least(1.0, 1 / keep, lambda f: shares(f, cap)), cap)


def keep_rates(totals: pd.DataFrame, targets: dict[str, Target], keep: float) -> np.ndarray:
    """The rate at which each cell's documents stay. ``totals`` has a cell's
    category in every dimension of ``targets`` and its ``tokens``."""
    tokens = totals["tokens"].to_numpy(float)
    codes, shares = [], []
    for name, target in targets.items():
        code, values = pd.factorize(totals[name], sort=True)
        now = np.bincount(code, tokens) / tokens.sum()
        if isinstance(target, NoneAbove):
            wanted = _capped(now, np.asarray(values) != OTHER, target.share, keep)
        else:
            wanted = _shares(target, values, now) if isinstance(target, dict) else now ** target
        codes.append(code)
        shares.append(wanted / wanted.sum() if wanted.sum() else now)
    table = np.zeros([len(s) for s in shares])
    table[tuple(codes)] = tokens
    return rake(table, shares, keep)[tuple(codes)] / tokens


def mix(docs: DataFrame, targets: dict[str, Target] = TARGETS, topics: int = TOPICS,
        keep: float = KEEP) -> DataFrame:
    """The sampled rows of ``docs`` (doc_id, text and the targets' columns),
    with about ``keep`` of the tokens, and ``mix_tokens``, ``mix_topic`` and
    ``mix_rate`` added, in place of columns of these names."""
    shared_root(docs.sparkSession)
    docs = docs.drop("mix_tokens", "mix_topic", "mix_rate")
    tokens = F.greatest(F.lit(1), F.coalesce(F.octet_length("text"), F.lit(0)) / 4).cast("long")
    by_topic = "topic" in targets
    keys = dict(zip(targets, unused(docs, *(f"_{name}" for name in targets))))

    def categories(topic: Column) -> dict[str, Column]:
        return {keys[name]: _category(topic if name == "topic" else F.col(name), named[name]) for name in targets}

    # Totals come from a narrow table, so that texts are read twice in all:
    # for their profiles, and to hand them on.
    profile = profile_of(F.col("text")) if by_topic else F.lit(None)
    narrow = docs.select(tokens.alias("tokens"), profile.alias("profile"),
                         *(F.col(name) for name in targets if name != "topic")).checkpoint()
    named = {name: _told_apart(narrow, name, target, keep) for name, target in targets.items()}
    centres = fit_topics(narrow, topics) if by_topic else None
    known = narrow.withColumns(categories(topic_of(F.col("profile"), centres, profiled=True) if by_topic else F.lit(None)))
    totals = known.groupBy(*keys.values()).agg(F.sum("tokens").alias("tokens")).toPandas()
    topic = topic_of(F.col("text"), centres) if by_topic else F.lit(None).cast("string")
    marked = docs.withColumns({"mix_tokens": tokens, "mix_topic": topic})
    if totals.empty:
        return marked.withColumn("mix_rate", F.lit(1.0))
    totals["mix_rate"] = keep_rates(totals.rename(columns={key: name for name, key in keys.items()}), targets, keep)
    rates = docs.sparkSession.createDataFrame(totals[[*keys.values(), "mix_rate"]])
    draw = F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id", "text"), 11) / F.lit(float(1 << 53))
    return (marked.withColumns(categories(F.col("mix_topic"))).join(F.broadcast(rates), [*keys.values()])
            .where(draw < F.col("mix_rate")).drop(*keys.values()))
