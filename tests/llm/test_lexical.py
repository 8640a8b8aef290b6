"""Ranked search against a plain scoring of every document for every query, on
texts made up for the test."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from orderlake.llm import lexical

TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_ranking(docs, queries, k):
    terms = [(i, TERM.findall(t.encode().lower())) for i, t in docs if i is not None and t is not None]
    terms = [(i, t, Counter(t)) for i, t in terms if t]
    n, total = len(terms), sum(len(t) for _, t, _ in terms)
    holding = Counter(w for _, _, c in terms for w in c)
    out = []
    for q, text in queries:
        scores = []
        for i, words, counts in terms:
            m = 25 + 75 * len(words) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[w] + 1)))
                        * (1_000_000_000 * counts[w] // (1000 * counts[w] + 8 * m)) for w in TERM.findall((text or "").encode().lower()))
            if score > 0:
                scores.append((-score, i))
        out += [(q, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def ranked(spark, docs, queries, k):
    kind = "id long, text string"
    return sorted(map(tuple, lexical.rank_texts(spark.createDataFrame(docs, kind), spark.createDataFrame(queries, kind), k).collect()))


def made_up_texts(seed, n, words=300):
    rng = random.Random(seed)
    names = [f"w{k}" for k in range(words)]
    return [" ".join(rng.choices(names, [1 / (k + 1) for k in range(words)], k=rng.choice([3, 20, 80]))) for _ in range(n)]


def test_ranking_equals_plain_scores(spark, monkeypatch):
    docs = list(enumerate(made_up_texts(1, 700)))
    docs += [(1000 + k, docs[0][1]) for k in range(300)]  # nearly a third of all rows is one text
    queries = [(k, docs[k * 9][1]) for k in range(12)]
    want = plain_ranking(docs, queries, 10)
    assert ranked(spark, docs, queries, 10) == want
    # The same queries, in several blocks, from scores of fewer documents.
    monkeypatch.setattr(lexical, "BLOCK_TERMS", 150)
    monkeypatch.setattr(lexical, "FIRST_DOCUMENTS", 20)
    assert ranked(spark, docs, queries, 10) == want


def test_odd_texts(spark):
    docs = [(1, "Tea, TEA and kaffee-tea."), (2, None), (3, ""), (4, "?! ."), (None, "tea"), (5, "TÜR tür Tür"), (6, "日本 tea\x00tea"),
            (7, "tea"), (7, "tea"), (8, "x " * 700_000 + "needle"), (9, "a" * 2_000_000), (10, "other words")]
    queries = [(1, "tea"), (2, "tür needle"), (3, None), (4, ""), (5, "absent"), (6, "tea tea 日本"), (6, "a"), (None, "tea")]
    want = plain_ranking(docs, [(1, "tea"), (2, "tür needle"), (6, "tea tea 日本")], 4)
    assert ranked(spark, docs, queries, 4) == want
    assert ranked(spark, [], queries, 4) == ranked(spark, docs, [], 4) == ranked(spark, [(1, None)], queries, 4) == []


def test_terms_are_whole_at_the_ends_of_pieces(monkeypatch):
    text = "one two\tthree-four  five_six " * 9
    monkeypatch.setattr(lexical, "PIECE", 7)
    parts = list(lexical.terms_of(text.encode()))
    assert len(parts) > 9 and [t for p in parts for t in p] == TERM.findall(text.encode())


def test_bounds_leave_out_most_documents_but_none_that_counts():
    texts = made_up_texts(2, 2000)
    counts = [Counter(t.encode().split()) for t in texts]
    queries = lexical.Queries({k: counts[k] for k in range(0, 200, 10)})
    held = [{queries.vocabulary[w]: n for w, n in c.items() if w in queries.vocabulary} for c in counts]
    holding = np.bincount([t for h in held for t in h], minlength=len(queries.vocabulary))
    queries.weigh(len(texts), sum(c.total() for c in counts), holding)
    batch = pa.record_batch({
        "id": pa.array(range(len(texts))), "n": pa.array([c.total() for c in counts]),
        "terms": pa.array([np.array(list(h), "<u4").tobytes() for h in held]),
        "times": pa.array([np.array(list(h.values()), "<u4").tobytes() for h in held])})
    bucket = lexical.Bucket(batch, queries).index()
    scored = 0
    for vector in queries.vectors:
        wanted = np.zeros(len(queries.vocabulary), np.int64)
        wanted[vector[0]] = vector[3]
        everyone = bucket.candidates(vector, 1)
        scores = bucket.scores(everyone, wanted)
        tenth = int(np.sort(scores)[-10])
        places = bucket.candidates(vector, tenth)
        assert set(everyone[scores >= tenth]) <= set(places)
        assert len(bucket.candidates(vector, 100 * int(scores.max()))) == 0
        scored += len(places)
    assert scored < len(texts) * len(queries.vectors) / 20
