"""Fingerprints and groups against a plain comparison of all pairs, on texts
made up for the test."""

from __future__ import annotations

import random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from orderlake.llm import simhash
from orderlake.llm.components import connected_components

from pyspark.sql import functions as F


def plain_fingerprint(text, n=4):
    words = (text or "").translate({c: c + 32 for c in range(65, 91)})
    for c in "\t\n\x0b\x0c\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    grams = [" ".join(words[k:k + n]) for k in range(len(words) - n + 1)] or [" ".join(words)]
    hashes = [xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits):
    root = list(range(len(prints)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(prints)):
        for b in range(a):
            if (prints[a] ^ prints[b]).bit_count() <= max_bits:
                root[max(find(a), find(b))] = min(find(a), find(b))
    return [find(k) for k in range(len(prints))]


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    words = ["Wort", "ÉTÉ", "the", "x y", "a", "B", "中文", "last"] + [f"w{k}" for k in range(300)]
    base = [" ".join(rng.choices(words, k=rng.choice([1, 3, 4, 60, 400]))) for _ in range(60)]
    near = []
    for text in base * 3:
        parts = text.split(" ")
        parts[rng.randrange(len(parts))] = "changed"
        near.append("\t ".join(parts))
    return [None, "", " \n", *base, *base[:20], *near, "the " * 30_000]


def test_fingerprints_and_groups_match_all_pairs(spark, texts):
    rows = list(enumerate(texts, 100))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    prints = [plain_fingerprint(t) for t in texts]
    assert [got[k].fingerprint & (2 ** 64 - 1) for k, _ in rows] == prints
    assert [got[k].component_id - 100 for k, _ in rows] == plain_groups(prints, 4)


@pytest.mark.parametrize("leaf,slice_size", [(16, 10_000), (1024, 10_000), (16, 60)])
def test_trees_find_every_link_of_dense_and_sparse_shards(spark, leaf, slice_size):
    rng = np.random.default_rng(5)
    centre = rng.integers(0, 2 ** 63, 6)
    prints = {int(c) for c in centre}
    for _ in range(900):  # close together, so shards hold many members
        flips = rng.choice(64, rng.integers(1, 9), replace=False)
        prints.add(int(centre[rng.integers(6)]) ^ sum(1 << int(b) for b in flips))
    prints = sorted(prints)
    signed = [(p - 2 ** 64 if p >= 2 ** 63 else p,) for p in prints]
    links = simhash.near_links(spark.createDataFrame(signed, "fingerprint long"), 4, leaf, slice_size)
    roots = {r.node: r.root for r in connected_components(links).collect()}
    want = plain_groups(prints, 4)
    got = [roots.get(s, s) for s, in signed]
    assert len(set(zip(got, want))) == len(set(got)) == len(set(want))


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 180)] + [(7, 7)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r.node, r.root) for r in found} == (
        {(k, 1) for k in range(2, 41)} | {(k, 100) for k in range(101, 180)})
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("name", ["fingerprint", "_id", "_kept", "_hash"])
def test_one_row_of_each_group_stays_with_all_its_columns(spark, name):
    rows = [(5, "a b c d e", "x"), (3, "a b c d e", "y"), (3, "a b c d e", "y"), (None, "other words", "z"),
            (None, "other words", "z"), (9, None, None), (8, "", "q"), (3, "same id, another text", "r")]
    docs = spark.createDataFrame(rows, f"doc_id long, text string, {name} string")
    got = sorted(map(tuple, simhash.drop_near_duplicates(docs).collect()), key=repr)
    assert got == sorted([(3, "a b c d e", "y"), (None, "other words", "z"), (8, "", "q"),
                          (3, "same id, another text", "r")], key=repr)
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0
