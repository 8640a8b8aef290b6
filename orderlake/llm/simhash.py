"""Near-duplicate documents by 64-bit SimHash and vantage-point trees.

A document's fingerprint takes the majority of each bit over the XXH64 hashes
of its word shingles. Documents are near duplicates when their fingerprints
differ in at most ``max_bits`` bits, and everything reachable over such links
is one group.

Equal fingerprints are one node, so exact copies cost one row however many
there are. Nodes are dealt into shards by blocks of bits: a word is cut into
``max_bits + 1`` blocks, and two fingerprints within ``max_bits`` agree on one
block at least, so every link lies inside some shard. Each shard is searched
with a vantage-point tree: its fingerprints are split at the median Hamming
distance from a vantage point, and by the triangle inequality only those
within ``max_bits`` of the boundary are needed on both sides. A search returns
each member's link to its group inside the shard, never all pairs. A shard of
more than ``SLICE`` fingerprints is cut into slices, and every two of them are
searched by a task of their own, so no task grows with the data.

A tree over whole words alone would be exact too, but fingerprints of
unrelated texts lie 32 bits apart give or take 4, so a search ball of radius 4
meets both sides of almost every boundary and nothing is pruned.

Defined results: null and empty texts have fingerprint zero and link like any
other; repeated rows are copies; documents with a null id belong to groups but
never name one, unless all ids of the group are null.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.components import connected_components
from orderlake.llm.tables import unused
from orderlake.plans.workspace import shared_root

#: Fingerprints compared with each other directly, in the leaves of a tree.
LEAF = 1024

#: Most fingerprints in a slice of a shard; one task searches two slices.
SLICE = 1 << 16


def simhash(text: Column, shingle_words: int = 4) -> Column:
    """The fingerprint of each whole text as a signed 64-bit integer."""
    def of(texts: pd.Series) -> pd.Series:
        from xxhash import xxh64_intdigest

        out = np.zeros(len(texts), np.int64)
        for row, text in enumerate(texts):
            # On bytes, lower() and split() know A-Z and ASCII white space only.
            words = (text or "").encode("utf-8", "replace").lower().split()
            if not words:
                continue
            if len(words) < shingle_words:
                shingles, n = [b" ".join(words)], 1
            else:
                n = len(words) - shingle_words + 1
                shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
            hashes = np.fromiter((xxh64_intdigest(s, 42) for s in shingles), np.uint64, n)
            ones = np.zeros(64, np.int64)
            for at in range(0, n, 1 << 16):
                part = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
                ones += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
            out[row] = np.packbits(2 * ones > n, bitorder="little").view(np.int64)[0]
        return pd.Series(out)

    return F.pandas_udf(of, "long")(text)


def _shard_search(max_bits: int, leaf: int):
    """A function that links the members of shards; returned as a closure so
    that executors get it by value."""
    def leaf_links(points, out):
        """Link each member to the smallest one reachable inside the leaf."""
        near = np.bitwise_count(points[:, None] ^ points[None, :]) <= max_bits
        mark = np.arange(len(points))
        while True:
            new = np.where(near, mark[None, :], len(points)).min(1)
            new = np.minimum(new, new[new])
            if (new == mark).all():
                break
            mark = new
        moved = mark != np.arange(len(points))
        out.append((points[moved], points[mark[moved]]))

    def search(points, out):
        todo = [points]
        while todo:
            at = todo.pop()
            if len(at) <= leaf:
                leaf_links(at, out)
                continue
            away = np.bitwise_count(at ^ at[0]).astype(np.int64)
            middle = np.median(away)
            inner, outer = at[away <= middle], at[away > middle - max_bits]
            if max(len(inner), len(outer)) <= 0.8 * len(at):
                todo += [inner, outer]
                continue
            # Members all close together: no boundary prunes, so every two
            # blocks are searched as one leaf.
            blocks = np.array_split(at, -(-2 * len(at) // leaf))
            for k, block in enumerate(blocks):
                for other in blocks[k + 1:]:
                    leaf_links(np.concatenate([block, other]), out)

    def small(keys, points, out):
        """All shards of at most 32 members at once: compare with the s-th next."""
        for s in range(1, 32):
            near = (keys[s:] == keys[:-s])
            if not near.any():
                break
            near &= np.bitwise_count(points[s:] ^ points[:-s]) <= max_bits
            out.append((points[s:][near], points[:-s][near]))

    def links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept: list = []
        for last, pdf in _with_last(batches):
            if pdf is not None and len(pdf):
                kept.append((pdf["shard"].to_numpy(), pdf["fingerprint"].to_numpy().view(np.uint64)))
            if not kept or (not last and kept[0][0][0] == kept[-1][0][-1]):
                continue
            keys, points = (np.concatenate(x) for x in zip(*kept))
            end = len(keys) if last else np.searchsorted(keys, keys[-1])
            kept = [] if last else [(keys[end:], points[end:])]
            keys, points = keys[:end], points[:end]
            starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]]) if end else np.zeros(0, int)
            sizes = np.diff(np.r_[starts, end])
            out: list = []
            few = np.repeat(sizes <= 32, sizes)
            small(keys[few], points[few], out)
            for start, size in zip(starts[sizes > 32], sizes[sizes > 32]):
                search(points[start:start + size], out)
            if out:
                a, b = (np.concatenate(x).view(np.int64) for x in zip(*out))
                yield pd.DataFrame({"a": a, "b": b})

    def _with_last(batches):
        for pdf in batches:
            yield False, pdf
        yield True, None

    return links


def near_links(nodes: DataFrame, max_bits: int = 4, leaf: int = LEAF, slice_size: int = SLICE) -> DataFrame:
    """Links (a, b) that connect all fingerprints within ``max_bits`` bits:
    each pair is joined directly or over other links. ``nodes`` has one row
    per distinct fingerprint."""
    cuts = [round(64 * k / (max_bits + 1)) for k in range(max_bits + 2)]
    blocks = [
        F.shiftleft(F.lit(k).cast("long"), 56)
        + F.shiftrightunsigned(F.shiftleft("fingerprint", 64 - high), 64 - high + low)
        for k, (low, high) in enumerate(zip(cuts, cuts[1:]))
    ] if max_bits else [F.col("fingerprint")]
    dealt = nodes.select("fingerprint", F.explode(F.array(*blocks)).alias("shard"))
    # One row per full slice at most: small enough to send to every executor.
    large = dealt.groupBy("shard").agg(F.ceil(F.count("*") / slice_size).alias("slices")).where("slices > 1")
    own = F.pmod(F.xxhash64("fingerprint"), "slices")
    mates = F.filter(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1), lambda mate: mate != own)
    # A hash names each two slices; should two names agree, more is compared.
    tasks = F.when(F.col("slices").isNull(), F.array("shard")).otherwise(F.transform(
        mates, lambda mate: F.xxhash64("shard", F.least(own, mate), F.greatest(own, mate))))
    dealt = dealt.join(F.broadcast(large), "shard", "left").select("fingerprint", F.explode(tasks).alias("shard"))
    return (dealt.repartition("shard").sortWithinPartitions("shard")
            .mapInPandas(_shard_search(max_bits, leaf), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """doc_id, text_hash, fingerprint, group (one fingerprint of the group) and
    component_id (its smallest doc_id) for every row of ``docs``, which has
    doc_id and text."""
    shared_root(docs.sparkSession)
    marked = docs.select("doc_id", F.xxhash64("text").alias("text_hash"),
                         simhash(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    nodes = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(near_links(nodes.select("fingerprint"), max_bits))
    grouped = nodes.join(roots, nodes.fingerprint == roots.node, "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("group"))
    names = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    return marked.join(grouped.join(names, "group").drop("first_id"), "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", "group", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with one row of each group: the one with the smallest doc_id,
    then the smallest text hash. All columns stay as they are."""
    own_id, kept_hash, text_hash = unused(docs, "_id", "_kept", "_hash")
    kept = (near_duplicates(docs, shingle_words, max_bits).groupBy("group")
            .agg(F.min(F.struct(F.col("doc_id").isNull().alias("n"), "doc_id", "text_hash")).alias("k"))
            .select(F.col("k.doc_id").alias(own_id), F.col("k.text_hash").alias(kept_hash)))
    columns = docs.columns
    hashed = docs.withColumn(text_hash, F.xxhash64("text"))
    return (hashed.join(kept, F.col("doc_id").eqNullSafe(F.col(own_id)) & (F.col(text_hash) == F.col(kept_hash)))
            .dropDuplicates(["doc_id", text_hash]).select(*columns))
