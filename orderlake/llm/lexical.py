"""Ranked lexical search: the best documents for each query of a given set.

A document is a vector of impacts, one per query term it holds, and a query is
a vector of term weights; the score is their product. Documents are ordered by
the length of their vectors and searched in buckets of similar length, longest
first. A score cannot exceed the product of both lengths (Cauchy-Schwarz), so
a bucket whose longest vector is too short for the scores found so far is left
out at once. Within a bucket, the query's heaviest terms are looked up until
the lighter ones could not reach such a score by themselves; what these terms
add up to, and the lengths of what remains of both vectors, bound each
document's score. Survivors are scored anew in whole numbers, so results are
exact.

Scores are those of BM25 in integers. A term held by df of N documents weighs
floor(1000 ln((2N + 2) / (2df + 1))); its impact in a document of n terms,
where the mean is L / N, is 10^9 tf div (1000 tf + 8m) with m = 25 + 75nN div L.

Texts are read once for each block of queries, and a block holds at most
``BLOCK_TERMS`` different terms, so what tasks are sent is bounded however many
queries there are.

Defined results: terms are runs of letters, digits and characters beyond
ASCII, and only A-Z are lower-cased; null and empty texts have no terms, and
documents without terms count nowhere; rows with a null id take no part; equal
scores rank by id; repeated documents rank one after the other; of queries that
share an id, the text that sorts last counts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.plans.workspace import shared_root

#: Different terms of the queries that are searched together.
BLOCK_TERMS = 500_000

#: At least so many documents, those with the longest vectors, are searched
#: first, for scores to start from.
FIRST_DOCUMENTS = 4096

#: Bytes of text that are cut into terms at a time.
PIECE = 1 << 20

#: Terms are looked up until the rest can add no more than this share of the
#: score to reach. Less means more looking up and fewer documents to score.
LIGHT = 0.2

#: Bounds are computed in floating point; this covers their rounding.
SLACK = 1 + 1e-9


def _term_bytes() -> bytes:
    """What each byte becomes before a text is cut at spaces."""
    kept = [c if c >= 0x80 or chr(c).isalnum() else 0x20 for c in range(256)]
    return bytes(kept).lower()


def terms_of(raw: bytes) -> Iterator[list[bytes]]:
    """All terms of a text in UTF-8, in lists of bounded size."""
    raw, start = raw.translate(_term_bytes()), 0
    while start < len(raw):
        end = raw.find(b" ", start + PIECE)
        end = len(raw) if end < 0 else end
        yield raw[start:end].split()
        start = end


def _ranges(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """All numbers from each low up to its high, one range after the other."""
    sizes = high - low
    return np.arange(sizes.sum()) + np.repeat(low - np.cumsum(sizes) + sizes, sizes)


class Queries:
    """A block of queries and what the corpus says about their terms."""

    def __init__(self, texts: dict[int, Counter]):
        self.vocabulary = {t: k for k, t in enumerate(sorted(set().union(*texts.values())))}
        self.ids = list(texts)
        self._counts = [(np.array([self.vocabulary[t] for t in c], int), np.array(list(c.values()), np.int64))
                        for c in texts.values()]

    def weigh(self, documents: int, terms: int, holding: np.ndarray) -> None:
        """Take in the number of documents, of their terms, and of the
        documents that hold each query term."""
        self.documents, self.terms = documents, terms
        self.weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * h + 1)))
                                 for h in holding.tolist()], np.int64)
        self.vectors = []
        for terms_, counts in self._counts:
            values = counts * np.sqrt(self.weights[terms_])
            heavy = np.argsort(-values, kind="stable")
            # Length of the vector from each term on, and 0 after the last.
            tails = np.sqrt(np.append(np.cumsum((values[heavy] ** 2)[::-1])[::-1], 0))
            self.vectors.append((terms_[heavy], values[heavy], tails, (counts * self.weights[terms_])[heavy]))


class Bucket:
    """Documents as impact vectors, from a batch of their counted terms."""

    def __init__(self, batch: pa.RecordBatch, queries: Queries):
        self.ids = batch.column("id").to_numpy(zero_copy_only=False)
        packed = batch.column("terms").to_pylist()
        self.sizes = np.array([len(p) // 4 for p in packed], int)
        self.ends = np.cumsum(self.sizes)
        self.terms = np.frombuffer(b"".join(packed), "<u4").astype(int)
        times = np.frombuffer(b"".join(batch.column("times").to_pylist()), "<u4").astype(np.int64)
        lengths = batch.column("n").to_numpy(zero_copy_only=False)
        m = 25 + 75 * lengths * queries.documents // queries.terms
        self.impacts = 1_000_000_000 * times // (1000 * times + 8 * np.repeat(m, self.sizes))
        self._width = len(queries.weights)
        self._values = np.sqrt(queries.weights[self.terms]) * self.impacts
        self._owners = np.repeat(np.arange(len(self.ids)), self.sizes)
        self.squares = np.bincount(self._owners, self._values ** 2, len(self.ids))

    def index(self) -> Bucket:
        """Sort the impacts by term, and note the largest one of each term, as
        ``candidates`` needs them."""
        order = np.argsort(self.terms, kind="stable")
        self._sorted, self._owners, self._values = self.terms[order], self._owners[order], self._values[order]
        self._largest = np.zeros(self._width)
        if len(order):
            starts = np.flatnonzero(np.diff(self._sorted, prepend=-1))
            self._largest[self._sorted[starts]] = np.maximum.reduceat(self._values, starts)
        return self

    def candidates(self, vector: tuple, least: int) -> np.ndarray:
        """Places of the documents that may score ``least`` (above 0) or more."""
        terms, values, tails, _ = vector
        longest = math.sqrt(self.squares.max(initial=0))
        # The most that the terms from each one on can add: by the lengths of
        # both vectors, and by the bucket's largest impact of every term.
        caps = np.append(np.cumsum((values * self._largest[terms])[::-1])[::-1], 0)
        most = np.minimum(tails * longest, caps)[:-1] * SLACK
        if most[0] < least:
            return np.array([], int)
        focus = int((most >= least * LIGHT).sum())
        low, high = (np.searchsorted(self._sorted, terms[:focus], side) for side in ("left", "right"))
        at = _ranges(low, high)
        owners, found = self._owners[at], self._values[at]
        reached = np.bincount(owners, found * np.repeat(values[:focus], high - low), len(self.ids))
        rest = np.maximum(self.squares - np.bincount(owners, found ** 2, len(self.ids)), 0)
        # Rounding of the squares may leave a little less than the true rest.
        more = np.minimum(tails[focus] * np.sqrt(rest + 1e-12 * self.squares), caps[focus])
        return np.flatnonzero((reached > 0) & ((reached + more) * SLACK >= least))

    def scores(self, places: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Exact scores of some documents for a query's weight per term."""
        ends, sizes = self.ends[places], self.sizes[places]
        at = _ranges(ends - sizes, ends)
        return np.add.reduceat(wanted[self.terms[at]] * self.impacts[at], np.cumsum(sizes) - sizes)


def _share(spark: SparkSession, queries: Queries) -> Callable[[], Queries]:
    """Broadcast a block of queries; tasks call the result to read it. Packed
    here, since executors may not have this package to unpack a class from."""
    packed = spark.sparkContext.broadcast(cloudpickle.dumps(queries))
    return lambda: cloudpickle.loads(packed.value)


COUNTED = "id long, n long, terms binary, times binary"


def _count_terms(queries):
    """Per document its number of terms, and the query terms it holds."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = queries().vocabulary.get
        for batch in batches:
            out = []
            for id_, raw in zip(batch.column("id").to_pylist(), batch.column("text").cast(pa.large_binary()).to_pylist()):
                n, held = 0, Counter()
                for terms in terms_of(raw):
                    n += len(terms)
                    held.update(map(number, terms))
                held.pop(None, None)
                if n:
                    out.append((id_, n, np.fromiter(held, "<u4", len(held)).tobytes(),
                                np.fromiter(held.values(), "<u4", len(held)).tobytes()))
            columns = list(zip(*out)) or [[]] * 4
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, [pa.int64(), pa.int64(), pa.binary(), pa.binary()])],
                                  names=["id", "n", "terms", "times"])

    return rows


def _count_documents(size: int):
    """Each task's number of documents holding each term; after the terms come
    the number of all documents and of all their terms."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(size + 2, np.int64)
        for batch in batches:
            held = np.frombuffer(b"".join(batch.column("terms").to_pylist()), "<u4")
            totals[:size] += np.bincount(held, minlength=size)
            totals[size:] += batch.num_rows, batch.column("n").to_numpy(zero_copy_only=False).sum()
        at = np.flatnonzero(totals)
        yield pa.record_batch([pa.array(at), pa.array(totals[at])], names=["at", "total"])

    return rows


def _measure(queries):
    """Adds the length of each document's vector."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = queries()
        for batch in batches:
            yield batch.append_column("length", pa.array(np.sqrt(Bucket(batch, block).squares)))

    return rows


def _search(shared, k: int, least: dict[int, int]):
    """The ``k`` best documents of a task for each query, bucket by bucket.
    ``least`` has scores that some queries are known to reach ``k`` times."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared()
        wanted = np.zeros(len(queries.vocabulary), np.int64)
        best = [(np.array([], np.int64), np.array([], np.int64))] * len(queries.ids)
        for batch in batches:
            bucket = Bucket(batch, queries).index()
            for q, vector in enumerate(queries.vectors):
                ids, scores = best[q]
                bar = max(least.get(q, 1), int(scores[-1]) if len(scores) == k else 1)
                places = bucket.candidates(vector, bar)
                if not len(places):
                    continue
                wanted[vector[0]] = vector[3]
                ids = np.concatenate([ids, bucket.ids[places]])
                scores = np.concatenate([scores, bucket.scores(places, wanted)])
                wanted[vector[0]] = 0
                first = np.lexsort((ids, -scores))[:k]
                best[q] = ids[first], scores[first]
        found = [len(ids) for ids, _ in best]
        yield pa.record_batch([
            pa.array(np.repeat(np.arange(len(best)), found)), pa.array(np.repeat(np.array(queries.ids, np.int64), found)),
            pa.array(np.concatenate([b[0] for b in best])), pa.array(np.concatenate([b[1] for b in best])),
        ], names=["query", "query_id", "doc_id", "score"])

    return rows


FOUND = "query long, query_id long, doc_id long, score long"


def _blocks(queries: DataFrame) -> Iterator[Queries]:
    """The queries' terms, in blocks that hold a bounded number of them."""
    texts: dict[int, Counter] = {}
    terms: set[bytes] = set()
    for row in queries.toLocalIterator():
        counts: Counter = Counter()
        for part in terms_of(row.text.encode("utf-8", "replace")):
            counts.update(part)
        if texts and len(terms.union(counts)) > BLOCK_TERMS:
            yield Queries(texts)
            texts, terms = {}, set()
        if counts:
            texts[row.id] = counts
            terms.update(counts)
    if texts:
        yield Queries(texts)


def _rank_block(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    """query_id, doc_id, score and rank for one block of queries."""
    spark, size = docs.sparkSession, len(queries.vocabulary)
    counted = docs.mapInArrow(_count_terms(_share(spark, queries)), COUNTED).checkpoint()
    totals = np.zeros(size + 2, np.int64)
    for row in counted.mapInArrow(_count_documents(size), "at long, total long").groupBy("at").agg(F.sum("total")).collect():
        totals[row[0]] = row[1]
    queries.weigh(int(totals[size]), int(totals[size + 1]), totals[:size])
    weighed = _share(spark, queries)
    order = [F.desc("length"), F.asc("id")]
    measured = counted.where(F.length("terms") > 0).mapInArrow(_measure(weighed), COUNTED + ", length double")
    ranked = Window.partitionBy("query").orderBy(F.desc("score"), "doc_id")
    # The longest vectors first, wherever they lie: 16 steps for each doubling of length.
    step = F.floor(16 * F.log2(F.col("length") + 1))
    fewest, seen = 0, 0
    for fewest, count in sorted(measured.groupBy(step).count().collect(), reverse=True):
        seen += count
        if seen >= FIRST_DOCUMENTS:
            break
    start = measured.where(step >= fewest).mapInArrow(_search(weighed, k, {}), FOUND)
    least = {r.query: r.score for r in start.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") == k).collect()}
    # The id spreads documents of equal length, such as copies, over tasks.
    found = measured.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_search(weighed, k, least), FOUND)
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k)


def rank_texts(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank, doc_id and score of the ``k`` documents that score
    highest, above 0, for each query. Both tables have ``id`` and ``text``."""
    spark = docs.sparkSession
    shared_root(spark)
    docs, queries = (t.select(F.col("id").cast("long").alias("id"), "text").where("id is not null and text is not null")
                     for t in (docs, queries))
    out = None
    for block in _blocks(queries.groupBy("id").agg(F.max("text").alias("text"))):
        found = _rank_block(docs, block, k)
        out = found if out is None else out.union(found)
    if out is None:
        out = spark.createDataFrame([], FOUND + ", rank int")
    return out.select("query_id", "rank", "doc_id", "score")
