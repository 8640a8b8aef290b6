"""Reading JSON array documents of any size, many tasks to a document.

Spark's text reader hands out a document in byte ranges that end at a closing
brace, wherever that is: in a string, or deep in an element. Each range is cut
into chunks of about ``CHUNK`` bytes. What a chunk does to the nesting depth is counted
twice, as if it started outside and inside of a string; running totals over a
document's chunks then say where each one really starts. Knowing that, a
task cuts its chunks at the commas between elements. Elements that lie in one
chunk never leave their task; only the ends of chunks are brought together.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.functions import json as J
from orderlake.plans.workspace import shared_root

# Executors get this module's functions by value; they need not have the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK = 1 << 20

#: Rows of a table about chunks (some 100 bytes each) up to which it is
#: broadcast, so that the chunks stay where they are; beyond it, both are shuffled.
BROADCAST_CHUNKS = 500_000

_PLACE = ["source_file", "block", "chunk"]


@dataclass
class ArrayDocuments:
    """``elements`` has source_file, pos (from 0) and element (VARIANT);
    ``rejects`` the source_file of documents that are no JSON array."""

    elements: DataFrame
    rejects: DataFrame


def _chunker(limit: int):
    """Joins the reader's rows into chunks, and counts for both ways to start."""
    def summary(place: tuple, rows: list[bytes]) -> dict:
        # The reader took off a brace after every row; the last row of a
        # document gets one too many, which shows in the number of bytes.
        body = b"}".join(rows) + b"}"
        quoted = re.sub(rb"\\.", b"", body, flags=re.S).split(b'"')
        changes = [text.count(b"{") + text.count(b"[") - text.count(b"}") - text.count(b"]")
                   for text in (b"".join(quoted[k::2]) for k in (0, 1))]
        return dict(zip(["source_file", "size", "block", "chunk"], place),
                    flips=(len(quoted) - 1) % 2, outside=changes[0], inside=changes[1], body=body)

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("source_file", pa.string()), ("size", pa.int64()), ("block", pa.int64()), ("chunk", pa.int32()),
                            ("flips", pa.int32()), ("outside", pa.int64()), ("inside", pa.int64()), ("body", pa.binary())])
        source, number, rows, length = None, 0, [], 0
        for batch in batches:
            columns = [batch.column(c) for c in ("source_file", "size", "block")]
            values = batch.column("value").cast(pa.binary())
            ends = np.cumsum(pc.binary_length(values).to_numpy(zero_copy_only=False).astype("int64") + 1)
            # Rows of one block of a file stand together and are joined as a whole.
            changed = [pc.not_equal(c[1:], c[:-1]).to_numpy(zero_copy_only=False).astype(bool) for c in columns]
            at = 0
            for stop in [*(np.flatnonzero(np.logical_or.reduce(changed)) + 1).tolist(), len(values)][:len(values)]:
                place = tuple(c[at].as_py() for c in columns)
                if place != source:
                    if rows:
                        yield pa.RecordBatch.from_pylist([summary((*source, number), rows)], schema)
                    source, number, rows, length = place, 0, [], 0
                while at < stop:
                    before = int(ends[at - 1]) if at else 0
                    upto = min(int(np.searchsorted(ends, before + limit - length)) + 1, stop)
                    piece = pa.ListArray.from_arrays(pa.array([0, upto - at], pa.int32()), values[at:upto])
                    rows.append(pc.binary_join(piece, b"}")[0].as_py())
                    length, at = length + int(ends[upto - 1]) - before, upto
                    if length >= limit:
                        yield pa.RecordBatch.from_pylist([summary((*source, number), rows)], schema)
                        number, rows, length = number + 1, [], 0
        if rows:
            yield pa.RecordBatch.from_pylist([summary((*source, number), rows)], schema)

    return chunks


def cut(body: bytes, in_string: bool, depth: int) -> tuple[list[bytes], int, int, bool]:
    """The parts of a chunk between the array's own commas, how often an array
    opens and closes at the top level, and whether nothing else stands there."""
    parts, start, opened, closed, sound = [], 0, 0, 0, True
    string = rb'"[^"\\]*+(?:\\.[^"\\]*+)*+"?'
    # Inside an element only brackets count, so all between them is passed at once.
    inner = re.compile(rb'(?:[^"\[\]{}]++|' + string + rb')*+([\[\]{}])', re.S)
    outer = re.compile(string + rb'|([\[\]{},])', re.S)
    at = re.compile(rb'[^"\\]*+(?:\\.[^"\\]*+)*+"?', re.S).match(body).end() if in_string else 0
    while sign := inner.match(body, at) if depth > 1 else outer.search(body, at):
        mark, at = sign[1], sign.end()
        if mark == b"," and depth == 1:
            parts.append(body[start:at - 1])
            start = at
        elif mark in (b"[", b"{"):
            if depth == 0:
                sound = sound and mark == b"[" and not body[start:at - 1].strip()
                start, opened = at, opened + 1
            depth += 1
        elif mark in (b"]", b"}"):
            depth -= 1
            if depth == 0:
                parts.append(body[start:at - 1])
                sound = sound and mark == b"]"
                start, closed = at, closed + 1
    if depth > 0:
        parts.append(body[start:])
    else:
        # The brace that the last row of a document has too many.
        sound = sound and body[start:].strip() in (b"", b"}")
    return parts, opened, closed, sound


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A chunk's parts, one row each, with what is known of the chunk."""
    for batch in batches:
        for row in batch.to_pylist():
            parts, opened, closed, sound = cut(row["body"], row["in_string"], row["depth"])
            n = max(len(parts), 1)
            yield pa.record_batch({
                "source_file": pa.array([row["source_file"]] * n), "block": pa.array([row["block"]] * n, pa.int64()),
                "chunk": pa.array([row["chunk"]] * n, pa.int32()), "part": pa.array(range(n), pa.int32()),
                "commas": pa.array([n - 1] * n, pa.int32()), "opened": pa.array([opened] * n, pa.int32()),
                "closed": pa.array([closed] * n, pa.int32()), "sound": pa.array([sound] * n),
                "extra": pa.array([len(row["body"]) - row["size"] * (row["block"] == row["chunk"] == 0)] * n, pa.int64()),
                "text": pa.array(parts or [b""], pa.binary())})


_PART_COLUMNS = ("source_file string, block long, chunk int, part int, commas int, opened int, closed int, sound boolean, "
                 "extra long, text binary")


def _about_chunks(rows: DataFrame, about: DataFrame) -> DataFrame:
    """Rows of chunks with a small table about chunks, kept in place if it is small."""
    about = about.checkpoint()
    return rows.join(F.broadcast(about) if about.count() <= BROADCAST_CHUNKS else about, _PLACE)


def read_array_documents(spark: SparkSession, paths: str | Sequence[str], recursive: bool = True) -> ArrayDocuments:
    """Every element of the JSON array that each file under ``paths`` holds,
    those of inner folders too if ``recursive``.

    A document is read whole or not at all: it is rejected when it is cut off,
    is not an array, or holds an element that does not parse. Files without a
    single byte are skipped, since Spark lists none of them.
    """
    shared_root(spark)
    paths = paths if isinstance(paths, str) else list(paths)
    reader = spark.read.option("recursiveFileLookup", recursive)
    rows = reader.option("lineSep", "}").text(paths).select(
        F.col("_metadata.file_path").alias("source_file"), F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("block"), "value")
    chunks = rows.mapInArrow(_chunker(CHUNK), "source_file string, size long, block long, chunk int, flips int, outside long, "
                                              "inside long, body binary")
    before = Window.partitionBy("source_file").orderBy("block", "chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = (chunks.drop("body")
              .withColumn("in_string", F.coalesce(F.sum("flips").over(before) % 2 == 1, F.lit(False)))
              .withColumn("change", F.when(F.col("in_string"), F.col("inside")).otherwise(F.col("outside")))
              .select(*_PLACE, "in_string", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("depth")))
    parts = (_about_chunks(chunks.select(*_PLACE, "size", "body"), starts)
             .mapInArrow(_parts, _PART_COLUMNS).checkpoint())

    firsts = parts.where("part = 0")
    parts = _about_chunks(parts, firsts.select(*_PLACE, F.coalesce(F.sum("commas").over(before), F.lit(0)).alias("first")))
    parts = parts.select("source_file", (F.col("first") + F.col("part")).alias("pos"), "block", "chunk", "text",
                         ((F.col("part") > 0) & (F.col("part") < F.col("commas"))).alias("whole"))
    ends = parts.where("not whole").groupBy("source_file", "pos").agg(
        F.array_sort(F.collect_list(F.struct("block", "chunk", "text"))).alias("ends"))
    joined = F.array_join(F.transform("ends", lambda e: e["text"].cast("string")), "")
    texts = parts.where("whole").select("source_file", "pos", F.col("text").cast("string").alias("text")).unionByName(
        ends.select("source_file", "pos", joined.alias("text")))

    # One array per document, no byte more or less than its size, and no gaps.
    arrays = firsts.groupBy("source_file").agg(
        F.sum("commas").alias("commas"),
        (F.every("sound") & (F.sum("opened") == 1) & (F.sum("closed") == 1) & (F.sum("extra") == 1)).alias("sound"))
    elements = (texts.join(arrays.where("sound"), "source_file")
                .where((F.col("commas") > 0) | F.col("text").rlike(r"[^ \t\r\n]"))
                .select("source_file", F.col("pos").cast("int").alias("pos"), J.parse_value(F.col("text")).alias("element")))
    unread = elements.select("source_file", F.inline_outer(F.array(F.struct(F.col("element").isNull().alias("unread"))))).where(
        "unread").select("source_file").distinct().checkpoint()
    good = arrays.where("sound").select("source_file").join(unread, "source_file", "left_anti")
    files = reader.format("binaryFile").load(paths).select(F.col("_metadata.file_path").alias("source_file"))
    return ArrayDocuments(elements.join(unread, "source_file", "left_anti"), files.join(good, "source_file", "left_anti"))
