"""JSON array documents read in ranges, against Python's own JSON reader. All
documents are made up for the test."""

from __future__ import annotations

import json
import os
import random

import pytest

from orderlake.sources import array_documents as A

GOOD = {
    "plain.json": '[{"a": 1}, {"b": [2, {"c": "}"}]}]',
    "signs.json": json.dumps([{"t": 'a "quoted" } ] , [ { text'}, {"t": "back\\slash\\"}, {"t": '\\"'}, {"é}": "日本}"}], ensure_ascii=False),
    "scalars.json": '\n [1, "two, three", null, [4, 5], {"six": {}}, true] \n',
    "empty.json": " [ ] ",
    "one.json": "[7]",
}
BAD = {
    "cut.json": '[{"page": 1}, {"page": 2, "respo', "object.json": '{"page": 1}', "blank.json": " \n", "after.json": "[1] 2",
    "brace.json": '[{"a": 1}]}', "two.json": "[{}][{}]", "comma.json": '[{"a": 1},]', "gap.json": '[{"a": 1} {"b": 2}]', "wrong.json": "[{a: 1}]",
    "text.json": '"[1]"', "square.json": '[{"a": 1]]', "before.json": 'x [{"a": 1}]', "open.json": '[{"a": 1}',
}


def write(folder, documents):
    for name, text in documents.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8") as out:
            out.write(text)


def elements(result):
    rows = result.elements.selectExpr("source_file", "pos", "to_json(element) as text").collect()
    return sorted((os.path.basename(r.source_file), r.pos, json.loads(r.text)) for r in rows)


@pytest.mark.parametrize("chunk", [3, 1 << 20])
def test_documents_are_read_whole_or_rejected(spark, scratch_dir, monkeypatch, chunk):
    monkeypatch.setattr(A, "CHUNK", chunk)
    write(scratch_dir, GOOD | BAD | {"nothing.json": ""})
    result = A.read_array_documents(spark, scratch_dir)
    got = elements(result)
    want = [(name, pos, value) for name, text in sorted(GOOD.items()) for pos, value in enumerate(json.loads(text))]
    assert got == want
    assert {os.path.basename(r.source_file) for r in result.rejects.collect()} == set(BAD)


def test_a_document_is_shared_by_many_tasks(spark, scratch_dir, monkeypatch):
    rng = random.Random(9)
    document = [{"n": n, "text": "".join(rng.choices('ab"\\{}[],: é', k=rng.randrange(60))), "in": [{"x": {}}] * rng.randrange(4)}
                for n in range(3000)]
    write(scratch_dir, {"large.json": json.dumps(document), "lines.json": json.dumps(document, indent=2, ensure_ascii=False)})
    monkeypatch.setattr(A, "CHUNK", 4000)
    monkeypatch.setattr(A, "BROADCAST_CHUNKS", 10)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        ranges = spark.read.option("lineSep", "}").text(scratch_dir).rdd.getNumPartitions()
        result = A.read_array_documents(spark, scratch_dir)
        assert ranges > 20 and result.rejects.count() == 0
        assert [e for _, _, e in elements(result)] == document * 2
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
