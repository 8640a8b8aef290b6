"""Top-level JSON array files read back element by element, in order."""

from __future__ import annotations

import json
import os

from orderlake.sources.json_files import scan_json_array, scan_merged_pages


def test_merged_pages_round_trip(spark, scratch_dir):
    # Made-up merged-pages documents, plus a cut-off file and a non-array file.
    docs = {
        "a.json": [{"page": 1, "response": {"code": 0, "data": {"rowList": [{"x": "中"}]}}},
                   {"page": 2, "response": None}, {"page": 1, "response": {"code": 0}}],
        "b.json": [],
    }
    for name, doc in docs.items():
        with open(os.path.join(scratch_dir, name), "w", encoding="utf-8") as handle:
            json.dump(doc, handle, ensure_ascii=False, indent=2)
    with open(os.path.join(scratch_dir, "c.json"), "w") as handle:
        handle.write('[{"page": 1, "respo')
    with open(os.path.join(scratch_dir, "d.json"), "w") as handle:
        handle.write('{"page": 1}')
    rows = scan_merged_pages(spark, scratch_dir).collect()
    got = sorted((os.path.basename(r.source_file), r.pos, r.page,
                  json.loads(r.response) if r.response else None) for r in rows)
    want = [("a.json", i, e["page"], e["response"]) for i, e in enumerate(docs["a.json"])]
    assert got == want


def test_raw_elements_keep_any_shape(spark, scratch_dir):
    with open(os.path.join(scratch_dir, "x.json"), "w") as handle:
        handle.write('[1, "two", {"three": 3}, null, [4]]')
    rows = sorted(scan_json_array(spark, scratch_dir).collect(), key=lambda r: r.pos)
    assert [r.pos for r in rows] == [0, 1, 2, 3, 4]
