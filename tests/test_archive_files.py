"""Run archives as their clients write them, with faults made up for the test."""

from __future__ import annotations

import json
import os

from orderlake.sources.archive_files import read_archive_files


def test_nothing_is_lost_without_a_reject(spark, scratch_dir):
    body = {"data": {"rowList": []}}
    files = {
        "a.json": {"responses": [{"page": 1, "response": body}, {"page": "two", "response": body}, {"page": 3e12, "response": body},
                                 {"page": None, "response": body}, {"response": body}, {"page": "6", "response": body}]},
        "b.json": {"summary": {}}, "c.json": {"responses": "none"}, "d.json": [1],
    }
    os.mkdir(f"{scratch_dir}/feed")
    for name, document in files.items():
        with open(f"{scratch_dir}/feed/{name}", "w") as out:
            json.dump(document, out)
    result = read_archive_files(spark, scratch_dir)
    assert [(r.run_file, r.entry_pos, r.page) for r in result.captures.orderBy("entry_pos").collect()] == [
        ("feed/a.json", k, page) for k, page in enumerate([1, None, None, None, None, 6])]
    assert sorted((os.path.basename(r.source_file), -1 if r.entry_pos is None else r.entry_pos, r.reason)
                  for r in result.rejects.collect()) == [
        ("a.json", 1, "bad_page"), ("a.json", 2, "bad_page"), ("b.json", -1, "no_responses"), ("c.json", -1, "no_responses"),
        ("d.json", -1, "not_json")]
