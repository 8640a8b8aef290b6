"""Page-level jobs, archive scans, triage, request templates and progress."""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import functions as F

from conftest import table_rows, tables_dir
import brute
from orderlake.operators import pages as P
from orderlake.operators.gaps import capture_gaps
from orderlake.plans import from_tables as T
from orderlake.sources import progress as PR
from orderlake.sources import requests as RQ


def _page(ids):
    rows = [{"orderInfo": {"orderId": i}} for i in ids]
    return json.dumps({"code": 0, "data": {"rowList": rows}})


def test_merge_keeps_every_entry(spark):
    captures = table_rows("odd", "page_captures")
    want = sum(1 for c in captures if c["page"] is not None or c["body"] is not None)
    assert T.merge_pages(spark, tables_dir("odd")).count() == want


def test_page_cursors_and_run_summary(spark, captures_of):
    ids = [str(1000 - i) for i in range(60)]
    captures = captures_of([
        ("f/run_1.json", 0, 1, 200, _page(ids[:30])),
        ("f/run_1.json", 1, 2, 200, _page(ids[30:])),
        ("f/run_2.json", 0, 3, 200, _page([])),
    ])
    cursors = sorted((r.entry_pos, r.run_file, r.id_count, r.last_id, r.is_final)
                     for r in P.page_cursors(captures).collect())
    assert cursors == [(0, "f/run_1.json", 30, "971", False), (0, "f/run_2.json", 0, None, True),
                       (1, "f/run_1.json", 30, "941", False)]
    runs = {r.run_file: (r.pages, r.run_ids, r.total_ids, r.is_completed)
            for r in P.run_summary(captures).collect()}
    assert runs == {"f/run_1.json": (2, 60, 60, False), "f/run_2.json": (1, 0, 60, False)}


def test_page_cursors_match_plain_reading(spark):
    captures = table_rows("odd", "page_captures")
    want = sorted((c["run_file"], c["entry_pos"], len(ids), ids[-1] if ids else None)
                  for c, ids in brute.page_ids(captures))
    got = sorted((r.run_file, r.entry_pos, r.id_count, r.last_id)
                 for r in T.page_cursors(spark, tables_dir("odd")).collect())
    assert got == want


def test_classify_matches_plain_reading(spark):
    for folder in ["sf0.01", "odd"]:
        captures = table_rows(folder, "page_captures")
        want = sorted((c["run_file"], c["entry_pos"], brute.classify(c)) for c in captures)
        got = sorted((r.run_file, r.entry_pos, r.outcome)
                     for r in T.classify_responses(spark, tables_dir(folder)).collect())
        assert got == want


def test_archive_audit(spark):
    archives = spark.createDataFrame([
        ("f/b.json", "f", datetime(2026, 1, 1, 1), 10, 1, 1, "t", True),
        ("f/a.json", "f", datetime(2026, 1, 1, 2), 10, None, None, None, None),
        ("g/a.json", "g", datetime(2026, 1, 1, 3), 10, 1, 1, "t", True),
    ], "run_file string, feed string, landed_at timestamp, file_bytes bigint, total_pages int, "
       "total_order_ids bigint, summary_ts string, is_completed boolean")
    captures = spark.createDataFrame(
        [("f/a.json", "f", 0, 1, "t", 200, "{}"), ("f/a.json", "f", 1, 2, "t", 200, "{}")],
        "run_file string, feed string, entry_pos int, page int, fetched_at string, "
        "http_status int, body string")
    got = {r.run_file: (r.entries, r.cut_off, r.landed_late)
           for r in P.archive_audit(archives, captures).collect()}
    assert got == {"f/a.json": (2, True, True), "f/b.json": (0, False, False),
                   "g/a.json": (0, False, False)}


def test_scan_run_archives_ranks_files(spark):
    rows = T.scan_run_archives(spark, tables_dir("sf0.01")).collect()
    files = sorted({r.run_file for r in rows} | {r["run_file"] for r in table_rows("sf0.01", "run_archives")},
                   key=lambda f: f.encode())
    rank = {f: i + 1 for i, f in enumerate(files)}
    assert all(r.file_rank == rank[r.run_file] for r in rows)
    assert len(rows) == len(table_rows("sf0.01", "page_captures"))


def test_merge_summary_counts(spark):
    row = T.merge_summary(spark, tables_dir("odd")).collect()[0]
    captures = table_rows("odd", "page_captures")
    files = {c["run_file"] for c in captures} | {a["run_file"] for a in table_rows("odd", "run_archives")}
    ids = {e["orderInfo"]["orderId"] for _, _, e, _ in brute.orders(captures)
           if e["orderInfo"].get("orderId") is not None}
    assert (row.files, row.distinct_order_ids) == (len(files), len(ids))


def test_request_templates(spark):
    # Made-up request templates: hosts in several forms, a repeated header,
    # CRLF line ends, a value with colons and placeholder credentials.
    def template(host_line, crlf=False):
        lines = ["POST /orders/list HTTP/1.1"] + ([host_line] if host_line else []) + [
            "authorization: placeholder", "x-request-sign: placeholder", "Accept: a",
            "Accept: b", "x-when: 10:20:30", "", "{", '  "limit": 30,', '  "statusList": ["A"]', "}"]
        return ("\r\n" if crlf else "\n").join(lines)

    rows = [("t1", "f", template("host: api.x.test")), ("t2", "f", template("Host: x.test:443", True)),
            ("t3", "f", template("HOST: x.test")), ("t4", "f", template(None))]
    parsed = {r.capture_name: r for r in RQ.scan_request_captures(
        spark.createDataFrame(rows, "capture_name string, feed string, raw_text string")).collect()}
    assert parsed["t1"].url == "https://api.x.test/orders/list"
    assert parsed["t2"].url == "https://x.test:443/orders/list"
    assert parsed["t3"].url == "http://x.test/orders/list"
    assert (parsed["t4"].url, parsed["t4"].error) == (None, "missing_host")
    t1 = parsed["t1"]
    assert (t1.method, t1.query_limit, t1.statuses, t1.seller_ids) == ("POST", 30, ["A"], None)
    assert t1.headers == {"host": "api.x.test", "Accept": "b", "x-when": "10:20:30"}
    assert t1.body == '{"limit": 30,"statusList": ["A"]}'
    assert parsed["t2"].headers["x-when"] == "10:20:30"


def test_request_templates_on_tables(spark):
    rows = T.scan_request_captures(spark, tables_dir("odd")).collect()
    assert len(rows) == len(table_rows("odd", "request_captures"))
    for r in rows:
        assert (r.url is None) == (r.error == "missing_host")
        for name in r.headers or {}:
            assert name.lower() not in ("authorization", "cookie") and "sign" not in name.lower()


def test_scan_progress(spark):
    progress = spark.createDataFrame([
        ("a", datetime(2026, 1, 1), [str(i) for i in range(30)], 30, "29", False, "s"),
        ("a", datetime(2026, 1, 2), [str(i) for i in range(45)], 44, "44", True, "s"),
        ("b", datetime(2026, 1, 1), [], 0, None, False, "s"),
    ], "feed string, saved_at timestamp, order_ids array<string>, count bigint, last_id string, "
       "is_completed boolean, status string")
    got = {r.feed: (r.id_count, r.last_id, r.next_page, r.resume)
           for r in PR.scan_progress(progress).collect()}
    assert got == {"a": (45, "44", 2, True), "b": (0, None, 1, False)}


def test_running_totals_cross_ranges(spark):
    """A feed with nearly all rows, spread over several ranges of the order."""
    from orderlake.operators.sequence import running

    rows = [("hot", k, k % 7) for k in range(500)] + [("b", 1, 5), (None, 2, 3), (None, 1, 4), ("b", 0, None)]
    table = spark.createDataFrame(rows, "feed string, k int, n int").repartition(5)
    for total, plain in [("sum", sum), ("min", min), ("max", max)]:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        try:
            got = {(r.feed, r.k): r.t for r in running(table, "feed", F.asc("k"), "n", "t", total).collect()}
        finally:
            spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
        want = {}
        for feed, k, _ in rows:
            seen = [n for f, j, n in rows if f == feed and j <= k and n is not None]
            want[feed, k] = plain(seen) if seen else None
        assert got == want


def test_gaps_between_fetched_pages(spark, captures_of):
    refused = json.dumps({"errCode": "SIG.FAIL"})
    pages = [(0, refused), (1, refused), (3, _page(["9", "8", ""])), (4, None), (5, refused), (5, refused),
             (7, _page([""])), (8, _page([])), (11, refused), (12, refused)]
    captures = captures_of([("a/1.json", k, page, 405 if text == refused else 200, text)
                            for k, (page, text) in enumerate(pages)])
    whole = captures_of([("b/1.json", k, k + 1, 200, _page([str(k)])) for k in range(5)], feed="feed_b")
    got = sorted(map(tuple, capture_gaps(captures.union(whole)).collect()))
    assert got == [("feed_a", 1, 2, 1, None), ("feed_a", 4, 6, 3, "8"), ("feed_a", 9, 12, 2, "8")]
    assert capture_gaps(captures.where("false")).count() == 0
