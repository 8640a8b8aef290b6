"""Streams stopped and restarted on one checkpoint end where the batch jobs do."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import tables_dir
from orderlake.operators import logistics as L
from orderlake.operators import orders as O
from orderlake.sources.captures import read_captures
from orderlake.sources.tracking import read_tracking_replies, scan_express_responses
from orderlake.streaming import ingest as I
from orderlake.streaming import state as SS

FOLDER = tables_dir("sf0.001")


def _rounds(spark, rounds=3):
    """Archive file names split into landing rounds, latest names first, so
    archives land after archives with later names."""
    files = sorted((r.run_file for r in read_captures(spark, FOLDER).select("run_file").distinct()
                    .collect()), reverse=True)
    return [files[i::rounds] for i in range(rounds)]


def _land(spark, landing, names):
    captures = read_captures(spark, FOLDER)
    captures.where(F.col("run_file").isin(names)).write.mode("append").json(landing)


def _same(a, b):
    return sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.collect()), key=repr)


def test_ingest_decodes_every_element_once(spark):
    """Leaving out what is no order must not run the decoder again."""
    plan = I.ingest_units(read_captures(spark, FOLDER))._jdf.queryExecution().optimizedPlan().toString()
    assert sum("schemaOfVariant" in line for line in plan.splitlines()) == 1


def test_ingest_of_an_empty_landing_folder_gives_typed_tables(spark, scratch_dir):
    landing, out = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "out")
    os.makedirs(landing)
    slim = I.incremental_ingest(spark, landing, os.path.join(scratch_dir, "ck"), out)
    assert slim.columns == O.slim_orders(O.decoded_orders(read_captures(spark, FOLDER))).columns
    assert slim.count() == 0 and I.ingested_rejects(spark, out).count() == 0


def test_progress_picks_latest_page_with_ids(spark, captures_of):
    import json
    ids = [str(900 - i) for i in range(60)]

    def page(chunk):
        return json.dumps({"code": 0, "data": {"rowList": [{"orderInfo": {"orderId": i}} for i in chunk]}})

    captures = captures_of([("f/r1.json", 0, 1, 200, page(ids[:30])),
                            ("f/r1.json", 1, 2, 200, page(ids[30:])),
                            ("f/r1.json", 2, 3, 200, page([]))])
    row = SS.progress_state(captures).collect()[0]
    assert (row.id_count, row.last_id, row.next_page, row.is_completed) == (60, ids[-1], 3, True)


def test_shipment_stream_keeps_largest_seq(spark, scratch_dir):
    replies = read_tracking_replies(spark, FOLDER)
    landing = os.path.join(scratch_dir, "landing")
    # Land newest replies first, so older ones arrive later and must not win.
    ordered = sorted(r.seq for r in replies.select("seq").distinct().collect())
    thirds = [ordered[i::3] for i in range(3)][::-1]
    for seqs in thirds:
        replies.where(F.col("seq").isin(seqs)).write.mode("append").json(landing)
        current = SS.streaming_shipment_resolution(spark, landing, os.path.join(scratch_dir, "ck"),
                                                   os.path.join(scratch_dir, "current"))
    want = L.latest_replies(scan_express_responses(replies))
    assert _same(current.select("order_id", "seq", "express_no", "company_name"), want)


def test_stream_results_match_sql(spark, scratch_dir):
    import duckdb

    con = duckdb.connect()
    for table in ["page_captures", "tracking_replies"]:
        con.execute(f"create view {table} as select * from '{FOLDER}/{table}.parquet'")
    landing = os.path.join(scratch_dir, "landing")
    _land(spark, landing, [n for names in _rounds(spark) for n in names])
    checks = [
        (SS.ingest_progress(spark, landing, os.path.join(scratch_dir, "c1"),
                            os.path.join(scratch_dir, "o1")), SS.INGEST_PROGRESS_SQL),
        (SS.streaming_status_statistics(spark, landing, os.path.join(scratch_dir, "c2"),
                                        os.path.join(scratch_dir, "o2")),
         SS.STREAMING_STATUS_STATISTICS_SQL),
        (SS.streaming_response_triage(spark, landing, os.path.join(scratch_dir, "c3"),
                                      os.path.join(scratch_dir, "o3")),
         SS.STREAMING_RESPONSE_TRIAGE_SQL),
    ]
    replies = os.path.join(scratch_dir, "replies")
    read_tracking_replies(spark, FOLDER).write.json(replies)
    checks.append((SS.streaming_shipment_resolution(spark, replies, os.path.join(scratch_dir, "c4"),
                                                    os.path.join(scratch_dir, "o4")),
                   SS.STREAMING_SHIPMENT_RESOLUTION_SQL))
    for got, sql in checks:
        want = sorted(map(tuple, con.execute(sql).fetchall()), key=repr)
        assert sorted(map(tuple, got.collect()), key=repr) == want
