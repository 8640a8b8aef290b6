"""Logistics deduplication, enrichment, shipment resolution and merging."""

from __future__ import annotations

import json
from decimal import Decimal

from pyspark.sql import functions as F

from conftest import table_rows, tables_dir
from orderlake.operators import logistics as L
from orderlake.operators import orders as O
from orderlake.operators import reports as R
from orderlake.plans import from_tables as T
from orderlake.sources.tracking import scan_express_responses

LOGISTICS = "pos bigint, order_id string, express_no string, company_name string"
REPLIES = (
    "seq bigint, feed string, order_id string, requested_at timestamp, http_status int, body string"
)


def test_latest_logistics_last_row_wins_even_blank(spark):
    rows = [(1, "1", "A", "X"), (2, "1", "", ""), (3, "", "B", " Y"), (4, "2", "C", "Z")]
    latest = L.latest_logistics(spark.createDataFrame(rows, LOGISTICS))
    got = sorted(tuple(r) for r in latest.collect())
    assert got == [("", 3, "B", " Y"), ("1", 2, "", ""), ("2", 4, "C", "Z")]


def test_latest_logistics_on_odd_table(spark):
    rows = table_rows("odd", "logistics_results")
    want = {}
    for r in sorted(rows, key=lambda r: r["pos"]):
        want[r["order_id"] or ""] = (r["pos"], r["express_no"] or "", r["company_name"] or "")
    got = {r.order_id: (r.pos, r.express_no, r.company_name)
           for r in T.latest_logistics(spark, tables_dir("odd")).collect()}
    assert got == want


def test_enrich_never_multiplies_orders(spark):
    folder = tables_dir("odd")
    assert T.enrich_logistics(spark, folder).count() == T.order_slim(spark, folder).count()


def test_missing_logistics_table_gives_blank_tracking(spark, scratch_dir):
    from orderlake.sources.tracking import scan_logistics
    empty = scan_logistics(spark, scratch_dir)
    assert empty.count() == 0 and empty.columns == ["pos", "order_id", "express_no", "company_name"]


def test_order_lines_amounts_and_blank_tracking(spark, captures_of):
    # Made-up order: two products, one without amount; and an order without products.
    rows = [
        {"orderInfo": {"orderId": "1", "createdAt": "1700000000", "status": {"name": "S"}},
         "products": [{"productName": "p", "price": 10, "amount": 3}, {"price": 5}]},
        {"orderInfo": {"orderId": "2"}},
    ]
    captures = captures_of([("f/a.json", 0, 1, 200, json.dumps({"code": 0, "data": {"rowList": rows}}))])
    logistics = spark.createDataFrame([(1, "1", "A", "X"), (2, "1", "", "")], LOGISTICS)
    lines = R.order_lines(O.good_orders(O.decoded_orders(captures)), L.latest_logistics(logistics))
    got = sorted((r.line_pos, r.order_id, r.order_time, r.express_no, r.quantity, r.line_amount)
                 for r in lines.collect())
    assert got == [(0, "1", "2023-11-15 06:13:20", "", 3, Decimal("30.00")),
                   (1, "1", "2023-11-15 06:13:20", "", 1, Decimal("5.00"))]
    summary = R.export_summary(lines, logistics).collect()[0]
    assert (summary.line_count, summary.order_count, summary.logistics_keys) == (2, 1, 1)


def test_worklist_resolution_and_rate(spark, captures_of):
    # Made-up orders awaiting receipt and made-up tracking replies: two
    # parcels, none, bad JSON, and an order that was never asked about.
    wait = {"name": "待买家收货", "key": "WAIT_BUYER_CONFIRM_GOODS"}
    rows = [{"orderInfo": {"orderId": oid, "status": wait}} for oid in ["1", "2", "3", "4"]]
    rows.append({"orderInfo": {"orderId": "5", "status": {"name": "待买家收货 "}}})
    captures = captures_of([("f/a.json", 0, 1, 200, json.dumps({"code": 0, "data": {"rowList": rows}}))])
    two = {"code": "200", "data": [{"expressNo": "E1", "companyName": "C1"}, {"expressNo": "E2"}]}
    replies = spark.createDataFrame([
        (1, "f", "1", None, 200, json.dumps({"code": "200", "data": [{"expressNo": "OLD"}]})),
        (5, "f", "1", None, 200, json.dumps(two)),
        (2, "f", "2", None, 200, json.dumps({"code": "200", "data": []})),
        (3, "f", "3", None, 500, "<html>oops</html>"),
        (3, "f", "3", None, 500, "<html>oops</html>"),
    ], REPLIES)
    decoded = scan_express_responses(replies)
    assert sorted(r.parcel_count for r in decoded.collect()) == [0, 0, 0, 1, 2]
    worklist = L.shipment_worklist(O.status_index(O.decoded_orders(captures)))
    assert [(r.pos, r.order_id) for r in worklist.orderBy("pos").collect()] == [
        (0, "1"), (1, "2"), (2, "3"), (3, "4")]
    assert json.loads(worklist.orderBy("pos").first().body) == {
        "expressCompany": "", "expressNumber": "", "orderId": "1"}
    resolved = L.resolve_shipments(worklist, decoded)
    got = sorted((r.pos, r.express_no, r.company_name) for r in resolved.collect())
    assert got == [(0, "E1", "C1"), (1, "", ""), (2, "", ""), (3, "", "")]
    rate = L.shipment_success_rate(resolved).collect()[0]
    assert (rate.found, rate.total, rate.pct) == (1, 4, 25.0)


def test_success_rate_of_nothing_is_null(spark):
    empty = spark.createDataFrame([], "pos bigint, order_id string, express_no string, company_name string")
    rate = L.shipment_success_rate(empty).collect()[0]
    assert (rate.found, rate.total, rate.pct) == (0, 0, None)


def test_upsert_logistics_is_idempotent(spark):
    target = L.latest_logistics(spark.createDataFrame(
        [(1, "1", "A", "X"), (2, "2", "B", "Y")], LOGISTICS))
    batch = spark.createDataFrame([(0, "2", "", ""), (5, "3", "C", "Z"), (1, "3", "D", "W")], LOGISTICS)
    once = L.upsert_logistics(target, batch)
    twice = L.upsert_logistics(once, batch)
    want = [("1", "A", "X", False), ("2", "", "", True), ("3", "C", "Z", True)]
    assert sorted(tuple(r) for r in once.collect()) == want
    assert sorted(tuple(r) for r in twice.collect()) == want


def test_tracked_report_keeps_lines_of_plain_report(spark):
    folder = tables_dir("sf0.001")
    plain = T.order_lines(spark, folder).drop("express_no", "company_name")
    tracked = T.tracked_line_report(spark, folder).drop("express_no", "company_name")
    assert plain.exceptAll(tracked).count() == 0 and tracked.exceptAll(plain).count() == 0


def test_resolved_shipments_follow_latest_reply(spark):
    folder = tables_dir("odd")
    replies = table_rows("odd", "tracking_replies")
    latest = {}
    for r in replies:
        if r["order_id"] is None:
            continue
        if r["order_id"] not in latest or r["seq"] > latest[r["order_id"]]["seq"]:
            latest[r["order_id"]] = r
    for row in T.resolve_shipments(spark, folder).collect():
        reply = latest.get(row.order_id)
        want = ("", "")
        if reply is not None:
            try:
                doc = json.loads(reply["body"])
            except (TypeError, ValueError):
                doc = None
            data = doc.get("data") if isinstance(doc, dict) else None
            parcels = [p for p in data if isinstance(p, dict)] if isinstance(data, list) else []
            if parcels:
                want = (parcels[0].get("expressNo") or "", parcels[0].get("companyName") or "")
        assert (row.express_no, row.company_name) == want


def test_approximate_counts_stay_close(spark):
    folder = tables_dir("sf0.01")
    exact = T.export_summary(spark, folder).collect()[0]
    approx = T.approx_export_summary(spark, folder).collect()[0]
    assert approx.line_count == exact.line_count
    assert abs(approx.order_count - exact.order_count) <= 0.05 * exact.order_count
    assert abs(approx.logistics_keys - exact.logistics_keys) <= 0.05 * exact.logistics_keys
    per_feed = {r.feed: r.est for r in T.approx_distinct_order_ids(spark, folder).collect()}
    ids = T.order_ids(spark, folder).select("order_id").distinct().count()
    assert abs(per_feed[None] - ids) <= 0.05 * ids
    assert len(per_feed) == 1 + T.scan_run_archives(spark, folder).join(
        T.order_ids(spark, folder), ["run_file", "entry_pos"]).select(
        F.split("run_file", "/")[0]).distinct().count()
