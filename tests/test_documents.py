"""Jobs over single documents: orders of response documents, and slim order
documents loaded into the slim order table."""

from __future__ import annotations

import json
import os
from collections import Counter
from decimal import Decimal

import pytest

from brute import elements, types_ok
from conftest import table_rows, tables_dir
from orderlake.operators import explore
from orderlake.operators.display import order_display
from orderlake.operators.orders import order_slim
from orderlake.operators.reports import order_lines
from orderlake.plans import jobs
from orderlake.sources.captures import read_captures


def plain_extract(captures):
    """Message, number of orders and orders per status of each document with a list."""
    out = {}
    for capture, _, element in elements(captures, require_page=False):
        message = json.loads(capture["body"]).get("message") or ""
        _, counts = out.setdefault((capture["run_file"], capture["entry_pos"]), (message, Counter()))
        if isinstance(element, dict):
            info = {} if element.get("orderInfo") is None else element["orderInfo"]
            if isinstance(info, dict) and types_ok(element | {"orderInfo": info}):
                counts[(info.get("status") or {}).get("name") or ""] += 1
    return {key: (message, counts.total(), dict(counts)) for key, (message, counts) in out.items()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_response_documents_equal_a_plain_reading(spark, scratch_dir, folder):
    captures = [c for c in table_rows(folder, "page_captures") if c["body"] is not None]
    result = jobs.response_extract(spark, read_captures(spark, tables_dir(folder)), f"{scratch_dir}/out", run_time="now")
    rows = result.summary.collect()
    want = plain_extract(captures)
    assert {(r.run_file, r.entry_pos): (r.message, r.total_orders, r.status_counts) for r in rows} == want and len(rows) == len(want)
    assert result.orders.count() == sum(n for _, n, _ in want.values())
    assert {r.extracted_at for r in rows} == {"now"}


def test_single_responses(spark, captures_of, scratch_dir):
    # Made-up responses: an order without orderInfo, bad elements, no list, cut off.
    listed = {"message": "hi", "data": {"rowList": [
        {"orderInfo": {"orderId": "1", "status": {"name": "new"}}}, {"products": []}, {"orderInfo": None}, 5,
        {"orderInfo": "text"}, {"orderInfo": {"orderId": 7}}, {"products": [{"amount": "2"}]}]}}
    bad = {"code": 1, "data": {"rowList": ["x", None]}}
    bodies = [json.dumps(listed), json.dumps(bad), '{"data": {"rowList": []}}', '{"data": {"ro', "[1]", None]
    captures = captures_of([("f/a.json", k, None, 500, body) for k, body in enumerate(bodies)])
    result = jobs.response_extract(spark, captures, f"{scratch_dir}/out")
    assert sorted((r.entry_pos, r.message, r.total_orders, r.status_counts) for r in result.summary.collect()) == [
        (0, "hi", 3, {"new": 1, "": 2}), (1, "", 0, {})]
    assert sorted((r.entry_pos, -1 if r.row_pos is None else r.row_pos, r.reason) for r in result.rejects.collect()) == [
        (0, 3, "not_object"), (0, 4, "wrong_type"), (0, 5, "wrong_type"), (0, 6, "wrong_type"),
        (1, 0, "not_object"), (1, 1, "not_object"), (3, -1, "bad_json"), (4, -1, "bad_json")]


def test_slim_documents_feed_filters_display_and_report(spark, scratch_dir):
    # Made-up orders.
    order = {"page": 2, "orderInfo": {"orderId": "12", "status": {"name": "paid", "key": "P"}, "buyer": {"name": " Ann "},
                                      "createdAt": "1700000000", "paidPrice": 19.9},
             "products": [{"productName": "tea", "price": 9.95, "amount": 2}]}
    documents = {"a.json": [order, {"orderInfo": {"orderId": 3}}, {"page": 1}, 4], "b.json": [{"orderInfo": {}}], "c.json": {"no": "array"}}
    os.mkdir(f"{scratch_dir}/in")
    for name, document in documents.items():
        with open(f"{scratch_dir}/in/{name}", "w", encoding="utf-8") as out:
            json.dump(document, out, indent=1)
    loaded = jobs.slim_documents_load(spark, f"{scratch_dir}/in", f"{scratch_dir}/out")
    assert sorted((r.run_file, r.row_pos, r.page, r.order_id, r.buyer_name, r.paid_price) for r in loaded.slim.collect()) == [
        ("a.json", 0, 2, "12", " Ann ", Decimal("19.90")), ("b.json", 0, None, "", "", Decimal("0.00"))]
    assert sorted((r.run_file, r.row_pos or 0, r.reason) for r in loaded.rejects.collect()) == [
        ("a.json", 1, "wrong_type"), ("a.json", 2, "not_order"), ("a.json", 3, "not_object"), ("c.json", 0, "not_array")]
    found = explore.filter_orders(loaded.slim, "paid", "ann", "2")
    assert [r.order_id_text for r in order_display(found).collect()] == ["12"]
    latest = spark.createDataFrame([("12", "SF1", "Fast")], "order_id string, express_no string, company_name string")
    line = order_lines(found, latest).first()
    assert (line.express_no, line.quantity, line.unit_price, line.line_amount) == ("SF1", 2, Decimal("9.95"), Decimal("19.90"))
