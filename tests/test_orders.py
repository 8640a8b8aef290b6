"""Order tables against the plain-Python decoders, on the small and odd tables."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from conftest import table_rows, tables_dir
import brute
from orderlake.operators import orders as O
from orderlake.plans import from_tables as T
from orderlake.sources.captures import read_captures

FOLDERS = ["sf0.001", "odd"]


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple("" if x is None else str(x) for x in r))


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_slim_matches_plain_decoder(spark, folder):
    got = [tuple(r) for r in T.order_slim(spark, tables_dir(folder)).collect()]
    want = brute.order_slim(table_rows(folder, "page_captures"))
    assert _sorted(got) == _sorted(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_products_slim_matches_plain_decoder(spark, folder):
    got = [
        tuple(r[:10]) + ([tuple(s) for s in r[10]],)
        for r in T.products_slim(spark, tables_dir(folder)).collect()
    ]
    want = brute.products_slim(table_rows(folder, "page_captures"))
    assert _sorted(got) == _sorted(want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_order_ids_and_status_index(spark, folder):
    captures = table_rows(folder, "page_captures")
    ids = [tuple(r) for r in T.order_ids(spark, tables_dir(folder)).collect()]
    assert _sorted(ids) == _sorted(brute.order_ids(captures))
    index = [tuple(r) for r in T.status_index(spark, tables_dir(folder)).collect()]
    assert _sorted(index) == _sorted(brute.status_index(captures))


@pytest.mark.parametrize("folder", FOLDERS)
def test_quarantine_and_reconciliation(spark, folder):
    captures = table_rows(folder, "page_captures")
    rejects = T.quarantine_records(spark, tables_dir(folder))
    got = [(r.run_file, r.entry_pos, r.row_pos, r.reason) for r in rejects.collect()]
    assert _sorted(got) == _sorted(brute.quarantine(captures))
    # Every element is kept, rejected, or lacks an orderInfo object.
    counts = T.reconcile_counts(spark, tables_dir(folder)).collect()[0]
    elements = sum(1 for _ in brute.elements(captures))
    no_info = sum(1 for _, _, e in brute.elements(captures)
                  if isinstance(e, dict) and not isinstance(e.get("orderInfo"), dict))
    element_rejects = sum(1 for r in got if r[3] != "bad_json")
    assert counts.raw == elements
    assert counts.kept + element_rejects + no_info == elements
    assert counts.intact == (counts.raw == counts.kept)


def test_flatten_pages_keeps_order_json(spark):
    flat = T.flatten_pages(spark, tables_dir("sf0.001"))
    rows = flat.collect()
    captures = table_rows("sf0.001", "page_captures")
    assert len(rows) == sum(1 for _ in brute.orders(captures))
    for r in rows[:50]:
        assert json.loads(r.order_json)["orderInfo"].get("orderId") == r.order_id


def test_number_orders_is_gap_free_in_arrival_order(spark):
    numbered = T.number_orders(spark, tables_dir("sf0.01")).orderBy("seq").collect()
    assert [r.seq for r in numbered] == list(range(1, len(numbered) + 1))
    keys = [(r.run_file.encode(), r.entry_pos, r.row_pos) for r in numbered]
    assert keys == sorted(keys)


def test_number_orders_ignores_partitioning(spark):
    captures = read_captures(spark, tables_dir("sf0.001"))
    ids = O.order_ids(O.decoded_orders(captures))
    a = {tuple(r) for r in O.number_orders(ids).collect()}
    b = {tuple(r) for r in O.number_orders(ids.repartition(13)).collect()}
    assert a == b == {tuple(r) for r in T.number_orders(spark, tables_dir("sf0.001")).collect()}


def test_status_index_rules(spark, captures_of):
    # Made-up statuses covering the index rules: absent, empty object,
    # key only, blank name and value, trailing space, and an empty ID.
    rows = [
        {"orderInfo": {"orderId": "1"}},
        {"orderInfo": {"orderId": "2", "status": {}}},
        {"orderInfo": {"orderId": "3", "status": {"key": "K"}}},
        {"orderInfo": {"orderId": "4", "status": {"name": "", "key": ""}}},
        {"orderInfo": {"orderId": "5", "status": {"name": "交易成功 ", "key": "X"}}},
        {"orderInfo": {"orderId": "", "status": {"name": "A", "key": "A"}}},
    ]
    captures = captures_of([("f/a.json", 0, 1, 200, json.dumps({"code": 0, "data": {"rowList": rows}}))])
    index = O.status_index(O.decoded_orders(captures))
    got = sorted((r.order_id, r.status_name) for r in index.collect())
    assert got == [("3", "未知状态"), ("4", ""), ("5", "交易成功 ")]


def test_money_defaults_and_rounding(spark, captures_of):
    # Made-up prices: half-up rounding to cents, float noise, absent values.
    rows = [{"orderInfo": {"orderId": "1", "orderPrice": 0.125, "paidPrice": 12.300000000000001},
             "products": [{"price": 5}, {"price": 1.005, "amount": 0}]}]
    captures = captures_of([("f/a.json", 0, 1, 200, json.dumps({"code": 0, "data": {"rowList": rows}}))])
    decoded = O.decoded_orders(captures)
    slim = O.order_slim(decoded).collect()[0]
    assert str(slim.order_price) == "0.13" and str(slim.paid_price) == "12.30"
    assert str(slim.express_price) == "0.00" and slim.receiver == ""
    products = sorted(O.products_slim(decoded).collect(), key=lambda r: r.line_pos)
    assert [(str(p.price), p.amount) for p in products] == [("5.00", 1), ("1.01", 0)]
    assert products[0].spec_values == []


def test_order_detail_defaults(spark, captures_of):
    # Made-up order whose product has no amount: the detail reads 0 there.
    rows = [{"orderInfo": {"orderId": "9"}, "products": [{"uintPrice": 10, "price": 30}]}]
    captures = captures_of([("f/a.json", 0, 1, 200, json.dumps({"code": 0, "data": {"rowList": rows}}))])
    detail = O.order_detail(O.decoded_orders(captures)).collect()[0]
    assert detail.productNum == "0" and detail.expiredAt == "0"
    product = detail.products[0]
    assert (str(product.unitPrice), product.amount, str(product.totalPrice)) == ("10.00", 0, "30.00")


def test_no_python_udfs_in_decoding(spark):
    plan = T.order_lines(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_report_lines_decode_products_once(spark):
    """Leaving out orders without products must not run the decoder again."""
    plan = T.order_lines(spark, tables_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if "Filter" in line and "try_variant_get" in line]


def test_decoding_shuffles_only_when_asked_to(spark):
    def exchanges():
        plan = T.order_slim(spark, tables_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
        return [line for line in plan.splitlines() if "Exchange" in line]

    assert exchanges() == []
    spark.conf.set("spark.orderlake.decodePartitions", "4")
    try:
        assert len(exchanges()) == 1
    finally:
        spark.conf.unset("spark.orderlake.decodePartitions")


def test_status_histogram_sums_to_detail_rows(spark):
    folder = tables_dir("sf0.001")
    hist = T.status_histogram(spark, folder)
    total = hist.agg(F.sum("n")).collect()[0][0]
    assert total == T.order_detail(spark, folder).count()


def _mutations():
    """A valid made-up order and copies with one field changed, right or wrong."""
    import copy

    base = {
        "orderInfo": {
            "orderId": "1", "status": {"name": "n", "key": "k"}, "orderType": {"name": "t", "key": "T"},
            "deliverPattern": {"name": "d", "key": "D"}, "createdAt": "1", "paidAt": "0",
            "expiredAt": "0", "buyer": {"id": "b", "name": "B", "phone": "p"},
            "seller": {"id": "s", "name": "S", "phone": "q"}, "receiver": "r", "address": "a",
            "orderPrice": 10.5, "paidPrice": 10, "expressPrice": 0, "extra": {"x": [1, "y"]},
        },
        "products": [
            {"productId": "1", "productName": "p", "price": 5, "uintPrice": 5.5, "amount": 2,
             "specValues": [{"name": "n", "value": "v"}, None], "other": {"z": 1}},
            {"productName": "q", "price": 1.25, "specValues": []},
        ],
        "activeActions": [{"action": "A", "actionName": "a"}],
        "productNum": "2",
    }
    changes = [
        ("orderInfo.paidPrice", "10"), ("orderInfo.orderId", 1), ("orderInfo.status", "s"),
        ("orderInfo.status.name", 3), ("orderInfo.buyer.phone", [1]), ("orderInfo.seller", []),
        ("orderInfo.receiver", None), ("orderInfo.address", {"a": 1}), ("orderInfo.relatedId", True),
        ("products.1.price", "1.25"), ("products.0.amount", 1.5), ("products.0.amount", None),
        ("products.1.cover", 7), ("products.0.specValues", {"name": "n"}),
        ("products.0.specValues.0.value", 9), ("products.0.specValues.1", 5), ("products.1", None),
        ("products.1", "x"), ("products", {}), ("products", []), ("activeActions.0.action", 1),
        ("activeActions", [1]), ("productNum", 2), ("orderInfo.expressPrice", None),
        ("orderInfo.orderPrice", 1e3), ("products.0.uintPrice", -2), ("orderInfo.extra", 5),
        ("products.0.other", "ignored"),
    ]
    out = [base]
    for path, value in changes:
        order = copy.deepcopy(base)
        *parents, last = path.split(".")
        node = order
        for key in parents:
            node = node[int(key)] if isinstance(node, list) else node[key]
        if isinstance(node, list):
            node[int(last)] = value
        else:
            node[last] = value
        out.append(order)
    return out


def test_type_check_matches_plain_python(spark, captures_of):
    orders = _mutations()
    captures = captures_of([("f/a.json", 0, 1, 200,
                             json.dumps({"code": 0, "data": {"rowList": orders}}))])
    decoded = O.decoded_orders(captures).select("row_pos", "wrong_type").collect()
    got = {r.row_pos: r.wrong_type for r in decoded}
    want = {i: not brute.types_ok(json.loads(json.dumps(o), parse_float=Decimal))
            for i, o in enumerate(orders)}
    assert got == want
    assert sum(want.values()) > 15
