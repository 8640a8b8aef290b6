"""Filters, totals, facets and paging on hand-built slim orders and the odd tables."""

from __future__ import annotations

import random
import re
from decimal import Decimal

import pytest

from conftest import table_rows, tables_dir
import brute
from orderlake.operators import explore as X
from orderlake.plans import from_tables as T

SLIM = (
    "run_file string, entry_pos int, row_pos int, page int, order_id string, status_name string, "
    "status_key string, created_at string, buyer_name string, buyer_phone string, "
    "seller_name string, receiver string, address string, order_price decimal(18,2), "
    "paid_price decimal(18,2), express_price decimal(18,2)"
)


def _slim(spark, rows):
    """Slim orders from (run_file, entry_pos, row_pos, page, id, label, buyer, seller, paid)."""
    full = [(r[0], r[1], r[2], r[3], r[4], r[5], "", "", r[6], "", r[7], "", "",
             Decimal(0), Decimal(r[8]), Decimal(0)) for r in rows]
    return spark.createDataFrame(full, SLIM)


@pytest.fixture
def sample(spark):
    # Made-up buyers and sellers, including case, full-width space and '%'.
    return _slim(spark, [
        ("a/1.json", 0, 0, 1, "300", "交易成功", "Alice", "店铺A", "10.50"),
        ("a/1.json", 0, 1, 1, "299", "交易成功 ", "bob", "Shop%", "1.25"),
        ("a/1.json", 1, 0, 2, "298", "待买家付款", "ÁLVARO", "店铺B", "0"),
        ("b/2.json", 0, 0, 1, "300", "待买家收货", "　carol", "店铺A", "3"),
        ("b/2.json", 0, 1, 1, "", "", "", "", "0"),
    ])


def _ids(df):
    return sorted((r.run_file, r.entry_pos, r.row_pos) for r in df.collect())


def test_filter_status_is_exact(sample):
    assert len(_ids(X.filter_status(sample, "交易成功"))) == 1
    assert len(_ids(X.filter_status(sample, "交易成功 "))) == 1
    assert len(_ids(X.filter_status(sample, ""))) == 5
    assert len(_ids(X.filter_status(sample, None))) == 5


def test_search_is_literal_case_insensitive_and_trimmed(sample):
    assert _ids(X.search_orders(sample, " ALI ")) == [("a/1.json", 0, 0)]
    assert _ids(X.search_orders(sample, "　ali ")) == [("a/1.json", 0, 0)]
    assert _ids(X.search_orders(sample, "%")) == [("a/1.json", 0, 1)]
    assert len(_ids(X.search_orders(sample, " "))) == 5
    assert _ids(X.search_orders(sample, "álvaro")) == [("a/1.json", 1, 0)]
    assert _ids(X.search_orders(sample, "alvaro")) == []
    assert _ids(X.search_orders(sample, "299")) == [("a/1.json", 0, 1)]
    assert len(_ids(X.search_orders(sample, "店铺a"))) == 2


def test_filter_page_reads_numbers_loosely(sample):
    for text in ["1", " 1 ", "01", "1.0"]:
        assert len(_ids(X.filter_page(sample, text))) == 4
    assert _ids(X.filter_page(sample, "x")) == []
    assert len(_ids(X.filter_page(sample, ""))) == 5


def test_filter_orders_combines(sample):
    got = _ids(X.filter_orders(sample, "交易成功", "ali", "1"))
    assert got == [("a/1.json", 0, 0)]
    assert len(_ids(X.filter_orders(sample))) == 5


def test_order_totals(sample):
    row = X.order_totals(sample, 2).collect()[0]
    assert (row.order_count, row.display_pages, row.paid_total) == (5, 3, Decimal("14.75"))
    empty = X.order_totals(X.filter_status(sample, "none"), 30).collect()[0]
    assert (empty.order_count, empty.display_pages, empty.paid_total) == (0, 1, Decimal("0"))


def test_facets(sample):
    labels = [(r.position, r.status_name) for r in X.status_facet(sample).orderBy("position").collect()]
    assert labels == [(1, "交易成功"), (2, "交易成功 "), (3, "待买家付款"), (4, "待买家收货")]
    pages = [(r.position, r.page) for r in X.page_facet(sample).orderBy("position").collect()]
    assert pages == [(1, 1), (2, 2)]


@pytest.mark.parametrize("size", [1, 7, 30])
def test_every_page_holds_its_own_stretch_of_the_orders(spark, size):
    rng = random.Random(size)
    keys = [(f"a/{rng.randrange(9)}.json", k % 5, k) for k in range(60)]
    slim = spark.createDataFrame(keys, "run_file string, entry_pos int, row_pos int")
    want, pages = sorted(keys), -(-60 // size)
    for p in {1, 2, pages // 2 + 1, pages, pages + 1}:
        got = X.page_slice(slim, p, size).orderBy("display_pos").collect()
        assert [tuple(r)[1:4] for r in got] == want[(p - 1) * size:p * size]
        assert [r.display_pos for r in got] == list(range((p - 1) * size + 1, (p - 1) * size + 1 + len(got)))
        assert all((r.total_pages, r.has_prev, r.has_next) == (pages, p > 1, p < pages) for r in got)


def test_a_page_reads_its_own_archives_only(spark):
    slim = X.page_slice(T.order_slim(spark, tables_dir("sf0.001")), 2, 30)
    plan = slim._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PushedFilters: \[[^\]]*(In|EqualTo)\(run_file", plan)


def test_page_slice_windows(spark):
    rows = [("f/%03d.json" % (i // 10), i % 10, 0, 1, str(1000 - i), "x", "", "", "1") for i in range(61)]
    slim = _slim(spark, rows)
    first = X.page_slice(slim, 1).orderBy("display_pos").collect()
    assert [r.display_pos for r in first] == list(range(1, 31))
    assert (first[0].total_pages, first[0].has_prev, first[0].has_next) == (3, False, True)
    third = X.page_slice(slim, 3).collect()
    assert [(r.display_pos, r.order_id, r.has_next) for r in third] == [(61, "940", False)]
    assert X.page_slice(slim, 4).count() == 0
    with pytest.raises(ValueError):
        X.page_slice(slim, 0)


@pytest.mark.parametrize("page, kept", [
    ("3", True), (" 03.0 ", True), ("3.0000000001", False), ("3e0", True), ("1e99999", False), ("NaN", False),
    ("three", False)])
def test_page_is_read_exactly(spark, page, kept):
    slim = _slim(spark, [("a.json", 0, 0, 3, "1", "x", "", "", "1")])
    assert X.filter_page(slim, page).count() == int(kept)


def test_keyset_page_orders_ids_numerically(spark):
    rows = [
        ("a.json", 0, 0, 1, "99", "", "", "", "0"),
        ("a.json", 0, 1, 1, "100", "", "", "", "0"),
        ("a.json", 0, 2, 1, "100", "", "", "", "0"),
        ("a.json", 0, 3, 1, "98x", "", "", "", "0"),
        ("a.json", 0, 4, 1, "", "", "", "", "0"),
        ("a.json", 0, 5, 1, "7", "", "", "", "0"),
    ]
    slim = _slim(spark, rows)
    first = [(r.rank, r.order_id, r.row_pos) for r in X.keyset_page(slim, "", 2).collect()]
    assert sorted(first) == [(1, "100", 1), (2, "100", 2)]
    nxt = [(r.rank, r.order_id) for r in X.keyset_page(slim, "100", 2).collect()]
    assert sorted(nxt) == [(1, "99"), (2, "7")]


def test_keyset_page_on_odd_tables(spark):
    got = [(r.rank, r.order_id) for r in T.keyset_page(spark, tables_dir("odd"), None, 30).collect()]
    ids = [r[4] for r in brute.order_slim(table_rows("odd", "page_captures"))
           if r[4] and r[4].isascii() and r[4].isdigit()]
    ids.sort(key=lambda x: (len(x), x), reverse=True)
    assert [i for _, i in sorted(got)] == ids[:30]


def test_request_scope_from_tables(spark):
    folder = tables_dir("sf0.01")
    scope = [r for r in T.scan_request_captures(spark, folder).collect()
             if r.statuses or r.seller_ids][0]
    got = T.filter_order_scope(spark, folder, scope.statuses, scope.buyer_ids, scope.seller_ids)
    rows = table_rows("sf0.01", "page_captures")
    want = []
    for c, i, e, good in brute.orders(rows):
        if not good:
            continue
        info = e["orderInfo"]
        key = (info.get("status") or {}).get("key")
        buyer = (info.get("buyer") or {}).get("id")
        seller = (info.get("seller") or {}).get("id")
        if scope.statuses and key not in scope.statuses:
            continue
        if scope.buyer_ids and buyer not in scope.buyer_ids:
            continue
        if scope.seller_ids and seller not in scope.seller_ids:
            continue
        want.append((c["run_file"], c["entry_pos"], i))
    assert sorted((r.run_file, r.entry_pos, r.row_pos) for r in got.collect()) == sorted(want)


def test_browser_view_second_page(spark):
    from orderlake.operators import orders as O
    from orderlake.plans import jobs
    from orderlake.sources.captures import read_captures

    decoded = O.decoded_orders(read_captures(spark, tables_dir("sf0.01")))
    view = jobs.order_browser_view(decoded, label="待卖家发货", term=None, page="1", p=2, size=10)
    cards = view.cards.orderBy("display_pos").collect()
    slim = O.order_slim(decoded)
    chosen = X.filter_orders(slim, "待卖家发货", None, "1").orderBy(
        "run_file", "entry_pos", "row_pos").collect()
    assert [c.display_pos for c in cards] == list(range(11, 11 + len(cards)))
    assert [(c.run_file, c.entry_pos, c.row_pos) for c in cards] == [
        (r.run_file, r.entry_pos, r.row_pos) for r in chosen[10:20]]
    totals = view.totals.collect()[0]
    assert totals.order_count == len(chosen)
    assert view.status_facet.count() == X.status_facet(slim).count()


def test_search_on_odd_names_matches_python(spark):
    slim_rows = brute.order_slim(table_rows("odd", "page_captures"))
    slim = T.order_slim(spark, tables_dir("odd")).persist()
    names = sorted({r[8] for r in slim_rows if len(r[8].strip()) >= 2} |
                   {r[10] for r in slim_rows if len(r[10].strip()) >= 2})[:12]
    for name in names:
        core = name.strip()[:2]
        term = "\u3000" + core.upper() + "\u00a0"
        t = term.strip().lower()
        want = sorted((r[0], r[1], r[2]) for r in slim_rows
                      if t in r[4].lower() or t in r[8].lower() or t in r[10].lower())
        got = sorted((r.run_file, r.entry_pos, r.row_pos) for r in X.search_orders(slim, term).collect())
        assert got == want, term
    slim.unpersist()
