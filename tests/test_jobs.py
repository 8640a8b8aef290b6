"""Jobs that write outputs: files on disk read back and compared with the tables."""

from __future__ import annotations

import csv
import glob
import json
import os

from pyspark.sql import functions as F

from conftest import tables_dir
from orderlake import schemas as S
from orderlake.operators import current as C
from orderlake.operators import orders as O
from orderlake.plans import jobs
from orderlake.sinks import writers as W
from orderlake.sources.captures import read_captures
from orderlake.sources.tables import read_table
from orderlake.sources.tracking import read_tracking_replies, scan_logistics

FOLDER = tables_dir("sf0.001")


def _lines(folder: str, pattern: str) -> list[str]:
    out = []
    for path in sorted(glob.glob(os.path.join(folder, pattern))):
        with open(path, encoding="utf-8") as handle:
            out.extend(handle.read().splitlines())
    return out


def test_line_item_report_csv(spark, scratch_dir):
    report = jobs.line_item_report(spark, read_captures(spark, FOLDER),
                                   scan_logistics(spark, FOLDER), scratch_dir)
    files = sorted(glob.glob(os.path.join(report.csv_dir, "*.csv")))
    rows = []
    for path in files:
        with open(path, encoding="utf-8", newline="") as handle:
            reader = csv.reader(handle)
            assert next(reader) == ["订单编号", "下单日期", "状态", "快递单号", "快递公司", "商品名称",
                                    "数量", "单价", "金额"]
            rows.extend(reader)
    lines = report.lines.orderBy("run_file", "entry_pos", "row_pos", "line_pos").collect()
    assert [r[0] for r in rows] == [r.order_id for r in lines]
    assert [r[5] for r in rows] == [r.product_name for r in lines]
    summary = report.summary.collect()[0]
    assert summary.line_count == len(lines)


def test_report_files_hold_at_most_a_sheet(spark, scratch_dir):
    df = spark.range(25).select(F.col("id").cast("string").alias("a"), F.lit(" x ").alias("b"))
    out = os.path.join(scratch_dir, "report")
    W.write_report(df, ["a", "b"], ["A", "B"], out, order=["a"], max_rows=10)
    sizes = [len(_lines(out, os.path.basename(p))) - 1 for p in glob.glob(os.path.join(out, "*.csv"))]
    assert sum(sizes) == 25 and max(sizes) <= 10
    assert all(line.endswith(" x ") for line in _lines(out, "*.csv")[1:2])


def test_order_id_export_lines_and_manifest(spark, scratch_dir):
    export = jobs.order_id_export(spark, read_captures(spark, FOLDER), scratch_dir, "2026-01-01T00:00:00")
    written = _lines(os.path.join(scratch_dir, "ids"), "part-*")
    numbered = export.ids.orderBy("seq").collect()
    assert written == [r.order_id for r in numbered]
    manifest = export.manifest.collect()[0]
    assert (manifest["count"], manifest["run_time"]) == (len(written), "2026-01-01T00:00:00")


def test_status_document_round_trip(spark, scratch_dir):
    build = jobs.status_index_build(spark, read_captures(spark, FOLDER), scratch_dir)
    back = jobs.read_status_document(spark, build.document_dir).orderBy("pos").collect()
    index = build.index.orderBy(*S.ARRIVAL).collect()
    assert [(r.pos, r.order_id, r.status_name) for r in back] == [
        (i, r.order_id, r.status_name) for i, r in enumerate(index)]
    summary = json.loads(_lines(os.path.join(build.document_dir, "summary"), "part-*")[0])
    assert summary["total_orders"] == len(index)
    assert sum(summary["status_statistics"].values()) == len(index)


def test_shipment_lookup_writes_results_in_order(spark, scratch_dir):
    lookup = jobs.shipment_lookup(spark, read_captures(spark, FOLDER),
                                  read_tracking_replies(spark, FOLDER), scratch_dir)
    written = [json.loads(x) for x in _lines(os.path.join(scratch_dir, "logistics_results"), "part-*")]
    resolved = lookup.resolved.orderBy("pos").collect()
    assert [(w["order_id"], w["express_no"], w["company_name"]) for w in written] == [
        (r.order_id, r.express_no, r.company_name) for r in resolved]
    assert len(written) == lookup.worklist.count()
    rate = lookup.success_rate.collect()[0]
    assert rate.total == len(written)
    assert rate.found == sum(1 for w in written if w["express_no"])


def test_slim_build_reconciles_and_measures(spark, scratch_dir):
    captures = read_captures(spark, FOLDER)
    build = jobs.slim_orders_build(spark, captures, read_table(spark, FOLDER, "run_archives"),
                                   scratch_dir)
    assert build.slim.count() == O.order_slim(O.decoded_orders(captures)).count()
    reconcile = build.reconcile.collect()[0]
    assert reconcile["kept"] == build.slim.count()
    size = build.size.collect()[0]
    written = sum(os.path.getsize(p) for p in glob.glob(os.path.join(scratch_dir, "slim", "*.parquet")))
    assert size["after_bytes"] == written
    assert size["saved_bytes"] == size["before_bytes"] - written
    none = read_table(spark, FOLDER, "run_archives").limit(0)
    empty = jobs.slim_orders_build(spark, captures.limit(0), none, os.path.join(scratch_dir, "empty"))
    assert [r.saved_pct for r in empty.size.collect()] == [None] and empty.slim.count() == 0


def test_ids_with_line_breaks_fill_one_line_each(spark, scratch_dir, captures_of):
    # Made-up IDs with a line break and a backslash.
    body = json.dumps({"data": {"rowList": [{"orderInfo": {"orderId": i}} for i in ("1\n2", "a\\b", "")]}})
    export = jobs.order_id_export(spark, captures_of([("f/a.json", 0, 1, 200, body)]), scratch_dir)
    assert _lines(os.path.join(scratch_dir, "ids"), "part-*") == ["1\\n2", "a\\\\b", ""]
    assert export.manifest.first()["count"] == 3


def test_capture_merge_summary(spark, scratch_dir):
    merged = jobs.capture_merge(spark, read_captures(spark, FOLDER),
                                read_table(spark, FOLDER, "run_archives"), scratch_dir)
    summary = merged.summary.collect()[0]
    assert summary["entries"] == merged.pages.count()


def test_current_orders_merge_is_order_free(spark):
    good = O.good_orders(O.decoded_orders(read_captures(spark, tables_dir("sf0.01")))) \
        .select(*S.SLIM_ORDER_COLUMNS, "fetched_at").persist()
    full = {tuple(r) for r in C.merge_current_orders(None, good).collect()}
    files = sorted(r.run_file for r in good.select("run_file").distinct().collect())
    current = None
    for name in reversed(files):
        current = C.merge_current_orders(current, good.where(F.col("run_file") == name))
        current = current.checkpoint(eager=True)
    assert {tuple(r) for r in current.collect()} == full
    good.unpersist()


def test_files_on_disk_become_a_report(spark, scratch_dir):
    # Made-up archives: a whole one, one cut off in the middle and one without responses.
    order = {"orderInfo": {"orderId": "7", "createdAt": "0", "status": {"name": "已发货"}},
             "products": [{"productName": "cup", "price": 2.5, "amount": 2}]}
    whole = json.dumps({"summary": {}, "responses": [
        {"timestamp": "2026-01-01T00:00:00", "response": {"code": 0}},
        {"page": 1, "timestamp": "2026-01-01T00:00:01", "response": {"code": 0, "data": {"rowList": [order]}}}]})
    os.makedirs(os.path.join(scratch_dir, "in", "feed_a"))
    for name, text in [("a.json", whole), ("b.json", whole[:len(whole) // 2]), ("c.json", '{"summary": {}}')]:
        with open(os.path.join(scratch_dir, "in", "feed_a", name), "w", encoding="utf-8") as handle:
            handle.write(text)
    found = os.path.join(scratch_dir, "found.json")
    with open(found, "w", encoding="utf-8") as handle:
        json.dump({"results": [{"orderId": "7", "expressNo": "1"}, {"orderId": "7", "expressNo": "2"}]}, handle)
    report = jobs.report_from_files(spark, os.path.join(scratch_dir, "in"), found, os.path.join(scratch_dir, "out"))
    line = report.lines.collect()
    assert [(r.run_file, r.entry_pos, r.order_id, r.express_no, float(r.line_amount)) for r in line] == [
        ("feed_a/a.json", 1, "7", "2", 5.0)]
    rejects = spark.read.parquet(os.path.join(scratch_dir, "out", "rejects")).collect()
    assert sorted((os.path.basename(r.source_file), r.reason) for r in rejects) == [("b.json", "not_json"), ("c.json", "no_responses")]
    assert len(_lines(report.csv_dir, "*.csv")) == 2
    alone = jobs.report_from_files(spark, os.path.join(scratch_dir, "in"), None, os.path.join(scratch_dir, "alone"))
    assert [r.express_no for r in alone.lines.collect()] == [""]


def test_merges_into_stored_orders_are_safe_to_repeat(spark, scratch_dir):
    captures = read_captures(spark, FOLDER)
    full = jobs.current_orders_merge(spark, captures, f"{scratch_dir}/full")
    names = sorted(r.run_file for r in captures.select("run_file").distinct().collect())
    late = F.col("run_file").isin(names[::2])
    stored = f"{scratch_dir}/stored"
    for batch in [captures.where(late), captures.where(~late), captures.where(late)]:
        merged = jobs.current_orders_merge(spark, batch, stored)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, full.collect()))
    assert jobs.current_orders_table(spark, stored).beside("run_file string").count() == len(names)


def test_merged_logistics_keep_the_newest_results(spark, scratch_dir):
    # Made-up lookup results; the newest one of order b is blank.
    stored = spark.createDataFrame([("a", "1", "x"), ("b", "2", "y")], "order_id string, express_no string, company_name string")
    batch = spark.createDataFrame([(0, "b", "3", "z"), (1, "b", "", ""), (2, "c", "4", "w")],
                                  "pos long, order_id string, express_no string, company_name string")
    once = jobs.logistics_merge(spark, batch, f"{scratch_dir}/table", stored)
    files = set(once.inputFiles())
    twice = jobs.logistics_merge(spark, batch, f"{scratch_dir}/table", stored)
    want = [("a", "1", "x", False), ("b", "", "", True), ("c", "4", "w", True)]
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect())) == want
    assert set(twice.inputFiles()) == files


def test_report_round_trips_odd_text(spark, scratch_dir):
    # Made-up product names with separators, quotes, line breaks and padding.
    names = ['a,b', 'say "hi"', "two\nlines", "  padded  ", "　全角　", "😀", ""]
    df = spark.createDataFrame([(str(i), n) for i, n in enumerate(names)], "k string, name string")
    out = os.path.join(scratch_dir, "report")
    W.write_report(df, ["k", "name"], ["编号", "名称"], out, order=["k"])
    rows = []
    for path in sorted(glob.glob(os.path.join(out, "*.csv"))):
        with open(path, encoding="utf-8", newline="") as handle:
            reader = csv.reader(handle)
            assert next(reader) == ["编号", "名称"]
            rows.extend(reader)
    assert sorted((int(k), n) for k, n in rows) == [(i, n if n else "") for i, n in enumerate(names)]
