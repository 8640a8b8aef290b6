"""Column functions on hand-built values, including odd ones."""

from __future__ import annotations

import json
from datetime import datetime, timezone
from decimal import Decimal
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql import functions as F

from orderlake.functions import json as J
from orderlake.functions import text as T
from orderlake.functions.times import epoch_text_to_display, epoch_text_to_local


def _one_column(spark, values, kind="string"):
    return spark.createDataFrame([(v,) for v in values], f"v {kind}")


def test_epoch_to_local_time(spark):
    values = ["1700000000", "0", "", "abc", "1700000000000", " 1700000000", "99999999999999999999",
              "1700000000\n"]
    df = _one_column(spark, values).select(epoch_text_to_local(F.col("v")).alias("t"))
    assert [r.t for r in df.collect()] == [
        "2023-11-15 06:13:20", "1970-01-01 08:00:00", "", "abc", "1700000000000",
        " 1700000000", "99999999999999999999", "1700000000\n",
    ]


def test_epoch_to_local_time_ignores_session_zone(spark):
    # The session runs in New York time; results follow the zone asked for.
    # 1988-04-09 18:30 UTC falls right after Shanghai's daylight-saving jump.
    seconds = int(datetime(1988, 4, 9, 18, 30, tzinfo=timezone.utc).timestamp())
    df = _one_column(spark, [str(seconds)]).select(
        epoch_text_to_local(F.col("v")).alias("shanghai"),
        epoch_text_to_local(F.col("v"), "UTC").alias("utc"),
    )
    row = df.collect()[0]
    shown = "%Y-%m-%d %H:%M:%S"
    assert row.utc == "1988-04-09 18:30:00"
    assert row.shanghai == datetime.fromtimestamp(seconds, ZoneInfo("Asia/Shanghai")).strftime(shown)


def test_epoch_to_display_time(spark):
    values = ["1700000000x", "", "abc", "1700000000000", "0"]
    df = _one_column(spark, values).select(epoch_text_to_display(F.col("v")).alias("t"))
    assert [r.t for r in df.collect()] == [
        "2023/11/15 06:13:20", "未知时间", "Invalid Date", "Invalid Date", "1970/1/1 08:00:00",
    ]


def test_money_text(spark):
    values = [Decimal(x) for x in ["1234.50", "0", "5", "-1234567.01", "0.10"]]
    df = _one_column(spark, values, "decimal(18,2)")
    got = [r.t for r in df.select(T.money_text(F.col("v")).alias("t")).collect()]
    assert got == ["¥1,234.5", "¥0", "¥5", "¥-1,234,567.01", "¥0.1"]


def test_readable_size(spark):
    df = _one_column(spark, [0, 1023, 1280, 2 ** 40, -2048, 1024 ** 2 * 3 // 2], "bigint")
    got = [r.t for r in df.select(T.readable_size(F.col("v")).alias("t")).collect()]
    assert got == ["0B", "1023.0B", "1.2KB", "1024.0GB", "-2048.0B", "1.5MB"]


def test_percent_rounds_half_even_and_nulls_on_zero(spark):
    df = spark.createDataFrame([(1, 3), (0, 0), (1, 8)], "a bigint, b bigint")
    got = [r.p for r in df.select(T.percent(F.col("a"), F.col("b")).alias("p")).collect()]
    assert got == [33.3, None, 12.5]


def test_short_address_counts_code_points(spark):
    fifty = "路" * 49 + "😀"
    df = _one_column(spark, [fifty, fifty + "号", "", "x"])
    got = [r.t for r in df.select(T.short_address(F.col("v")).alias("t")).collect()]
    assert got == [fifty, fifty + "...", "未知", "x"]


def test_status_class_defaults(spark):
    df = _one_column(spark, ["WAIT_BUYER_CONFIRM_GOODS", "BUYER_CONFIRM_GOODS", None, "REFUND"])
    got = [r.c for r in df.select(T.status_class(F.col("v")).alias("c")).collect()]
    assert got == ["status-shipped", "status-wait", "status-wait", "status-refund"]


def test_set_key_sorts_and_adds(spark):
    df = spark.createDataFrame(
        [('{"orderId":"","expressNumber":"","expressCompany":""}', "123"),
         ('{"b":[1,2]}', 'x"y')], "t string, id string")
    got = [r.j for r in df.select(J.set_key(F.col("t"), "orderId", F.col("id")).alias("j")).collect()]
    assert got[0] == '{"expressCompany":"","expressNumber":"","orderId":"123"}'
    assert json.loads(got[1]) == {"b": [1, 2], "orderId": 'x"y'}


@pytest.mark.parametrize("text, value", [
    ('{"a":1}', 1), (' \n{"a":1}\t', 1), ('{"a":1,"a":2}', 2), ('{"a":1} xyz', None), ('{"a":1}{"a":2}', None),
    ('{"a":1},{"a":2}', None), ('{"a":1}]', None), ('{"a":1},2] x', None), ('{"a":1', None), ("[1]", None),
    ("1", None), ("", None), (None, None)])
def test_only_whole_objects_parse(spark, text, value):
    doc = J.parse_object(F.col("t"))
    row = spark.createDataFrame([(text,)], "t string").select(
        doc.isNotNull().alias("whole"), J.get(doc, "$.a", "int").alias("a")).first()
    assert (row.whole, row.a) == (value is not None, value)


def test_values_that_a_type_cannot_hold_are_not_absent(spark):
    doc = '{"big":1e17,"small":2.5,"many":3000000000,"none":null}'
    v = F.parse_json("t")
    row = spark.createDataFrame([(doc,)], "t string").select(*(
        J.fits(J.get(v, "$." + k, "variant"), t).alias(k) for k, t in [
            ("big", "decimal(18,2)"), ("small", "decimal(18,2)"), ("many", "int"), ("none", "int"), ("gone", "int")]
    )).first()
    assert row.asDict() == {"big": False, "small": True, "many": False, "none": True, "gone": True}
