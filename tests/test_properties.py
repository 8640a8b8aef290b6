"""Property checks of the column functions against plain Python, on many values at once."""

from __future__ import annotations

from datetime import datetime, timezone
from decimal import ROUND_HALF_EVEN, Decimal
from zoneinfo import ZoneInfo

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from orderlake.functions import text as T
from orderlake.functions.times import epoch_text_to_local

ZONES = ["Asia/Shanghai", "UTC", "America/New_York", "Asia/Kathmandu"]


def _local(seconds: int, zone: str) -> str:
    return datetime.fromtimestamp(seconds, timezone.utc).astimezone(ZoneInfo(zone)).strftime(
        "%Y-%m-%d %H:%M:%S")


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.integers(min_value=0, max_value=253_000_000_000), min_size=1, max_size=200),
       st.sampled_from(ZONES))
def test_epoch_seconds_match_zoneinfo(spark, seconds, zone):
    df = spark.createDataFrame([(str(s),) for s in seconds], "v string")
    got = [r.t for r in df.select(epoch_text_to_local(F.col("v"), zone).alias("t")).collect()]
    assert got == [_local(s, zone) for s in seconds]


def _readable(size: int) -> str:
    if size == 0:
        return "0B"
    value, unit = float(size), 0
    while abs(value) >= 1024 and unit < 3 and value > 0:
        value /= 1024
        unit += 1
    rounded = Decimal(value).quantize(Decimal("0.1"), ROUND_HALF_EVEN)
    return f"{rounded}{['B', 'KB', 'MB', 'GB'][unit]}"


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.integers(min_value=-(2 ** 40), max_value=2 ** 45), min_size=1, max_size=200))
def test_readable_size_matches_python(spark, sizes):
    df = spark.createDataFrame([(s,) for s in sizes], "v bigint")
    got = [r.t for r in df.select(T.readable_size(F.col("v")).alias("t")).collect()]
    assert got == [_readable(s) for s in sizes]


@settings(max_examples=5, deadline=None, database=None)
@given(st.lists(st.decimals(min_value=Decimal("-1e12"), max_value=Decimal("1e12"), places=2,
                            allow_nan=False, allow_infinity=False), min_size=1, max_size=200))
def test_money_text_matches_python(spark, amounts):
    df = spark.createDataFrame([(a,) for a in amounts], "v decimal(18,2)")
    got = [r.t for r in df.select(T.money_text(F.col("v")).alias("t")).collect()]

    def shown(a: Decimal) -> str:
        body = f"{a:,.2f}".rstrip("0").rstrip(".")
        return "¥" + ("0" if body in ("", "-0") else body)

    assert got == [shown(a) for a in amounts]
