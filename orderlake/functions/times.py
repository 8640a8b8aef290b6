"""Epoch-seconds text to local wall-clock text, independent of the session zone.

Captured times are epoch seconds sent as text. They are rendered in an
explicit zone by adding the seconds to a TIMESTAMP_NTZ epoch and converting
UTC to the target zone; the session time zone never takes part, so results do
not change with ``spark.sql.session.timeZone`` (``date_format`` on an instant
would use it, and moves times inside daylight-saving gaps).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_TZ = "Asia/Shanghai"

# Largest epoch second that can still fall inside year 9999 in some zone
# (9999-12-31 23:59:59 UTC plus one day); anything above is out of range.
_MAX_EPOCH_SECONDS = 253402300799 + 86400


def _local_time(seconds: Column, tz: str) -> Column:
    """TIMESTAMP_NTZ wall-clock time in ``tz`` for epoch ``seconds`` (bigint)."""
    in_range = seconds.isNotNull() & (seconds <= F.lit(_MAX_EPOCH_SECONDS))
    epoch = F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00"))
    utc = F.timestamp_add("SECOND", F.when(in_range, seconds), epoch)
    local = F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)
    return F.when(F.year(local).between(1, 9999), local)


def _epoch_text(text: Column, tz: str) -> Column:
    """Wall-clock time for text that is all ASCII digits and in range, else null."""
    return _local_time(F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("bigint")), tz)


def epoch_text_to_date(text: Column, tz: str = DEFAULT_TZ) -> Column:
    """The date in ``tz`` of an all-digit epoch-seconds text, else null."""
    return _epoch_text(text, tz).cast("date")


def epoch_text_to_local(text: Column, tz: str = DEFAULT_TZ) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` in ``tz`` for an all-digit epoch-seconds text.

    Text that is not all ASCII digits, or whose year falls outside 1 to 9999
    (a millisecond value, say), is returned unchanged.
    """
    return F.coalesce(_epoch_text(text, tz).cast("string"), text)


def epoch_text_to_display(text: Column, tz: str = DEFAULT_TZ) -> Column:
    """Display time ``yyyy/M/d HH:mm:ss`` from the leading digits of ``text``.

    '' gives '未知时间'; text without leading digits, or whose time falls
    outside years 1 to 9999, gives 'Invalid Date'.
    """
    lead = F.regexp_extract(text, "^[0-9]+", 0)
    local = _local_time(F.when(lead != "", lead.try_cast("bigint")), tz)
    shown = F.concat(
        F.lpad(F.year(local).cast("string"), 4, "0"), F.lit("/"),
        F.month(local).cast("string"), F.lit("/"),
        F.dayofmonth(local).cast("string"), F.lit(" "),
        F.substring(local.cast("string"), 12, 8),
    )
    return (
        F.when(text == "", F.lit("未知时间"))
        .when(local.isNull(), F.lit("Invalid Date"))
        .otherwise(shown)
    )
