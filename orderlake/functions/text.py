"""Display text: placeholders, money, status classes, addresses, sizes, ratios."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "未知"
UNKNOWN_STATUS = "未知状态"
UNKNOWN_PRODUCT = "未知商品"

# Status key to the display class of an order card; every other key,
# including null, gets DEFAULT_STATUS_CLASS.
STATUS_CLASSES = {
    "WAIT_BUYER_CONFIRM_GOODS": "status-shipped",
    "TRADE_SUCCESS": "status-delivered",
    "TRADE_CLOSED": "status-cancelled",
    "REFUND": "status-refund",
}
DEFAULT_STATUS_CLASS = "status-wait"

ADDRESS_LIMIT = 50


def or_placeholder(text: Column, placeholder: str = UNKNOWN) -> Column:
    """``placeholder`` where ``text`` is '' or null, else ``text``."""
    return F.coalesce(F.nullif(text, F.lit("")), F.lit(placeholder))


def money_text(amount: Column) -> Column:
    """'¥' with comma thousands separators and no trailing decimal zeros."""
    return F.concat(F.lit("¥"), F.call_function("format_number", amount, F.lit("#,##0.##")))


def status_class(key: Column, classes: dict[str, str] | None = None,
                 default: str = DEFAULT_STATUS_CLASS) -> Column:
    mapping = STATUS_CLASSES if classes is None else classes
    pairs = [F.lit(x) for kv in mapping.items() for x in kv]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), key), F.lit(default))


def short_address(address: Column, limit: int = ADDRESS_LIMIT) -> Column:
    """'未知' for '', the first ``limit`` code points plus '...' when longer."""
    return (
        F.when(F.coalesce(address, F.lit("")) == "", F.lit(UNKNOWN))
        .when(F.length(address) > limit, F.concat(F.substring(address, 1, limit), F.lit("...")))
        .otherwise(address)
    )


def readable_size(size: Column) -> Column:
    """Bytes as B, KB, MB or GB with one decimal, base 1024, capped at GB.

    0 gives '0B' and a negative size stays in B. Rounding is half-even on the
    exact quotient, which is a dyadic fraction and so exact as a double.
    """
    b = size.cast("double")
    unit = (
        F.when(b < 1024, F.lit(0))
        .when(b < 1024.0 ** 2, F.lit(1))
        .when(b < 1024.0 ** 3, F.lit(2))
        .otherwise(F.lit(3))
    )
    scaled = b / F.pow(F.lit(1024.0), unit)
    names = F.array(F.lit("B"), F.lit("KB"), F.lit("MB"), F.lit("GB"))
    shown = F.concat(F.format_string("%.1f", F.bround(scaled, 1)), F.element_at(names, unit + 1))
    return F.when(size == 0, F.lit("0B")).otherwise(shown)


def percent(part: Column, whole: Column) -> Column:
    """part / whole x 100, rounded half-even to one decimal; null when whole is 0."""
    return F.bround(F.try_divide(part.cast("double") * 100.0, whole.cast("double")), 1)


def strip_unicode_space(text: str | None) -> str:
    """A search term without surrounding white space of any script."""
    return (text or "").strip()
