"""JSON column expressions built on Spark's VARIANT type.

A body is parsed once into a VARIANT; fields are then read by path without
re-parsing text. The JSON type of a value comes from ``schema_of_variant``,
which reports ``STRING``, an integral or fractional number type, ``BOOLEAN``,
``OBJECT<...>``, ``ARRAY<...>`` or ``VOID`` for a JSON null (and SQL NULL when
the field is absent).
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F


# Closes the array that a text is parsed in; no body holds it as an element.
_END = "end of text"


def parse_value(text: Column, opening: str = "") -> Column:
    """VARIANT of ``text`` when the whole of it is one JSON value that starts
    with the pattern ``opening``, else NULL.

    The parser stops after the first value and ignores what follows, so the
    text is parsed as the first of two array elements: it is whole exactly when
    the second one is found in its place. A name that an object repeats keeps
    its last value, which the session is told to allow.
    """
    SparkSession.active().conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    whole = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    items = F.when(text.rlike(r"^[ \t\r\n]*" + opening), F.try_variant_get(whole, "$", "array<variant>"))
    # A lambda over one element names the items, so they are computed once.
    return F.get(F.transform(F.array(items), lambda v: F.when(
        (F.size(v) == 2) & (F.try_variant_get(F.get(v, F.lit(1)), "$", "string") == _END),
        F.get(v, F.lit(0)))), F.lit(0))


def parse_object(text: Column) -> Column:
    """VARIANT of ``text`` when the whole of it is one JSON object, else NULL."""
    return parse_value(text, r"\{")


def get(v: Column, path: str, type_: str) -> Column:
    """Typed field at ``path``; NULL when absent, JSON null or not castable."""
    return F.try_variant_get(v, path, type_)


def fields(v: Column, shape: str) -> Column:
    """Struct of the named fields of a JSON object; NULL when ``v`` is not an object."""
    return F.try_variant_get(v, "$", shape)


def kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_json_object(v: Column) -> Column:
    """True when ``v`` is a JSON object (absent or JSON null give false)."""
    return F.coalesce(F.try_variant_get(v, "$", "struct<>").isNotNull(), F.lit(False))


def absent_or_null(v: Column) -> Column:
    return v.isNull() | F.is_variant_null(v)


def object_ok(v: Column) -> Column:
    return absent_or_null(v) | is_json_object(v)


def fits(v: Column, type_: str) -> Column:
    """An absent or null field, or one whose value the type can hold."""
    return absent_or_null(v) | get(v, "$", type_).isNotNull()


def as_array(v: Column) -> Column:
    """Elements of a JSON array as ``array<variant>``; NULL when not an array."""
    return F.try_variant_get(v, "$", "array<variant>")


def has_non_null_field(v: Column) -> Column:
    """True when ``v`` is a JSON object holding at least one non-null value."""
    members = F.try_variant_get(v, "$", "map<string,variant>")
    return F.coalesce(
        F.exists(F.map_values(members), lambda x: ~F.is_variant_null(x)), F.lit(False)
    )


def set_key(template: Column, key: str, value: Column) -> Column:
    """Compact JSON of the object ``template`` with ``key`` set to the string ``value``.

    The key is added when the template lacks it. Output keys come out in
    ascending order with no spaces, because a VARIANT object stores its keys
    sorted and ``to_json`` writes it compactly.
    """
    members = F.try_variant_get(F.parse_json(template), "$", "map<string,variant>")
    others = F.map_filter(members, lambda k, _v: k != F.lit(key))
    updated = F.map_concat(others, F.create_map(F.lit(key), value.cast("variant")))
    return F.to_json(F.to_variant_object(updated))
