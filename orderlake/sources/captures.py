"""Decoding captured order-list responses into order elements and typed orders.

A capture entry's body is parsed once into a VARIANT. Its ``data.rowList`` is
exploded with positions, and each element is checked and decoded by path.
Every step is a projection or a generate, one body per row, so decoding
scales with the number of capture entries and needs no shuffle, unless the
session asks for one (see ``SPREAD_KEY``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas as S
from orderlake.functions import json as J
from orderlake.sources.tables import read_table

PAGE_COLUMNS = ["run_file", "feed", "entry_pos", "page", "fetched_at", "http_status"]


#: Session setting: over how many partitions captures are spread as they are
#: read. Unset, entries are decoded where they are scanned. Set it when a few
#: large row groups leave most of a cluster idle.
SPREAD_KEY = "spark.orderlake.decodePartitions"


def read_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    captures = read_table(spark, tables_dir, "page_captures")
    partitions = spark.conf.get(SPREAD_KEY, None)
    return captures.repartition(int(partitions), "run_file", "entry_pos") if partitions else captures


def parse_pages(captures: DataFrame) -> DataFrame:
    """Capture entries with ``doc`` (the body as a JSON object, else null) and
    ``row_list`` (``data.rowList`` as an array of VARIANT, else null)."""
    return (
        captures.withColumn("doc", J.parse_object(F.col("body")))
        .withColumn("row_list", J.get(F.col("doc"), "$.data.rowList", "array<variant>"))
    )


def order_elements(captures: DataFrame, require_page: bool = True) -> DataFrame:
    """One row per element of every parsed order list, with ``row_pos`` its index.

    With ``require_page`` only entries that carry a capture page number count,
    which is what the order tables are built from; response-level scans pass
    False to see every parsed list.
    """
    pages = captures.where(F.col("page").isNotNull()) if require_page else captures
    # The outer explode keeps entries without a list as one null row, dropped
    # right after it. A plain explode would make Spark infer a non-empty-list
    # filter below the projection and parse every body twice.
    return parse_pages(pages).select(
        *PAGE_COLUMNS, "doc", F.posexplode_outer("row_list").alias("row_pos", "element")
    ).where(F.col("row_pos").isNotNull())


def _text(v: Column) -> Column:
    return J.get(v, "$", "string")


def _money(v: Column) -> Column:
    return J.get(v, "$", "decimal(18,2)")


# A consumed field is checked by gathering a group of them into one VARIANT
# object (or an array of objects, one per product, spec or action) and reading
# its type string once: a member of a disallowed kind, or of mixed kinds
# across array elements (merged to VARIANT), shows up as ': KIND' with KIND
# outside the allowed list.
_NOT_TEXT = r": (?!(?:STRING|VOID)[,>])"
_NOT_NUMBER = r": (?!(?:TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|VOID)[,>]|DECIMAL\(\d+,\d+\)[,>])"
_NOT_INTEGER = r": (?!(?:TINYINT|SMALLINT|INT|BIGINT|VOID)[,>])"

_INFO_TEXT = ["orderId", "createdAt", "paidAt", "expiredAt", "receiver", "receiverPhone",
              "address", "receiverProvince", "receiverCity", "receiverDistrict", "relatedId",
              "relatedType"]
_INFO_MONEY = ["orderPrice", "expressPrice", "paidPrice", "orderOriginalPrice",
               "afterDiscountPrice"]
_INFO_OBJECTS = ["status", "orderType", "deliverPattern", "buyer", "seller"]
_PRODUCT_TEXT = ["productId", "productName", "description", "cover", "whiteBgPng"]
_SPEC_TEXT = ["id", "name", "value", "color", "labelColor"]


def _members(fields: list[Column]) -> Column:
    return F.struct(*[f.alias(f"f{i}") for i, f in enumerate(fields)])


def _only(members: Column, disallowed: str) -> Column:
    """True when no member of ``members`` (a struct, or an array of structs)
    has a JSON kind matched by ``disallowed``; null when ``members`` is null."""
    return ~F.schema_of_variant(F.to_variant_object(members)).rlike(disallowed)


def _objects_ok(v: Column) -> Column:
    """Absent or null, or an array whose elements are objects or nulls.

    Each element gets one object cast, which reads only its header, rather
    than a schema read that walks every nested value.
    """
    items = J.as_array(v)
    return v.isNull() | F.is_variant_null(v) | F.coalesce(
        F.forall(items, lambda x: F.is_variant_null(x) | J.is_json_object(x)), F.lit(False))


def _types_ok() -> Column:
    """True when every consumed field of an order has its JSON kind (or is null)."""
    info = F.col("info")
    texts = [info[k] for k in _INFO_TEXT] + [F.col("order.productNum")]
    texts += [F.col(f"{o}.{f}") for o in ["status", "order_type", "deliver_pattern"]
              for f in ["name", "key"]]
    texts += [F.col(f"{o}.{f}") for o in ["buyer", "seller"] for f in ["id", "name", "phone"]]
    ok = _only(_members(texts), _NOT_TEXT) & _only(_members([info[k] for k in _INFO_MONEY]),
                                                    _NOT_NUMBER)
    # Numbers beyond the slim table's types are wrong, not absent.
    for name in _INFO_MONEY:
        ok = ok & J.fits(info[name], "decimal(18,2)")
    for name in _INFO_OBJECTS:
        ok = ok & J.object_ok(info[name])
    ok = ok & _objects_ok(F.col("order.products")) & _objects_ok(F.col("order.activeActions"))
    products = F.col("product_fields")
    specs = F.flatten(F.transform(products, lambda p: F.transform(
        F.coalesce(J.as_array(p["specValues"]), F.array().cast("array<variant>")),
        lambda sv: J.fields(sv, S.SPEC_SHAPE))))
    product_ok = (
        _only(F.transform(products, lambda p: _members([p[k] for k in _PRODUCT_TEXT])), _NOT_TEXT)
        & _only(F.transform(products, lambda p: _members([p["uintPrice"], p["price"]])), _NOT_NUMBER)
        & _only(F.transform(products, lambda p: _members([p["amount"]])), _NOT_INTEGER)
        & F.forall(products, lambda p: _objects_ok(p["specValues"]) & J.fits(p["amount"], "int")
                   & J.fits(p["price"], "decimal(18,2)") & J.fits(p["uintPrice"], "decimal(18,2)"))
        & _only(F.transform(specs, lambda sv: _members([sv[k] for k in _SPEC_TEXT])), _NOT_TEXT)
    )
    action_ok = _only(F.transform("action_fields",
                                  lambda a: _members([a["action"], a["actionName"]])), _NOT_TEXT)
    return ok & F.coalesce(product_ok, F.lit(True)) & F.coalesce(action_ok, F.lit(True))


def _slim_product(p: Column) -> Column:
    specs = F.transform(J.as_array(p["specValues"]), lambda s: J.fields(s, S.SPEC_SHAPE))
    amount = J.get(p["amount"], "$", "int")
    return F.struct(
        F.coalesce(_text(p["productName"]), F.lit("")).alias("product_name"),
        F.coalesce(_text(p["cover"]), F.lit("")).alias("cover"),
        F.coalesce(_text(p["whiteBgPng"]), F.lit("")).alias("white_bg_png"),
        F.coalesce(_money(p["price"]), F.lit(0).cast("decimal(18,2)")).alias("price"),
        F.coalesce(amount, F.lit(1)).alias("amount"),
        F.coalesce(_text(p["description"]), F.lit("")).alias("description"),
        F.coalesce(
            F.transform(specs, lambda s: F.struct(
                F.coalesce(_text(s["name"]), F.lit("")).alias("name"),
                F.coalesce(_text(s["value"]), F.lit("")).alias("value"),
                F.coalesce(_text(s["color"]), F.lit("")).alias("color"),
                F.coalesce(_text(s["labelColor"]), F.lit("")).alias("label_color"),
            )),
            F.array().cast(f"array<{S.SPEC_VALUE}>"),
        ).alias("spec_values"),
        _text(p["productId"]).alias("product_id"),
        _money(p["uintPrice"]).alias("unit_price"),
        amount.alias("raw_amount"),
    )


def where_decoded(decoded: DataFrame, condition: Column) -> DataFrame:
    """Rows of a decoded table that meet a condition on decoded values.

    A plain filter would be moved below the projection that decodes, where the
    decoder's expressions are evaluated again, once for each place that names
    them. The one-row outer generate keeps the test on the decoded values.
    """
    tested = F.inline_outer(F.array(F.struct(condition.alias("_keep"))))
    return decoded.select("*", tested).where("_keep").drop("_keep")


_BUILT: dict = {}


def _once(name: str, build):
    """Columns built once per Spark context and reused.

    The decoder is a large expression tree, and building it costs thousands
    of calls into the JVM; the trees refer to columns by name only, so one
    copy serves every DataFrame of the same context.
    """
    from pyspark import SparkContext

    key = (name, id(SparkContext._active_spark_context))
    if key not in _BUILT:
        _BUILT[key] = build()
    return _BUILT[key]


def _stage_columns() -> list[Column]:
    info = F.col("info")
    return [
        J.fields(info["status"], S.ENUM_SHAPE).alias("status"),
        J.fields(info["orderType"], S.ENUM_SHAPE).alias("order_type"),
        J.fields(info["deliverPattern"], S.ENUM_SHAPE).alias("deliver_pattern"),
        J.fields(info["buyer"], S.PARTY_SHAPE).alias("buyer"),
        J.fields(info["seller"], S.PARTY_SHAPE).alias("seller"),
        F.transform(J.as_array(F.col("order.products")),
                    lambda p: J.fields(p, S.PRODUCT_SHAPE)).alias("product_fields"),
        F.transform(J.as_array(F.col("order.activeActions")),
                    lambda a: J.fields(a, S.ACTION_SHAPE)).alias("action_fields"),
    ]


def _decoded_columns() -> list[Column]:
    info = F.col("info")
    zero = F.lit(0).cast("decimal(18,2)")

    def text_or_blank(c: Column) -> Column:
        return F.coalesce(_text(c), F.lit(""))

    return [
        *PAGE_COLUMNS, "row_pos", "element",
        F.col("order").isNotNull().alias("is_object"),
        info.isNotNull().alias("is_order"),
        (info.isNotNull() & ~_types_ok()).alias("wrong_type"),
        _text(info["orderId"]).alias("raw_order_id"),
        text_or_blank(info["orderId"]).alias("order_id"),
        text_or_blank(F.col("status.name")).alias("status_name"),
        text_or_blank(F.col("status.key")).alias("status_key"),
        _text(F.col("status.name")).alias("raw_status_name"),
        _text(F.col("status.key")).alias("raw_status_key"),
        J.has_non_null_field(info["status"]).alias("has_status"),
        text_or_blank(info["createdAt"]).alias("created_at"),
        text_or_blank(F.col("buyer.name")).alias("buyer_name"),
        text_or_blank(F.col("buyer.phone")).alias("buyer_phone"),
        text_or_blank(F.col("seller.name")).alias("seller_name"),
        text_or_blank(info["receiver"]).alias("receiver"),
        text_or_blank(info["address"]).alias("address"),
        F.coalesce(_money(info["orderPrice"]), zero).alias("order_price"),
        F.coalesce(_money(info["paidPrice"]), zero).alias("paid_price"),
        F.coalesce(_money(info["expressPrice"]), zero).alias("express_price"),
        _text(F.col("buyer.id")).alias("buyer_id"),
        _text(F.col("seller.id")).alias("seller_id"),
        F.transform("product_fields", _slim_product).alias("products"),
    ]


def decode_orders(elements: DataFrame, keep: tuple[str, ...] = (), blank_info: bool = False) -> DataFrame:
    """Order elements with their type check and typed fields.

    Adds ``is_object`` (the element is a JSON object), ``is_order`` (its
    ``orderInfo`` is an object), ``wrong_type`` (a consumed field has the
    wrong JSON type), ``raw_order_id`` (orderId as text, null when absent) and
    the slim fields, with '' for absent text and 0 for absent money, plus
    ``products`` (typed, slim defaults) and raw values needed elsewhere.
    Columns named in ``keep`` pass through. With ``blank_info`` an object
    without ``orderInfo`` is an order too, with an empty one.
    """
    info = F.col("order.orderInfo")
    if blank_info:
        info = F.when(F.col("order").isNotNull() & J.absent_or_null(info), F.parse_json(F.lit("{}"))).otherwise(info)
    staged = elements.withColumn("order", J.fields(F.col("element"), S.ORDER_SHAPE)).withColumn(
        "info", J.fields(info, S.ORDER_INFO_SHAPE)
    )
    staged = staged.select("*", *_once("stage", _stage_columns))
    return staged.select(*keep, *_once("decoded", _decoded_columns))
