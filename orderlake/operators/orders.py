"""Order tables built from decoded capture elements.

Arrival order of captured orders is ascending (run_file, entry_pos, row_pos),
with run_file compared as binary text; it is carried as columns, never as the
physical order of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake import schemas as S
from orderlake.functions import json as J
from orderlake.functions.text import UNKNOWN_STATUS
from orderlake.operators.sequence import number_rows
from orderlake.sources.captures import PAGE_COLUMNS, decode_orders, order_elements, parse_pages, where_decoded


# DuckDB SQL over the landed tables stating the decoded-order rules: one row
# per order-list element of an entry with a page, with its kind and JSON type
# check. The queries below select from it.
_TEXT = "('VARCHAR','NULL')"
_NUMBER = "('UBIGINT','BIGINT','HUGEINT','DOUBLE','NULL')"
_INTEGER = "('UBIGINT','BIGINT','NULL')"
_OBJECT = "('OBJECT','NULL')"
_ARRAY = "('ARRAY','NULL')"


def _kind_in(json: str, path: str, kinds: str) -> str:
    return f"coalesce(json_type({json}, '{path}'), 'NULL') in {kinds}"


def _objects_ok(json: str, path: str, var: str, item_ok) -> str:
    """SQL: the value at ``path`` is absent, null, or an array of objects (or
    nulls), each satisfying ``item_ok(var)``."""
    each = f"coalesce(json_type({var}), 'NULL') in {_OBJECT} and ({item_ok(var)})"
    return (f"({_kind_in(json, path, _ARRAY)} and coalesce(list_bool_and(list_transform("
            f"json_extract({json}, '{path}[*]'), lambda {var}: {each})), true))")


def _all_kinds(json: str, fields: list[str], kinds: str) -> str:
    return " and ".join(_kind_in(json, f"$.{k}", kinds) for k in fields)


def _product_ok_sql(p: str) -> str:
    return " and ".join([
        _all_kinds(p, ["productId", "productName", "description", "cover", "whiteBgPng"], _TEXT),
        _all_kinds(p, ["uintPrice", "price"], _NUMBER),
        _kind_in(p, "$.amount", _INTEGER),
        _objects_ok(p, "$.specValues", "sv", lambda sv: _all_kinds(
            sv, ["id", "name", "value", "color", "labelColor"], _TEXT)),
    ])


def _types_ok_sql() -> str:
    info = "$.orderInfo"
    checks = [
        _kind_in("e", "$.productNum", _TEXT),
        _all_kinds("e", [f"orderInfo.{k}" for k in [
            "orderId", "createdAt", "paidAt", "expiredAt", "receiver", "receiverPhone", "address",
            "receiverProvince", "receiverCity", "receiverDistrict", "relatedId", "relatedType"]],
            _TEXT),
        _all_kinds("e", [f"orderInfo.{k}" for k in [
            "orderPrice", "expressPrice", "paidPrice", "orderOriginalPrice", "afterDiscountPrice"]],
            _NUMBER),
    ]
    for obj, fields in [("status", ["name", "key"]), ("orderType", ["name", "key"]),
                        ("deliverPattern", ["name", "key"]), ("buyer", ["id", "name", "phone"]),
                        ("seller", ["id", "name", "phone"])]:
        checks.append(_kind_in("e", f"{info}.{obj}", _OBJECT))
        checks.append(_all_kinds("e", [f"orderInfo.{obj}.{f}" for f in fields], _TEXT))
    checks.append(_objects_ok("e", "$.products", "p", _product_ok_sql))
    checks.append(_objects_ok("e", "$.activeActions", "a",
                              lambda a: _all_kinds(a, ["action", "actionName"], _TEXT)))
    return "\n      and ".join(checks)


DECODED_ORDERS_CTE = f"""
with parsed as (
  select run_file, feed, entry_pos, page, fetched_at,
         case when json_valid(body) and json_type(body::json) = 'OBJECT' then body::json end as doc
  from page_captures
  where page is not null
), lists as (
  select run_file, feed, entry_pos, page, fetched_at, json_extract(doc, '$.data.rowList') as list
  from parsed
  where json_type(doc, '$.data.rowList') = 'ARRAY'
), elements as (
  select run_file, feed, entry_pos, page, fetched_at, cast(i as integer) as row_pos,
         json_extract(list, '$[' || i || ']') as e
  from (select *, unnest(range(json_array_length(list)::bigint)) as i from lists)
), decoded as (
  select *, json_type(e) = 'OBJECT' as is_object,
         coalesce(json_type(e, '$.orderInfo') = 'OBJECT', false) as is_order,
         coalesce(json_type(e, '$.orderInfo') = 'OBJECT', false) and not (
      {_types_ok_sql()}) as wrong_type
  from elements
), good as (
  select * from decoded where is_order and not wrong_type
)
"""


def _money_sql(path: str) -> str:
    return f"coalesce(cast(json_extract_string(e, '{path}') as decimal(18,2)), 0.00::decimal(18,2))"


def _text_sql(path: str) -> str:
    return f"coalesce(json_extract_string(e, '{path}'), '')"


# DuckDB SQL stating what order_slim returns.
ORDER_SLIM_SQL = DECODED_ORDERS_CTE + f"""
select run_file, entry_pos, row_pos, page,
       {_text_sql('$.orderInfo.orderId')} as order_id,
       {_text_sql('$.orderInfo.status.name')} as status_name,
       {_text_sql('$.orderInfo.status.key')} as status_key,
       {_text_sql('$.orderInfo.createdAt')} as created_at,
       {_text_sql('$.orderInfo.buyer.name')} as buyer_name,
       {_text_sql('$.orderInfo.buyer.phone')} as buyer_phone,
       {_text_sql('$.orderInfo.seller.name')} as seller_name,
       {_text_sql('$.orderInfo.receiver')} as receiver,
       {_text_sql('$.orderInfo.address')} as address,
       {_money_sql('$.orderInfo.orderPrice')} as order_price,
       {_money_sql('$.orderInfo.paidPrice')} as paid_price,
       {_money_sql('$.orderInfo.expressPrice')} as express_price
from good
"""

# DuckDB SQL stating what products_slim returns, without the spec lists.
PRODUCTS_SLIM_SQL = DECODED_ORDERS_CTE + """
, products as (
  select run_file, entry_pos, row_pos, cast(j as integer) as line_pos,
         json_extract(e, '$.products[' || j || ']') as p
  from (select *, unnest(range(coalesce(json_array_length(e, '$.products'), 0)::bigint)) as j
        from good where json_type(e, '$.products') = 'ARRAY')
)
select run_file, entry_pos, row_pos, line_pos,
       coalesce(json_extract_string(p, '$.productName'), '') as product_name,
       coalesce(json_extract_string(p, '$.cover'), '') as cover,
       coalesce(json_extract_string(p, '$.whiteBgPng'), '') as white_bg_png,
       coalesce(cast(json_extract_string(p, '$.price') as decimal(18,2)), 0.00::decimal(18,2)) as price,
       coalesce(cast(json_extract_string(p, '$.amount') as integer), 1) as amount,
       coalesce(json_extract_string(p, '$.description'), '') as description
from products
"""

# DuckDB SQL stating what order_ids returns.
ORDER_IDS_SQL = DECODED_ORDERS_CTE + """
select run_file, entry_pos, row_pos, json_extract_string(e, '$.orderInfo.orderId') as order_id
from decoded
where is_order and coalesce(json_type(e, '$.orderInfo.orderId'), 'NULL') <> 'NULL'
"""

# DuckDB SQL stating what status_index returns.
STATUS_INDEX_SQL = DECODED_ORDERS_CTE + """
, statuses as (
  select *, json_extract(e, '$.orderInfo.status') as s from good
)
select run_file, entry_pos, row_pos, json_extract_string(e, '$.orderInfo.orderId') as order_id,
       coalesce(json_extract_string(s, '$.name'), '未知状态') as status_name
from statuses
where coalesce(json_extract_string(e, '$.orderInfo.orderId'), '') <> ''
  and json_type(s) = 'OBJECT'
  and coalesce(list_bool_or(list_transform(json_keys(s),
        lambda k: json_type(s, '$."' || k || '"') <> 'NULL')), false)
"""


def decoded_orders(captures: DataFrame) -> DataFrame:
    """Every order element of every captured page, decoded and type-checked."""
    return decode_orders(order_elements(captures))


def good_orders(decoded: DataFrame) -> DataFrame:
    """Elements that are orders and pass the type check."""
    return where_decoded(decoded, F.col("is_order") & ~F.col("wrong_type"))


def flatten_pages(decoded: DataFrame) -> DataFrame:
    """One row per element whose ``orderInfo`` is an object, tagged with its page."""
    return decoded.where("is_order").select(
        "run_file", "entry_pos", "row_pos", "page",
        F.col("raw_order_id").alias("order_id"),
        F.to_json("element").alias("order_json"),
    )


def order_slim(decoded: DataFrame) -> DataFrame:
    """Good orders cut to the slim fields: '' for absent text, 0 for absent money."""
    return good_orders(decoded).select(*S.SLIM_ORDER_COLUMNS)


def products_slim(decoded: DataFrame) -> DataFrame:
    """One row per product of each good order; ``amount`` defaults to 1."""
    return good_orders(decoded).select(
        *S.ARRIVAL, F.posexplode("products").alias("line_pos", "p")
    ).select(
        *S.ARRIVAL, "line_pos",
        F.col("p.product_name").alias("product_name"),
        F.col("p.cover").alias("cover"),
        F.col("p.white_bg_png").alias("white_bg_png"),
        F.col("p.price").alias("price"),
        F.col("p.amount").alias("amount"),
        F.col("p.description").alias("description"),
        F.col("p.spec_values").alias("spec_values"),
    )


def _slim_table() -> list:
    return [
        *S.SLIM_ORDER_COLUMNS,
        F.coalesce(
            F.transform("products", lambda p: F.struct(
                p["product_name"].alias("product_name"), p["cover"].alias("cover"),
                p["white_bg_png"].alias("white_bg_png"), p["price"].cast("double").alias("price"),
                p["amount"].alias("amount"), p["description"].alias("description"),
                p["spec_values"].alias("spec_values"),
            )),
            F.array().cast(f"array<{S.SLIM_PRODUCT}>"),
        ).alias("products"),
    ]


def slim_orders(decoded: DataFrame) -> DataFrame:
    """The slim order table: slim fields plus the nested slim products."""
    return good_orders(decoded).select(*_slim_table())


def order_units(captures: DataFrame) -> DataFrame:
    """Everything that captured pages hold, decoded once: rows of ``unit``
    'order' carry the slim order table, 'reject' a ``reason`` and the ``raw``
    text, and 'other' are objects that are not orders.

    A reject is the smallest bad unit: 'bad_json', an HTTP 200 entry whose body
    is not a JSON object (``row_pos`` null); 'not_object', a list element that
    is not an object; 'wrong_type', an order with a consumed field of the wrong
    JSON type or beyond the slim table's types. Entries without a page or a
    body are left out.
    """
    bad_body = F.when((F.col("http_status") == 200) & F.col("doc").isNull(), F.col("body"))
    units = parse_pages(captures.where(F.col("page").isNotNull())).select(
        *PAGE_COLUMNS, bad_body.alias("bad_body"), F.posexplode_outer("row_list").alias("row_pos", "element")
    ).where(F.col("row_pos").isNotNull() | F.col("bad_body").isNotNull())
    reason = (F.when(F.col("row_pos").isNull(), "bad_json").when(~F.col("is_object"), "not_object")
              .when(F.col("wrong_type"), "wrong_type"))
    return decode_orders(units, keep=("bad_body",)).select(
        F.when(reason.isNotNull(), "reject").when(F.col("is_order"), "order").otherwise("other").alias("unit"),
        reason.alias("reason"),
        F.when(reason.isNotNull(), F.coalesce("bad_body", F.to_json("element"))).alias("raw"),
        *_slim_table())


def element_units(elements: DataFrame) -> DataFrame:
    """Elements as rows of the slim order table, or as rejects with a ``reason``
    and their ``raw`` text: 'not_object', 'not_order' without ``orderInfo``, or
    'wrong_type'."""
    reason = (F.when(~F.col("is_object"), "not_object").when(~F.col("is_order"), "not_order")
              .when(F.col("wrong_type"), "wrong_type"))
    return decode_orders(elements).select(
        reason.alias("reason"), F.when(reason.isNotNull(), F.to_json("element")).alias("raw"), *_slim_table())


def order_ids(decoded: DataFrame) -> DataFrame:
    """The orderId of every order element where the key is present ('' kept),
    including orders rejected for wrong types."""
    return decoded.where(F.col("is_order") & F.col("raw_order_id").isNotNull()).select(
        *S.ARRIVAL, F.col("raw_order_id").alias("order_id")
    )


def number_orders(ids: DataFrame) -> DataFrame:
    """Order IDs numbered from 1 in arrival order over the whole table."""
    return number_rows(ids, S.ARRIVAL, "seq").select(
        "seq", "run_file", "entry_pos", "row_pos", "order_id"
    )


def status_index(decoded: DataFrame, with_feed: bool = False) -> DataFrame:
    """Good orders with a non-empty ID and a status object holding a value.

    The label is status.name as sent, or '未知状态' when the name is absent.
    ``with_feed`` adds the feed that captured the order.
    """
    return good_orders(decoded).where(
        (F.col("order_id") != "") & F.col("has_status")
    ).select(
        *S.ARRIVAL, *(["feed"] if with_feed else []), "order_id",
        F.coalesce(F.col("raw_status_name"), F.lit(UNKNOWN_STATUS)).alias("status_name"),
    )


def detail_columns() -> list:
    """A decoded order regrouped into status, type, parties, receiver, pricing,
    products and actions.

    Here a product's ``price`` is read as its line total (``totalPrice``) and
    ``uintPrice`` as the unit price, and an absent ``amount`` is 0;
    ``productNum`` and ``expiredAt`` default to '0'.
    """
    e = F.col("element")

    def t(path: str) -> F.Column:
        return F.coalesce(J.get(e, path, "string"), F.lit(""))

    def m(path: str) -> F.Column:
        return F.coalesce(J.get(e, path, "decimal(18,2)"), F.lit(0).cast("decimal(18,2)"))

    def enum(path: str) -> F.Column:
        return F.struct(t(path + ".name").alias("name"), t(path + ".key").alias("key"))

    def party(path: str) -> F.Column:
        return F.struct(t(path + ".id").alias("id"), t(path + ".name").alias("name"),
                        t(path + ".phone").alias("phone"))

    def product(p):
        def pt(k: str) -> F.Column:
            return F.coalesce(J.get(p, "$." + k, "string"), F.lit(""))

        def pm(k: str) -> F.Column:
            return F.coalesce(J.get(p, "$." + k, "decimal(18,2)"), F.lit(0).cast("decimal(18,2)"))

        specs = F.transform(F.coalesce(J.get(p, "$.specValues", "array<variant>"),
                                       F.array().cast("array<variant>")),
                            lambda s: F.struct(*[
                                F.coalesce(J.get(s, "$." + k, "string"), F.lit("")).alias(k)
                                for k in ["id", "name", "value", "color", "labelColor"]]))
        return F.struct(
            pt("productId").alias("productId"), pt("productName").alias("productName"),
            pm("uintPrice").alias("unitPrice"),
            F.coalesce(J.get(p, "$.amount", "int"), F.lit(0)).alias("amount"),
            pm("price").alias("totalPrice"), pt("description").alias("description"),
            specs.alias("specValues"),
        )

    products = F.coalesce(J.get(e, "$.products", "array<variant>"), F.array().cast("array<variant>"))
    actions = F.coalesce(J.get(e, "$.activeActions", "array<variant>"), F.array().cast("array<variant>"))
    return [
        t("$.orderInfo.orderId").alias("orderId"),
        enum("$.orderInfo.status").alias("status"),
        enum("$.orderInfo.orderType").alias("orderType"),
        t("$.orderInfo.createdAt").alias("createdAt"),
        t("$.orderInfo.paidAt").alias("paidAt"),
        enum("$.orderInfo.deliverPattern").alias("deliverPattern"),
        party("$.orderInfo.buyer").alias("buyer"),
        party("$.orderInfo.seller").alias("seller"),
        F.struct(
            t("$.orderInfo.receiver").alias("name"), t("$.orderInfo.receiverPhone").alias("phone"),
            t("$.orderInfo.address").alias("address"),
            t("$.orderInfo.receiverProvince").alias("province"),
            t("$.orderInfo.receiverCity").alias("city"),
            t("$.orderInfo.receiverDistrict").alias("district"),
        ).alias("receiver"),
        F.struct(
            m("$.orderInfo.orderPrice").alias("orderPrice"),
            m("$.orderInfo.expressPrice").alias("expressPrice"),
            m("$.orderInfo.paidPrice").alias("paidPrice"),
            m("$.orderInfo.orderOriginalPrice").alias("originalPrice"),
            m("$.orderInfo.afterDiscountPrice").alias("afterDiscountPrice"),
        ).alias("pricing"),
        F.transform(products, product).alias("products"),
        F.transform(actions, lambda a: F.struct(
            F.coalesce(J.get(a, "$.action", "string"), F.lit("")).alias("action"),
            F.coalesce(J.get(a, "$.actionName", "string"), F.lit("")).alias("actionName"),
        )).alias("availableActions"),
        F.coalesce(J.get(e, "$.productNum", "string"), F.lit("0")).alias("productNum"),
        t("$.orderInfo.relatedId").alias("relatedId"),
        t("$.orderInfo.relatedType").alias("relatedType"),
        F.coalesce(J.get(e, "$.orderInfo.expiredAt", "string"), F.lit("0")).alias("expiredAt"),
    ]


def order_detail(decoded: DataFrame) -> DataFrame:
    """The detail of every good order; see ``detail_columns``."""
    return good_orders(decoded).select(*S.ARRIVAL, *detail_columns())


def response_orders(responses: DataFrame) -> DataFrame:
    """Every order of single response documents, whatever their page, code or
    status: ``message`` of the document, and either the order's ``detail`` or
    the ``reason`` and ``raw`` text of a reject.

    An order without ``orderInfo`` counts, with blank fields. A document that
    is not a JSON object is one reject, 'bad_json', without a ``row_pos``.
    """
    keys = ["run_file", "entry_pos", "row_pos"]
    elements = order_elements(responses, require_page=False).withColumn(
        "message", F.coalesce(J.get(F.col("doc"), "$.message", "string"), F.lit("")))
    reason = F.when(~F.col("is_object"), "not_object").when(~F.col("is_order") | F.col("wrong_type"), "wrong_type")
    orders = decode_orders(elements, keep=("message",), blank_info=True).select(
        *keys, "message", reason.alias("reason"), F.when(reason.isNotNull(), F.to_json("element")).alias("raw"),
        F.when(reason.isNull(), F.struct(*detail_columns())).alias("detail"))
    unread = where_decoded(parse_pages(responses.where("body is not null")), F.col("doc").isNull()).select(
        "run_file", "entry_pos", F.lit("bad_json").alias("reason"), F.col("body").alias("raw"))
    return orders.unionByName(unread, allowMissingColumns=True)


def response_summary(orders: DataFrame) -> DataFrame:
    """Per response document with an order list: its message, the number of
    orders extracted and their number per status label, '' for none."""
    label = F.col("detail.status.name")
    counted = orders.where("row_pos is not null").groupBy("run_file", "entry_pos", label.alias("label")).agg(
        F.max("message").alias("message"), F.count("detail").alias("n"))
    return counted.groupBy("run_file", "entry_pos").agg(
        F.max("message").alias("message"), F.sum("n").alias("total_orders"),
        F.map_from_entries(F.filter(F.array_sort(F.collect_list(F.when(F.col("n") > 0, F.struct("label", "n")))),
                                    lambda e: e.isNotNull())).alias("status_counts"))
