"""Explicit schemas of the landed tables and of the shapes decoded from JSON.

Schemas are declared, never inferred: several fields of real captures are
always null or empty, and inference costs an extra pass over the data.
"""

# Landed tables.
PAGE_CAPTURES = (
    "run_file string, feed string, entry_pos int, page int, fetched_at string, "
    "http_status int, body string"
)
RUN_ARCHIVES = (
    "run_file string, feed string, landed_at timestamp, file_bytes bigint, "
    "total_pages int, total_order_ids bigint, summary_ts string, is_completed boolean"
)
TRACKING_REPLIES = (
    "seq bigint, feed string, order_id string, requested_at timestamp, "
    "http_status int, body string"
)
LOGISTICS_RESULTS = "pos bigint, order_id string, express_no string, company_name string"
REQUEST_CAPTURES = "capture_name string, feed string, raw_text string"
FETCH_PROGRESS = (
    "feed string, saved_at timestamp, order_ids array<string>, count bigint, "
    "last_id string, is_completed boolean, status string"
)

TABLE_SCHEMAS = {
    "page_captures": PAGE_CAPTURES,
    "run_archives": RUN_ARCHIVES,
    "tracking_replies": TRACKING_REPLIES,
    "logistics_results": LOGISTICS_RESULTS,
    "request_captures": REQUEST_CAPTURES,
    "fetch_progress": FETCH_PROGRESS,
}

# Shapes used to pull consumed fields out of a parsed JSON value. Every field
# is read as VARIANT first so that its JSON type can be checked before it is
# cast; casting a value to one of these structs fails (and yields null under
# try_variant_get) exactly when the value is not a JSON object.
ORDER_SHAPE = (
    "struct<orderInfo:variant, products:variant, activeActions:variant, productNum:variant>"
)
ORDER_INFO_SHAPE = (
    "struct<orderId:variant, status:variant, orderType:variant, deliverPattern:variant, "
    "createdAt:variant, paidAt:variant, expiredAt:variant, buyer:variant, seller:variant, "
    "receiver:variant, receiverPhone:variant, address:variant, receiverProvince:variant, "
    "receiverCity:variant, receiverDistrict:variant, orderPrice:variant, expressPrice:variant, "
    "paidPrice:variant, orderOriginalPrice:variant, afterDiscountPrice:variant, "
    "relatedId:variant, relatedType:variant>"
)
ENUM_SHAPE = "struct<name:variant, key:variant>"
PARTY_SHAPE = "struct<id:variant, name:variant, phone:variant>"
PRODUCT_SHAPE = (
    "struct<productId:variant, productName:variant, description:variant, cover:variant, "
    "whiteBgPng:variant, uintPrice:variant, price:variant, amount:variant, specValues:variant>"
)
SPEC_SHAPE = "struct<id:variant, name:variant, value:variant, color:variant, labelColor:variant>"
ACTION_SHAPE = "struct<action:variant, actionName:variant>"
PARCEL_SHAPE = "struct<companyCode:variant, expressNo:variant, companyName:variant>"
TRACED_PARCEL_SHAPE = (
    "struct<expressNo:variant, companyName:variant, isArrived:variant, traces:variant>"
)
TRACE_SHAPE = "struct<time:variant, desc:variant>"

# Output shapes shared by several operators.
SPEC_VALUE = "struct<name:string,value:string,color:string,label_color:string>"
SLIM_PRODUCT = (
    "struct<product_name:string,cover:string,white_bg_png:string,price:double,amount:int,"
    "description:string,spec_values:array<" + SPEC_VALUE + ">>"
)

SLIM_ORDER_COLUMNS = [
    "run_file", "entry_pos", "row_pos", "page", "order_id", "status_name", "status_key",
    "created_at", "buyer_name", "buyer_phone", "seller_name", "receiver", "address",
    "order_price", "paid_price", "express_price",
]

# Arrival order of captured orders: archive file name (binary text order),
# entry position in the archive, element position in the order list.
ARRIVAL = ["run_file", "entry_pos", "row_pos"]
