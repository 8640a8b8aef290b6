"""Reporting rows for order cards and product items of the order browser."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake import schemas as S
from orderlake.functions import text as T
from orderlake.functions.times import DEFAULT_TZ, epoch_text_to_display
from orderlake.operators.orders import DECODED_ORDERS_CTE


def _money_text_sql(x: str) -> str:
    return (f"'¥' || regexp_replace(regexp_replace(format('{{:,.2f}}', {x}), '0+$', ''), "
            f"'\\.$', '')")


# DuckDB SQL stating what order_display returns in the default zone.
ORDER_DISPLAY_SQL = DECODED_ORDERS_CTE + f"""
, slim as (
  select run_file, entry_pos, row_pos,
         coalesce(json_extract_string(e, '$.orderInfo.orderId'), '') as order_id,
         coalesce(json_extract_string(e, '$.orderInfo.status.name'), '') as status_name,
         json_extract_string(e, '$.orderInfo.status.key') as status_key,
         coalesce(json_extract_string(e, '$.orderInfo.buyer.name'), '') as buyer_name,
         coalesce(json_extract_string(e, '$.orderInfo.seller.name'), '') as seller_name,
         coalesce(json_extract_string(e, '$.orderInfo.buyer.phone'), '') as buyer_phone,
         coalesce(json_extract_string(e, '$.orderInfo.createdAt'), '') as created_at,
         coalesce(json_extract_string(e, '$.orderInfo.receiver'), '') as receiver,
         coalesce(json_extract_string(e, '$.orderInfo.address'), '') as address,
         coalesce(cast(json_extract_string(e, '$.orderInfo.orderPrice') as decimal(18,2)), 0) as order_price,
         coalesce(cast(json_extract_string(e, '$.orderInfo.paidPrice') as decimal(18,2)), 0) as paid_price,
         coalesce(cast(json_extract_string(e, '$.orderInfo.expressPrice') as decimal(18,2)), 0) as express_price,
         case when json_type(e, '$.products') = 'ARRAY' then json_array_length(e, '$.products') else 0 end
           as product_count,
         regexp_extract(coalesce(json_extract_string(e, '$.orderInfo.createdAt'), ''), '^[0-9]+') as lead
  from good
), timed as (
  select *, timezone('Asia/Shanghai', to_timestamp(
              case when lead <> '' and try_cast(lead as bigint) <= 253402387199
                   then try_cast(lead as bigint) end)) as local
  from slim
)
select run_file, entry_pos, row_pos,
       coalesce(nullif(order_id, ''), '未知') as order_id_text,
       coalesce(nullif(status_name, ''), '未知状态') as status_text,
       case status_key when 'WAIT_BUYER_CONFIRM_GOODS' then 'status-shipped'
                       when 'TRADE_SUCCESS' then 'status-delivered'
                       when 'TRADE_CLOSED' then 'status-cancelled'
                       when 'REFUND' then 'status-refund' else 'status-wait' end as status_class,
       coalesce(nullif(buyer_name, ''), '未知') as buyer_text,
       coalesce(nullif(seller_name, ''), '未知') as seller_text,
       coalesce(nullif(buyer_phone, ''), '未知') as phone_text,
       case when created_at = '' then '未知时间'
            when local is null or year(local) not between 1 and 9999 then 'Invalid Date'
            else strftime(local, '%Y/%-m/%-d %H:%M:%S') end as created_text,
       coalesce(nullif(receiver, ''), '未知') as receiver_text,
       case when address = '' then '未知'
            when length(address) > 50 then substr(address, 1, 50) || '...'
            else address end as address_text,
       {_money_text_sql('order_price')} as order_price_text,
       {_money_text_sql('paid_price')} as paid_price_text,
       {_money_text_sql('express_price')} as express_price_text,
       cast(product_count as integer) as product_count
from timed
"""

# DuckDB SQL stating what product_display returns.
PRODUCT_DISPLAY_SQL = DECODED_ORDERS_CTE + f"""
, products as (
  select run_file, entry_pos, row_pos, cast(j as integer) as line_pos,
         json_extract(e, '$.products[' || j || ']') as p
  from (select *, unnest(range(coalesce(json_array_length(e, '$.products'), 0)::bigint)) as j
        from good where json_type(e, '$.products') = 'ARRAY')
), fields as (
  select *, coalesce(cast(json_extract_string(p, '$.price') as decimal(18,2)), 0) as price,
         coalesce(cast(json_extract_string(p, '$.amount') as integer), 1) as amount
  from products
)
select run_file, entry_pos, row_pos, line_pos,
       coalesce(nullif(json_extract_string(p, '$.productName'), ''), '未知商品') as name_text,
       coalesce(nullif(json_extract_string(p, '$.cover'), ''),
                nullif(json_extract_string(p, '$.whiteBgPng'), ''), '') as image,
       list_transform(case when json_type(p, '$.specValues') = 'ARRAY'
                           then json_extract(p, '$.specValues[*]') else []::json[] end,
                      lambda sv: coalesce(json_extract_string(sv, '$.name'), '') || ': '
                                 || coalesce(json_extract_string(sv, '$.value'), '')) as spec_labels,
       {_money_text_sql('price')} || ' × ' || cast(case when amount = 0 then 1 else amount end as varchar)
         as price_text,
       coalesce(json_extract_string(p, '$.description'), '') as description
from fields
"""


def order_display(orders: DataFrame, tz: str = DEFAULT_TZ,
                  extra: list[str] | None = None) -> DataFrame:
    """One display row per slim order (``orders`` must carry ``products``).

    Blank text shows as '未知', a blank status as '未知状态'; times are local
    to ``tz``; long addresses are cut to 50 code points plus '...'; money is
    shown as '¥' with thousands separators. ``extra`` columns are carried
    through after the display columns.
    """
    return orders.select(
        *S.ARRIVAL,
        T.or_placeholder(F.col("order_id")).alias("order_id_text"),
        T.or_placeholder(F.col("status_name"), T.UNKNOWN_STATUS).alias("status_text"),
        T.status_class(F.col("status_key")).alias("status_class"),
        T.or_placeholder(F.col("buyer_name")).alias("buyer_text"),
        T.or_placeholder(F.col("seller_name")).alias("seller_text"),
        T.or_placeholder(F.col("buyer_phone")).alias("phone_text"),
        epoch_text_to_display(F.col("created_at"), tz).alias("created_text"),
        T.or_placeholder(F.col("receiver")).alias("receiver_text"),
        T.short_address(F.col("address")).alias("address_text"),
        T.money_text(F.col("order_price")).alias("order_price_text"),
        T.money_text(F.col("paid_price")).alias("paid_price_text"),
        T.money_text(F.col("express_price")).alias("express_price_text"),
        F.coalesce(F.size("products"), F.lit(0)).cast("int").alias("product_count"),
        *(extra or []),
    )


def product_display(products: DataFrame) -> DataFrame:
    """One display row per slim product: name, image, spec labels and price text.

    An amount of 0 shows as 1, so price 5 with amount 0 reads '¥5 × 1'.
    """
    shown_amount = F.when(F.col("amount") == 0, F.lit(1)).otherwise(F.col("amount"))
    image = F.coalesce(
        F.nullif(F.col("cover"), F.lit("")), F.nullif(F.col("white_bg_png"), F.lit("")), F.lit("")
    )
    return products.select(
        *S.ARRIVAL, "line_pos",
        T.or_placeholder(F.col("product_name"), T.UNKNOWN_PRODUCT).alias("name_text"),
        image.alias("image"),
        F.transform("spec_values", lambda s: F.concat(s["name"], F.lit(": "), s["value"]))
        .alias("spec_labels"),
        F.concat(T.money_text(F.col("price")), F.lit(" × "), shown_amount.cast("string"))
        .alias("price_text"),
        "description",
    )
