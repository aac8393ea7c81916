"""Output schemas of the ten store tables, in table column order, and the conform step.

Every column is nullable. Money, percentages, coordinates and weights are doubles, ids are text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType, _parse_datatype_string

ORDERS = """
order_id string, order_name string, order_number bigint, confirmation_number string, created_at timestamp,
updated_at timestamp, processed_at timestamp, cancelled_at timestamp, closed_at timestamp,
financial_status string, fulfillment_status string, cancel_reason string, currency string,
presentment_currency string, current_total_price double, current_subtotal_price double,
current_total_discounts double, current_total_tax double, total_price double, subtotal_price double,
total_discounts double, total_tax double, total_shipping_price double, total_weight bigint,
customer_id string, customer_email string, contact_email string, customer_locale string,
customer_accepts_marketing boolean, source_name string, tags string, note string, test boolean,
landing_site string, client_ip string, payment_gateway_names string, referring_site string, cart_token string,
billing_first_name string, billing_last_name string, billing_address1 string, billing_city string,
billing_province string, billing_province_code string, billing_country string, billing_country_code string,
billing_zip string, billing_phone string, shipping_first_name string, shipping_last_name string,
shipping_address1 string, shipping_city string, shipping_province string, shipping_province_code string,
shipping_country string, shipping_country_code string, shipping_zip string, shipping_latitude double,
shipping_longitude double
"""

LINE_ITEMS = """
line_item_id string, order_id string, order_name string, order_created_at timestamp, product_id string,
variant_id string, sku string, title string, variant_title string, name string, vendor string,
quantity bigint, price double, total_discount double, gift_card boolean, taxable boolean,
requires_shipping boolean, fulfillment_status string
"""

DISCOUNTS = """
order_id string, order_name string, order_created_at timestamp, discount_type string, code string,
title string, value double, value_type string, allocation_method string, target_type string,
target_selection string
"""

REFUNDS = """
refund_id string, order_id string, order_name string, created_at timestamp, note string,
refund_line_item_id string, line_item_id string, product_id string, variant_id string, sku string,
quantity bigint, restock_type string, subtotal double, total_tax double
"""

CUSTOMERS = """
customer_id string, email string, phone string, first_name string, last_name string, created_at timestamp,
updated_at timestamp, state string, verified_email boolean, tax_exempt boolean,
buyer_accepts_marketing boolean, email_marketing_state string, sms_marketing_state string, tags string,
currency string, note string, default_address1 string, default_city string, default_province string,
default_province_code string, default_country string, default_country_code string, default_zip string
"""

PRODUCTS = """
product_id string, title string, handle string, product_type string, vendor string, status string,
tags string, created_at timestamp, updated_at timestamp, published_at timestamp, body_html string
"""

VARIANTS = """
variant_id string, product_id string, title string, option1 string, option2 string, option3 string,
sku string, price double, compare_at_price double, weight double, weight_unit string,
inventory_quantity bigint, inventory_management string, inventory_policy string, fulfillment_service string,
taxable boolean, barcode string, requires_shipping boolean, created_at timestamp, updated_at timestamp
"""

TRANSACTIONS = """
transaction_id string, order_id string, order_name string, kind string, gateway string, status string,
amount double, currency string, card_brand string, card_last4 string, payment_method string,
created_at timestamp, processed_at timestamp, error_code string, parent_id string
"""

DISCOUNT_CATALOG = """
discount_id string, title string, code string, status string, discount_type string, value_type string,
value double, target_type string, allocation_method string, minimum_purchase_amount double,
minimum_quantity bigint, customer_selection string, applies_once_per_customer boolean, usage_limit bigint,
times_used bigint, combines_with_order_discounts boolean, combines_with_product_discounts boolean,
combines_with_shipping_discounts boolean, starts_at timestamp, ends_at timestamp, created_at timestamp,
updated_at timestamp
"""

ORDER_ATTRIBUTES = """
order_id string, order_name string, created_at timestamp, trk_ctx string, ctx_id string, ctx_version string,
vid string, session_key string, session_start string, trk_ft_source string, trk_ft_medium string,
trk_ft_campaign string, trk_ft_content string, trk_ft_term string, trk_ft_id string, trk_ft_ad_id string,
trk_lt_source string, trk_lt_medium string, trk_lt_campaign string, trk_lt_content string, trk_lt_term string,
trk_lt_id string, trk_lt_ad_id string, trk_fbclid string, trk_ga_cid string, trk_ga_sid string,
trk_ga_sn string, trk_session_landing_page string, trk_session_referrer_host string,
edge_delivery_visitor_id string, edge_delivery_session_id string, edge_delivery_experiment_id string,
rpt_utm_source string, rpt_utm_medium string, rpt_utm_campaign string, rpt_utm_content string,
rpt_utm_term string, rpt_utm_id string, raw_attributes string
"""

SCHEMAS: dict[str, str] = {
    "orders": ORDERS,
    "line_items": LINE_ITEMS,
    "discounts": DISCOUNTS,
    "refunds": REFUNDS,
    "customers": CUSTOMERS,
    "products": PRODUCTS,
    "variants": VARIANTS,
    "transactions": TRANSACTIONS,
    "discount_catalog": DISCOUNT_CATALOG,
    "order_attributes": ORDER_ATTRIBUTES,
}


def struct_type(ddl: str) -> StructType:
    return _parse_datatype_string(ddl)


def columns(ddl: str) -> list[str]:
    return struct_type(ddl).fieldNames()


def conform(df: DataFrame, ddl: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fit a batch to a table schema: table column order, declared types, missing columns null,
    extra columns dropped (except those named in ``keep``, placed last)."""
    present = set(df.columns)
    cols = []
    for field in struct_type(ddl).fields:
        if field.name in present:
            cols.append(F.col(field.name).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols, *keep)
