"""Plain-Python versions of the current-version rules and of several reports."""

import datetime as dt
import json
from collections import defaultdict
from decimal import Decimal


def _dec(v):
    return Decimal(repr(v)) if v is not None else None


def _order_key(key):
    return tuple((0, v) if v is None else (1, v) for v in key)


def month(t):
    return dt.date(t.year, t.month, 1)


def _sql_sum(values):
    """SUM as SQL has it: nulls skipped, null when nothing is left."""
    kept = [v for v in values if v is not None]
    return float(sum(kept, Decimal(0))) if kept else None


# Orders table columns, in table order.
COLS = """order_id order_name order_number confirmation_number created_at updated_at processed_at cancelled_at
closed_at financial_status fulfillment_status cancel_reason currency presentment_currency current_total_price
current_subtotal_price current_total_discounts current_total_tax total_price subtotal_price total_discounts total_tax
total_shipping_price total_weight customer_id customer_email contact_email customer_locale customer_accepts_marketing
source_name tags note test landing_site client_ip payment_gateway_names referring_site cart_token billing_first_name
billing_last_name billing_address1 billing_city billing_province billing_province_code billing_country
billing_country_code billing_zip billing_phone shipping_first_name shipping_last_name shipping_address1 shipping_city
shipping_province shipping_province_code shipping_country shipping_country_code shipping_zip shipping_latitude
shipping_longitude""".split()


def _percentile(values, p):
    vals = sorted(values)
    pos = (len(vals) - 1) * p
    lo = int(pos)
    hi = min(lo + 1, len(vals) - 1)
    return vals[lo] + (vals[hi] - vals[lo]) * (pos - lo)
