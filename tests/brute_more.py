"""Plain-Python versions of reports on versions, restatements, stock and missing records."""

import datetime as dt
import json
from collections import defaultdict
import brute_reports


def _plain(t):
    return t.replace(tzinfo=None)


def _latest(values):
    return max((v for v in values if v is not None), default=None)


FIELDS = ["order_name", "customer_id", "created_at", "financial_status", "fulfillment_status", "total_price", "subtotal_price",
          "total_tax", "total_weight", "tags", "line_item_count"]
