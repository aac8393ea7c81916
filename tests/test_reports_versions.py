"""Reports on versions, restatements, stock and missing records against plain-Python versions."""

import datetime as dt

import pytest
import brute_more
from landed_rows import land
from storeflow.plans import quality


def test_missing_numbers_and_records_are_listed(spark, scratch):
    """Orders 1, 2, 5 and 9 landed; all rows are made up for the test."""
    at = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)

    def order(n, customer, *products):
        lines = [{"id": n * 10 + i, "product_id": p, "variant_id": p * 10} for i, p in enumerate(products)]
        return {"id": 100 + n, "order_number": n, "created_at": f"2025-11-0{n}T00:00:00Z", "customer": {"id": customer}, "line_items": lines}

    root = {"id": "gid://shop/Order/101", "name": "#1", "number": 1, "createdAt": "2025-11-01T00:00:00Z", "customer": {"id": "gid://shop/Customer/7"}}
    land(spark, scratch, "order_export_lines", [(1, at, 0, root), (1, at, 0, root)])
    land(spark, scratch, "order_pages", [(at, 1, i, o) for i, o in enumerate([order(2, 8, 3), order(5, 8, 3, 4), order(9, 7), order(9, 7)])])
    land(spark, scratch, "customer_pages", [(at, 1, 0, {"id": 7})])
    land(spark, scratch, "product_pages", [(at, 1, 0, {"id": 4, "variants": [{"id": 40}]})])
    found = {tuple(r)[:4] + (r.needed_from.day, r.needed_to.day) for r in quality.missing_records(spark, scratch).collect()}
    assert found == {("order", "3", "4", 2, 2, 5), ("order", "6", "8", 3, 5, 9), ("customer", "8", "8", 1, 2, 5),
                     ("product", "3", "3", 1, 2, 5), ("variant", "30", "30", 1, 2, 5)}
