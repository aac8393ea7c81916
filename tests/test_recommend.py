"""Product recommendations on small purchase histories and on held-out purchases."""

import random
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from storeflow.operators.recommend import recommend

PURCHASES = "customer_id string, order_id string, created_at timestamp, product_id string"
START = datetime(2026, 1, 1)


def by_customer(rows):
    found = {}
    for r in sorted(rows, key=lambda r: (r.customer_id, r.rank)):
        found.setdefault(r.customer_id, []).append(r.product_id)
    return found


def test_held_out_purchases_are_found_more_often_than_by_best_sellers(spark):
    """Made-up customers mostly buy within one of four product lines; the last purchase of each is held out."""
    draw = random.Random(3)
    rows, last = [], {}
    for c in range(400):
        line = c % 4
        basket = draw.sample([f"p{line}{i}" for i in range(8)], 5)
        if c % 5 == 0:
            basket[draw.randrange(4)] = f"p{(line + 1) % 4}0"
        last[f"c{c}"] = basket[-1]
        rows += [(f"c{c}", f"o{c}-{n}", START + timedelta(days=n), p) for n, p in enumerate(basket[:-1])]
    # One account has bought every product in very many orders.
    rows += [("bulk", f"b{n}", START + timedelta(hours=n), f"p{n % 4}{n // 4 % 8}") for n in range(640)]
    purchases = spark.createDataFrame(rows, PURCHASES)
    found = by_customer(recommend(purchases, purchases.select("product_id"), 4).collect())
    had = {}
    for c, _, _, p in rows:
        had.setdefault(c, set()).add(p)
    sold = sorted({p for s in had.values() for p in s}, key=lambda p: (-sum(p in s for s in had.values()), p))
    best = {c: [p for p in sold if p not in had[c]][:4] for c in last}
    hits, plain = (sum(p in lists.get(c, []) for c, p in last.items()) for lists in (found, best))
    assert hits > 0.8 * len(last) and hits > 2 * plain
    assert "bulk" not in found
    assert all(not had[c] & set(products) and len(products) == 4 for c, products in found.items())


def test_odd_rows(spark):
    rows = [("a", "o1", START, "p1"), ("a", "o1", START, "p1"), ("a", "o2", START, None), (None, "o3", START, "p2"),
            ("b", "o4", START, "p1"), ("b", "o4", START, "p2"), ("c", "o5", START, "gone")]
    offered = spark.createDataFrame([("p1",), ("p2",), ("p2",), ("p3",), (None,)], "product_id string")
    purchases = spark.createDataFrame(rows, PURCHASES).withColumn("place", F.lit("extra"))
    assert by_customer(recommend(purchases, offered, 2).collect()) == {"a": ["p2", "p3"], "b": ["p3"], "c": ["p1", "p2"]}
    assert recommend(purchases.limit(0), offered).count() == 0
    assert recommend(purchases, offered.limit(0)).count() == 0
