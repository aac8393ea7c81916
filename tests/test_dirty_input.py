"""Malformed text and times, and reports over inputs with nulls, zeros and few or large orders. All
records here are made up for the tests."""

import datetime as dt
import itertools
from collections import Counter

import pytest
from landed_rows import land
from pyspark.sql import functions as F

from storeflow.functions.components import connected_components
from storeflow.functions.sequences import exact_percentiles
from storeflow.plans import quality, sales
from storeflow.sources import json

T0 = dt.datetime(2025, 11, 1, 0, 40, tzinfo=dt.timezone.utc)
T1 = T0 + dt.timedelta(days=1)


def order(n, products, **fields):
    lines = [{"id": 1000 * n + i, "product_id": p, "variant_id": p, "quantity": 1, "price": "1.00"} for i, p in enumerate(products)]
    return {"id": n, "name": f"#{n}", "created_at": "2025-10-30T10:00:00Z", "updated_at": "2025-10-30T10:00:00Z", "line_items": lines} | fields


def land_orders(spark, folder, orders):
    land(spark, folder, "order_export_lines", [(1, T0, 0, "")])
    land(spark, folder, "order_pages", [(T1, 1, i, o) for i, o in enumerate(orders)])


def test_quarantine_names_each_bad_row_once(spark, scratch):
    land(spark, scratch, "order_pages", [(T1, 1, 0, order(1, [])), (T1, 1, 1, '{"id": 2} junk'), (T1, 1, 2, order(3, [], created_at="10:30"))])
    for _ in range(2):
        bad = quality.quarantine_bad_orders(spark, scratch, f"{scratch}/wh").collect()
        assert sorted((r.item_no, r.reason) for r in bad) == [(1, "not_object"), (2, "bad_timestamp")]


def test_pairs_equal_a_plain_count(spark, scratch):
    baskets = [range(25)] * 6 + [[1, 2]] * 3 + [[30, 1]] * 4 + [[], [40]]
    land_orders(spark, scratch, [order(n, b) for n, b in enumerate(baskets, 1)])
    pairs = Counter(tuple(sorted(p)) for b in baskets for p in itertools.combinations(map(str, b), 2))
    singles, total = Counter(str(x) for b in baskets for x in b), sum(len(b) > 0 for b in baskets)
    expected = {(*p, n, n / total, n * total / singles[p[0]] / singles[p[1]]) for p, n in pairs.items() if n >= 5}
    found = {tuple(r) for r in sales.product_pair_affinity(spark, scratch).collect()}
    assert {r[:3] for r in found} == {r[:3] for r in expected}
    assert [r[3:] for r in sorted(found)] == [pytest.approx(r[3:]) for r in sorted(expected)]


def test_few_orders_have_no_pairs(spark, scratch):
    land_orders(spark, scratch, [order(1, [1, 2]), order(2, [1, 2])])
    assert sales.product_pair_affinity(spark, scratch).count() == 0


def test_variant_sold_with_quantity_zero_has_no_refund_rate(spark, scratch):
    free = order(1, [7])
    free["line_items"][0]["quantity"] = 0
    land_orders(spark, scratch, [free])
    land(spark, scratch, "refund_export_lines", [(1, T0, 0, "")])
    assert [(r.variant_id, r.refund_rate) for r in sales.refund_rate_by_variant(spark, scratch).collect()] == [("7", None)]


def test_top_error_of_a_missing_gateway(spark, scratch):
    payment = {"id": 1, "order_id": 1, "kind": "sale", "status": "failure", "error_code": "card_declined", "created_at": "2025-10-30T10:00:00Z"}
    land(spark, scratch, "transaction_pages", [(T0, 1, {"transactions": [payment]})])
    assert [(r.gateway, r.top_error) for r in sales.gateway_failure_rates(spark, scratch).collect()] == [(None, "card_declined")]


def test_percentiles_equal_the_built_in_ones(spark):
    rows = spark.range(2000).select((F.col("id") % 3).alias("k"), (F.abs(F.hash("id")) % 500 / 7).alias("v"))
    rows = rows.withColumn("k", F.when(F.col("k") > 0, F.col("k"))).withColumn("b", F.floor("v"))
    found = {r.k: r[1:] for r in exact_percentiles(rows, "k", "v", "b", {"a": 0.5, "z": 0.99}).collect()}
    for r in rows.groupBy("k").agg(F.percentile("v", F.lit(0.5)), F.percentile("v", F.lit(0.99))).collect():
        assert found[r.k] == pytest.approx(r[1:])


def test_components_of_chains_and_hubs(spark):
    edges = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(200, 260)] + [(7, 7), (300, 299), (299, 300)]
    found = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a int, b int")).collect()}
    assert found == {i: 0 for i in range(51)} | {i: 100 for i in (100, *range(200, 260))} | {299: 299, 300: 299}


MALFORMED = ['{"id":"1"},"b":2', '{"id":"1"}]junk', '{"id":"1"},{"id":"2"}', '{"id":"1"} x', '[{"id":"1"}]', '"id"', "7", '{"id":"1"', '{"id":"1"}]', '{"id":"1"}}', "null"]


@pytest.mark.parametrize("text", MALFORMED)
def test_text_around_an_object_is_refused(spark, text):
    lines = spark.createDataFrame([(text,), ('{"id":"1"}',), ("",), (None,), (' {"id":null, "x":[1]}\n',)], "line string")
    read = json.parse_object(F.col("line"), "id string")
    assert [r[0] and r[0].id for r in lines.select(read).collect()] == [None, "1", None, None, None]
    assert [r[0] is not None for r in lines.select(read).collect()] == [False, True, False, False, True]
    good = lines.filter(F.coalesce(F.col("line") != text, F.lit(True)))
    assert good.select(json.parse_doc(good, "id string", "line")).count() == 4
    for refused in (lines.select(json.parse_doc(lines, "id string", "line")), json.bulk_records(lines, "id string")):
        with pytest.raises(Exception):
            refused.collect()
