"""The current store tables against the reports on current versions, however the landing is split."""


import pytest

from storeflow.operators import catalog, current, tables
from storeflow.plans import store
from storeflow.sources import landing


def held(spark, folder):
    return {t: sorted(map(str, store.read_table(spark, folder, t).collect())) for t in tables.SCHEMAS}


@pytest.fixture(scope="module")
def built(spark, data_root, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("store"))
    report = store.update(spark, f"{data_root}/sf0.001", folder)
    return folder, {r.table_name: r.table_rows for r in report.collect()}, held(spark, folder)


def test_each_thing_stands_once(spark, data_root, built):
    landed, (folder, counts, rows) = f"{data_root}/sf0.001", built
    assert counts == {t: len(r) for t, r in rows.items()} and min(counts.values()) > 0
    latest = {"orders": current.current_orders(spark, landed), "customers": current.latest_customers(spark, landed),
              "products": current.latest_products(spark, landed), "variants": current.latest_variants(spark, landed),
              "order_attributes": current.latest_attributes(spark, landed)}
    for table, expected in latest.items():
        assert rows[table] == sorted(map(str, tables.conform(expected, tables.SCHEMAS[table]).collect())), table
    for table, children in (("line_items", current.current_lines(spark, landed)), ("discounts", current.current_discounts(spark, landed))):
        shared = [c for c in tables.columns(tables.SCHEMAS[table]) if c in children.columns and not c.startswith("order_")] + ["order_id"]
        assert sorted(map(str, store.read_table(spark, folder, table).select(shared).collect())) == sorted(map(str, children.select(shared).collect())), table
    refunds = store.read_table(spark, folder, "refunds")
    assert {r[0] for r in refunds.select("refund_line_item_id").collect()} == {r[0] for r in current.refund_lines(spark, landed).select("refund_line_item_id").collect()}
    export = catalog.discount_catalog(landing.latest_batch(spark, landed, "discount_export_lines").distinct())
    assert rows["discount_catalog"] == sorted(map(str, tables.conform(export, tables.DISCOUNT_CATALOG).collect()))


def test_transactions_are_those_of_current_orders(spark, data_root, built):
    found = store.read_table(spark, built[0], "transactions").select("transaction_id", "order_id", "order_name").collect()
    orders = {r.order_id: r.order_name for r in store.read_table(spark, built[0], "orders").collect()}
    landed = catalog.transaction_rows(landing.read(spark, f"{data_root}/sf0.001", "transaction_pages"))
    wanted = {(r.transaction_id, r.order_id, orders[r.order_id]) for r in landed.collect() if r.order_id in orders}
    assert sorted(found) == sorted(wanted)


def test_any_split_of_the_landing_gives_the_same_tables(spark, data_root, scratch, built):
    for end in ("2025-11-01T00:30:00Z", "2025-11-20T14:20:00Z", "2026-05-01T20:00:00Z", None):
        store.update(spark, f"{data_root}/sf0.001", scratch, end)
    assert held(spark, scratch) == built[2]


def test_an_update_that_breaks_off_changes_nothing(spark, data_root, scratch, monkeypatch):
    landed = f"{data_root}/sf0.001"
    store.update(spark, landed, scratch, "2025-11-03T20:00:00Z")
    before = held(spark, scratch)
    with monkeypatch.context() as broken:
        broken.setattr(store.Store, "commit", lambda self: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            store.update(spark, landed, scratch, "2025-11-05T20:00:00Z")
    assert held(spark, scratch) == before


def test_only_buckets_with_changes_are_rewritten(spark, data_root, scratch):
    landed = f"{data_root}/sf0.001"
    store.update(spark, landed, scratch, "2025-11-01T20:00:00Z", buckets=64)
    first = store.Store(spark, scratch).held
    store.update(spark, landed, scratch, "2025-11-02T20:00:00Z", buckets=64)
    second = store.Store(spark, scratch).held
    kept = [k for k in first if k[0] == "customers" and second[k] == first[k]]
    assert kept and any(second[k] != f for k, f in first.items())
