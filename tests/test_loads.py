"""Load policies, restartable jobs and streams."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from landed_rows import land
from storeflow.operators import tables as schemas
from storeflow.plans import history, loads
from storeflow.streaming import loads as streams

T0 = dt.datetime(2025, 11, 1, 0, 40, tzinfo=dt.timezone.utc)


def _rows(report):
    return {r.table_name: (r.batch_rows, r.table_rows) for r in report.collect()}


def test_empty_overwrite_leaves_table_untouched(spark, scratch):
    batch = spark.createDataFrame([("1", "#1")], "order_id string, order_name string")
    wh = f"{scratch}/wh"
    assert loads.load(spark, batch, wh, "orders", "overwrite") == ("orders", 1, 1)
    assert loads.load(spark, batch.limit(0), wh, "orders", "overwrite") == ("orders", 0, 1)
    assert loads.load(spark, batch, wh, "orders", "append") == ("orders", 1, 2)
    assert loads.load(spark, batch.limit(0), wh, "refunds", "append") == ("refunds", 0, 0)
    assert loads.read_table(spark, wh, "refunds").count() == 0


def test_conform_drops_extra_and_fills_missing(spark):
    df = spark.createDataFrame([("1", "x")], "order_id string, unknown string")
    out = schemas.conform(df, schemas.ORDERS)
    assert out.columns == schemas.columns(schemas.ORDERS)
    row = out.first()
    assert row.order_id == "1" and row.order_name is None


def test_high_water_mark_format_and_empty(spark, scratch, data_root):
    value = history.high_water_mark(spark, f"{data_root}/sf0.001").first()[0]
    assert value is not None and len(value) == 20 and value.endswith("Z") and value[10] == "T"
    land(spark, scratch, "transaction_pages", [(T0, 1, {"transactions": []})])
    assert history.high_water_mark(spark, scratch).first()[0] is None


def test_order_stream_parses_a_large_file_in_parts(spark, scratch, monkeypatch):
    monkeypatch.setattr(streams, "PART_BYTES", 4000, raising=False)
    # Orders made up for the test.
    land(spark, scratch, "order_pages", [(T0, n // 50, n % 50, {"id": n, "name": f"#{n}", "note": "x" * 60}) for n in range(400)])
    found = streams.order_pages_stream_load(spark, scratch)
    assert sorted(r.order_name for r in found.collect()) == sorted(f"#{n}" for n in range(400))
    files = found.groupBy(F.input_file_name()).count().collect()
    assert len(files) > 5 and max(r["count"] for r in files) < 100


def test_hourly_stream_restart_gives_same_result(spark, data_root, scratch):
    landed = f"{data_root}/sf0.001"
    ck = f"{scratch}/ck"
    first = sorted(map(tuple, streams.hourly_sales_stream(spark, landed, ck).collect()))
    second = sorted(map(tuple, streams.hourly_sales_stream(spark, landed, ck).collect()))
    assert first == second and first
    late = streams.late_documents(spark, ck).count()
    assert late >= 0


def test_hourly_sales_do_not_depend_on_the_files(spark, data_root, scratch):
    pages = spark.read.parquet(f"{data_root}/sf0.001/order_pages.parquet")
    pages.repartition(7, "item_no").sortWithinPartitions(F.desc("fetched_at")).write.parquet(f"{scratch}/landed/order_pages.parquet")
    a, b = (sorted(map(tuple, streams.hourly_sales_stream(spark, d).collect())) for d in (f"{data_root}/sf0.001", f"{scratch}/landed"))
    assert a == b
