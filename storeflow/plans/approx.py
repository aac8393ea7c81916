"""Approximate aggregates with stated error bounds: distinct visitors, order value quantiles and
heavy-hitter variants. Each is one aggregation with map-side sketches merged after the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.operators import attribution, current
from storeflow.session import prepare, shared_dir
from storeflow.sources import landing

# Theta sketches of 2^14 entries: exact up to that many visitors, then 0.8% standard error, so 5% is
# six standard deviations.
VISITOR_SKETCH = 14
# Quantile sketch accuracy: rank error 1/accuracy of the group size, well inside 1%.
QUANTILE_ACCURACY = 10_000


def approx_daily_visitors(spark: SparkSession, landed: str) -> DataFrame:
    """Distinct visitors per UTC day of order creation, from one theta sketch a day."""
    prepare(spark)
    rows = attribution.order_attributes(landing.read(spark, landed, "attribute_export_lines"))
    visitors = F.theta_sketch_estimate(F.theta_sketch_agg("vid", VISITOR_SKETCH))
    return rows.groupBy(F.to_date("created_at").alias("day")).agg(F.coalesce(visitors, F.lit(0)).cast("bigint").alias("visitors"))


def approx_order_value_quantiles(spark: SparkSession, landed: str) -> DataFrame:
    """Per UTC month of live current orders: exact count and approximate 50th/90th/99th
    percentiles of order value (rank error well under 1%)."""
    prepare(spark)
    cur = current.current_orders(spark, landed, ["created_at", "cancelled_at", "total_price"])
    cur = cur.filter(F.col("cancelled_at").isNull() & F.col("total_price").isNotNull())
    q = F.percentile_approx("total_price", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = cur.groupBy(F.trunc(F.to_date("created_at"), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("orders"), q.alias("q")
    )
    return agg.select("month", "orders", F.col("q")[0].alias("q50"), F.col("q")[1].alias("q90"), F.col("q")[2].alias("q99"))


def heavy_hitter_variants(spark: SparkSession, landed: str, share: float = 0.01) -> DataFrame:
    """Variants holding at least ``share`` of units sold on current orders.

    Units per variant are summed with map-side combining, so the shuffle carries one partial sum
    per variant and partition however skewed the sales are; the estimate is exact.
    """
    prepare(spark)
    shared_dir(spark)
    lines = current.current_lines(spark, landed).filter(F.col("variant_id").isNotNull())
    per = lines.groupBy("variant_id").agg(F.sum("quantity").cast("bigint").alias("units_estimate"))
    per = per.checkpoint(eager=True)
    total = per.agg(F.sum("units_estimate")).first()[0] or 0
    return per.filter(F.col("units_estimate") >= F.lit(total * share))
