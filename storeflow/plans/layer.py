"""A materialised current layer: the current version of every record, written once.

Every report over current orders starts from the same expensive work — parsing all landed order
JSON and choosing each order's current version. ``build_current_layer`` does that once and writes
the results as Parquet tables; a session that names the layer in ``storeflow.currentLayer`` then
reads them instead of the landing (only when the layer was built from the same landing folder).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.operators import current
from storeflow.session import new_folder, prepare
from storeflow.sources import landing

LAYER_TABLES = (
    "current_orders", "current_lines", "current_discounts", "refund_lines",
    "latest_customers", "latest_products", "latest_variants", "latest_attributes",
)


def build_current_layer(spark: SparkSession, landed: str, out: str | None = None) -> DataFrame:
    """Write the current layer of ``landed`` under ``out`` (a new folder; an existing one is an
    error) and return rows per table. Point a session at it with
    ``spark.conf.set("storeflow.currentLayer", out)``."""
    prepare(spark)
    out = (out or new_folder(spark, "current-layer")).rstrip("/")
    previous = spark.conf.get(current.LAYER_SETTING, None)
    if previous:
        spark.conf.unset(current.LAYER_SETTING)
    until = landing.latest_times(spark, landed)
    try:
        current.current_orders(spark, landed).write.mode("errorifexists").parquet(f"{out}/current_orders")
        # The written table cuts the lineage: children are matched against it, not recomputed.
        chosen = spark.read.parquet(f"{out}/current_orders").select("order_id", *current.VERSION, "source")
        version_cols = ["source", *current.VERSION[1:]]
        current.current_lines(spark, landed, chosen).drop(*version_cols, "line_key").write.mode("errorifexists").parquet(
            f"{out}/current_lines"
        )
        current.current_discounts(spark, landed, chosen).drop(*version_cols, "line_key").write.mode("errorifexists").parquet(
            f"{out}/current_discounts"
        )
        current.refund_lines(spark, landed).write.mode("errorifexists").parquet(f"{out}/refund_lines")
        current.latest_customers(spark, landed).write.mode("errorifexists").parquet(f"{out}/latest_customers")
        current.latest_products(spark, landed).write.mode("errorifexists").parquet(f"{out}/latest_products")
        current.latest_variants(spark, landed).write.mode("errorifexists").parquet(f"{out}/latest_variants")
        current.latest_attributes(spark, landed).write.mode("errorifexists").parquet(f"{out}/latest_attributes")
        # Written last: a layer without its source marker is incomplete and never used.
        spark.createDataFrame([(landed, until)], "landed string, landed_until string").write.mode(
            "errorifexists"
        ).parquet(f"{out}/_source")
    finally:
        if previous:
            spark.conf.set(current.LAYER_SETTING, previous)
    rows = [(t, spark.read.parquet(f"{out}/{t}").count()) for t in LAYER_TABLES]
    return spark.createDataFrame(rows, "table_name string, rows bigint").withColumn("layer", F.lit(out))
