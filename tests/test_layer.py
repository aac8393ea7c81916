"""Reports over a materialised current layer equal the same reports over the landing."""
import pytest
from pyspark.sql import functions as F
from storeflow.operators import current
from storeflow.plans import customers, history, layer
from storeflow.sources import landing


def test_layer_is_refused_once_more_has_landed(spark, data_root, scratch):
    landed = f"{scratch}/landed"
    for table in landing.EXPORT_TABLES + landing.PAGE_TABLES:
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").write.parquet(f"{landed}/{table}.parquet")
    layer.build_current_layer(spark, landed, f"{scratch}/layer")
    pages = spark.read.parquet(f"{landed}/order_pages.parquet")
    later = pages.limit(1).withColumn("fetched_at", F.expr("timestamp '2030-01-01 14:00:00'"))
    spark.createDataFrame(later.collect(), pages.schema).write.mode("append").parquet(f"{landed}/order_pages.parquet")
    spark.conf.set(current.LAYER_SETTING, f"{scratch}/layer")
    try:
        with pytest.raises(ValueError):
            history.latest_orders(spark, landed)
    finally:
        spark.conf.unset(current.LAYER_SETTING)
