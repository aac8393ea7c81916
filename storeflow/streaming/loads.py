"""Streaming loads of landed feeds.

Each stream reads a landed table as files arrive and is restartable from its checkpoint. Every
micro-batch is one batch of its tables, named for the stream and its number: replayed after a
failure, it finds what it has written and adds nothing.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.functions.columns import amount, entity_id, lenient_instant
from storeflow.functions.hints import broadcast_if_small
from storeflow.operators import attribution, orders
from storeflow.plans import loads
from storeflow.session import new_folder, prepare
from storeflow.sources import batches, landing

LATENESS = dt.timedelta(days=2)
#: Text of documents that one task parses and keeps for the tables made from them.
PART_BYTES = 64 << 20


def stream_source(spark: SparkSession, landed: str, table: str, max_files: int = 1000) -> DataFrame:
    """A file stream over one landed table (a folder of Parquet files, or a single file)."""
    prepare(spark)
    path = landing.landed_path(landed, table)
    schema = spark.read.parquet(path).schema
    # A character class turns the path into a glob, which the file source accepts for a single
    # file as well as for a folder.
    glob = path[:-1] + "[" + path[-1] + "]"
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files).parquet(glob)


def _run(source: DataFrame, checkpoint: str, write: Callable[[DataFrame, str], None]) -> None:
    """Write everything landed since the checkpoint, giving each micro-batch a lasting name."""
    stream = hashlib.sha256(checkpoint.rstrip("/").encode()).hexdigest()[:16]
    query = source.writeStream.foreachBatch(lambda batch, number: write(batch, f"stream {stream} {number}"))
    query.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def _spread(pages: DataFrame) -> DataFrame:
    """The pages in partitions of about ``PART_BYTES`` of text, however large and well compressed their files are."""
    size = pages.agg(F.sum(F.octet_length("doc"))).first()[0] or 0
    return pages.repartition(size // PART_BYTES + 1, "fetched_at", "page_no", "item_no")


def order_pages_stream_load(spark: SparkSession, landed: str, warehouse: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Keep orders, line items, discounts and refunds appended as order pages land.

    Returns the orders table after the stream has caught up with everything landed.
    """
    prepare(spark)
    wh = warehouse or new_folder(spark, "warehouse")

    def write(batch: DataFrame, name: str) -> None:
        # The micro-batch is parsed once for its four tables.
        docs = orders.parse_order_pages(_spread(batch)).persist()
        try:
            for table, rows in orders.order_tables_from_docs(docs).items():
                loads.load(batch.sparkSession, rows, wh, table, "append", name)
        finally:
            docs.unpersist()

    _run(stream_source(spark, landed, "order_pages"), checkpoint or new_folder(spark, "stream-orders"), write)
    return loads.read_table(spark, wh, "orders")


def attribution_stream_load(spark: SparkSession, landed: str, warehouse: str | None = None, checkpoint: str | None = None) -> DataFrame:
    """Append an attribution row for every order root line of attribute exports as they land."""
    prepare(spark)
    wh = warehouse or new_folder(spark, "warehouse")

    def write(batch: DataFrame, name: str) -> None:
        loads.load(batch.sparkSession, attribution.order_attributes(batch), wh, "order_attributes", "append", name)

    _run(stream_source(spark, landed, "attribute_export_lines"), checkpoint or new_folder(spark, "stream-attributes"), write)
    return loads.read_table(spark, wh, "order_attributes")


SEEN = "fetched_at timestamp, page_no bigint, item_no int, order_id string, created_at timestamp, total_price double"


def hourly_sales_stream(spark: SparkSession, landed: str, checkpoint: str | None = None) -> DataFrame:
    """Hourly order count and sales by UTC creation hour, counting each order once with its first
    document, and dropping (and counting) documents that arrive late.

    The stream keeps a few columns of every document in its checkpoint folder. Which documents are
    late, and which is an order's first, is settled by their fetch times when the result is read, so
    it doesn't depend on how the landing was split into files or micro-batches.
    """
    prepare(spark)
    ck = checkpoint or new_folder(spark, "stream-hourly")

    def write(batch: DataFrame, name: str) -> None:
        o = F.col("o")
        docs = orders.parse_order_pages(batch, ["id", "created_at", "total_price"]).select(
            "fetched_at", "page_no", "item_no", entity_id(o["id"]).alias("order_id"),
            lenient_instant(o["created_at"]).alias("created_at"), amount(o["total_price"]).alias("total_price"))
        batches.write(docs, _documents(ck), name)

    _run(stream_source(spark, landed, "order_pages"), ck, write)
    first = (
        _with_limits(spark, ck).filter("not late and order_id is not null").groupBy("order_id")
        .agg(F.min(F.struct("fetched_at", "page_no", "item_no", "created_at", "total_price")).alias("d"))
    )
    hourly = first.filter("d.created_at is not null").groupBy(F.window("d.created_at", "1 hour").alias("w")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum(F.col("d.total_price").cast("decimal(38,6)")).cast("double").alias("sales")
    )
    return hourly.select(F.col("w.start").alias("window_start"), "orders", "sales")


def _documents(checkpoint: str) -> str:
    return f"{checkpoint.rstrip('/')}/documents"


def _with_limits(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The stream's documents with ``threshold``, two days before the greatest ``created_at`` of
    earlier fetches, and whether they are ``late``."""
    docs = batches.read(spark, _documents(checkpoint), SEEN)
    # One row per fetch run, so bounded by the calendar.
    tops = docs.groupBy("fetched_at").agg(F.max("created_at").alias("top")).orderBy("fetched_at").collect()
    limits, greatest = [], None
    for fetched, top in tops:
        limits.append((fetched, greatest - LATENESS if greatest else None))
        greatest = max(filter(None, (greatest, top)), default=None)
    known = spark.createDataFrame(limits, "fetched_at timestamp, threshold timestamp")
    return docs.join(broadcast_if_small(known, len(limits)), "fetched_at", "left").withColumn(
        "late", F.coalesce(F.col("created_at") < F.col("threshold"), F.lit(False)))


def late_documents(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Documents the hourly sales stream dropped as late."""
    return _with_limits(spark, checkpoint).filter("late").drop("late", "total_price")
