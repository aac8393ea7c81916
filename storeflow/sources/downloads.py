"""Raw download files -> the landing tables that the jobs read.

A downloads folder holds one file in each ``<table>/landed_at=<UTC time>/file_no=<number>`` folder:
for the export tables a JSONL file as exported, for the page tables a page as the API returned it,
such as ``{"orders": [...]}``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeflow.functions.hints import broadcast_if_small
from storeflow.session import prepare, shared_dir
from storeflow.sources.json import parse_doc
from storeflow.sources.landing import EXPORT_TABLES, landed_path

#: Where a page of each table keeps its documents.
ENVELOPES = {"order_pages": "orders", "customer_pages": "customers", "product_pages": "products"}
FILE = ["landed_at", "file_no"]


def _read(spark: SparkSession, downloads: str, table: str, **options) -> DataFrame:
    prepare(spark)
    files = spark.read.schema("value string, landed_at timestamp, file_no bigint")
    return files.text(f"{downloads.rstrip('/')}/{table}", **options)


def export_lines(spark: SparkSession, downloads: str, table: str) -> DataFrame:
    """``landed_at, file_no, position, record`` of every line, empty ones too; positions count from
    0 in each file.

    A large file is read in blocks by many tasks. The lines are written once before they are
    numbered, so that all numbers rest on the same blocks. Only the blocks' sizes go to other tasks.
    """
    shared_dir(spark)
    lines = _read(spark, downloads, table, lineSep="\n").select(
        *FILE, F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("place"), "value").checkpoint()
    blocks = lines.groupBy(*FILE, "block").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy(*FILE).orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0))).checkpoint()
    return lines.join(broadcast_if_small(blocks, blocks.count()), [*FILE, "block"]).select(
        *FILE, (F.col("before") + F.col("place") - F.col("first")).alias("position"), F.col("value").alias("record"))


def page_documents(spark: SparkSession, downloads: str, table: str) -> DataFrame:
    """``landed_at, file_no, position, record`` of every document of the pages.

    A page without documents gives no rows; a malformed one fails the job.
    """
    name = ENVELOPES[table]
    pages = _read(spark, downloads, table, wholetext=True)
    documents = parse_doc(pages, f"{name} array<string>", "value")[name]
    return pages.select(*FILE, F.posexplode(documents).alias("position", "record")).withColumn("position", F.col("position").cast("bigint"))


def read_records(spark: SparkSession, downloads: str) -> DataFrame:
    """``source, landed_at, file_no, position, record, record_id`` of all downloaded records."""
    parts = [export_lines(spark, downloads, t).withColumn("source", F.lit(t)) for t in EXPORT_TABLES]
    parts += [page_documents(spark, downloads, t).withColumn("source", F.lit(t)) for t in ENVELOPES]
    return reduce(DataFrame.unionByName, parts).select(
        "source", *FILE, "position", "record", F.get_json_object("record", "$.id").alias("record_id"))


def land(spark: SparkSession, downloads: str, landing: str, table: str) -> None:
    """Add one table's downloads to a landing folder."""
    if table in EXPORT_TABLES:
        rows = export_lines(spark, downloads, table).select(
            F.col("file_no").alias("export_id"), F.col("landed_at").alias("exported_at"), F.col("position").alias("line_no"),
            F.col("record").alias("line"))
    else:
        rows = page_documents(spark, downloads, table).select(
            F.col("landed_at").alias("fetched_at"), F.col("file_no").alias("page_no"), F.col("position").cast("int").alias("item_no"),
            F.col("record").alias("doc"))
    rows.write.mode("append").parquet(landed_path(landing, table))
