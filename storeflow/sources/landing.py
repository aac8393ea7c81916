"""Landed tables: one Parquet table per feed under a landing folder.

Export tables (bulk JSONL) have ``export_id, exported_at, line_no, line``; page tables (API
documents) have ``fetched_at, page_no, item_no, doc``; transaction pages have
``fetched_at, order_id, doc``. Choosing a landing batch is a filter on the landing time, so
Parquet statistics (and partition folders, when the landing is partitioned) skip other batches.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.session import prepare

EXPORT_TABLES = ("order_export_lines", "refund_export_lines", "attribute_export_lines", "discount_export_lines")
PAGE_TABLES = ("order_pages", "customer_pages", "product_pages", "transaction_pages")

PARTITIONS_SETTING = "storeflow.landing.partitions"


def landed_path(landing: str, table: str) -> str:
    return f"{landing.rstrip('/')}/{table}.parquet"


def read(spark: SparkSession, landing: str, table: str) -> DataFrame:
    """All rows of one landed table.

    JSON parsing dominates every job. Where tables land as single files with one row group, a
    session can set ``storeflow.landing.partitions`` to have their rows spread before parsing;
    filters and column pruning still reach the scan.
    """
    prepare(spark)
    df = spark.read.parquet(landed_path(landing, table))
    partitions = spark.conf.get(PARTITIONS_SETTING, None)
    return df.repartition(int(partitions)) if partitions else df


def landed_time_column(table: str) -> str:
    return "exported_at" if table in EXPORT_TABLES else "fetched_at"


def latest_times(spark: SparkSession, landing: str) -> str:
    """Latest landing time of every table, as text."""
    parts = [
        read(spark, landing, t).agg(F.max(landed_time_column(t)).cast("string").alias("at")).select(F.lit(t).alias("name"), "at")
        for t in EXPORT_TABLES + PAGE_TABLES
    ]
    return ", ".join(f"{r.name} {r.at}" for r in sorted(reduce(DataFrame.unionAll, parts).collect()))


def earliest_time(df: DataFrame, column: str):
    return df.agg(F.min(column)).first()[0]


def latest_time(df: DataFrame, column: str, at_or_before: dt.datetime | None = None):
    if at_or_before is not None:
        df = df.filter(F.col(column) <= F.lit(at_or_before))
    return df.agg(F.max(column)).first()[0]


def earliest_batch(spark: SparkSession, landing: str, table: str) -> DataFrame:
    """Rows of the table's earliest landing (the full export or full fetch)."""
    df = read(spark, landing, table)
    col = landed_time_column(table)
    first = earliest_time(df, col)
    return df.filter(F.col(col) == F.lit(first)) if first is not None else df.limit(0)


def latest_batch(spark: SparkSession, landing: str, table: str, at_or_before: dt.datetime | None = None) -> DataFrame:
    """Rows of the table's latest landing at or before a time (all time when not given)."""
    df = read(spark, landing, table)
    col = landed_time_column(table)
    last = latest_time(df, col, at_or_before)
    return df.filter(F.col(col) == F.lit(last)) if last is not None else df.limit(0)


def as_instant(value) -> dt.datetime | None:
    """A datetime or ISO-8601 text -> aware UTC datetime.

    Text without an offset is UTC; a naive datetime is local time, as PySpark returns and reads
    timestamps.
    """
    if value is None:
        return None
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day, tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)
