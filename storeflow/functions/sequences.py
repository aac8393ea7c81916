"""Skew-safe ordered sequences and exact ranks.

A window partitioned by customer sends all of one customer's rows to one task; a single wholesale
account can hold a large share of all orders, so :func:`neighbours` first splits every key into
day buckets, works inside each (key, day) bucket, and stitches bucket boundaries from a
per-(key, day) summary that is small even for the hottest key.

:func:`global_rank` computes SQL ``RANK()`` over a whole table without moving it into one
partition: distinct values are range-partitioned and sorted, each partition's running counts are
offset by the sizes of the partitions before it (a table with one row per partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def neighbours(df: DataFrame, key: str, ts: str, tiebreak: str, carry: list[str]) -> DataFrame:
    """Add, per row, the previous and next row of the same ``key`` in (ts, tiebreak) order and the
    number of earlier rows: ``prev_<c>``, ``next_<c>`` for ``c`` in ``carry`` (which must include
    ``ts`` and ``tiebreak`` if wanted), and ``prior_rows``."""
    bucketed = df.withColumn("_day", F.to_date(F.col(ts)))
    inner = Window.partitionBy(key, "_day").orderBy(ts, tiebreak)
    packed = F.struct(*[F.col(c).alias(c) for c in carry])
    step = (
        bucketed.withColumn("_pos", F.row_number().over(inner))
        .withColumn("_prev", F.lag(packed).over(inner))
        .withColumn("_next", F.lead(packed).over(inner))
    )
    summary = bucketed.groupBy(key, "_day").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(F.struct(F.col(ts), F.col(tiebreak), packed.alias("row"))).alias("_first"),
        F.max(F.struct(F.col(ts), F.col(tiebreak), packed.alias("row"))).alias("_last"),
    )
    across = Window.partitionBy(key).orderBy("_day")
    summary = summary.select(
        key,
        "_day",
        (F.coalesce(F.sum("_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).alias("_before"),
        F.lag("_last").over(across).getField("row").alias("_bucket_prev"),
        F.lead("_first").over(across).getField("row").alias("_bucket_next"),
    )
    joined = step.join(summary, [key, "_day"], "left")
    prev = F.coalesce(F.col("_prev"), F.col("_bucket_prev"))
    nxt = F.coalesce(F.col("_next"), F.col("_bucket_next"))
    out = joined.select(
        *[F.col(c) for c in df.columns],
        *[prev.getField(c).alias(f"prev_{c}") for c in carry],
        *[nxt.getField(c).alias(f"next_{c}") for c in carry],
        (F.col("_before") + F.col("_pos") - 1).cast("bigint").alias("prior_rows"),
    )
    return out


def global_rank(df: DataFrame, value: str, name: str) -> DataFrame:
    """Add ``name`` = SQL ``RANK()`` of ``value`` ascending over the whole DataFrame (equal values
    share the lowest rank; nulls first)."""
    from storeflow.session import shared_dir

    shared_dir(df.sparkSession)
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_c"))
    ordered = counts.orderBy(value).withColumn("_pid", F.spark_partition_id())
    # Freeze the partition ids with a reliable checkpoint in the shared folder.
    ordered = ordered.checkpoint(eager=True)
    within = Window.partitionBy("_pid").orderBy(value)
    local = ordered.withColumn("_run", F.coalesce(F.sum("_c").over(within.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    sizes = ordered.groupBy("_pid").agg(F.sum("_c").alias("_size"))
    offsets = sizes.withColumn(
        "_offset", F.coalesce(F.sum("_size").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_pid", "_offset")
    # One row per partition of the sorted distinct values: bounded by the partition count.
    ranks = local.join(F.broadcast(offsets), "_pid").select(
        value, (F.col("_offset") + F.col("_run") + 1).cast("bigint").alias(name)
    )
    return df.join(ranks, df[value].eqNullSafe(ranks[value]), "left").drop(ranks[value])


def exact_percentiles(df: DataFrame, key: str, value: str, bucket: str, shares: dict[str, float]) -> DataFrame:
    """Exact percentiles of ``value`` per ``key``, interpolated between the two nearest ranks, in a
    column for every name in ``shares``.

    ``bucket`` is a column that rises with the value. Counts per bucket tell where each bucket's ranks
    begin, so values are only ordered within a bucket and no task holds all values of a key. Null
    values don't count.
    """
    counts = df.filter(F.col(value).isNotNull()).groupBy(key, bucket, value).agg(F.count(F.lit(1)).alias("_n"))
    sizes = counts.groupBy(key, bucket).agg(F.sum("_n").alias("_size"))
    across = Window.partitionBy(key)
    sizes = sizes.select(
        F.col(key).alias("_key"), F.col(bucket).alias("_bucket"), F.sum("_size").over(across).alias("_all"),
        (F.sum("_size").over(across.orderBy(bucket)) - F.col("_size")).alias("_before"))
    placed = counts.join(sizes, F.col(key).eqNullSafe(F.col("_key")) & (F.col(bucket) == F.col("_bucket"))).withColumn(
        "_end", F.col("_before") + F.sum("_n").over(Window.partitionBy(key, bucket).orderBy(value)))
    found = []
    for name, share in shares.items():
        place = (F.col("_all") - 1) * F.lit(share)
        low, high = (F.min(F.when(F.col("_end") > rank(place), F.col(value))) for rank in (F.floor, F.ceil))
        part = F.first(place - F.floor(place))
        found.append((low * (1 - part) + high * part).alias(name))
    return placed.groupBy(key).agg(*found)
