"""Exact search for the highest inner products, by elimination with pivots.

Every vector gets one more component, so that all have the same length while their inner products
with the queries stay. Then the nearest vector is the one with the highest product, and distances
to common pivots bound distances: two vectors are at least as far apart as their distances to any
pivot differ. Each query evaluates a block's vectors in the order of their bounds, level by level,
and stops where the bounds exceed its k-th best distance so far. Nothing that is left out could
have entered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storeflow.session import shared_dir

PIVOTS = 16
#: Vectors and queries that one task compares, about.
BLOCK = 1 << 14
QUERIES = 1 << 12
#: Each query first evaluates so many vectors with the lowest bounds, then up to the next number,
#: then the rest, as far as its best scores so far still allow.
LEVELS = (256, 2048)


def quantised(vectors: Column, scale: int = 64) -> Column:
    """floor(scale * x) of every component, null for one that isn't finite."""
    finite = lambda x: ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.transform(vectors, lambda x: F.when(finite(x), F.floor(F.lit(float(scale)) * x.cast("double"))))


def nearest(vectors: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, pivots: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Query id, ids and products of the ``k`` highest integer inner products of every query, ties
    to the smaller id, leaving out the vector with the query's own id."""
    squares, lengths, pivot_squares = ((v**2).sum(1) for v in (vectors, queries, pivots))
    longest = max(squares.max(), pivot_squares.max())
    extra = np.outer(np.sqrt(longest - pivot_squares), np.sqrt(longest - squares))
    to_pivot = np.sqrt(np.maximum(0, 2 * longest - 2 * (pivots @ vectors.T + extra))).astype(np.float32)
    query_to_pivot = np.sqrt(np.maximum(0, lengths[:, None] + longest - 2 * queries @ pivots.T)).astype(np.float32)
    # Room for rounding in single precision.
    slack = 1e-5 * (np.sqrt(longest) + np.sqrt(lengths.max(initial=0))) + 1e-6
    # No partial sum of a product exceeds this; single precision is exact below 2^24.
    if longest * lengths.max(initial=0) < 2**48:
        vectors, queries = vectors.astype(np.float32), queries.astype(np.float32)
    levels = [n for n in LEVELS if n < len(ids)]
    for query, own, length, distances in zip(queries, query_ids, lengths, query_to_pivot):
        bound = np.zeros(len(ids), np.float32)
        for row, distance in zip(to_pivot, distances):
            np.maximum(bound, np.abs(row - distance), out=bound)
        best_ids, best, low = np.zeros(0, np.int64), np.zeros(0, np.int64), -1.0
        for high in [*(np.partition(bound, levels)[levels] if levels else ()), np.inf]:
            reach = np.sqrt(max(0.0, length + longest - 2.0 * best[-1])) + slack if len(best) == k else np.inf
            some = np.flatnonzero((bound > low) & (bound <= min(high, reach)) & (ids != own))
            found = (vectors @ query)[some] if 4 * len(some) > len(ids) else vectors[some] @ query
            if len(best) == k:
                some, found = some[found >= best[-1]], found[found >= best[-1]]
            found_ids, found = np.r_[best_ids, ids[some]], np.r_[best, found.astype(np.int64)]
            top = np.lexsort((found_ids, -found))[:k]
            best_ids, best, low = found_ids[top], found[top], high
            if reach < high:
                break
        yield int(own), best_ids, best


def top_products(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` highest inner products of every query row.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers (the sum of their squares
    below 2^53). Rows with a null id, vector or component take no part, nor do other lengths than
    the query's. Queries and vectors meet in blocks, each pair of blocks in a task of its own. Rows
    that repeat an id count as one if they are equal.
    """
    spark = vectors.sparkSession
    shared_dir(spark)
    valid = vectors.filter("vec_id is not null and vector is not null and size(vector) > 0").filter(
        ~F.exists("vector", lambda x: x.isNull())).select(
        F.col("vec_id").cast("bigint").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector"),
        F.size("vector").alias("size"), F.coalesce(is_query, F.lit(False)).alias("query")).distinct().checkpoint()
    counts = valid.agg(F.count(F.lit(1)).alias("all"), F.sum(F.col("query").cast("bigint")).alias("queries")).first()
    blocks, query_blocks = -(-counts["all"] // BLOCK) or 1, -(-(counts["queries"] or 0) // QUERIES) or 1
    # PIVOTS vectors of each length; a vector that isn't any task's is as good a pivot.
    chosen = valid.withColumn("n", F.row_number().over(Window.partitionBy("size").orderBy(F.xxhash64("vec_id"), "vec_id"))).filter(f"n <= {PIVOTS}")
    pivots: dict[int, list] = {}
    for row in chosen.select("size", "vector").collect():
        pivots.setdefault(row.size, []).append(row.vector)
    shared = spark.sparkContext.broadcast({size: np.array(rows) for size, rows in pivots.items()})

    def compare(key: tuple, queries: pa.Table, block: pa.Table) -> pa.Table:
        found: list[tuple] = []
        if queries.num_rows and block.num_rows:
            a, b = (np.array(t["vector"].to_pylist()) for t in (queries, block))
            pivot = shared.value[key[0].as_py()]
            for query, ids, scores in nearest(b, block["vec_id"].to_numpy(), a, queries["vec_id"].to_numpy(), pivot, k):
                found += [(query, int(i), int(s)) for i, s in zip(ids, scores)]
        columns = list(zip(*found)) or [(), (), ()]
        return pa.table({name: pa.array(c, pa.int64()) for name, c in zip(("query_id", "vec_id", "score"), columns)})

    def spread(rows: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        dealt = rows.select("vec_id", "vector", "size", F.pmod(F.xxhash64("vec_id"), F.lit(count)).alias(own))
        return dealt.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<bigint>")))

    keys = ["size", "query_block", "block"]
    partial = spread(valid.filter("query"), "query_block", query_blocks, "block", blocks).groupBy(*keys).cogroup(
        spread(valid, "block", blocks, "query_block", query_blocks).groupBy(*keys)
    ).applyInArrow(compare, "query_id bigint, vec_id bigint, score bigint")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return partial.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
