"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.session import shared_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of the undirected ``edges`` (two columns of one type).

    The component is the smallest node that can be reached. Each round hangs the neighbours of
    every node below its smallest neighbour, first the larger ones, then the smaller ones, until
    only stars are left; that takes a number of rounds logarithmic in the longest chain. No
    step gathers a node's neighbours: a hub with very many is a minimum that combines before the
    shuffle, and a skewed join key that adaptive execution splits.
    """
    shared_dir(edges.sparkSession)
    a, b = (F.col(c) for c in edges.columns)
    links = edges.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("low")).distinct().checkpoint()
    before = None
    while (state := _state(links)) != before:
        before = state
        both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
        least = both.groupBy("node").agg(F.min("low").alias("least"))
        larger = both.join(least, "node").filter("low > node").select(
            F.col("low").alias("node"), F.least("node", "least").alias("low"))
        least = larger.groupBy("node").agg(F.min("low").alias("least"))
        links = larger.join(least, "node").select(F.explode(F.array(
            F.struct("node", F.col("least").alias("low")), F.struct(F.col("low").alias("node"), F.col("least").alias("low")))).alias("x")
        ).select("x.*").filter("node != low").distinct().checkpoint()
    return links.select("node", F.col("low").alias("component")).unionByName(
        links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct())


def _state(links: DataFrame) -> tuple:
    """Number and summed hash of the links: equal only if a round changed nothing."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first())
