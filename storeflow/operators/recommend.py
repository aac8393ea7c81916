"""Products that customers are likely to buy next, learned from what all customers bought.

A link from one product to another says how much likelier its buyers are than others to take the
other product too, in the same order or in their next one. Only orders next to each other are
compared, and a customer counts once for a pair of products. So an account with very many orders adds
few pairs, weighs no more than others and never lies in one task. Only what exceeds chance by two
standard deviations makes a link, and links from few customers are weakened.

A customer's score for a product is the product's share of sales plus the links from all that the
customer has bought. Beside linked products, every customer has as many best sellers to choose from as
it takes to leave enough that are new to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storeflow.functions.sequences import global_rank, neighbours
from storeflow.session import shared_dir

#: Customers that a link needs before it counts half.
SHRINK = 50.0
#: Strongest links kept for each product.
LINKS = 50


def product_links(purchases: DataFrame, shrink: float = SHRINK, strongest: int = LINKS) -> DataFrame:
    """``product_id, other_id, link``: the ``strongest`` products that buyers of ``product_id`` take
    more often than others do. ``purchases`` holds distinct ``customer_id, order_id, created_at,
    product_id``."""
    orders = purchases.groupBy("customer_id", "order_id").agg(F.min("created_at").alias("created_at"))
    following = neighbours(orders, "customer_id", "created_at", "order_id", ["order_id"])
    near = following.select("order_id", F.explode(F.array_compact(F.array("order_id", "next_order_id"))).alias("near_id"))
    other = purchases.select(F.col("order_id").alias("near_id"), F.col("product_id").alias("other_id"))
    pairs = purchases.select("customer_id", "order_id", "product_id").join(near, "order_id").join(other, "near_id").filter(
        F.col("product_id") != F.col("other_id")).select("customer_id", "product_id", "other_id").distinct().groupBy("product_id", "other_id").agg(F.count(F.lit(1)).alias("together")).checkpoint()
    taken = pairs.groupBy("other_id").agg(F.sum("together").alias("taken"))
    given = pairs.groupBy("product_id").agg(F.sum("together").alias("given"))
    total = pairs.agg(F.sum("together").alias("total"))
    # A product is never linked to itself, so its own share of sales is left out of what is expected.
    own = taken.withColumnRenamed("other_id", "product_id").withColumnRenamed("taken", "own")
    expected = F.col("given") * F.col("taken") / (F.col("total") - F.coalesce("own", F.lit(0)))
    links = pairs.join(taken, "other_id").join(given.join(own, "product_id", "left"), "product_id").join(F.broadcast(total)).select(
        "product_id", "other_id", ((F.col("together") - expected - 2 * F.sqrt(expected)) / (F.col("given") + shrink)).alias("link")).filter(F.col("link") > 0)
    best = Window.partitionBy("product_id").orderBy(F.desc("link"), "other_id")
    return links.withColumn("place", F.row_number().over(best)).filter(F.col("place") <= strongest).drop("place")


def recommend(purchases: DataFrame, offered: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` best products for every customer, as ``customer_id, rank, product_id, score``.

    ``purchases`` holds ``customer_id, order_id, created_at, product_id``; repeated rows count once and
    rows with a null among them don't count. Only products of ``offered`` (``product_id``) are
    recommended, and none that the customer has bought. Customers who have bought nearly everything get
    fewer. Equal scores go to the smaller product id.
    """
    shared_dir(purchases.sparkSession)
    known = purchases.select("customer_id", "order_id", "created_at", "product_id").dropna().distinct().checkpoint()
    offered = offered.select("product_id").dropna().distinct()
    bought = known.groupBy("customer_id", "product_id").agg(F.count(F.lit(1)).alias("orders")).checkpoint()

    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    sold = offered.join(buyers, "product_id", "left").fillna(0, ["buyers"])
    everyone = sold.agg(F.greatest(F.sum("buyers"), F.lit(1)).alias("all"))
    sold = sold.join(F.broadcast(everyone)).select("product_id", (F.col("buyers") / F.col("all")).alias("share"),
                                                    F.struct(-F.col("buyers"), "product_id").alias("order"))
    sold = global_rank(sold, "order", "place").select("product_id", "share", "place").checkpoint()

    # The first of the best sellers hold enough new products: as many as wanted and as many as bought.
    sizes = bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("had"))
    sellers = sizes.select("customer_id", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("had") + count)).alias("place")).join(
        sold.select("place", "product_id"), "place").select("customer_id", "product_id", F.lit(0.0).alias("link"))
    links = product_links(known).join(offered.withColumnRenamed("product_id", "other_id"), "other_id")
    linked = bought.join(links, "product_id").select("customer_id", F.col("other_id").alias("product_id"), "link")
    scored = sellers.unionByName(linked).groupBy("customer_id", "product_id").agg(F.sum("link").alias("link")).join(
        bought.select("customer_id", "product_id"), ["customer_id", "product_id"], "left_anti").join(sold, "product_id")
    score = F.round(F.col("share") + F.col("link"), 9)
    best = Window.partitionBy("customer_id").orderBy(F.desc("score"), "product_id")
    return scored.select("customer_id", "product_id", score.alias("score")).withColumn("rank", F.row_number().over(best)).filter(
        F.col("rank") <= count).select("customer_id", "rank", "product_id", "score")
