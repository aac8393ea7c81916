"""Customer reports: lifetime value, cohorts, repeat gaps, RFM scores, shared identities and
catalogue data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeflow.functions.columns import days_between, exact_sum, utc_month
from storeflow.functions.components import connected_components
from storeflow.functions.sequences import global_rank, neighbours
from storeflow.operators import current
from storeflow.session import prepare, shared_dir


def buying_orders(spark: SparkSession, landed: str, extra: list[str] | None = None) -> DataFrame:
    """Current, non-cancelled orders that belong to a customer account."""
    prepare(spark)
    cols = ["customer_id", "created_at", "cancelled_at", "total_price"] + (extra or [])
    cur = current.current_orders(spark, landed, cols)
    return cur.filter(F.col("customer_id").isNotNull() & F.col("cancelled_at").isNull())


def order_summary(orders: DataFrame) -> DataFrame:
    """Per customer: orders, total spent, first and last order time, average order value.

    A hot customer is no problem here: the aggregation combines map-side before the shuffle.
    """
    agg = orders.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        exact_sum("total_price").alias("total_spent"),
        F.min("created_at").alias("first_order"),
        F.max("created_at").alias("last_order"),
    )
    return agg.withColumn("average_order", F.col("total_spent") / F.col("orders"))


def customer_order_summary(spark: SparkSession, landed: str) -> DataFrame:
    return order_summary(buying_orders(spark, landed))


def top_customers_by_revenue(spark: SparkSession, landed: str, top: int = 100) -> DataFrame:
    """The customers with the highest lifetime spend (ties by id). A distributed top-k: each
    partition keeps its best ``top`` rows before the final merge."""
    best = customer_order_summary(spark, landed).orderBy(F.col("total_spent").desc(), F.col("customer_id").asc()).limit(top)
    # At most ``top`` rows reach this window.
    w = Window.orderBy(F.col("total_spent").desc(), F.col("customer_id").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "customer_id", "total_spent", "orders")


def monthly_cohort_retention(spark: SparkSession, landed: str) -> DataFrame:
    """Share of each first-order month's customers who ordered in each later month."""
    orders = buying_orders(spark, landed)
    months = orders.select("customer_id", utc_month("created_at").alias("month")).distinct()
    cohorts = months.groupBy("customer_id").agg(F.min("month").alias("cohort"))
    active = months.join(cohorts, "customer_id").select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("months_since"), "customer_id"
    )
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    counts = active.groupBy("cohort", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    return counts.join(sizes, "cohort").select(
        "cohort", "months_since", "cohort_size", "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def repeat_purchase_gaps(spark: SparkSession, landed: str) -> DataFrame:
    """Days between consecutive orders of the same customer (ties in time by order id)."""
    orders = buying_orders(spark, landed).select("customer_id", "order_id", "created_at")
    seq = neighbours(orders, "customer_id", "created_at", "order_id", ["order_id", "created_at"])
    return seq.filter(F.col("prev_order_id").isNotNull()).select(
        "customer_id", "order_id", F.col("prev_order_id").alias("previous_order_id"),
        days_between("created_at", "prev_created_at").alias("gap_days"),
    )


def rfm_scores(spark: SparkSession, landed: str) -> DataFrame:
    """Recency, frequency and monetary quintile scores per customer.

    Each score is min(5, 1 + floor(5 p)) with p = (rank - 1) / (n - 1) over all customers, ranks
    computed with :func:`global_rank` so no step gathers all customers into one partition.
    """
    prepare(spark)
    shared_dir(spark)
    cur = current.current_orders(spark, landed, ["customer_id", "created_at", "cancelled_at", "total_price"])
    reference = cur.agg(F.max("created_at")).first()[0]
    summary = order_summary(cur.filter(F.col("customer_id").isNotNull() & F.col("cancelled_at").isNull()))
    base = summary.select(
        "customer_id", "orders", "total_spent",
        days_between(F.lit(reference), "last_order").alias("recency_days"),
    ).withColumn("neg_recency", -F.col("recency_days"))
    base = base.checkpoint(eager=True)
    n = base.count()
    ranked = global_rank(global_rank(global_rank(base, "neg_recency", "r_rank"), "orders", "f_rank"), "total_spent", "m_rank")

    def score(rank_col: str):
        p = F.lit(0.0) if n <= 1 else (F.col(rank_col) - 1) / F.lit(float(n - 1))
        return F.least(F.lit(5), (F.lit(1) + F.floor(F.lit(5) * p)).cast("int")).cast("int")

    return ranked.select(
        "customer_id", "recency_days", "orders", "total_spent",
        score("r_rank").alias("r_score"), score("f_rank").alias("f_score"), score("m_rank").alias("m_score"),
    )


def shared_email_customers(spark: SparkSession, landed: str) -> DataFrame:
    """Customer accounts sharing one email address after trimming and case folding."""
    prepare(spark)
    cust = current.latest_customers(spark, landed).filter(F.col("email").isNotNull())
    keyed = cust.select(F.lower(F.trim("email")).alias("email"), "customer_id")
    groups = keyed.groupBy("email").agg(
        F.countDistinct("customer_id").alias("customers"),
        F.array_sort(F.collect_set("customer_id")).alias("customer_ids"),
    )
    return groups.filter(F.col("customers") >= 2)


def sku_conflicts(spark: SparkSession, landed: str) -> DataFrame:
    """SKUs carried by more than one current variant, compared ignoring case and blanks."""
    prepare(spark)
    var = current.latest_variants(spark, landed).filter(F.col("sku").isNotNull() & (F.trim("sku") != ""))
    keyed = var.select(F.upper(F.trim("sku")).alias("sku"), "variant_id")
    groups = keyed.groupBy("sku").agg(
        F.countDistinct("variant_id").alias("variants"),
        F.array_sort(F.collect_set("variant_id")).alias("variant_ids"),
    )
    return groups.filter(F.col("variants") >= 2)


def negative_inventory_variants(spark: SparkSession, landed: str) -> DataFrame:
    """Current variants whose inventory is below zero."""
    prepare(spark)
    var = current.latest_variants(spark, landed)
    return var.filter(F.col("inventory_quantity") < 0).select(
        "variant_id", "product_id", "sku", "inventory_quantity", "inventory_policy"
    )


def _email_key(c: str):
    return F.nullif(F.lower(F.trim(c)), F.lit(""))


def customer_identity_clusters(spark: SparkSession, landed: str) -> DataFrame:
    """Link customer accounts and orders sharing an email, a phone or an account into clusters.

    Nodes are ``c:<customer id>`` and ``o:<order id>``; each node holds link keys (normalised
    email, digits-only phone of 7+ digits for customers, and the customer account, which an order
    holds when its customer is a node). Nodes and their keys are the links of one graph, whose
    connected components are the clusters; a key shared by very many nodes is a hub of it.
    """
    prepare(spark)
    shared_dir(spark)
    cust = current.latest_customers(spark, landed).select("customer_id", "email", "phone")
    orders = current.current_orders(spark, landed, ["customer_id", "contact_email"])
    phone_digits = F.regexp_replace("phone", "[^0-9]", "")
    c_node = F.concat(F.lit("c:"), "customer_id")
    o_node = F.concat(F.lit("o:"), "order_id")
    keys = (
        cust.select(c_node.alias("node"), F.concat(F.lit("e:"), _email_key("email")).alias("key"))
        .unionByName(cust.select(c_node.alias("node"), F.when(F.length(phone_digits) >= 7, F.concat(F.lit("p:"), phone_digits)).alias("key")))
        .unionByName(cust.select(c_node.alias("node"), F.concat(F.lit("a:"), "customer_id").alias("key")))
        .unionByName(orders.select(o_node.alias("node"), F.concat(F.lit("e:"), _email_key("contact_email")).alias("key")))
        .unionByName(
            orders.join(cust.select("customer_id"), "customer_id", "left_semi")
            .select(o_node.alias("node"), F.concat(F.lit("a:"), "customer_id").alias("key"))
        )
    )
    nodes = cust.select(c_node.alias("node")).unionByName(orders.select(o_node.alias("node"))).distinct()
    # "~" sorts keys behind all nodes, so that the smallest member of a cluster is a node.
    links = keys.filter(F.col("key").isNotNull()).select("node", F.concat(F.lit("~"), "key").alias("key"))
    reached = connected_components(links).withColumnRenamed("component", "label")
    labels = nodes.join(reached, "node", "left").select("node", F.coalesce("label", "node").alias("label")).checkpoint()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("node_id"), F.col("label").alias("cluster_id"), F.col("cluster_size").cast("bigint")
    )
