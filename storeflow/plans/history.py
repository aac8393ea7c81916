"""Current versions and change history across repeated loads and fetch runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeflow.functions.columns import amount, days_between, entity_id, fulfillment, hours_between, instant, status
from storeflow.operators import catalog, current, orders, tables
from storeflow.plans import loads
from storeflow.session import prepare
from storeflow.sources import landing


def latest_orders(spark: SparkSession, landed: str) -> DataFrame:
    """Current version of every order across the bulk export and all fetched documents, with
    statuses in lower case (a missing fulfillment status reads 'unfulfilled')."""
    prepare(spark)
    cur = current.current_orders(
        spark, landed,
        ["order_name", "created_at", "cancelled_at", "financial_status", "fulfillment_status", "customer_id",
         "total_price", "total_discounts"],
    )
    return cur.select(
        "order_id", "order_name", "created_at", "updated_at", "cancelled_at",
        status("financial_status").alias("financial_status"),
        fulfillment("fulfillment_status").alias("fulfillment_status"),
        "customer_id", "total_price", "total_discounts", "source",
    )


def latest_customers(spark: SparkSession, landed: str) -> DataFrame:
    prepare(spark)
    return current.latest_customers(spark, landed)


def latest_products(spark: SparkSession, landed: str) -> DataFrame:
    prepare(spark)
    return current.latest_products(spark, landed)


def latest_variants(spark: SparkSession, landed: str) -> DataFrame:
    prepare(spark)
    return current.latest_variants(spark, landed)


def latest_order_attributes(spark: SparkSession, landed: str) -> DataFrame:
    prepare(spark)
    return current.latest_attributes(spark, landed)


def _docs(spark: SparkSession, landed: str, *fields: str) -> DataFrame:
    """Fetched order documents, parsed for these top-level fields."""
    prepare(spark)
    return orders.parse_order_pages(landing.read(spark, landed, "order_pages"), set(fields))


def order_status_history(spark: SparkSession, landed: str) -> DataFrame:
    """Every distinct (order, updated_at) version seen in fetches, when it was first seen, how often,
    and whether it is the order's latest version."""
    o = F.col("o")
    rows = _docs(spark, landed, "id", "updated_at", "financial_status", "fulfillment_status").select(
        entity_id(o.id).alias("order_id"),
        instant(o.updated_at).alias("updated_at"),
        "fetched_at",
        status(o.financial_status).alias("financial_status"),
        fulfillment(o.fulfillment_status).alias("fulfillment_status"),
    )
    versions = rows.groupBy("order_id", "updated_at").agg(
        F.min(F.struct("fetched_at", "financial_status", "fulfillment_status")).alias("first"),
        F.count(F.lit(1)).alias("times_seen"),
    )
    newest = Window.partitionBy("order_id")
    return versions.select(
        "order_id", "updated_at",
        F.col("first.financial_status").alias("financial_status"),
        F.col("first.fulfillment_status").alias("fulfillment_status"),
        F.col("first.fetched_at").alias("first_seen"),
        F.col("times_seen").cast("bigint").alias("times_seen"),
        F.coalesce(F.col("updated_at") == F.max("updated_at").over(newest), F.lit(False)).alias("is_latest"),
    )


def load_copy_audit(spark: SparkSession, landed: str) -> DataFrame:
    """Copies of each order that append-only daily loads accumulate."""
    o = F.col("o")
    rows = _docs(spark, landed, "id", "updated_at").select(
        entity_id(o.id).alias("order_id"), instant(o.updated_at).alias("updated_at"), "fetched_at")
    return rows.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.countDistinct("updated_at").alias("distinct_versions"),
        F.countDistinct("fetched_at").alias("runs"),
        F.min("fetched_at").alias("first_fetched"),
        F.max("fetched_at").alias("last_fetched"),
    )


def fetch_run_summary(spark: SparkSession, landed: str) -> DataFrame:
    """Per fetch run: documents, distinct orders, and how many were new, changed or unchanged."""
    o = F.col("o")
    rows = _docs(spark, landed, "id", "updated_at").select(
        entity_id(o.id).alias("order_id"), instant(o.updated_at).alias("updated_at"), "fetched_at")
    per_run = rows.groupBy("order_id", "fetched_at").agg(F.max("updated_at").alias("u"))
    earlier = Window.partitionBy("order_id").orderBy("fetched_at").rowsBetween(Window.unboundedPreceding, -1)
    tagged = per_run.select(
        "order_id", "fetched_at", "u",
        F.count(F.lit(1)).over(earlier).alias("seen_before"),
        F.max("u").over(earlier).alias("u_before"),
    )
    kind = (
        F.when(F.col("seen_before") == 0, F.lit("new"))
        .when(F.col("u") > F.col("u_before"), F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    counts = tagged.groupBy("fetched_at").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(F.when(kind == "new", 1).otherwise(0)).cast("bigint").alias("new_orders"),
        F.sum(F.when(kind == "changed", 1).otherwise(0)).cast("bigint").alias("changed"),
        F.sum(F.when(kind == "unchanged", 1).otherwise(0)).cast("bigint").alias("unchanged"),
    )
    docs = landing.read(spark, landed, "order_pages").groupBy("fetched_at").agg(F.count(F.lit(1)).alias("documents"))
    return docs.join(counts, "fetched_at", "left").select(
        F.col("fetched_at").alias("run_at"), "documents",
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce("new_orders", F.lit(0)).cast("bigint").alias("new_orders"),
        F.coalesce("changed", F.lit(0)).cast("bigint").alias("changed"),
        F.coalesce("unchanged", F.lit(0)).cast("bigint").alias("unchanged"),
    )


def coverage_gaps(spark: SparkSession, landed: str) -> DataFrame:
    """Intervals that no run's two-day lookback covered, and the orders changed inside them."""
    o = F.col("o")
    touched = _docs(spark, landed, "id", "updated_at").select(
        entity_id(o.id).alias("order_id"), instant(o.updated_at).alias("updated_at"))
    runs = landing.read(spark, landed, "order_pages").select("fetched_at").distinct()
    # One row per run: the run calendar is small, so a single ordered window over it is cheap.
    ordered = Window.orderBy("fetched_at")
    gaps = (
        runs.select(F.col("fetched_at").alias("gap_start"), F.lead("fetched_at").over(ordered).alias("next_run"))
        .withColumn("gap_end", F.col("next_run") - F.expr("INTERVAL 2 DAYS"))
        .filter(F.col("next_run").isNotNull() & (F.col("gap_end") > F.col("gap_start")))
        .select("gap_start", "gap_end")
    )
    # Updates meet the gaps of their day.
    days = gaps.withColumn("day", F.explode(F.sequence(F.to_date("gap_start"), F.to_date("gap_end"))))
    inside = touched.withColumn("day", F.to_date("updated_at")).join(days, "day").filter(
        "updated_at > gap_start and updated_at < gap_end"
    ).groupBy("gap_start").agg(F.countDistinct("order_id").alias("orders_touched"))
    return gaps.join(inside, "gap_start", "left").select(
        "gap_start", "gap_end",
        hours_between("gap_end", "gap_start").alias("hours"),
        F.coalesce("orders_touched", F.lit(0)).cast("bigint").alias("orders_touched"),
    )


def refund_arrival_lag(spark: SparkSession, landed: str) -> DataFrame:
    """How late each refund arrives: after its order's creation and before a run first saw it."""
    o = F.col("o")
    refunds = _docs(spark, landed, "id", "created_at", "refunds").select(
        "fetched_at",
        entity_id(o.id).alias("order_id"),
        instant(o.created_at).alias("order_created"),
        F.explode(o.refunds).alias("rf"),
    ).select(
        entity_id(F.col("rf.id")).alias("refund_id"), "order_id", "order_created", "fetched_at",
        instant(F.col("rf.created_at")).alias("refund_created"),
    )
    per = refunds.filter(F.col("refund_id").isNotNull()).groupBy("refund_id").agg(
        F.min("fetched_at").alias("first_seen"),
        F.min(F.struct("fetched_at", "order_id", "refund_created", "order_created")).alias("f"),
    )
    return per.select(
        "refund_id",
        F.col("f.order_id").alias("order_id"),
        F.col("f.refund_created").alias("refund_created"),
        "first_seen",
        days_between("f.refund_created", "f.order_created").alias("days_after_order"),
        days_between("first_seen", "f.refund_created").alias("days_to_land"),
    )


def late_refund_watch(spark: SparkSession, landed: str) -> DataFrame:
    """Refunds first seen more than two days after their creation.

    A two-day lookback only catches them because something else changed their order later. Tells
    what was refunded, how many runs missed it, and whether the refund export already held it.
    """
    o, r = F.col("o"), F.col("r")
    refunds = _docs(spark, landed, "id", "updated_at", "refunds").select(
        "fetched_at", entity_id(o.id).alias("order_id"), instant(o.updated_at).alias("order_updated_at"), F.explode(o.refunds).alias("r"))
    subtotals = F.transform(r.refund_line_items, lambda line: F.coalesce(amount(line["subtotal"]).try_cast("decimal(38,6)"), F.lit(0).cast("decimal(38,6)")))
    seen = refunds.select(
        entity_id(r.id).alias("refund_id"), "fetched_at", "order_updated_at", "order_id", instant(r.created_at).alias("refund_created"),
        F.coalesce(F.aggregate(subtotals, F.lit(0).cast("decimal(38,6)"), lambda a, b: (a + b).cast("decimal(38,6)")), F.lit(0)).cast("double").alias("refunded"))
    first = F.max(F.struct((-F.unix_micros("fetched_at")).alias("earliest"), "order_updated_at", "order_id", "refund_created", "refunded", "fetched_at"))
    late = seen.filter("refund_id is not null").groupBy("refund_id").agg(first.alias("f")).select(
        "refund_id", "f.order_id", "f.refund_created", F.col("f.fetched_at").alias("first_seen"), "f.order_updated_at", "f.refunded",
    ).filter(F.col("first_seen") > F.col("refund_created") + F.expr("INTERVAL 48 HOURS"))
    # A refund meets the runs of each day that it was late.
    runs = landing.read(spark, landed, "order_pages").select(F.col("fetched_at").alias("run"), F.to_date("fetched_at").alias("day")).distinct()
    days = late.select("refund_id", "refund_created", "first_seen", F.explode(F.sequence(F.to_date("refund_created"), F.to_date("first_seen"))).alias("day"))
    missed = days.join(runs, "day").filter("run >= refund_created and run < first_seen").groupBy("refund_id").agg(
        F.count(F.lit(1)).alias("runs_missed"))
    exported = orders.exported_refunds(landing.read(spark, landed, "refund_export_lines"))
    return late.join(missed, "refund_id", "left").join(exported, "refund_id", "left").select(
        "refund_id", "order_id", "refund_created", "first_seen", "order_updated_at",
        F.coalesce("runs_missed", F.lit(0)).cast("bigint").alias("runs_missed"), "refunded",
        F.coalesce(F.col("exported_at") < F.col("first_seen"), F.lit(False)).alias("in_full_export"),
    )


def customer_history(spark: SparkSession, landed: str) -> DataFrame:
    """Every version of each customer and the period in which it was valid.

    Neighbouring versions that differ in their update time alone are one. A customer has at most
    one version a run, so the windows stay small.
    """
    prepare(spark)
    rows = catalog.customers(landing.read(spark, landed, "customer_pages")).filter("customer_id is not null and updated_at is not null")
    content = [c for c in tables.columns(tables.CUSTOMERS) if c not in ("customer_id", "updated_at")]
    versions = rows.groupBy("customer_id", "updated_at").agg(
        F.max(F.struct("fetched_at", "page_no", "item_no", F.struct(*content).alias("v"))).alias("last")
    ).select("customer_id", F.col("updated_at").alias("valid_from"), F.col("last.v").alias("v"))
    w = Window.partitionBy("customer_id").orderBy("valid_from")
    changed = versions.withColumn("before", F.lag("v").over(w)).filter(~F.col("v").eqNullSafe(F.col("before")))
    following = F.lead("valid_from").over(w)
    return changed.select(
        "customer_id", "valid_from", following.alias("valid_to"), following.isNull().alias("is_current"),
        *[F.col(f"v.{c}") for c in ("email", "state", "tags", "email_marketing_state", "sms_marketing_state", "default_country_code")])


def marketing_consent_changes(spark: SparkSession, landed: str) -> DataFrame:
    """Every change of a customer's email marketing state between consecutive versions."""
    prepare(spark)
    rows = catalog.customers(landing.read(spark, landed, "customer_pages")).select(
        "customer_id", "updated_at", F.col("email_marketing_state").alias("state")
    ).distinct()
    w = Window.partitionBy("customer_id").orderBy("updated_at", F.col("state").asc_nulls_first())
    withprev = rows.select("*", F.lag("state").over(w).alias("old_state"), F.row_number().over(w).alias("n"))
    return withprev.filter((F.col("n") > 1) & ~F.col("state").eqNullSafe(F.col("old_state"))).select(
        "customer_id", F.col("updated_at").alias("changed_at"), "old_state", F.col("state").alias("new_state")
    )


def variant_price_history(spark: SparkSession, landed: str) -> DataFrame:
    """Every change in a variant's price between consecutive product versions."""
    prepare(spark)
    rows = catalog.variants(landing.read(spark, landed, "product_pages"), with_product_updated=True)
    versions = rows.groupBy("variant_id", "product_updated_at", "price").agg(F.min("fetched_at").alias("fetched_at"))
    w = Window.partitionBy("variant_id").orderBy("product_updated_at", "fetched_at")
    withprev = versions.select("*", F.lag("price").over(w).alias("old_price"), F.row_number().over(w).alias("n"))
    return withprev.filter((F.col("n") > 1) & ~F.col("price").eqNullSafe(F.col("old_price"))).select(
        "variant_id", F.col("product_updated_at").alias("changed_at"), "old_price", F.col("price").alias("new_price")
    )


def high_water_mark(spark: SparkSession, landed: str, warehouse: str | None = None) -> DataFrame:
    """Latest transaction creation time, as whole-second UTC text; null when there are none.

    Reads the landed transaction documents, or the loaded ``transactions`` table of ``warehouse``
    when given (a table not loaded yet gives null).
    """
    prepare(spark)
    if warehouse is not None:
        txns = loads.read_table(spark, warehouse, "transactions")
    else:
        txns = catalog.transaction_rows(landing.read(spark, landed, "transaction_pages"))
    return txns.agg(F.date_format(F.max("created_at"), "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("last_created_at"))




# Order fields whose changes between fetched versions are reported.
TRACKED_FIELDS = [
    "financial_status", "fulfillment_status", "cancelled_at", "closed_at", "total_price", "current_total_price",
    "total_discounts", "total_tax", "tags", "note",
]


def order_version_diff(spark: SparkSession, landed: str) -> DataFrame:
    """Field-level changes between consecutive versions of every fetched order.

    Versions are the distinct ``updated_at`` values of an order's documents (the earliest fetch of
    each version represents it); each tracked field whose value differs from the previous version's
    gives one row with both values as text. An order's versions are bounded by the fetch runs, so
    the per-order window stays small.
    """
    prepare(spark)
    docs = orders.parse_order_pages(
        landing.read(spark, landed, "order_pages"), orders.rest_fields_for(["order_id", "updated_at", *TRACKED_FIELDS])
    )
    rows = orders.rest_orders(docs, ["order_id", "updated_at", *TRACKED_FIELDS]).select(
        "order_id", "updated_at", "fetched_at", *TRACKED_FIELDS
    )
    versions = rows.groupBy("order_id", "updated_at").agg(
        F.min(F.struct("fetched_at", *[F.col(c).cast("string").alias(c) for c in TRACKED_FIELDS])).alias("v")
    )
    w = Window.partitionBy("order_id").orderBy("updated_at")
    paired = versions.select("order_id", "updated_at", "v", F.lag("v").over(w).alias("prev"))
    changes = F.array_compact(F.array(*[
        F.when(~F.col(f"v.{c}").eqNullSafe(F.col(f"prev.{c}")), F.struct(
            F.lit(c).alias("field"), F.col(f"prev.{c}").alias("old_value"), F.col(f"v.{c}").alias("new_value")
        )) for c in TRACKED_FIELDS
    ]))
    return paired.filter(F.col("prev").isNotNull()).select(
        "order_id", F.col("updated_at").alias("changed_at"), F.explode(changes).alias("d")
    ).select("order_id", "changed_at", "d.field", "d.old_value", "d.new_value")
