"""Sales, discount, payment and region reports over the current version of every order.

Money is summed exactly (decimal) and returned as double. Months and days are UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storeflow.functions.columns import code_key, exact_sum, hours_between, utc_month
from storeflow.functions.sequences import exact_percentiles
from storeflow.operators import catalog, current
from storeflow.session import prepare, shared_dir
from storeflow.sources import landing

TOLERANCE = 0.01


def _current(spark: SparkSession, landed: str, cols: list[str]) -> DataFrame:
    prepare(spark)
    return current.current_orders(spark, landed, cols)


def _live(df: DataFrame) -> DataFrame:
    """Orders that count as sales: not test orders and not cancelled."""
    return df.filter(~F.coalesce(F.col("test"), F.lit(False)) & F.col("cancelled_at").isNull())


def revenue_by_vendor_month(spark: SparkSession, landed: str) -> DataFrame:
    """Net line revenue (quantity x price - discount) per product vendor and UTC month."""
    cur = _current(spark, landed, ["created_at"])
    lines = current.current_lines(spark, landed, cur)
    value = F.col("quantity").cast("decimal(38,6)") * F.col("price").cast("decimal(38,6)") - F.col("total_discount").cast("decimal(38,6)")
    return lines.groupBy("vendor", utc_month("created_at").alias("month")).agg(
        F.sum(value).cast("double").alias("net_revenue"),
        F.sum("quantity").cast("bigint").alias("units"),
        F.countDistinct("order_id").alias("orders"),
    )


def daily_sales_summary(spark: SparkSession, landed: str) -> DataFrame:
    """Daily orders, gross sales, discounts, tax, shipping and totals of live orders."""
    cur = _live(_current(spark, landed, ["created_at", "cancelled_at", "test", "subtotal_price", "total_discounts",
                                         "total_tax", "total_shipping_price", "total_price"]))
    gross = F.col("subtotal_price").cast("decimal(38,6)") + F.col("total_discounts").cast("decimal(38,6)")
    return cur.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(gross).cast("double").alias("gross_sales"),
        exact_sum("total_discounts").alias("discounts"),
        exact_sum("total_tax").alias("tax"),
        exact_sum("total_shipping_price").alias("shipping"),
        exact_sum("total_price").alias("total"),
    )


def _refunds_by_order(spark: SparkSession, landed: str) -> DataFrame:
    return current.refund_lines(spark, landed).groupBy("order_id").agg(
        F.sum(F.col("subtotal").cast("decimal(38,6)")).alias("refunded"),
        F.sum(F.col("total_tax").cast("decimal(38,6)")).alias("refunded_tax"),
        F.count(F.lit(1)).alias("refund_lines"),
    )


def net_sales_per_order(spark: SparkSession, landed: str) -> DataFrame:
    """Per current order: gross line value, line discounts, refunded subtotal and net sales."""
    cur = _current(spark, landed, [])
    lines = current.current_lines(spark, landed, cur)
    per_order = lines.groupBy("order_id").agg(
        F.sum(F.col("quantity").cast("decimal(38,6)") * F.col("price").cast("decimal(38,6)")).alias("gross"),
        F.sum(F.col("total_discount").cast("decimal(38,6)")).alias("discounts"),
    )
    zero = F.lit(0).cast("decimal(38,6)")
    joined = cur.select("order_id").join(per_order, "order_id", "left").join(_refunds_by_order(spark, landed), "order_id", "left")
    gross = F.coalesce("gross", zero)
    disc = F.coalesce("discounts", zero)
    refunded = F.coalesce("refunded", zero)
    return joined.select(
        "order_id",
        gross.cast("double").alias("gross"),
        disc.cast("double").alias("discounts"),
        refunded.cast("double").alias("refunded"),
        (gross - disc - refunded).cast("double").alias("net"),
        F.coalesce("refund_lines", F.lit(0)).cast("bigint").alias("refund_lines"),
    )


def refund_rate_by_variant(spark: SparkSession, landed: str) -> DataFrame:
    """Share of sold units refunded per variant; a line's refunded units are capped at its quantity."""
    cur = _current(spark, landed, [])
    lines = current.current_lines(spark, landed, cur).filter(F.col("variant_id").isNotNull())
    refunded = current.refund_lines(spark, landed).groupBy("line_item_id").agg(F.sum("quantity").alias("refunded_units"))
    per_line = lines.join(refunded, "line_item_id", "left").select(
        "variant_id", "quantity",
        F.least(F.coalesce("refunded_units", F.lit(0)), F.col("quantity")).alias("refunded_units"),
    )
    agg = per_line.groupBy("variant_id").agg(
        F.sum("quantity").cast("bigint").alias("units_sold"),
        F.sum("refunded_units").cast("bigint").alias("units_refunded"),
    )
    return agg.withColumn("refund_rate", F.try_divide("units_refunded", "units_sold"))


def _code_applications(spark: SparkSession, landed: str, cols: list[str]) -> DataFrame:
    cur = _current(spark, landed, cols)
    apps = current.current_discounts(spark, landed, cur).filter(F.col("code").isNotNull())
    return apps.withColumn("code_key", code_key("code"))


def discount_code_performance(spark: SparkSession, landed: str) -> DataFrame:
    """Orders, revenue and uses per discount code (codes compared trimmed and upper-cased)."""
    apps = _code_applications(spark, landed, ["total_price"])
    per_order = apps.groupBy("code_key", "order_id").agg(
        F.first("total_price").alias("total_price"),
        F.sum(F.when(F.col("value_type") == "percentage", 1).otherwise(0)).alias("pct"),
        F.sum(F.when(F.col("value_type") == "fixed_amount", 1).otherwise(0)).alias("fixed"),
    )
    return per_order.groupBy(F.col("code_key").alias("code")).agg(
        F.count(F.lit(1)).alias("orders"),
        exact_sum("total_price").alias("revenue"),
        F.sum("pct").cast("bigint").alias("percentage_uses"),
        F.sum("fixed").cast("bigint").alias("fixed_uses"),
    )


def discount_usage_reconciliation(spark: SparkSession, landed: str) -> DataFrame:
    """Each catalog code's reported usage count against the current orders observed using it."""
    apps = _code_applications(spark, landed, [])
    observed = apps.groupBy("code_key").agg(F.countDistinct("order_id").alias("observed_orders"))
    rows = catalog.discount_catalog(landing.latest_batch(spark, landed, "discount_export_lines")).filter(F.col("code").isNotNull())
    # Landed copies of a catalog line describe one discount.
    cat = rows.groupBy("discount_id").agg(F.max(F.struct("code", "times_used")).alias("d")).select(
        "discount_id", "d.code", "d.times_used"
    )
    joined = cat.withColumn("code_key", code_key("code")).join(observed, "code_key", "left")
    obs = F.coalesce("observed_orders", F.lit(0)).cast("bigint")
    return joined.select(
        "discount_id", "code", "times_used", obs.alias("observed_orders"),
        (F.col("times_used") - obs).alias("difference"),
    )


def unknown_discount_codes(spark: SparkSession, landed: str) -> DataFrame:
    """Codes applied on current orders that no catalog export ever listed."""
    apps = _code_applications(spark, landed, ["created_at"])
    known = catalog.catalog_codes(landing.read(spark, landed, "discount_export_lines")).select(code_key("code").alias("code_key")).distinct()
    unknown = apps.join(known, "code_key", "left_anti")
    return unknown.groupBy(F.col("code_key").alias("code")).agg(
        F.countDistinct("order_id").alias("orders"), F.min("created_at").alias("first_used")
    )


def discount_catalog_changes(spark: SparkSession, landed: str) -> DataFrame:
    """Discounts added, removed or changed between the earliest and the latest catalog export."""
    prepare(spark)
    compared = ["title", "code", "status", "value_type", "value", "ends_at", "usage_limit", "times_used"]

    def one(lines: DataFrame, tag: str) -> DataFrame:
        rows = catalog.discount_catalog(lines)
        packed = F.max(F.struct(*compared)).alias(tag)
        return rows.groupBy("discount_id").agg(packed)

    old = one(landing.earliest_batch(spark, landed, "discount_export_lines"), "old")
    new = one(landing.latest_batch(spark, landed, "discount_export_lines"), "new")
    both = old.join(new, "discount_id", "full_outer")
    diffs = F.array_compact(F.array(*[
        F.when(~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")), F.lit(c)) for c in compared
    ]))
    change = (
        F.when(F.col("old").isNull(), F.lit("added"))
        .when(F.col("new").isNull(), F.lit("removed"))
        .when(F.size(diffs) > 0, F.lit("changed"))
    )
    changed_cols = F.when(change == "changed", F.array_sort(diffs)).otherwise(F.array().cast("array<string>"))
    return both.select("discount_id", change.alias("change"), changed_cols.alias("changed_columns")).filter(F.col("change").isNotNull())


def _distinct_transactions(spark: SparkSession, landed: str) -> DataFrame:
    rows = catalog.transaction_rows(landing.read(spark, landed, "transaction_pages"))
    cols = [c for c in rows.columns if c not in ("fetched_at", "transaction_id")]
    return rows.filter(F.col("transaction_id").isNotNull()).groupBy("transaction_id").agg(
        F.max(F.struct(*cols)).alias("t")
    ).select("transaction_id", *[F.col(f"t.{c}").alias(c) for c in cols])


def payment_reconciliation(spark: SparkSession, landed: str) -> DataFrame:
    """Per current order, the order total against net money captured by successful transactions."""
    cur = _current(spark, landed, ["total_price", "current_total_price"])
    txns = _distinct_transactions(spark, landed).filter(F.col("status") == "success")
    amt = F.col("amount").cast("decimal(38,6)")
    paid = txns.groupBy("order_id").agg(
        F.sum(F.when(F.col("kind").isin("sale", "capture"), amt)).alias("captured"),
        F.sum(F.when(F.col("kind") == "refund", amt)).alias("refunded"),
        F.sum(F.when(F.col("kind").isin("sale", "capture"), 1).otherwise(0)).alias("payments"),
    )
    zero = F.lit(0).cast("decimal(38,6)")
    joined = cur.join(paid, "order_id", "left")
    net = F.coalesce("captured", zero) - F.coalesce("refunded", zero)
    diff = F.abs(net - F.col("current_total_price").cast("decimal(38,6)"))
    state = (
        F.when(diff <= F.lit(TOLERANCE), F.lit("match"))
        .when(F.coalesce("payments", F.lit(0)) == 0, F.lit("no_payment"))
        .otherwise(F.lit("mismatch"))
    )
    return joined.select(
        "order_id", "total_price", F.col("current_total_price").alias("current_total"),
        net.cast("double").alias("net_paid"), state.alias("status"),
    )


def gateway_failure_rates(spark: SparkSession, landed: str) -> DataFrame:
    """Payment attempts, failures, failure rate and top error code per gateway and UTC month."""
    txns = _distinct_transactions(spark, landed).filter(F.col("kind").isin("sale", "authorization"))
    txns = txns.withColumn("month", utc_month("created_at")).withColumn("failed", F.col("status").isin("failure", "error"))
    rates = txns.groupBy("gateway", "month").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.sum(F.when(F.col("failed"), 1).otherwise(0)).cast("bigint").alias("failures"),
    )
    errors = (
        txns.filter(F.col("failed") & F.col("error_code").isNotNull())
        .groupBy("gateway", "month", "error_code").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("gateway", "month").agg(F.min(F.struct((-F.col("n")).alias("neg"), F.col("error_code"))).alias("top"))
    )
    same = rates["gateway"].eqNullSafe(errors["gateway"]) & rates["month"].eqNullSafe(errors["month"])
    return rates.join(errors, same, "left").select(
        rates["gateway"], rates["month"], "attempts", "failures",
        (F.col("failures") / F.col("attempts")).alias("failure_rate"),
        F.col("top.error_code").alias("top_error"),
    )


def stale_authorizations(spark: SparkSession, landed: str) -> DataFrame:
    """Successful authorizations older than seven days with no successful capture or void of
    theirs within seven days."""
    prepare(spark)
    as_of = landing.latest_time(landing.read(spark, landed, "transaction_pages"), "fetched_at")
    txns = _distinct_transactions(spark, landed)
    week = F.expr("INTERVAL 7 DAYS")
    auths = txns.filter((F.col("kind") == "authorization") & (F.col("status") == "success")).filter(
        F.col("created_at") < F.lit(as_of) - week
    )
    settled = txns.filter(F.col("kind").isin("capture", "void") & (F.col("status") == "success")).select(
        F.col("parent_id").alias("auth_id"), F.col("created_at").alias("settled_at")
    )
    a = auths.alias("a")
    s = settled.alias("s")
    cond = (
        (F.col("a.transaction_id") == F.col("s.auth_id"))
        & (F.col("s.settled_at") >= F.col("a.created_at"))
        & (F.col("s.settled_at") <= F.col("a.created_at") + week)
    )
    return a.join(s, cond, "left_anti").select("transaction_id", "order_id", "amount", "created_at")


def top_products_by_month(spark: SparkSession, landed: str) -> DataFrame:
    """The ten best-selling products by units in every UTC month."""
    cur = _current(spark, landed, ["created_at"])
    lines = current.current_lines(spark, landed, cur).filter(F.col("product_id").isNotNull())
    per = lines.groupBy(utc_month("created_at").alias("month"), "product_id").agg(
        F.sum("quantity").cast("bigint").alias("units"),
        F.max(F.struct("created_at", "order_id", "title")).alias("latest"),
    )
    w = Window.partitionBy("month").orderBy(F.col("units").desc(), F.col("product_id").asc())
    ranked = per.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= 10)
    return ranked.select("month", "rank", "product_id", F.col("latest.title").alias("title"), "units")


def sales_by_region(spark: SparkSession, landed: str) -> DataFrame:
    """Orders and sales by shipping country, province and UTC month."""
    cur = _current(spark, landed, ["created_at", "shipping_country_code", "shipping_province_code", "total_price"])
    return cur.groupBy(
        F.col("shipping_country_code").alias("country_code"),
        F.col("shipping_province_code").alias("province_code"),
        utc_month("created_at").alias("month"),
    ).agg(F.count(F.lit(1)).alias("orders"), exact_sum("total_price").alias("total"))


def tax_by_province_month(spark: SparkSession, landed: str) -> DataFrame:
    """Tax collected per shipping country, province and month, net of refunded tax."""
    cur = _current(spark, landed, ["created_at", "test", "shipping_country_code", "shipping_province_code", "total_tax"])
    cur = cur.filter(~F.coalesce(F.col("test"), F.lit(False)))
    joined = cur.join(_refunds_by_order(spark, landed).select("order_id", "refunded_tax"), "order_id", "left")
    agg = joined.groupBy(
        F.col("shipping_country_code").alias("country_code"),
        F.col("shipping_province_code").alias("province_code"),
        utc_month("created_at").alias("month"),
    ).agg(
        F.sum(F.col("total_tax").cast("decimal(38,6)")).alias("tax"),
        F.sum(F.coalesce("refunded_tax", F.lit(0).cast("decimal(38,6)"))).alias("refunded_tax"),
    )
    return agg.select(
        "country_code", "province_code", "month",
        F.col("tax").cast("double").alias("tax"),
        F.col("refunded_tax").cast("double").alias("refunded_tax"),
        (F.col("tax") - F.col("refunded_tax")).cast("double").alias("net_tax"),
    )


def fulfillment_latency(spark: SparkSession, landed: str) -> DataFrame:
    """Hours from creation to close per UTC month, with exact interpolated percentiles."""
    cur = _current(spark, landed, ["created_at", "closed_at"]).filter(F.col("closed_at").isNotNull()).select(
        utc_month("created_at").alias("month"), hours_between("closed_at", "created_at").alias("hours")
    ).withColumn("whole_hours", F.floor("hours"))
    totals = cur.groupBy("month").agg(F.count(F.lit(1)).alias("orders"), F.max("hours").alias("max_hours"))
    shares = exact_percentiles(cur, "month", "hours", "whole_hours", {"p50": 0.5, "p90": 0.9, "p99": 0.99})
    same = totals["month"].eqNullSafe(shares["month"])
    return totals.join(shares, same, "left").select(totals["month"], "orders", "p50", "p90", "p99", "max_hours")


def product_pair_affinity(spark: SparkSession, landed: str, min_orders: int = 5) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` current orders, with support and lift.

    Products in fewer orders are left out first. Then every order adds one to each pair of its
    products, summed before the shuffle.
    """
    shared_dir(spark)
    lines = current.current_lines(spark, landed, _current(spark, landed, [])).filter(F.col("product_id").isNotNull())
    bought = lines.select("order_id", "product_id").distinct().checkpoint()
    total = F.lit(float(bought.select("order_id").distinct().count()))
    known = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_orders)
    baskets = bought.join(known, "product_id").groupBy("order_id").agg(F.array_sort(F.collect_list("product_id")).alias("items"))
    pairs = baskets.select(F.explode("items").alias("product_a"), "items").select(
        "product_a", F.explode(F.filter("items", lambda b: b > F.col("product_a"))).alias("product_b")
    ).groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("pair_orders")).filter(F.col("pair_orders") >= min_orders)
    support = F.col("pair_orders") / total
    return pairs.join(known.toDF("product_a", "na"), "product_a").join(known.toDF("product_b", "nb"), "product_b").select(
        "product_a", "product_b", "pair_orders", support.alias("support"),
        (support / ((F.col("na") / total) * (F.col("nb") / total))).alias("lift"),
    )


def sales_restatement(spark: SparkSession, landed: str) -> DataFrame:
    """Sales of each month as known at every later month end, and how they changed since the month
    end before.

    An order's version adds its total from the first month end after it landed, and takes it away
    once a newer version is known. So each landing is read once, whatever the number of months.
    """
    prepare(spark)
    versions = current.order_candidates(spark, landed, ["created_at", "cancelled_at", "test", "current_total_price"])
    last = max(filter(None, (landing.latest_time(landing.read(spark, landed, t), c) for t, c in
                             (("order_export_lines", "exported_at"), ("order_pages", "fetched_at")))), default=None)
    month_end = F.add_months(F.trunc("v_landed", "month"), 1)
    known = versions.groupBy("order_id", month_end.alias("known")).agg(F.max(F.struct(
        *current.VERSION, "source", "created_at", "cancelled_at", "test", "current_total_price")).alias("v"))
    # An order has at most one row a month here.
    w = Window.partitionBy("order_id").orderBy("known")
    steps = known.select("known", F.max("v").over(w).alias("v"), F.lead("known").over(w).alias("until"))
    price = F.coalesce(F.col("v.current_total_price").try_cast("decimal(38,6)"), F.lit(0).cast("decimal(38,6)"))
    changes = steps.filter("v.cancelled_at is null and not coalesce(v.test, false)").select(
        utc_month("v.created_at").alias("sales_month"), F.explode(F.array(
            F.struct(F.col("known").alias("at"), F.lit(1).alias("orders"), price.alias("sales")),
            F.struct(F.col("until").alias("at"), F.lit(-1).alias("orders"), (-price).alias("sales")))).alias("x")
    ).filter("x.at is not null").groupBy("sales_month", "x.at").agg(F.sum("x.orders").alias("orders"), F.sum("x.sales").alias("sales"))
    # From here on there is one row for each pair of months.
    ends = F.sequence("at", F.trunc(F.lit(last).cast("timestamp"), "month"), F.expr("INTERVAL 1 MONTH"))
    totals = changes.filter(F.col("at") <= F.lit(last)).select("sales_month", "orders", "sales", F.explode(ends).alias("known_at")).groupBy(
        "known_at", "sales_month").agg(F.sum("orders").alias("orders"), F.round(F.sum("sales"), 2).alias("sales")).filter("orders > 0")
    before = totals.select(F.add_months("known_at", 1).alias("known_at"), "sales_month", F.col("sales").alias("sales_before"))
    return totals.join(before, ["known_at", "sales_month"], "left").select(
        F.col("known_at").cast("timestamp").alias("known_at"), "sales_month", "orders", F.col("sales").cast("double").alias("sales"),
        (F.col("sales") - F.col("sales_before")).cast("double").alias("change"))


def stock_cover(spark: SparkSession, landed: str, days: int = 28) -> DataFrame:
    """How many days each tracked variant's stock lasts at its rate of sale over the last ``days``
    days before the newest order.

    Zero without stock; null if the stock isn't known or nothing was sold.
    """
    shared_dir(spark)
    found = _current(spark, landed, ["created_at", "cancelled_at"]).checkpoint()
    newest = F.lit(landing.latest_time(found, "created_at"))
    recent = found.filter(F.col("cancelled_at").isNull() & (F.col("created_at") > newest - F.make_dt_interval(F.lit(days))))
    sold = current.current_lines(spark, landed, recent).groupBy("variant_id").agg(F.sum("quantity").alias("units"))
    stock, units = F.col("inventory_quantity"), F.coalesce("units", F.lit(0)).cast("bigint")
    return current.latest_variants(spark, landed).filter("inventory_management is not null").join(sold, "variant_id", "left").select(
        "variant_id", "sku", "inventory_quantity", units.alias("units_sold"),
        F.when(stock <= 0, 0.0).when(units != 0, stock * days / units).alias("days_of_cover"))
