"""Landing and load quality reports: orphans, malformed rows, schema drift, quarantine and
feed reconciliation."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.functions.columns import amount, entity_id, fulfillment, lenient_instant, status
from storeflow.functions.sequences import global_rank
from storeflow.operators import attribution, catalog, orders
from storeflow.plans import loads
from storeflow.session import new_folder, prepare
from storeflow.sources import batches, landing, schemas
from storeflow.sources.json import parse_object

ORPHAN_SOURCES = ("order_export_lines", "refund_export_lines", "discount_export_lines")


def orphan_child_lines(spark: SparkSession, landed: str) -> DataFrame:
    """Child lines of bulk exports whose parent id is the id of no line of the same export."""
    prepare(spark)
    parts = []
    for table in ORPHAN_SOURCES:
        lines = landing.read(spark, landed, table).filter(F.col("line") != "")
        recs = lines.select(
            "export_id", "line_no", F.from_json("line", "id string, __parentId string").alias("r")
        ).select("export_id", "line_no", F.col("r.id").alias("id"), F.col("r.__parentId").alias("parent_id"))
        ids = recs.filter(F.col("id").isNotNull()).select("export_id", F.col("id").alias("parent_id")).distinct()
        orphans = recs.filter(F.col("parent_id").isNotNull()).join(ids, ["export_id", "parent_id"], "left_anti")
        parts.append(orphans.select(
            F.lit(table).alias("source"), "export_id", "line_no", "parent_id", F.col("id").alias("child_id")
        ))
    return reduce(DataFrame.unionByName, parts).distinct()


TIME_PROBE = "created_at string, createdAt string, updated_at string, updatedAt string"


def landing_quality_report(spark: SparkSession, landed: str) -> DataFrame:
    """Rows, empty rows, duplicate rows, malformed JSON and bad timestamps per landing batch."""
    prepare(spark)
    parts = []
    for table in landing.EXPORT_TABLES + landing.PAGE_TABLES:
        df = landing.read(spark, landed, table)
        text = "line" if table in landing.EXPORT_TABLES else "doc"
        batch = F.col("export_id").cast("string") if table in landing.EXPORT_TABLES else F.col("fetched_at").cast("string")
        probe = parse_object(F.col(text), TIME_PROBE)
        is_obj = (F.col(text) != "") & probe.isNotNull()
        bad_time = reduce(
            lambda a, b: a | b,
            [probe[f].isNotNull() & lenient_instant(probe[f]).isNull() for f in ("created_at", "createdAt", "updated_at", "updatedAt")],
        )
        # Copies are told by their landing keys and a hash of the text; the text itself isn't shuffled.
        keys = [c for c in df.columns if c != text]
        copies = df.select(
            batch.alias("batch"), *keys, F.xxhash64(text).alias("text_hash"),
            (F.col(text) == "").cast("int").alias("is_empty"),
            ((F.col(text) != "") & ~is_obj).cast("int").alias("is_malformed"),
            (is_obj & bad_time).cast("int").alias("is_bad_time"),
        ).groupBy("batch", *keys, "text_hash").agg(
            F.count(F.lit(1)).alias("rows"), *[F.sum(c).alias(c) for c in ("is_empty", "is_malformed", "is_bad_time")])
        parts.append(copies.groupBy("batch").agg(
            F.sum("rows").alias("rows"),
            F.coalesce(F.sum("is_empty"), F.lit(0)).alias("empty"),
            F.sum(F.col("rows") - 1).alias("duplicates"),
            F.coalesce(F.sum("is_malformed"), F.lit(0)).alias("malformed"),
            F.coalesce(F.sum("is_bad_time"), F.lit(0)).alias("bad_times"),
        ).select(F.lit(table).alias("source"), "*"))
    return reduce(DataFrame.unionByName, parts)


ORDER_TIME_FIELDS = ("created_at", "updated_at", "processed_at", "cancelled_at", "closed_at")
ORDER_MONEY_FIELDS = (
    "current_total_price", "current_subtotal_price", "current_total_discounts", "current_total_tax",
    "total_price", "subtotal_price", "total_discounts", "total_tax",
)


def quarantine_bad_orders(spark: SparkSession, landed: str, warehouse: str | None = None) -> DataFrame:
    """Split order documents into loadable rows (written to the orders table) and a quarantine
    (written under ``_quarantine/orders``), returning the quarantined rows with their reason."""
    prepare(spark)
    wh = warehouse or new_folder(spark, "warehouse")
    pages = landing.read(spark, landed, "order_pages")
    probe = parse_object(F.col("doc"), schemas.REST_ORDER)
    checked = pages.select("fetched_at", "page_no", "item_no", "doc", probe.alias("o"))
    o = F.col("o")
    not_object = o.isNull()
    missing_id = o["id"].isNull()
    bad_ts = reduce(lambda a, b: a | b, [o[f].isNotNull() & lenient_instant(o[f]).isNull() for f in ORDER_TIME_FIELDS])
    money_fields = [o[f] for f in ORDER_MONEY_FIELDS] + [o["total_shipping_price_set"]["shop_money"]["amount"]]
    bad_money = reduce(lambda a, b: a | b, [m.isNotNull() & amount(m).isNull() for m in money_fields])
    reason = (
        F.when(not_object, F.lit("not_object"))
        .when(missing_id, F.lit("missing_id"))
        .when(bad_ts, F.lit("bad_timestamp"))
        .when(bad_money, F.lit("bad_money"))
    )
    tagged = checked.withColumn("reason", reason)
    good = tagged.filter(F.col("reason").isNull()).select("fetched_at", "page_no", "item_no", "o")
    loads.load(spark, orders.rest_orders(good), wh, "orders", "append")
    bad = tagged.filter(F.col("reason").isNotNull()).select("fetched_at", "page_no", "item_no", "reason", "doc")
    written = batches.write(bad, f"{wh.rstrip('/')}/_quarantine/orders", uuid.uuid4().hex)
    return spark.read.schema(bad.schema).parquet(written.folder).select("fetched_at", "page_no", "item_no", "reason")


def malformed_attribution_context(spark: SparkSession, landed: str) -> DataFrame:
    """Orders whose attribution context attribute is present but not a JSON object."""
    prepare(spark)
    probs = attribution.context_problems(landing.read(spark, landed, "attribute_export_lines"))
    return probs.groupBy("order_id").agg(F.max(F.struct("ctx_text", "kind")).alias("p")).select(
        "order_id", F.col("p.ctx_text").alias("ctx_text"), F.col("p.kind").alias("kind")
    )


DRIFT_SOURCES = {
    "order_export_lines": ("line", schemas.BULK_ORDERS),
    "order_pages": ("doc", schemas.REST_ORDER),
    "customer_pages": ("doc", schemas.REST_CUSTOMER),
    "product_pages": ("doc", schemas.REST_PRODUCT),
    "transaction_pages": ("doc", schemas.REST_TRANSACTIONS_DOC),
}


def schema_drift_report(spark: SparkSession, landed: str) -> DataFrame:
    """Top-level JSON keys of landed documents that the read schemas do not read, with counts."""
    prepare(spark)
    parts = []
    for table, (text, ddl) in DRIFT_SOURCES.items():
        known = schemas.field_names(ddl)
        df = landing.read(spark, landed, table).filter(F.col(text) != "")
        keys = df.select(text, F.explode(F.json_object_keys(text)).alias("field")).filter(~F.col("field").isin(known))
        keys = keys.select("field", F.expr(f"get_json_object({text}, concat('$[''', field, ''']'))").alias("value"))
        parts.append(keys.groupBy("field").agg(
            F.count(F.lit(1)).alias("rows"), F.min("value").alias("example")
        ).select(F.lit(table).alias("source"), "field", "rows", "example"))
    return reduce(DataFrame.unionByName, parts)


COMPARED = ["order_name", "customer_id", "created_at", "financial_status", "fulfillment_status", "total_price",
            "subtotal_price", "total_tax", "total_weight", "tags"]


def _comparable(tags: Column) -> Column:
    """The compared fields of an order as text that doesn't depend on the feed."""
    known = F.filter(F.transform(tags, F.trim), lambda t: t != "")
    text = {
        "created_at": F.date_format("created_at", "yyyy-MM-dd HH:mm:ss"),
        "financial_status": status("financial_status"),
        "fulfillment_status": fulfillment("fulfillment_status"),
        "tags": F.nullif(F.array_join(F.array_sort(known), ","), F.lit("")),
    }
    return F.struct(*[text.get(c, F.col(c).cast("string")).alias(c) for c in COMPARED])


def bulk_rest_reconciliation(spark: SparkSession, landed: str) -> DataFrame:
    """Fields that disagree between an order's bulk export root and its first fetched document.

    Status case, a missing fulfillment, time zones, number formats and the order of tags make no
    difference. Rows that landed twice count once.
    """
    prepare(spark)
    wanted = ["order_id", "updated_at", *COMPARED]
    recs = orders.parse_order_export(
        landing.read(spark, landed, "order_export_lines"), orders.bulk_fields_for(wanted) | {"__parentId"})
    roots = orders.bulk_orders(recs, wanted)
    bulk = roots.select("order_id", "export_id", "line_no", _comparable(F.from_json("tags", "array<string>")).alias("bulk")).groupBy(
        "order_id").agg(F.min(F.struct("export_id", "line_no", "bulk")).alias("b")).select("order_id", "b.export_id", "b.bulk")
    lines = recs.filter(F.col("kind") == "line_item").select(
        "export_id", "line_no", entity_id(F.col("rec")["__parentId"]).alias("order_id")
    ).distinct().groupBy("order_id", "export_id").agg(F.count(F.lit(1)).alias("bulk_lines"))
    docs = orders.parse_order_pages(landing.read(spark, landed, "order_pages"), orders.rest_fields_for(wanted) | {"line_items"})
    docs = docs.withColumn("rest_lines", F.coalesce(F.array_size("o.line_items"), F.lit(0)).cast("bigint"))
    fetched = orders.rest_orders(docs, wanted)
    first = F.max(F.struct((-F.unix_micros("fetched_at")).alias("earliest"), "updated_at", "page_no", "item_no", "rest", "rest_lines"))
    rest = fetched.withColumn("rest", _comparable(F.split("tags", ","))).groupBy("order_id").agg(first.alias("r")).select(
        "order_id", "r.rest", "r.rest_lines")
    pairs = bulk.join(rest, "order_id").join(lines, ["order_id", "export_id"], "left")
    sides = [(c, F.col(f"bulk.{c}"), F.col(f"rest.{c}")) for c in COMPARED]
    sides.append(("line_item_count", F.coalesce("bulk_lines", F.lit(0)).cast("string"), F.col("rest_lines").cast("string")))
    diffs = F.array(*[F.when(~b.eqNullSafe(r), F.struct(F.lit(c).alias("field"), b.alias("bulk_value"), r.alias("rest_value")))
                      for c, b, r in sides])
    return pairs.select("order_id", F.explode(F.array_compact(diffs)).alias("d")).select("order_id", "d.*")


def missing_records(spark: SparkSession, landed: str) -> DataFrame:
    """What must be fetched again: runs of order numbers that never landed, and customers, products
    and variants that orders refer to but no fetch holds.

    ``needed_from`` and ``needed_to`` bound the creation of the orders concerned: those next to a
    gap in the numbers, or those referring to the record.
    """
    prepare(spark)
    wanted = ["order_id", "order_name", "order_number", "created_at", "customer_id"]
    recs = orders.parse_order_export(landing.read(spark, landed, "order_export_lines"))
    docs = orders.parse_order_pages(landing.read(spark, landed, "order_pages"), orders.rest_fields_for(wanted) | {"line_items"})
    heads = orders.bulk_orders(recs, wanted).select("order_number", "created_at", "customer_id").unionByName(
        orders.rest_orders(docs, wanted).select("order_number", "created_at", "customer_id"))
    items = orders.bulk_line_items(recs).select("order_created_at", "product_id", "variant_id").unionByName(
        orders.rest_line_items(docs).select("order_created_at", "product_id", "variant_id"))
    product_pages = landing.read(spark, landed, "product_pages")
    held = {
        "customer": catalog.customers(landing.read(spark, landed, "customer_pages")).select("customer_id"),
        "product": catalog.products(product_pages).select("product_id"),
        "variant": catalog.variants(product_pages).select("variant_id"),
    }
    parts = [_number_gaps(heads)]
    for kind, known in held.items():
        key = known.columns[0]
        times = heads.withColumnRenamed("created_at", "at") if kind == "customer" else items.withColumnRenamed("order_created_at", "at")
        needed = times.filter(F.col(key).isNotNull()).groupBy(key).agg(F.min("at").alias("needed_from"), F.max("at").alias("needed_to"))
        parts.append(needed.join(known, key, "left_anti").select(
            F.lit(kind).alias("kind"), F.col(key).alias("first_key"), F.col(key).alias("last_key"),
            F.lit(1).cast("bigint").alias("records"), "needed_from", "needed_to"))
    return reduce(DataFrame.unionByName, parts)


def _number_gaps(heads: DataFrame) -> DataFrame:
    """Unbroken runs of missing order numbers.

    Only numbers without a successor or predecessor are put in order; the gap after the k-th of the
    former ends before the (k + 1)-th of the latter.
    """
    numbers = heads.filter("order_number is not null").groupBy("order_number").agg(
        F.min("created_at").alias("earliest"), F.max("created_at").alias("latest"))
    last = numbers.join(numbers.select((F.col("order_number") - 1).alias("order_number")), "order_number", "left_anti")
    first = numbers.join(numbers.select((F.col("order_number") + 1).alias("order_number")), "order_number", "left_anti")
    before = global_rank(last, "order_number", "place").select("place", F.col("order_number").alias("low"), F.col("latest").alias("needed_from"))
    after = global_rank(first, "order_number", "place").select(
        (F.col("place") - 1).alias("place"), F.col("order_number").alias("high"), F.col("earliest").alias("needed_to"))
    return before.join(after, "place").select(
        F.lit("order").alias("kind"), (F.col("low") + 1).cast("string").alias("first_key"), (F.col("high") - 1).cast("string").alias("last_key"),
        (F.col("high") - F.col("low") - 1).alias("records"), "needed_from", "needed_to")
