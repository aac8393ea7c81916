"""Current version of every record across repeated loads.

Orders arrive twice over: once in the bulk export and again, possibly changed, in every daily fetch
whose window holds their last update. The current version of an order is the candidate with the
greatest ``updated_at``; ties go to the later landing, and what still ties are identical copies.
Choosing it is one aggregation keyed by ``order_id`` over (ordering key, payload) structs, with a
single shuffle; the children of the chosen version are then matched on ``order_id``, which reuses that
partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storeflow.functions.columns import amount, entity_id, whole
from storeflow.operators import catalog, orders, tables
from storeflow.sources import landing

VERSION = ["updated_at", "v_landed", "v_batch", "v_item"]

# Session setting naming a materialised current layer (see ``storeflow.plans.layer``).
LAYER_SETTING = "storeflow.currentLayer"


def layer_for(spark: SparkSession, landed: str) -> str | None:
    """The materialised current layer to read instead of re-parsing ``landed``, if the session
    names one that was built from this landing folder.

    A layer that is older than the latest landing is refused, as it would give old results.
    """
    path = spark.conf.get(LAYER_SETTING, None)
    if not path:
        return None
    source = f"{path.rstrip('/')}/_source"
    built_from = spark.read.parquet(source).first()
    if built_from.landed.rstrip("/") != landed.rstrip("/"):
        return None
    if built_from.landed_until != landing.latest_times(spark, landed):
        raise ValueError(f"data has landed in {landed} since the current layer {path} was built")
    return path.rstrip("/")


def _latest_per_key(df: DataFrame, key: str, order: list[str], payload: list[str]) -> DataFrame:
    """One row per ``key``: the payload of the greatest ``order`` tuple."""
    fields = order + [p for p in payload if p not in order and p != key]
    packed = F.max(F.struct(*[F.col(c) for c in fields])).alias("v")
    return df.groupBy(key).agg(packed).select(key, *[F.col(f"v.{c}").alias(c) for c in fields])


def order_candidates(spark: SparkSession, landed: str, columns: list[str] | None = None) -> DataFrame:
    """Every version of every order from both feeds, with its landing key and source."""
    cols = columns if columns is not None else tables.columns(tables.ORDERS)
    cols = [c for c in cols if c not in ("order_id", "updated_at")]
    wanted = ["order_id", "updated_at", *cols]
    bulk_recs = orders.parse_order_export(landing.read(spark, landed, "order_export_lines"), orders.bulk_fields_for(wanted))
    bulk = orders.bulk_orders(bulk_recs, wanted).select(
        "order_id", "updated_at", *cols,
        F.col("exported_at").alias("v_landed"), F.col("export_id").alias("v_batch"),
        F.col("line_no").alias("v_item"), F.lit("bulk").alias("source"),
    )
    rest_docs = orders.parse_order_pages(landing.read(spark, landed, "order_pages"), orders.rest_fields_for(wanted))
    rest = orders.rest_orders(rest_docs, wanted).select(
        "order_id", "updated_at", *cols,
        F.col("fetched_at").alias("v_landed"), F.col("page_no").alias("v_batch"),
        F.col("item_no").cast("bigint").alias("v_item"), F.lit("rest").alias("source"),
    )
    return bulk.unionByName(rest)


def current_orders(spark: SparkSession, landed: str, columns: list[str] | None = None) -> DataFrame:
    """One row per order id: the current version, with ``source`` ('bulk' or 'rest') and its
    landing key (``v_landed``, ``v_batch``, ``v_item``). ``columns`` limits the carried payload."""
    layer = layer_for(spark, landed)
    if layer is not None:
        cols = columns if columns is not None else tables.columns(tables.ORDERS)
        keep = ["order_id", *VERSION, "source", *[c for c in cols if c not in ("order_id", "updated_at")]]
        return spark.read.parquet(f"{layer}/current_orders").select(*keep)
    cands = order_candidates(spark, landed, columns)
    payload = [c for c in cands.columns if c not in ("order_id",)]
    return _latest_per_key(cands, "order_id", VERSION, payload)


def version_lines(spark: SparkSession, landed: str) -> DataFrame:
    """Line items of every order version, tagged with the version's landing key.

    Copies of a landed line (same export line, or same document position) are kept apart only
    by their key, so matching them against one chosen version and dropping duplicates of
    ``(order_id, line_key)`` leaves each line once.
    """
    recs = orders.parse_order_export(
        landing.read(spark, landed, "order_export_lines"),
        {"id", "__parentId", "product", "variant", "title", "vendor", "quantity", "originalUnitPriceSet", "totalDiscountSet"},
    )
    r = F.col("rec")
    bulk = recs.filter(F.col("kind") == "line_item").select(
        entity_id(r["__parentId"]).alias("order_id"),
        F.lit("bulk").alias("source"),
        F.col("exported_at").alias("v_landed"),
        F.col("export_id").alias("v_batch"),
        F.lit(None).cast("bigint").alias("v_item"),
        F.col("line_no").alias("line_key"),
        entity_id(r.id).alias("line_item_id"),
        entity_id(r.product.id).alias("product_id"),
        entity_id(r.variant.id).alias("variant_id"),
        r.variant.sku.alias("sku"),
        r.title.alias("title"),
        r.vendor.alias("vendor"),
        whole(r.quantity).alias("quantity"),
        amount(r.originalUnitPriceSet.shopMoney.amount).alias("price"),
        amount(r.totalDiscountSet.shopMoney.amount).alias("total_discount"),
    )
    docs = orders.parse_order_pages(landing.read(spark, landed, "order_pages"), {"id", "line_items"})
    o = F.col("o")
    exploded = docs.select(
        entity_id(o.id).alias("order_id"), "fetched_at", "page_no", "item_no",
        F.posexplode(o.line_items).alias("pos", "li"),
    )
    li = F.col("li")
    rest = exploded.select(
        "order_id",
        F.lit("rest").alias("source"),
        F.col("fetched_at").alias("v_landed"),
        F.col("page_no").alias("v_batch"),
        F.col("item_no").cast("bigint").alias("v_item"),
        F.col("pos").cast("bigint").alias("line_key"),
        entity_id(li.id).alias("line_item_id"),
        entity_id(li.product_id).alias("product_id"),
        entity_id(li.variant_id).alias("variant_id"),
        li.sku.alias("sku"),
        li.title.alias("title"),
        li.vendor.alias("vendor"),
        whole(li.quantity).alias("quantity"),
        amount(li.price).alias("price"),
        amount(li.total_discount).alias("total_discount"),
    )
    return bulk.unionByName(rest)


def version_discounts(spark: SparkSession, landed: str) -> DataFrame:
    """Applied discounts of every order version, tagged like :func:`version_lines`."""
    recs = orders.parse_order_export(landing.read(spark, landed, "order_export_lines"), {"__parentId", "code", "value"})
    r = F.col("rec")
    value, value_type = orders.applied_value(r.value)
    bulk = recs.filter(F.col("kind") == "discount").select(
        entity_id(r["__parentId"]).alias("order_id"),
        F.lit("bulk").alias("source"),
        F.col("exported_at").alias("v_landed"),
        F.col("export_id").alias("v_batch"),
        F.lit(None).cast("bigint").alias("v_item"),
        F.col("line_no").alias("line_key"),
        r.code.alias("code"),
        value.alias("value"),
        value_type.alias("value_type"),
    )
    docs = orders.parse_order_pages(landing.read(spark, landed, "order_pages"), {"id", "discount_applications"})
    o = F.col("o")
    exploded = docs.select(
        entity_id(o.id).alias("order_id"), "fetched_at", "page_no", "item_no",
        F.posexplode(o.discount_applications).alias("pos", "d"),
    )
    d = F.col("d")
    rest = exploded.select(
        "order_id",
        F.lit("rest").alias("source"),
        F.col("fetched_at").alias("v_landed"),
        F.col("page_no").alias("v_batch"),
        F.col("item_no").cast("bigint").alias("v_item"),
        F.col("pos").cast("bigint").alias("line_key"),
        d.code.alias("code"),
        amount(d.value).alias("value"),
        d.value_type.alias("value_type"),
    )
    return bulk.unionByName(rest)


def _match_version(children: DataFrame, current: DataFrame) -> DataFrame:
    """Children of exactly the chosen version of each order, each landed line once; they also carry
    the order's columns from ``current``."""
    version_cols = {"order_id", "source", "v_landed", "v_batch", "v_item"}
    carried = [c for c in current.columns if c not in version_cols and c not in children.columns]
    keys = current.select(
        "order_id",
        F.col("source").alias("c_source"),
        F.col("v_landed").alias("c_landed"),
        F.col("v_batch").alias("c_batch"),
        F.col("v_item").alias("c_item"),
        *carried,
    )
    joined = children.join(keys, "order_id", "inner")
    same = (
        (F.col("source") == F.col("c_source"))
        & (F.col("v_landed") == F.col("c_landed"))
        & (F.col("v_batch") == F.col("c_batch"))
        & ((F.col("source") == "bulk") | (F.col("v_item") == F.col("c_item")))
    )
    matched = joined.filter(same).drop("c_source", "c_landed", "c_batch", "c_item")
    return matched.dropDuplicates(["order_id", "source", "line_key"])


def current_lines(spark: SparkSession, landed: str, current: DataFrame | None = None) -> DataFrame:
    """Line items of the current version of every order (bulk lines for a bulk version, the
    document's ``line_items`` for a fetched one)."""
    current = current if current is not None else current_orders(spark, landed, ["order_name", "created_at"])
    layer = layer_for(spark, landed)
    if layer is not None:
        return _with_order_columns(spark.read.parquet(f"{layer}/current_lines"), current)
    return _match_version(version_lines(spark, landed), current)


def current_discounts(spark: SparkSession, landed: str, current: DataFrame | None = None) -> DataFrame:
    """Applied discounts of the current version of every order."""
    current = current if current is not None else current_orders(spark, landed, ["order_name", "created_at"])
    layer = layer_for(spark, landed)
    if layer is not None:
        return _with_order_columns(spark.read.parquet(f"{layer}/current_discounts"), current)
    return _match_version(version_discounts(spark, landed), current)


def _with_order_columns(children: DataFrame, current: DataFrame) -> DataFrame:
    """Materialised children of current versions, carrying the order columns of ``current``."""
    version_cols = {"source", "v_landed", "v_batch", "v_item"}
    carried = [c for c in current.columns if c not in version_cols and (c == "order_id" or c not in children.columns)]
    return children.join(current.select(*carried), "order_id", "inner")


def refund_lines(spark: SparkSession, landed: str) -> DataFrame:
    """Distinct refund lines (by ``refund_line_item_id``) from the bulk refunds export and every
    fetched order document."""
    layer = layer_for(spark, landed)
    if layer is not None:
        return spark.read.parquet(f"{layer}/refund_lines")
    bulk = orders.bulk_refunds(landing.read(spark, landed, "refund_export_lines"))
    rest = orders.rest_refunds(orders.parse_order_pages(landing.read(spark, landed, "order_pages"), {"id", "name", "refunds"}))
    cols = tables.columns(tables.REFUNDS)
    both = bulk.select(*cols).unionByName(rest.select(*cols))
    return _latest_per_key(both.filter(F.col("refund_line_item_id").isNotNull()), "refund_line_item_id", ["created_at"], cols)


def latest_customers(spark: SparkSession, landed: str) -> DataFrame:
    """One row per customer id: the document with the greatest ``updated_at``, ties to the later fetch."""
    layer = layer_for(spark, landed)
    if layer is not None:
        return spark.read.parquet(f"{layer}/latest_customers")
    rows = catalog.customers(landing.read(spark, landed, "customer_pages"))
    cols = tables.columns(tables.CUSTOMERS)
    out = _latest_per_key(rows, "customer_id", ["updated_at", "fetched_at", "page_no", "item_no"], cols)
    return out.select(*cols)


def latest_products(spark: SparkSession, landed: str) -> DataFrame:
    layer = layer_for(spark, landed)
    if layer is not None:
        return spark.read.parquet(f"{layer}/latest_products")
    rows = catalog.products(landing.read(spark, landed, "product_pages"))
    cols = tables.columns(tables.PRODUCTS)
    out = _latest_per_key(rows, "product_id", ["updated_at", "fetched_at", "page_no", "item_no"], cols)
    return out.select(*cols)


def latest_variants(spark: SparkSession, landed: str) -> DataFrame:
    """One row per variant id, from the product document with the greatest product ``updated_at``."""
    layer = layer_for(spark, landed)
    if layer is not None:
        return spark.read.parquet(f"{layer}/latest_variants")
    rows = catalog.variants(landing.read(spark, landed, "product_pages"), with_product_updated=True)
    cols = tables.columns(tables.VARIANTS)
    out = _latest_per_key(rows, "variant_id", ["product_updated_at", "fetched_at", "page_no", "item_no"], cols)
    return out.select(*cols)


def latest_attributes(spark: SparkSession, landed: str) -> DataFrame:
    """One attribution row per order from the export with the greatest ``exported_at``
    (ties: greatest export id, then greatest line number)."""
    layer = layer_for(spark, landed)
    if layer is not None:
        return spark.read.parquet(f"{layer}/latest_attributes")
    from storeflow.operators import attribution

    rows = attribution.order_attributes(landing.read(spark, landed, "attribute_export_lines"))
    cols = tables.columns(tables.ORDER_ATTRIBUTES)
    out = _latest_per_key(rows, "order_id", ["exported_at", "export_id", "line_no"], cols)
    return out.select(*cols)


