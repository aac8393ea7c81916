"""The store as it is now: ten tables in which each thing stands once, kept current as data lands.

:func:`update` reads only what has landed since the last time. It finds the ids that these landings
touch and rewrites the buckets of those ids; all other buckets stay as they are. A table's buckets lie
in the folders that the update which last changed them wrote. One small list names all of them, and how
far each landed table was read. An update counts from the moment its list is committed, for all ten
tables at once; one that breaks off leaves the tables as they were.

Rows carry what decides between versions of them, so any split of the landing ends in the same tables.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from storeflow.functions.columns import instant
from storeflow.operators import attribution, catalog, orders, tables
from storeflow.session import new_folder, prepare, shared_dir
from storeflow.sources import batches, landing

#: Buckets of each table; more of them make smaller updates of a large store.
BUCKETS = 16
#: What a table's buckets go by: all that belongs to an order lies in its bucket.
OWNER = {
    "orders": "order_id", "line_items": "order_id", "discounts": "order_id", "refunds": "order_id", "transactions": "order_id",
    "order_attributes": "order_id", "customers": "customer_id", "products": "product_id", "variants": "variant_id",
    "discount_catalog": None,
}
#: Later versions are greater: fetched documents before exports, then by change, landing and place.
VERSION = "version struct<fetched:boolean,changed:timestamp,landed:timestamp,batch:bigint,item:bigint>"
LIST = "name string, bucket int, folder string, landed_until timestamp"


def _version(fetched: bool | Column, changed, landed: str, batch: str, item: str) -> Column:
    return F.struct(F.lit(fetched).alias("fetched"), F.col(changed).alias("changed"), F.col(landed).alias("landed"),
                    F.col(batch).cast("bigint").alias("batch"), F.col(item).cast("bigint").alias("item")).alias("version")


def _page_version(changed: str) -> Column:
    return _version(True, changed, "fetched_at", "page_no", "item_no")


def _latest(rows: DataFrame, key: str) -> DataFrame:
    """The greatest version of every key."""
    others = [c for c in rows.columns if c not in (key, "version")]
    return rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.max(F.struct("version", *others)).alias("row")).select(key, "row.*")


class Store:
    """The tables below a folder, as the list of their buckets tells."""

    def __init__(self, spark: SparkSession, folder: str, buckets: int = BUCKETS):
        self.spark, self.folder, self.buckets = spark, folder.rstrip("/"), buckets
        rows = batches.read(spark, f"{self.folder}/list", LIST).collect()  # a row a bucket, and one a landed table
        self.held = {(r.name, r.bucket): r.folder for r in rows if r.folder}
        self.until = {r.name: landing.as_instant(r.landed_until) for r in rows if not r.folder}

    def rows(self, table: str, wanted: set[int] | None = None) -> DataFrame:
        """The table's columns and each row's ``version``, of all buckets or those ``wanted``."""
        folders = [f for (name, bucket), f in sorted(self.held.items()) if name == table and (wanted is None or bucket in wanted)]
        schema = tables.struct_type(f"{tables.SCHEMAS[table]}, {VERSION}")
        return self.spark.read.schema(schema).parquet(*folders) if folders else self.spark.createDataFrame([], schema)

    def bucket(self, table: str) -> Column:
        owner = OWNER[table]
        return F.pmod(F.xxhash64(owner), F.lit(self.buckets)).cast("int") if owner else F.lit(0)

    def touched(self, table: str, *changes: DataFrame) -> set[int]:
        return {r[0] for rows in changes for r in rows.select(self.bucket(table)).distinct().collect()}

    def replace(self, table: str, wanted: set[int], rows: DataFrame) -> None:
        """Write ``rows`` as the whole content of the buckets ``wanted``."""
        if not wanted:
            return
        path = f"{self.folder}/{table}/{uuid.uuid4().hex}"
        fitted = tables.conform(rows, tables.SCHEMAS[table], keep=("version",)).withColumn("bucket", self.bucket(table))
        fitted.hint("rebalance", F.col("bucket")).write.partitionBy("bucket").parquet(path)
        # The names of the buckets' folders tell which ones have rows.
        written = {r[0] for r in self.spark.read.schema("order_id string, bucket int").parquet(path).select("bucket").distinct().collect()}
        self.held = {k: f for k, f in self.held.items() if k[0] != table or k[1] not in wanted}
        self.held |= {(table, bucket): f"{path}/bucket={bucket}" for bucket in written}

    def commit(self) -> None:
        rows = [(name, bucket, folder, None) for (name, bucket), folder in self.held.items()]
        rows += [(name, None, None, until) for name, until in self.until.items()]
        batches.write(self.spark.createDataFrame(rows, LIST).coalesce(1), f"{self.folder}/list", uuid.uuid4().hex, replace=True)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One of the ten tables. Transactions wait there for their order, and are left out until it lands."""
    rows = Store(spark, folder).rows(table).drop("version")
    return rows.filter("order_name is not null") if table == "transactions" else rows


def update(spark: SparkSession, landed: str, folder: str, end=None, buckets: int = BUCKETS) -> DataFrame:
    """Bring the tables below ``folder`` up to date with what had landed by ``end`` (default: all).

    Returns ``table_name, table_rows``. Rows that land later must have later landing times. ``buckets``
    must stay the same for a folder.
    """
    prepare(spark)
    shared_dir(spark)
    store, end = Store(spark, folder, buckets), landing.as_instant(end)
    new: dict[str, DataFrame] = {}
    for name in landing.EXPORT_TABLES + landing.PAGE_TABLES:
        rows, time = landing.read(spark, landed, name), F.col(landing.landed_time_column(name))
        if name in store.until:
            rows = rows.filter(time > F.lit(store.until[name]))
        if end is not None:
            rows = rows.filter(time <= F.lit(end))
        latest: dt.datetime | None = landing.as_instant(rows.agg(F.max(time)).first()[0])
        if latest is not None:
            new[name], store.until[name] = rows, latest
        else:
            new[name] = rows.limit(0)
    chosen = _update_orders(store, new["order_export_lines"], new["order_pages"])
    _update_refunds(store, new["refund_export_lines"], new["order_pages"])
    _update_transactions(store, new["transaction_pages"], chosen)
    attributes = attribution.order_attributes(new["attribute_export_lines"])
    _update_latest(store, "order_attributes", "order_id", attributes.withColumn("version", _version(False, "exported_at", "exported_at", "export_id", "line_no")))
    _update_latest(store, "customers", "customer_id", catalog.customers(new["customer_pages"]).withColumn("version", _page_version("updated_at")))
    _update_latest(store, "products", "product_id", catalog.products(new["product_pages"]).withColumn("version", _page_version("updated_at")))
    variants = catalog.variants(new["product_pages"], with_product_updated=True)
    _update_latest(store, "variants", "variant_id", variants.withColumn("version", _page_version("product_updated_at")))
    exports = new["discount_export_lines"]
    latest_export = exports.filter(F.col("exported_at") == F.lit(store.until.get("discount_export_lines"))).dropDuplicates(["export_id", "line_no"])
    definitions = catalog.discount_catalog(latest_export).withColumn("version", F.lit(None).cast(VERSION.partition(" ")[2]))
    store.replace("discount_catalog", set() if exports.isEmpty() else {0}, definitions)
    store.commit()
    return spark.createDataFrame([(t, read_table(spark, folder, t).count()) for t in tables.SCHEMAS], "table_name string, table_rows bigint")


def _update_latest(store: Store, table: str, key: str, new: DataFrame) -> None:
    """Keep the latest version of every key."""
    new = tables.conform(new, tables.SCHEMAS[table], keep=("version",)).checkpoint()
    touched = store.touched(table, new)
    store.replace(table, touched, _latest(store.rows(table, touched).unionByName(new), key))


def _update_orders(store: Store, lines: DataFrame, pages: DataFrame) -> DataFrame:
    """Replace orders of which a later version landed, with their line items and discounts.

    Versions are chosen by id and time alone; only the chosen documents are parsed in full. Returns the
    ids of the replaced orders.
    """
    exported = orders.bulk_orders(orders.parse_order_export(lines, {"id", "updatedAt"}), ["order_id", "updated_at"])
    fetched = orders.rest_orders(orders.parse_order_pages(pages, {"id", "updated_at"}), ["order_id", "updated_at"])
    found = exported.select("order_id", _version(False, "updated_at", "exported_at", "export_id", "line_no")).unionByName(
        fetched.select("order_id", _page_version("updated_at"))).filter("order_id is not null")
    # An order's latest change counts, whichever feed it came from.
    order = F.struct(*[f"version.{name}" for name in ("changed", "landed", "batch", "item")])
    best = found.groupBy("order_id").agg(F.max_by("version", order).alias("version")).checkpoint()
    before = store.rows("orders", store.touched("orders", best)).select(F.col("order_id").alias("known"), order.alias("before"))
    chosen = best.join(before, F.col("order_id") == F.col("known"), "left").filter(
        F.col("before").isNull() | (order > F.col("before"))).select("order_id", "version").checkpoint()

    places = chosen.filter("version.fetched").select(
        F.col("version.landed").alias("fetched_at"), F.col("version.batch").alias("page_no"), F.col("version.item").cast("int").alias("item_no"))
    once = pages.join(places, ["fetched_at", "page_no", "item_no"], "left_semi").dropDuplicates(["fetched_at", "page_no", "item_no"])
    docs = orders.parse_order_pages(once).persist(StorageLevel.MEMORY_AND_DISK)
    roots = chosen.filter("not version.fetched").select(F.col("version.batch").alias("export_id"), F.col("version.item").alias("line_no"))
    records = orders.parse_order_export(lines.dropDuplicates(["export_id", "line_no"])).persist(StorageLevel.MEMORY_AND_DISK)
    kept = records.filter("kind = 'order'").join(roots, ["export_id", "line_no"], "left_semi").select(records.columns).unionByName(records.filter("kind != 'order'"))
    builders = {"orders": (orders.bulk_orders, orders.rest_orders), "line_items": (orders.bulk_line_items, orders.rest_line_items),
                "discounts": (orders.bulk_discounts, orders.rest_discounts)}
    ids = chosen.select("order_id")
    touched = store.touched("orders", ids)
    for table, (from_export, from_page) in builders.items():
        built = tables.conform(from_export(kept), tables.SCHEMAS[table]).unionByName(tables.conform(from_page(docs), tables.SCHEMAS[table]))
        old = store.rows(table, touched).join(ids, "order_id", "left_anti")
        store.replace(table, touched, old.unionByName(built.join(chosen, "order_id")))
    docs.unpersist()
    records.unpersist()
    return ids


def _update_refunds(store: Store, lines: DataFrame, pages: DataFrame) -> None:
    """Keep each refund line as the order's latest document has it, else as it was exported."""
    exported = orders.bulk_refunds(lines).withColumn("version", F.struct(
        F.lit(False).alias("fetched"), F.col("created_at").alias("changed"), F.lit(None).cast("timestamp").alias("landed"),
        F.lit(None).cast("bigint").alias("batch"), F.lit(None).cast("bigint").alias("item")))
    docs = orders.parse_order_pages(pages, {"id", "name", "updated_at", "refunds"})
    fetched = orders.rest_refunds(docs.withColumn("changed", instant("o.updated_at"))).withColumn("version", _page_version("changed"))
    fit = [tables.conform(rows, tables.REFUNDS, keep=("version",)) for rows in (exported, fetched)]
    _update_latest(store, "refunds", "refund_line_item_id", fit[0].unionByName(fit[1]))


def _update_transactions(store: Store, pages: DataFrame, changed_orders: DataFrame) -> None:
    """Keep each transaction as last fetched, with its order's name. Without an order it has none yet."""
    version = F.struct(F.lit(True).alias("fetched"), F.col("fetched_at").alias("changed"), F.col("fetched_at").alias("landed"),
                       F.lit(None).cast("bigint").alias("batch"), F.lit(None).cast("bigint").alias("item"))
    new = tables.conform(catalog.transaction_rows(pages).withColumn("version", version), tables.TRANSACTIONS, keep=("version",)).checkpoint()
    touched = store.touched("transactions", new, changed_orders)
    latest = _latest(store.rows("transactions", touched).unionByName(new), "transaction_id").drop("order_name")
    names = store.rows("orders", touched).select("order_id", F.coalesce("order_name", F.lit("")).alias("order_name"))
    store.replace("transactions", touched, latest.join(names, "order_id", "left"))


def current_store_tables(spark: SparkSession, landed: str, folder: str | None = None, end=None) -> DataFrame:
    """Build the ten current tables below a folder (a new one if none is given), or bring those there up
    to date; returns ``table_name, table_rows``."""
    return update(spark, landed, folder or new_folder(spark, "store"), end)
