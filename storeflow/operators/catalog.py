"""Customers, products, variants, payment transactions and the discount catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeflow.functions.columns import amount, entity_id, flag, instant, whole
from storeflow.operators import tables
from storeflow.sources import schemas
from storeflow.sources.json import bulk_records, is_root, parse_doc

PAGE_KEYS = ("run_at", "fetched_at", "page_no", "item_no")


def _keep(df: DataFrame) -> list[str]:
    return [c for c in PAGE_KEYS if c in df.columns]


def parse_pages(pages: DataFrame, ddl: str, alias: str) -> DataFrame:
    return pages.select(*_keep(pages), parse_doc(pages, ddl).alias(alias))


# ---------------------------------------------------------------- customers

def customers(pages: DataFrame) -> DataFrame:
    """Customer page rows -> customers rows (one per document, text unchanged)."""
    docs = parse_pages(pages, schemas.REST_CUSTOMER, "c")
    c = F.col("c")
    a = c.default_address
    return docs.select(
        *_keep(docs),
        entity_id(c.id).alias("customer_id"),
        c.email.alias("email"),
        c.phone.alias("phone"),
        c.first_name.alias("first_name"),
        c.last_name.alias("last_name"),
        instant(c.created_at).alias("created_at"),
        instant(c.updated_at).alias("updated_at"),
        c.state.alias("state"),
        flag(c.verified_email).alias("verified_email"),
        flag(c.tax_exempt).alias("tax_exempt"),
        flag(c.accepts_marketing).alias("buyer_accepts_marketing"),
        c.email_marketing_consent.state.alias("email_marketing_state"),
        c.sms_marketing_consent.state.alias("sms_marketing_state"),
        c.tags.alias("tags"),
        c.currency.alias("currency"),
        c.note.alias("note"),
        a.address1.alias("default_address1"),
        a.city.alias("default_city"),
        a.province.alias("default_province"),
        a.province_code.alias("default_province_code"),
        a.country.alias("default_country"),
        a.country_code.alias("default_country_code"),
        a.zip.alias("default_zip"),
    )


# ---------------------------------------------------------------- products and variants

def products(pages: DataFrame) -> DataFrame:
    """Product page rows -> products rows; ``tags`` and ``body_html`` unchanged."""
    docs = parse_pages(pages, schemas.REST_PRODUCT, "p")
    p = F.col("p")
    return docs.select(
        *_keep(docs),
        entity_id(p.id).alias("product_id"),
        p.title.alias("title"),
        p.handle.alias("handle"),
        p.product_type.alias("product_type"),
        p.vendor.alias("vendor"),
        p.status.alias("status"),
        p.tags.alias("tags"),
        instant(p.created_at).alias("created_at"),
        instant(p.updated_at).alias("updated_at"),
        instant(p.published_at).alias("published_at"),
        p.body_html.alias("body_html"),
    )


def variants(pages: DataFrame, with_product_updated: bool = False) -> DataFrame:
    """One row per element of a product's ``variants``; ``product_id`` is the parent product's."""
    docs = parse_pages(pages, schemas.REST_PRODUCT, "p")
    p = F.col("p")
    extra = [instant(p.updated_at).alias("product_updated_at")] if with_product_updated else []
    exploded = docs.select(*_keep(docs), entity_id(p.id).alias("product_id"), *extra, F.explode(p.variants).alias("v"))
    v = F.col("v")
    return exploded.select(
        *_keep(docs),
        *(["product_updated_at"] if with_product_updated else []),
        entity_id(v.id).alias("variant_id"),
        "product_id",
        v.title.alias("title"),
        v.option1.alias("option1"),
        v.option2.alias("option2"),
        v.option3.alias("option3"),
        v.sku.alias("sku"),
        amount(v.price).alias("price"),
        amount(v.compare_at_price).alias("compare_at_price"),
        amount(v.weight).alias("weight"),
        v.weight_unit.alias("weight_unit"),
        whole(v.inventory_quantity).alias("inventory_quantity"),
        v.inventory_management.alias("inventory_management"),
        v.inventory_policy.alias("inventory_policy"),
        v.fulfillment_service.alias("fulfillment_service"),
        flag(v.taxable).alias("taxable"),
        v.barcode.alias("barcode"),
        flag(v.requires_shipping).alias("requires_shipping"),
        instant(v.created_at).alias("created_at"),
        instant(v.updated_at).alias("updated_at"),
    )


# ---------------------------------------------------------------- payment transactions

def transaction_rows(pages: DataFrame) -> DataFrame:
    """Transaction page rows -> one row per transaction element (no order name yet)."""
    keep = _keep(pages)
    docs = pages.select(*keep, parse_doc(pages, schemas.REST_TRANSACTIONS_DOC).alias("d"))
    t = F.col("t")
    exploded = docs.select(*keep, F.explode("d.transactions").alias("t"))
    return exploded.select(
        *keep,
        entity_id(t.id).alias("transaction_id"),
        entity_id(t.order_id).alias("order_id"),
        t.kind.alias("kind"),
        t.gateway.alias("gateway"),
        t.status.alias("status"),
        amount(t.amount).alias("amount"),
        t.currency.alias("currency"),
        t.payment_details.credit_card_company.alias("card_brand"),
        t.payment_details.credit_card_number.alias("card_last4"),
        t.payment_details.payment_method_name.alias("payment_method"),
        instant(t.created_at).alias("created_at"),
        instant(t.processed_at).alias("processed_at"),
        t.error_code.alias("error_code"),
        entity_id(t.parent_id).alias("parent_id"),
    )


def transactions(pages: DataFrame, orders: DataFrame) -> DataFrame:
    """Transactions of the given orders, carrying the order name.

    ``orders`` holds ``order_id, order_name`` with one row per order; transactions of other orders
    are dropped. Old transactions of a selected order are kept whatever their age.
    """
    txns = transaction_rows(pages)
    join_keys = ["order_id"] + (["run_at"] if "run_at" in txns.columns and "run_at" in orders.columns else [])
    names = orders.select(*join_keys, "order_name")
    return txns.join(names, join_keys, "inner")


# ---------------------------------------------------------------- discount catalog

def discount_catalog(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """One catalog row per root line of a catalog export, with the columns of the line in ``keep``.

    The six definition kinds (code or automatic x basic, free shipping, buy-X-get-Y) are decoded
    into one row shape. The redeem code is the first inline code edge; a code discount whose codes
    arrive as separate child lines takes the child with the smallest code.
    """
    recs = bulk_records(lines, schemas.BULK_CATALOG)
    r = F.col("rec")
    d = r.discount
    child_codes = (
        recs.filter(~is_root() & r.code.isNotNull())
        .groupBy("export_id", F.col("rec.__parentId").alias("parent_gid"))
        .agg(F.min(F.struct(r.code.alias("code"), r.asyncUsageCount.alias("used"))).alias("child"))
    )
    roots = recs.filter(is_root())
    joined = roots.join(
        child_codes,
        (roots["export_id"] == child_codes["export_id"]) & (F.col("rec.id") == child_codes["parent_gid"]),
        "left",
    )
    typename = F.coalesce(d["__typename"], F.lit(""))
    first_edge = F.get(d.codes.edges, 0).node
    has_inline = F.coalesce(F.size(d.codes.edges), F.lit(0)) > 0
    gets = d.customerGets.value
    has_pct = F.coalesce(F.map_contains_key(gets, F.lit("percentage")), F.lit(False))
    has_amt = F.coalesce(F.map_contains_key(gets, F.lit("amount")), F.lit(False))
    free_ship = typename.contains("FreeShipping")
    value_type = (
        F.when(has_pct, F.lit("percentage"))
        .when(has_amt, F.lit("fixed_amount"))
        .when(free_ship, F.lit("free_shipping"))
    )
    value = F.when(has_pct, amount(F.try_element_at(gets, F.lit("percentage")))).when(
        has_amt, amount(F.get_json_object(F.try_element_at(gets, F.lit("amount")), "$.amount"))
    )
    sel = d.customerSelection
    return joined.select(
        *[roots[c] for c in keep],
        r.id.alias("discount_id"),
        d.title.alias("title"),
        F.when(has_inline, first_edge.code).otherwise(F.col("child.code")).alias("code"),
        d.status.alias("status"),
        typename.alias("discount_type"),
        value_type.alias("value_type"),
        value.alias("value"),
        F.when(free_ship, F.lit("shipping_line")).otherwise(F.lit("line_item")).alias("target_type"),
        F.when(typename.contains("Bxgy"), F.lit("across")).otherwise(F.lit("each")).alias("allocation_method"),
        amount(d.minimumRequirement.greaterThanOrEqualToSubtotal.amount).alias("minimum_purchase_amount"),
        whole(d.minimumRequirement.greaterThanOrEqualToQuantity).alias("minimum_quantity"),
        F.when(F.coalesce(flag(sel.allCustomers), F.lit(False)), F.lit("all"))
        .otherwise(F.coalesce(sel["__typename"], F.lit("specific")))
        .alias("customer_selection"),
        flag(d.appliesOncePerCustomer).alias("applies_once_per_customer"),
        whole(d.usageLimit).alias("usage_limit"),
        whole(F.when(has_inline, first_edge.asyncUsageCount).otherwise(F.col("child.used"))).alias("times_used"),
        flag(d.combinesWith.orderDiscounts).alias("combines_with_order_discounts"),
        flag(d.combinesWith.productDiscounts).alias("combines_with_product_discounts"),
        flag(d.combinesWith.shippingDiscounts).alias("combines_with_shipping_discounts"),
        instant(d.startsAt).alias("starts_at"),
        instant(d.endsAt).alias("ends_at"),
        instant(d.createdAt).alias("created_at"),
        instant(d.updatedAt).alias("updated_at"),
    )


def catalog_codes(lines: DataFrame) -> DataFrame:
    """Every code a catalog export lists, inline edges and child lines alike: ``(export_id, code)``."""
    recs = bulk_records(lines, schemas.BULK_CATALOG)
    r = F.col("rec")
    inline = recs.filter(is_root()).select("export_id", F.explode(r.discount.codes.edges).alias("e")).select(
        "export_id", F.col("e.node.code").alias("code")
    )
    children = recs.filter(~is_root()).select("export_id", r.code.alias("code"))
    return inline.unionByName(children).filter(F.col("code").isNotNull())


def conformed(df: DataFrame, ddl: str) -> DataFrame:
    return tables.conform(df, ddl)
