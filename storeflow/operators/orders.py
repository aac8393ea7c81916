"""Orders and their children (line items, applied discounts, refund lines) from both feeds.

Bulk export: a flat JSONL file where child lines point at their order through ``__parentId``; the
hierarchy is rebuilt with equi-joins on the parent's full global id within the same export, so line
order never matters. API documents: each order carries its children inline and they are unnested
with ``explode`` (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.functions.columns import amount, entity_id, flag, instant, json_list, whole
from storeflow.operators import tables
from storeflow.sources import schemas
from storeflow.sources.json import bulk_records, has_key, is_root, parse_doc

BULK_ADDRESS_FIELDS = {
    "first_name": "firstName", "last_name": "lastName", "address1": "address1", "city": "city",
    "province": "province", "province_code": "provinceCode", "country": "country",
    "country_code": "countryCode", "zip": "zip",
}

# Money columns of the orders table and the field each one reads in the two feeds.
ORDER_MONEY = {
    "current_total_price": ("currentTotalPriceSet", "current_total_price"),
    "current_subtotal_price": ("currentSubtotalPriceSet", "current_subtotal_price"),
    "current_total_discounts": ("currentTotalDiscountsSet", "current_total_discounts"),
    "current_total_tax": ("currentTotalTaxSet", "current_total_tax"),
    "total_price": ("totalPriceSet", "total_price"),
    "subtotal_price": ("subtotalPriceSet", "subtotal_price"),
    "total_discounts": ("totalDiscountsSet", "total_discounts"),
    "total_tax": ("totalTaxSet", "total_tax"),
}


# ---------------------------------------------------------------- bulk export

def parse_order_export(lines: DataFrame, fields: set[str] | None = None) -> DataFrame:
    """Order export lines -> records with the ``kind`` of every line (order, line_item, discount).
    ``fields`` limits the parsed top-level fields (the line kind is decided from the keys)."""
    recs = bulk_records(lines, schemas.pruned(schemas.BULK_ORDERS, fields))
    kind = (
        F.when(is_root() & has_key("number"), F.lit("order"))
        .when(is_root(), F.lit(None))
        .when(has_key("quantity") & has_key("title"), F.lit("line_item"))
        .when(has_key("allocationMethod"), F.lit("discount"))
    )
    return recs.withColumn("kind", kind).drop("keys")


def bulk_orders(records: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Root order records -> orders rows (one per root line; a repeated line repeats its row).
    ``columns`` limits the output to those orders columns."""
    r = F.col("rec")
    cols = [
        ("order_id", entity_id(r.id)),
        ("order_name", r["name"]),
        ("order_number", whole(r.number)),
        ("confirmation_number", r.confirmationNumber),
        ("created_at", instant(r.createdAt)),
        ("updated_at", instant(r.updatedAt)),
        ("processed_at", instant(r.processedAt)),
        ("cancelled_at", instant(r.cancelledAt)),
        ("closed_at", instant(r.closedAt)),
        ("financial_status", r.displayFinancialStatus),
        ("fulfillment_status", r.displayFulfillmentStatus),
        ("cancel_reason", r.cancelReason),
        ("currency", r.currencyCode),
        ("presentment_currency", r.presentmentCurrencyCode),
    ]
    cols += [(name, amount(r[bulk].shopMoney.amount)) for name, (bulk, _) in ORDER_MONEY.items()]
    cols += [
        ("total_shipping_price", amount(r.totalShippingPriceSet.shopMoney.amount)),
        ("total_weight", whole(r.totalWeight)),
        ("customer_id", entity_id(r.customer.id)),
        ("customer_email", r.customer.email),
        ("contact_email", r.email),
        ("customer_locale", r.customerLocale),
        ("customer_accepts_marketing", flag(r.customerAcceptsMarketing)),
        ("source_name", r.sourceName),
        ("tags", json_list(r.tags)),
        ("note", r.note),
        ("test", flag(r.test)),
        ("landing_site", r.registeredSourceUrl),
        ("client_ip", r.clientIp),
        ("payment_gateway_names", json_list(r.paymentGatewayNames)),
        ("referring_site", F.lit(None).cast("string")),
        ("cart_token", F.lit(None).cast("string")),
    ]
    cols += [(f"billing_{dst}", r.billingAddress[src]) for dst, src in BULK_ADDRESS_FIELDS.items()]
    cols += [("billing_phone", r.billingAddress.phone)]
    cols += [(f"shipping_{dst}", r.shippingAddress[src]) for dst, src in BULK_ADDRESS_FIELDS.items()]
    cols += [
        ("shipping_latitude", amount(r.shippingAddress.latitude)),
        ("shipping_longitude", amount(r.shippingAddress.longitude)),
    ]
    extra = [c for c in ("export_id", "exported_at", "line_no") if c in records.columns]
    return records.filter(F.col("kind") == "order").select(*extra, F.col("rec.id").alias("order_gid"), *_pick(cols, columns))


def _pick(cols: list[tuple[str, Column]], columns: list[str] | None) -> list[Column]:
    """The named expressions, limited to ``columns`` when given."""
    return [expr.alias(name) for name, expr in cols if columns is None or name in columns]


def _order_keys(records: DataFrame) -> DataFrame:
    """The three order columns children carry, keyed by export and full global id."""
    r = F.col("rec")
    return records.filter(F.col("kind") == "order").select(
        F.col("export_id").alias("parent_export_id"),
        r.id.alias("parent_gid"),
        entity_id(r.id).alias("order_id"),
        r["name"].alias("order_name"),
        instant(r.createdAt).alias("order_created_at"),
    )


def _join_to_orders(records: DataFrame, kind: str) -> DataFrame:
    children = records.filter(F.col("kind") == kind)
    parents = _order_keys(records)
    return children.join(
        parents,
        (children["export_id"] == parents["parent_export_id"]) & (F.col("rec.__parentId") == parents["parent_gid"]),
        "inner",
    )


def bulk_line_items(records: DataFrame) -> DataFrame:
    """Line-item child lines joined to their order; orphans dropped, a repeated root repeats them."""
    r = F.col("rec")
    return _join_to_orders(records, "line_item").select(
        "export_id",
        "line_no",
        entity_id(r.id).alias("line_item_id"),
        "order_id",
        "order_name",
        "order_created_at",
        entity_id(r.product.id).alias("product_id"),
        entity_id(r.variant.id).alias("variant_id"),
        r.variant.sku.alias("sku"),
        r.title.alias("title"),
        r.variantTitle.alias("variant_title"),
        r.title.alias("name"),
        r.vendor.alias("vendor"),
        whole(r.quantity).alias("quantity"),
        amount(r.originalUnitPriceSet.shopMoney.amount).alias("price"),
        amount(r.totalDiscountSet.shopMoney.amount).alias("total_discount"),
        flag(r.isGiftCard).alias("gift_card"),
        flag(r.taxable).alias("taxable"),
        flag(r.requiresShipping).alias("requires_shipping"),
        F.lit(None).cast("string").alias("fulfillment_status"),
    )


def applied_value(value_map: Column) -> tuple[Column, Column]:
    """Decode an applied discount's ``value`` object -> (value, value_type).

    The amount wins when present and not empty, else the percentage; the type is ``percentage``
    exactly when that key exists, otherwise ``fixed_amount`` (even for an empty object).
    """
    amt = F.try_element_at(value_map, F.lit("amount"))
    pct = F.try_element_at(value_map, F.lit("percentage"))
    value = F.when(amt.isNotNull() & (amt != ""), amount(amt)).otherwise(amount(pct))
    is_pct = F.coalesce(F.map_contains_key(value_map, F.lit("percentage")), F.lit(False))
    value_type = F.when(is_pct, F.lit("percentage")).otherwise(F.lit("fixed_amount"))
    return value, value_type


def bulk_discounts(records: DataFrame) -> DataFrame:
    """Discount-application child lines joined to their order, value and type decoded."""
    r = F.col("rec")
    value, value_type = applied_value(r.value)
    return _join_to_orders(records, "discount").select(
        "export_id",
        "line_no",
        "order_id",
        "order_name",
        "order_created_at",
        r["__typename"].alias("discount_type"),
        r.code.alias("code"),
        r.title.alias("title"),
        value.alias("value"),
        value_type.alias("value_type"),
        r.allocationMethod.alias("allocation_method"),
        r.targetType.alias("target_type"),
        r.targetSelection.alias("target_selection"),
    )


def bulk_refunds(lines: DataFrame) -> DataFrame:
    """Refund export lines -> one row per refund line under a refund under an order.

    A parentless line is an order, a line whose parent is an order is a refund, and a line whose
    parent is a refund is a refund line. Orders and refunds are de-duplicated by id (copies count
    once); refund-line copies repeat their row.
    """
    return refunds_from_records(bulk_records(lines, schemas.BULK_REFUNDS))


def exported_refunds(lines: DataFrame) -> DataFrame:
    """``refund_id, exported_at`` of every refund in the export, with or without refund lines, and
    when it was first exported."""
    recs = bulk_records(lines, "id string, __parentId string")
    r = F.col("rec")
    parents = recs.filter(is_root()).select("export_id", r.id.alias("parent")).distinct()
    return recs.filter(~is_root()).select("export_id", "exported_at", r.id.alias("id"), r["__parentId"].alias("parent")).join(
        parents, ["export_id", "parent"], "left_semi").groupBy(entity_id("id").alias("refund_id")).agg(F.min("exported_at").alias("exported_at"))


def _first_by_line(df: DataFrame, keys: list[str], payload: list[str]) -> DataFrame:
    """One row per key: the payload of the lowest line number (copies are identical)."""
    packed = F.min(F.struct("line_no", *payload)).alias("p")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"p.{c}").alias(c) for c in payload])


def refunds_from_records(recs: DataFrame) -> DataFrame:
    r = F.col("rec")
    orders = _first_by_line(
        recs.filter(is_root()).select("export_id", "line_no", r.id.alias("order_gid"), r["name"].alias("order_name")),
        ["export_id", "order_gid"],
        ["order_name"],
    )
    children = recs.filter(~is_root())
    refunds = _first_by_line(
        children.select(
            "export_id",
            "line_no",
            r.id.alias("refund_gid"),
            r["__parentId"].alias("order_gid"),
            r.createdAt.alias("refund_created_at"),
            r.note.alias("refund_note"),
        ).filter(F.col("refund_gid").isNotNull()),
        ["export_id", "refund_gid"],
        ["order_gid", "refund_created_at", "refund_note"],
    ).join(orders, ["export_id", "order_gid"], "inner")
    lines = children.select(
        "export_id",
        r["__parentId"].alias("refund_gid"),
        r.id.alias("refund_line_gid"),
        r.lineItem.id.alias("line_item_gid"),
        r.quantity.alias("quantity"),
        r.restockType.alias("restock_type"),
        r.subtotalSet.shopMoney.amount.alias("subtotal"),
        r.totalTaxSet.shopMoney.amount.alias("total_tax"),
    )
    joined = lines.join(refunds, ["export_id", "refund_gid"], "inner")
    return joined.select(
        entity_id("refund_gid").alias("refund_id"),
        entity_id("order_gid").alias("order_id"),
        F.col("order_name"),
        instant("refund_created_at").alias("created_at"),
        F.col("refund_note").alias("note"),
        entity_id("refund_line_gid").alias("refund_line_item_id"),
        entity_id("line_item_gid").alias("line_item_id"),
        F.lit(None).cast("string").alias("product_id"),
        F.lit(None).cast("string").alias("variant_id"),
        F.lit(None).cast("string").alias("sku"),
        whole("quantity").alias("quantity"),
        F.col("restock_type"),
        amount("subtotal").alias("subtotal"),
        amount("total_tax").alias("total_tax"),
    )


# ---------------------------------------------------------------- API documents

REST_ADDRESS_FIELDS = ("first_name", "last_name", "address1", "city", "province", "province_code", "country", "country_code", "zip")


def parse_order_pages(pages: DataFrame, fields: set[str] | None = None) -> DataFrame:
    """Order page rows -> ``(fetched_at, page_no, item_no, o)`` with ``o`` the parsed document;
    ``fields`` limits the parsed top-level fields."""
    keep = [c for c in ("fetched_at", "page_no", "item_no", "run_at") if c in pages.columns]
    return pages.select(*keep, parse_doc(pages, schemas.pruned(schemas.REST_ORDER, fields)).alias("o"))


# Input field each orders column reads, per feed (address columns read the address object).
REST_ORDER_FIELDS = {
    "order_id": "id", "order_name": "name", "customer_id": "customer", "customer_email": "customer",
    "customer_accepts_marketing": "buyer_accepts_marketing", "client_ip": "browser_ip",
    "total_shipping_price": "total_shipping_price_set",
}
BULK_ORDER_FIELDS = {
    "order_id": "id", "order_name": "name", "order_number": "number", "confirmation_number": "confirmationNumber",
    "created_at": "createdAt", "updated_at": "updatedAt", "processed_at": "processedAt",
    "cancelled_at": "cancelledAt", "closed_at": "closedAt", "financial_status": "displayFinancialStatus",
    "fulfillment_status": "displayFulfillmentStatus", "cancel_reason": "cancelReason", "currency": "currencyCode",
    "presentment_currency": "presentmentCurrencyCode", "total_shipping_price": "totalShippingPriceSet",
    "total_weight": "totalWeight", "customer_id": "customer", "customer_email": "customer", "contact_email": "email",
    "customer_locale": "customerLocale", "customer_accepts_marketing": "customerAcceptsMarketing",
    "source_name": "sourceName", "tags": "tags", "note": "note", "test": "test",
    "landing_site": "registeredSourceUrl", "client_ip": "clientIp", "payment_gateway_names": "paymentGatewayNames",
    "referring_site": None, "cart_token": None,
}


def rest_fields_for(columns: list[str]) -> set[str]:
    """Top-level document fields that the given orders columns read."""
    out = set()
    for c in columns:
        if c.startswith("billing_"):
            out.add("billing_address")
        elif c.startswith("shipping_"):
            out.add("shipping_address")
        else:
            out.add(REST_ORDER_FIELDS.get(c, c))
    return out


def bulk_fields_for(columns: list[str]) -> set[str]:
    """Top-level export-line fields that the given orders columns read."""
    out = set()
    for c in columns:
        if c.startswith("billing_"):
            out.add("billingAddress")
        elif c.startswith("shipping_"):
            out.add("shippingAddress")
        elif c in ORDER_MONEY:
            out.add(ORDER_MONEY[c][0])
        elif BULK_ORDER_FIELDS.get(c) is not None:
            out.add(BULK_ORDER_FIELDS[c])
    return out


def rest_orders(docs: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Parsed order documents -> orders rows (one per document); ``columns`` limits the output."""
    o = F.col("o")
    cols = [
        ("order_id", entity_id(o.id)),
        ("order_name", o["name"]),
        ("order_number", whole(o.order_number)),
        ("confirmation_number", o.confirmation_number),
        ("created_at", instant(o.created_at)),
        ("updated_at", instant(o.updated_at)),
        ("processed_at", instant(o.processed_at)),
        ("cancelled_at", instant(o.cancelled_at)),
        ("closed_at", instant(o.closed_at)),
        ("financial_status", o.financial_status),
        ("fulfillment_status", o.fulfillment_status),
        ("cancel_reason", o.cancel_reason),
        ("currency", o.currency),
        ("presentment_currency", o.presentment_currency),
    ]
    cols += [(name, amount(o[rest])) for name, (_, rest) in ORDER_MONEY.items()]
    cols += [
        ("total_shipping_price", amount(o.total_shipping_price_set.shop_money.amount)),
        ("total_weight", whole(o.total_weight)),
        ("customer_id", entity_id(o.customer.id)),
        ("customer_email", o.customer.email),
        ("contact_email", o.contact_email),
        ("customer_locale", o.customer_locale),
        ("customer_accepts_marketing", flag(o.buyer_accepts_marketing)),
        ("source_name", o.source_name),
        ("tags", o.tags),
        ("note", o.note),
        ("test", flag(o.test)),
        ("landing_site", o.landing_site),
        ("client_ip", o.browser_ip),
        ("payment_gateway_names", json_list(o.payment_gateway_names)),
        ("referring_site", o.referring_site),
        ("cart_token", o.cart_token),
    ]
    cols += [(f"billing_{f}", o.billing_address[f]) for f in REST_ADDRESS_FIELDS]
    cols += [("billing_phone", o.billing_address.phone)]
    cols += [(f"shipping_{f}", o.shipping_address[f]) for f in REST_ADDRESS_FIELDS]
    cols += [
        ("shipping_latitude", amount(o.shipping_address.latitude)),
        ("shipping_longitude", amount(o.shipping_address.longitude)),
    ]
    return docs.select(*_extra(docs), *_pick(cols, columns))


def _order_header(o: Column) -> list[Column]:
    return [
        entity_id(o.id).alias("order_id"),
        o["name"].alias("order_name"),
        instant(o.created_at).alias("order_created_at"),
    ]


def _extra(docs: DataFrame) -> list[str]:
    """Columns riding along with the parsed document (landing keys, run time)."""
    return [c for c in docs.columns if c != "o"]


def rest_line_items(docs: DataFrame) -> DataFrame:
    """One row per element of ``line_items``; a null or empty list gives none."""
    o = F.col("o")
    li = F.col("li")
    exploded = docs.select(*_extra(docs), *_order_header(o), F.explode(o.line_items).alias("li"))
    return exploded.select(
        *_extra(docs),
        entity_id(li.id).alias("line_item_id"),
        "order_id",
        "order_name",
        "order_created_at",
        entity_id(li.product_id).alias("product_id"),
        entity_id(li.variant_id).alias("variant_id"),
        li.sku.alias("sku"),
        li.title.alias("title"),
        li.variant_title.alias("variant_title"),
        li["name"].alias("name"),
        li.vendor.alias("vendor"),
        whole(li.quantity).alias("quantity"),
        amount(li.price).alias("price"),
        amount(li.total_discount).alias("total_discount"),
        flag(li.gift_card).alias("gift_card"),
        flag(li.taxable).alias("taxable"),
        flag(li.requires_shipping).alias("requires_shipping"),
        li.fulfillment_status.alias("fulfillment_status"),
    )


def rest_discounts(docs: DataFrame) -> DataFrame:
    """One row per element of ``discount_applications``; the value type is copied, not derived."""
    o = F.col("o")
    d = F.col("d")
    exploded = docs.select(*_extra(docs), *_order_header(o), F.explode(o.discount_applications).alias("d"))
    return exploded.select(
        *_extra(docs),
        "order_id",
        "order_name",
        "order_created_at",
        d.type.alias("discount_type"),
        d.code.alias("code"),
        d.title.alias("title"),
        amount(d.value).alias("value"),
        d.value_type.alias("value_type"),
        d.allocation_method.alias("allocation_method"),
        d.target_type.alias("target_type"),
        d.target_selection.alias("target_selection"),
    )


def rest_refunds(docs: DataFrame) -> DataFrame:
    """One row per refund line of every refund; a refund with no lines gives none.

    ``line_item_id`` prefers the nested ``line_item.id`` unless that is null or 0.
    """
    o = F.col("o")
    rf = F.col("rf")
    rl = F.col("rl")
    refunds = docs.select(
        *_extra(docs), entity_id(o.id).alias("order_id"), o["name"].alias("order_name"), F.explode(o.refunds).alias("rf")
    )
    lines = refunds.select(
        *_extra(docs), "order_id", "order_name", rf.id.alias("rid"), rf.created_at.alias("rcreated"),
        rf.note.alias("rnote"), F.explode(rf.refund_line_items).alias("rl"),
    )
    nested = rl.line_item.id
    nested_ok = nested.isNotNull() & (nested.try_cast("decimal(38,0)") != F.lit(0))
    return lines.select(
        *_extra(docs),
        entity_id("rid").alias("refund_id"),
        "order_id",
        "order_name",
        instant("rcreated").alias("created_at"),
        F.col("rnote").alias("note"),
        entity_id(rl.id).alias("refund_line_item_id"),
        F.when(nested_ok, entity_id(nested)).otherwise(entity_id(rl.line_item_id)).alias("line_item_id"),
        entity_id(rl.line_item.product_id).alias("product_id"),
        entity_id(rl.line_item.variant_id).alias("variant_id"),
        rl.line_item.sku.alias("sku"),
        whole(rl.quantity).alias("quantity"),
        rl.restock_type.alias("restock_type"),
        amount(rl.subtotal).alias("subtotal"),
        amount(rl.total_tax).alias("total_tax"),
    )


def order_tables_from_docs(docs: DataFrame) -> dict[str, DataFrame]:
    """The four order tables from parsed order documents, conformed to their schemas."""
    return {
        "orders": tables.conform(rest_orders(docs), tables.ORDERS),
        "line_items": tables.conform(rest_line_items(docs), tables.LINE_ITEMS),
        "discounts": tables.conform(rest_discounts(docs), tables.DISCOUNTS),
        "refunds": tables.conform(rest_refunds(docs), tables.REFUNDS),
    }
