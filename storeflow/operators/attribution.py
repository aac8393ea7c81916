"""Marketing attribution per order from the order attribute export.

Each order root line carries a list of ``{key, value}`` attributes. The list is pivoted into a map
(null or empty keys dropped; for a repeated key the last value wins, even a null one, and the key
keeps its first position), one attribute holding a JSON context is parsed once, and every output
column takes its attribute unless that is null or empty, falling back to the context.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storeflow.functions.columns import entity_id, instant
from storeflow.sources import schemas
from storeflow.sources.json import bulk_records, has_key, is_root, parse_object

CONTEXT_KEY = "trk_ctx"

# Output column, attribute key it reads, and where the JSON context supplies a fallback
# (None: no fallback, an empty attribute stays empty). Key names are the store's own.
ATTRIBUTION_FIELDS: list[tuple[str, str, str | None]] = [
    ("ctx_id", "ctx_id", "ctx_id"),
    ("ctx_version", "ctx_version", "ctx_version"),
    ("vid", "vid", "vid"),
    ("session_key", "session_key", "session_key"),
    ("session_start", "session_start", "session_start"),
    ("trk_ft_source", "trk_ft_source", "ft.source"),
    ("trk_ft_medium", "trk_ft_medium", "ft.medium"),
    ("trk_ft_campaign", "trk_ft_campaign", "ft.campaign"),
    ("trk_ft_content", "trk_ft_content", "ft.content"),
    ("trk_ft_term", "trk_ft_term", "ft.term"),
    ("trk_ft_id", "trk_ft_id", "ft.id"),
    ("trk_ft_ad_id", "trk_ft_ad_id", "ft.ad_id"),
    ("trk_lt_source", "trk_lt_source", "lt.source"),
    ("trk_lt_medium", "trk_lt_medium", "lt.medium"),
    ("trk_lt_campaign", "trk_lt_campaign", "lt.campaign"),
    ("trk_lt_content", "trk_lt_content", "lt.content"),
    ("trk_lt_term", "trk_lt_term", "lt.term"),
    ("trk_lt_id", "trk_lt_id", "lt.id"),
    ("trk_lt_ad_id", "trk_lt_ad_id", "lt.ad_id"),
    ("trk_fbclid", "trk_fbclid", "click.fbclid"),
    ("trk_ga_cid", "trk_ga_cid", "ga.cid"),
    ("trk_ga_sid", "trk_ga_sid", "ga.sid"),
    ("trk_ga_sn", "trk_ga_sn", "ga.sn"),
    ("trk_session_landing_page", "trk_session_landing_page", "trk_session_landing_page"),
    ("trk_session_referrer_host", "trk_session_referrer_host", "trk_session_referrer_host"),
    ("edge_delivery_visitor_id", "edge_delivery_visitor_id", None),
    ("edge_delivery_session_id", "edge_delivery_session_id", None),
    ("edge_delivery_experiment_id", "edge_delivery_experiment_id", None),
    ("rpt_utm_source", "_rpt_utm_source", None),
    ("rpt_utm_medium", "_rpt_utm_medium", None),
    ("rpt_utm_campaign", "_rpt_utm_campaign", None),
    ("rpt_utm_content", "_rpt_utm_content", None),
    ("rpt_utm_term", "_rpt_utm_term", None),
    ("rpt_utm_id", "_rpt_utm_id", None),
]


def attribute_map(attrs: Column) -> Column:
    """``[{key, value}]`` -> map: null/empty keys dropped, last value per key, first-seen key order."""
    kept = F.filter(attrs, lambda a: a["key"].isNotNull() & (a["key"] != ""))
    keys = F.array_distinct(F.transform(kept, lambda a: a["key"]))
    entries = F.transform(
        keys,
        lambda k: F.struct(
            k.alias("key"),
            F.element_at(F.filter(kept, lambda a: a["key"] == k), -1)["value"].alias("value"),
        ),
    )
    return F.map_from_entries(F.coalesce(entries, F.array().cast("array<struct<key:string,value:string>>")))


def context_usable(raw: Column, ctx: Column) -> Column:
    """The context attribute is present, not empty and a JSON object."""
    return raw.isNotNull() & (raw != "") & ctx.isNotNull()


def attribution_rows(records: DataFrame, mapping: list[tuple[str, str, str | None]] = ATTRIBUTION_FIELDS) -> DataFrame:
    """Parsed attribute records (``rec`` column) -> one attribution row per order root line."""
    r = F.col("rec")
    roots = records.filter(is_root() & has_key("name"))
    keep = [c for c in ("run_at", "export_id", "exported_at", "line_no") if c in roots.columns]
    stage1 = roots.select(
        *keep,
        entity_id(r.id).alias("order_id"),
        r["name"].alias("order_name"),
        instant(r.createdAt).alias("created_at"),
        attribute_map(r.customAttributes).alias("attrs"),
    )
    # The context is parsed once, in its own projection, then read by every fallback column.
    stage2 = stage1.withColumn("raw_ctx", F.try_element_at("attrs", F.lit(CONTEXT_KEY))).withColumn(
        "ctx", parse_object(F.col("raw_ctx"), schemas.ATTRIBUTION_CONTEXT)
    )
    usable = context_usable(F.col("raw_ctx"), F.col("ctx"))
    cols = [F.col("raw_ctx").alias(CONTEXT_KEY)]
    for column, key, fallback in mapping:
        attr = F.try_element_at("attrs", F.lit(key))
        if fallback is None:
            cols.append(attr.alias(column))
        else:
            ctx_value = F.when(usable, _path(F.col("ctx"), fallback))
            cols.append(F.coalesce(F.nullif(attr, F.lit("")), ctx_value).alias(column))
    raw_attributes = F.when(F.size("attrs") > 0, F.to_json("attrs")).alias("raw_attributes")
    return stage2.select(*keep, "order_id", "order_name", "created_at", *cols, raw_attributes)


def order_attributes(lines: DataFrame, mapping: list[tuple[str, str, str | None]] = ATTRIBUTION_FIELDS) -> DataFrame:
    """Attribute export lines -> order attribution rows (orders without attributes included)."""
    return attribution_rows(bulk_records(lines, schemas.BULK_ATTRIBUTES, keep=_line_keys(lines)), mapping)


def context_problems(lines: DataFrame) -> DataFrame:
    """Per attribute root line, the context attribute text and how it fails to be a JSON object:
    ``truncated`` when it does not parse at all, ``not_object`` when it is another JSON value."""
    recs = bulk_records(lines, schemas.BULK_ATTRIBUTES, keep=_line_keys(lines))
    r = F.col("rec")
    roots = recs.filter(is_root() & has_key("name")).select(
        *_line_keys(lines), entity_id(r.id).alias("order_id"),
        F.try_element_at(attribute_map(r.customAttributes), F.lit(CONTEXT_KEY)).alias("ctx_text"),
    )
    parsed = parse_object(F.col("ctx_text"), schemas.ATTRIBUTION_CONTEXT)
    bad = F.col("ctx_text").isNotNull() & (F.col("ctx_text") != "") & parsed.isNull()
    kind = F.when(F.try_parse_json("ctx_text").isNull(), F.lit("truncated")).otherwise(F.lit("not_object"))
    return roots.filter(bad).withColumn("kind", kind)


def _line_keys(lines: DataFrame) -> tuple[str, ...]:
    return tuple(c for c in ("run_at", "export_id", "exported_at", "line_no") if c in lines.columns)


def _path(c: Column, dotted: str) -> Column:
    for part in dotted.split("."):
        c = c[part]
    return c
