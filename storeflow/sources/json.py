"""Parsing landed JSON text with fixed read schemas.

Bulk exports are JSONL: every line is one object; children carry ``__parentId``. Whether a key is
present (as opposed to present with null) decides how a line is classified, so bulk records also
carry the list of their top-level keys.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

FAILFAST = {"mode": "FAILFAST"}
#: A field that no document has.
END = "end of text"


def whole_object(text: Column, ddl: str | StructType, options: dict[str, str], required: bool = False) -> Column:
    """A text that is one JSON object and nothing else -> struct; otherwise null, or a failure if
    ``required``. An empty text is null in any case, as filters may run later.

    Spark stops reading at the end of the first value. So the text is read as the first of two elements of
    an array, whose second one is only found in its place if nothing follows the text.
    """
    fields = StructType.fromDDL(ddl) if isinstance(ddl, str) else ddl
    framed = F.from_json(F.concat(F.lit("["), F.nullif(text, F.lit("")), F.lit(f',{{"{END}":1}}]')),
                         ArrayType(StructType([*fields, StructField(END, IntegerType())])), options)

    def one(found: Column) -> Column:
        alone = F.when((F.size(found) == 2) & (found[1][END] == 1) & found[0].isNotNull(), found[0])
        failure = F.raise_error(F.concat(F.lit("malformed JSON: "), text))
        return alone.when(text != "", failure) if required else alone

    # In a lambda the parsed array is a variable, so that it isn't parsed for each use.
    return F.transform(F.array(framed), one)[0]


def bulk_records(lines: DataFrame, ddl: str, *, keep: tuple[str, ...] | None = None) -> DataFrame:
    """Export lines -> ``(export_id, exported_at, line_no, ..., keys, rec)``.

    Empty lines are skipped; a malformed line fails the job.
    """
    if keep is None:
        keep = tuple(c for c in lines.columns if c != "line")
    keys = F.json_object_keys("line")
    # Conditional on the line being non-empty, because filters may be evaluated in any order.
    checked = F.when(
        F.col("line") != "",
        F.coalesce(keys, F.raise_error(F.concat(F.lit("malformed JSON line: "), F.col("line"))).cast("array<string>")),
    )
    return lines.filter(F.col("line") != "").select(
        *keep,
        checked.alias("keys"),
        whole_object(F.col("line"), ddl, FAILFAST, required=True).alias("rec"),
    )


def has_key(key: str) -> Column:
    return F.coalesce(F.array_contains("keys", key), F.lit(False))


def is_root() -> Column:
    return ~has_key("__parentId")


def parse_doc(docs: DataFrame, ddl: str, column: str = "doc") -> Column:
    """One API document -> struct; a malformed document fails the job."""
    return whole_object(F.col(column), ddl, FAILFAST, required=True)


def parse_object(text: Column, ddl: str) -> Column:
    """Strict JSON-object parse: null for text that is anything else, single quotes included."""
    return whole_object(text, ddl, {"allowSingleQuotes": "false", "mode": "PERMISSIVE"})
