"""Column rules shared by the bulk and API builders.

Every function returns a Column built from built-in expressions, so whole-stage code generation
keeps the work inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def entity_id(c: Column | str) -> Column:
    """Global id text ``gid://shop/Kind/123`` or an integer id -> ``"123"``; null or empty -> null."""
    text = _col(c).cast("string")
    return F.substring_index(F.nullif(text, F.lit("")), "/", -1)


def amount(c: Column | str) -> Column:
    """Numeric text (or a number) -> double; missing or unparseable -> null."""
    return _col(c).cast("string").try_cast("double")


def whole(c: Column | str) -> Column:
    """Integer text -> bigint; missing or unparseable -> null."""
    return _col(c).cast("string").try_cast("bigint")


def flag(c: Column | str) -> Column:
    """JSON boolean read as text -> boolean."""
    return _col(c).try_cast("boolean")


def instant(c: Column | str) -> Column:
    """ISO-8601 text with an offset -> UTC instant. Unparseable text fails the job.

    The failure is raised explicitly so it holds whatever the session's ANSI setting is.
    """
    text = _col(c)
    parsed = lenient_instant(text)
    return F.when(text.isNull(), F.lit(None).cast("timestamp")).otherwise(
        F.coalesce(parsed, F.raise_error(F.concat(F.lit("unparseable timestamp: "), text)).cast("timestamp"))
    )


def lenient_instant(c: Column | str) -> Column:
    """ISO-8601 text -> UTC instant; unparseable -> null (for reports over dirty input). A time
    without a full date is unparseable: a cast alone would take it for today."""
    text = _col(c)
    return F.when(text.rlike(r"^\s*\d{4}-\d{2}-\d{2}"), text.try_cast("timestamp"))


def json_list(c: Column | str) -> Column:
    """A list -> compact JSON array text; a null list -> ``[]``."""
    return F.to_json(F.coalesce(_col(c), F.array().cast("array<string>")))


def status(c: Column | str) -> Column:
    """Status text in lower case, the form both feeds are compared in."""
    return F.lower(_col(c))


def fulfillment(c: Column | str) -> Column:
    """Fulfillment status in lower case; a missing status means the order is unfulfilled."""
    return F.coalesce(F.lower(_col(c)), F.lit("unfulfilled"))


def code_key(c: Column | str) -> Column:
    """Discount codes compared ignoring case and surrounding blanks."""
    return F.upper(F.trim(_col(c)))


def utc_month(c: Column | str) -> Column:
    """First day of the UTC calendar month of an instant (session time zone is UTC)."""
    return F.trunc(F.to_date(_col(c)), "month")


def hours_between(end: Column | str, start: Column | str) -> Column:
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(3.6e9)


def days_between(end: Column | str, start: Column | str) -> Column:
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(8.64e10)


def exact_sum(c: Column | str) -> Column:
    """Sum money exactly in decimal, returned as double."""
    return F.sum(_col(c).cast("decimal(38,6)")).cast("double")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
