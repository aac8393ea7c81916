"""Loading batches into the tables of a warehouse folder.

A batch is fitted to its table's schema and written once, into a folder of its own (see
:mod:`storeflow.sources.batches`); backfills, daily runs, catch-up and streams all load this way and
so add to the same tables. ``overwrite`` replaces what was loaded before, ``append`` adds rows with no
de-duplication, and an empty batch leaves the table as it was in either mode.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from storeflow.operators import tables
from storeflow.sources import batches

REPORT_SCHEMA = "table_name string, batch_rows bigint, table_rows bigint"
MODES = ("overwrite", "append")


def table_path(warehouse: str, table: str) -> str:
    return f"{warehouse.rstrip('/')}/{table}"


def table_rows(spark: SparkSession, warehouse: str, table: str) -> int:
    """Rows in a loaded table, 0 before its first load."""
    return sum(batch.rows for batch in batches.current(spark, table_path(warehouse, table)))


def load(spark: SparkSession, batch: DataFrame, warehouse: str, table: str, mode: str, load_id: str | None = None) -> tuple[str, int, int]:
    """Load one batch into one table; returns ``(table_name, batch_rows, table_rows)``.

    A load with the ``load_id`` of an earlier one changes nothing and reports that one's rows.
    """
    if mode not in MODES:
        raise ValueError(f"unknown load mode {mode!r}")
    conformed = tables.conform(batch, tables.SCHEMAS[table])
    written = batches.write(conformed, table_path(warehouse, table), load_id or uuid.uuid4().hex, replace=mode == "overwrite")
    return table, written.rows, table_rows(spark, warehouse, table)


def report(spark: SparkSession, rows: list[tuple[str, int, int]]) -> DataFrame:
    """Load report: one row per table with batch and table row counts."""
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def read_table(spark: SparkSession, warehouse: str, table: str) -> DataFrame:
    return batches.read(spark, table_path(warehouse, table), tables.struct_type(tables.SCHEMAS[table]))
