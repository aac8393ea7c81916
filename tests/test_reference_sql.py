"""Reports against their DuckDB reference SQL over the same landed tables."""

import duckdb
import pytest

from storeflow.plans import history, quality
from storeflow.plans.reference_sql import NAMES, reference_sql
from storeflow.sources.landing import EXPORT_TABLES, PAGE_TABLES

QUERIES = {"orphan_child_lines": quality.orphan_child_lines, "high_water_mark": history.high_water_mark}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql(spark, data_root, folder, name):
    landed = f"{data_root}/{folder}"
    con = duckdb.connect()
    for table in EXPORT_TABLES + PAGE_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{landed}/{table}.parquet')")
    want = sorted(tuple(r) for r in con.execute(reference_sql(name)).fetchall())
    got = sorted(tuple(r) for r in QUERIES[name](spark, landed).collect())
    assert got == want
