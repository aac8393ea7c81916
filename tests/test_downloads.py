"""Raw download files. All records are made up for the tests."""

import json
import os

import pytest
from storeflow.sources import downloads


def put(folder, table, at, number, text):
    path = f"{folder}/{table}/landed_at={at}/file_no={number}"
    os.makedirs(path)
    with open(f"{path}/download.json", "w", newline="") as file:
        file.write(text)


def rows(frame):
    return sorted((str(r.landed_at), r.file_no, r.position, r.record) for r in frame.collect())


def test_lines_are_numbered_across_blocks(spark, scratch):
    lines = [json.dumps({"id": f"gid://shop/Order/{n}", "note": "a b\rc"}, ensure_ascii=False) if n % 7 else "" for n in range(500)]
    put(scratch, "order_export_lines", "2025-11-01 00%3A00%3A00", 1, "\n".join(lines) + "\n")
    put(scratch, "order_export_lines", "2025-11-02 14%3A00%3A00", 2, "{}\n")
    size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        found = rows(downloads.export_lines(spark, scratch, "order_export_lines"))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
    assert found == [("2025-11-01 00:00:00", 1, n, line) for n, line in enumerate(lines)] + [("2025-11-02 14:00:00", 2, 0, "{}")]


def test_lines_are_numbered_where_they_are_read(spark, scratch):
    put(scratch, "order_export_lines", "2025-11-01 00%3A00%3A00", 1, "{}\n\n{}\n")
    lines = downloads.export_lines(spark, scratch, "order_export_lines")
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
    assert sorted(r.position for r in lines.collect()) == [0, 1, 2]


def test_pages_are_taken_apart(spark, scratch):
    docs = [{"id": 7, "name": "a, b", "lines": [{"price": "1.50"}]}, {"id": 8, "name": None}]
    for number, text in enumerate([json.dumps({"orders": docs}), json.dumps({"orders": docs}, indent=2), '{"orders": []}', '{"orders": null}', "{}"]):
        put(scratch, "order_pages", "2025-11-01 00%3A00%3A00", number, text)
    found = rows(downloads.page_documents(spark, scratch, "order_pages"))
    assert [(n, p, json.loads(r)) for _, n, p, r in found] == [(n, p, docs[p]) for n in (0, 1) for p in (0, 1)]


@pytest.mark.parametrize("text", ['{"orders": [{"id": 7}', '{"orders": []} junk', "[]"])
def test_malformed_page_fails(spark, scratch, text):
    put(scratch, "order_pages", "2025-11-01 00%3A00%3A00", 1, text)
    with pytest.raises(Exception, match="(?i)malformed"):
        downloads.page_documents(spark, scratch, "order_pages").collect()
