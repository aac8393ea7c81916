"""Small landed tables for tests."""

import json

EXPORT_DDL = "export_id bigint, exported_at timestamp, line_no bigint, line string"
PAGE_DDL = "fetched_at timestamp, page_no bigint, item_no int, doc string"
TXN_DDL = "fetched_at timestamp, order_id bigint, doc string"


def land(spark, folder, table, rows):
    """Write a small landed table. Export rows: (export_id, exported_at, line_no, obj_or_text);
    page rows: (fetched_at, page_no, item_no, obj); transaction rows: (fetched_at, order_id, obj)."""
    def text(v):
        return v if isinstance(v, str) else json.dumps(v)

    if table.endswith("export_lines"):
        data, ddl = [(a, b, c, text(d)) for a, b, c, d in rows], EXPORT_DDL
    elif table == "transaction_pages":
        data, ddl = [(a, b, text(c)) for a, b, c in rows], TXN_DDL
    else:
        data, ddl = [(a, b, c, text(d)) for a, b, c, d in rows], PAGE_DDL
    spark.createDataFrame(data, ddl).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{table}.parquet")
