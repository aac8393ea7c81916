"""Skew-safe sequence and rank helpers against plain Python on a hot key spread over many days."""

import datetime as dt
import random

from storeflow.functions.sequences import global_rank, neighbours


def test_neighbours_match_sorted_sequences(spark):
    rng = random.Random(5)
    base = dt.datetime(2026, 1, 1)
    rows = []
    for i in range(600):
        key = "hot" if i % 3 else f"k{i % 7}"
        when = base + dt.timedelta(hours=rng.randrange(0, 24 * 20))
        rows.append((key, f"o{i:04d}", when))
    rows.append(("hot", "o9999", rows[1][2]))  # a tie in time, broken by id
    df = spark.createDataFrame(rows, "key string, oid string, ts timestamp")
    got = {r.oid: (r.prev_oid, r.next_oid, r.prior_rows)
           for r in neighbours(df, "key", "ts", "oid", ["oid", "ts"]).collect()}
    want = {}
    for key in {r[0] for r in rows}:
        seq = sorted((r for r in rows if r[0] == key), key=lambda r: (r[2], r[1]))
        for i, r in enumerate(seq):
            want[r[1]] = (seq[i - 1][1] if i else None, seq[i + 1][1] if i + 1 < len(seq) else None, i)
    assert got == want


def test_global_rank_is_sql_rank(spark):
    values = [5, 3, 3, None, 9, 5, 5, 1, None]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, v int").repartition(3)
    got = {r.id: r.rk for r in global_rank(df, "v", "rk").collect()}
    ordered = sorted(values, key=lambda v: (v is not None, v))
    first = {}
    for i, v in enumerate(ordered):
        first.setdefault(v, i + 1)
    assert got == {i: first[v] for i, v in enumerate(values)}
