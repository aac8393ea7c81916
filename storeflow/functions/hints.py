"""Join hints applied only behind a size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows up to which a small lookup table (runs, days, partitions) is broadcast to every task.
BROADCAST_ROWS = 100_000


def broadcast_if_small(df: DataFrame, rows: int, limit: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` when its known row count is within ``limit``; otherwise leave the join
    strategy to the planner (a shuffle join)."""
    return F.broadcast(df) if rows <= limit else df
