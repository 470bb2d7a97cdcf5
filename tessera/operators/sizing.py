"""Broadcasts and partitions behind a checked size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dictionary (in rows) that a job broadcasts explicitly.
MAX_BROADCAST_ROWS = 100_000
# Rows of one partition where a task sorts or groups all of them in memory.
PARTITION_ROWS = 300_000


def broadcast_if_small(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast when ``df`` has at most ``max_rows`` rows; otherwise return it
    unchanged and let the planner choose a shuffle join. Counting costs one small job and
    is meant for dictionaries and grids, not for fact tables."""
    rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if rows <= max_rows else df


def spread(df: DataFrame, *keys: str, stored: DataFrame | None = None, rows: int = PARTITION_ROWS) -> DataFrame:
    """``df`` hash-partitioned on ``keys``, with about ``rows`` rows in each partition if it is large.

    Adaptive execution joins partitions by their compressed bytes. Rows of keys and amounts compress so well that
    such a partition can take gigabytes once a task groups it; a number given to ``repartition`` is kept.
    The rows counted are those of ``stored``, a table of about as many rows (by default ``df``): files know their counts."""
    spark = df.sparkSession
    needed = -(-(df if stored is None else stored).count() // rows)
    if needed <= spark.sparkContext.defaultParallelism:
        return df.repartition(*keys)
    # With fewer partitions than other shuffles have, a join would deal the rows out again.
    return df.repartition(max(needed, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys)
