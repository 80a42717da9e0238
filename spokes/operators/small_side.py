"""Broadcast a join side only behind a proven size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension table (rows) that joins ship whole to every executor.
DEFAULT_MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_MAX_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` when it holds at most ``max_rows`` rows, else ``df``.

    The check reads at most ``max_rows + 1`` rows of the (already narrow)
    side, so it stays cheap even when the side turns out to be large; in
    that case the join falls back to a shuffled sort-merge join.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
