"""Join helpers that decide broadcasts from measured sizes.

Without table statistics the planner estimates a join's output as the
product of its inputs, so a small per-recipe table computed by a join and an
aggregate looks huge and the fact table gets shuffled to meet it. Here the
small side is counted first (one number reaches the driver) and broadcast
only when it has at most ``max_rows`` rows; above that the join stays a
shuffle join, and adaptive execution splits skewed keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# About 50 MB for the narrow lookup tables joined here (a name and a decimal).
BROADCAST_MAX_ROWS = 500_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, otherwise: str | None = None) -> DataFrame:
    """``df`` marked for broadcast when its row count is at most ``max_rows``, else as is or with the hint ``otherwise``."""
    if df.isStreaming:
        return df
    small = df.limit(max_rows + 1).count() <= max_rows
    return F.broadcast(df) if small else df.hint(otherwise) if otherwise else df
