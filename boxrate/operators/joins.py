"""Join helpers that broadcast a side only behind a size check.

A dimension is broadcast when its row count is at most ``max_rows``; beyond
that the join is left to Spark's shuffle joins (sort-merge or shuffled hash),
so a dimension that unexpectedly grows degrades to a slower plan instead of
exhausting executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest dimension broadcast to every executor. Rows are narrow (a few ids,
# a date, a rate or a short name), so this stays well under tens of megabytes.
DEFAULT_BROADCAST_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``broadcast(df)`` if it holds at most ``max_rows`` rows, else ``df``.

    The count scans only ``df`` (a small dimension), stopping early once the
    bound is exceeded.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def broadcast_bounded(df: DataFrame) -> DataFrame:
    """Broadcast a side whose size is bounded by construction.

    Callers use this only where the bound is structural, for example ports
    restricted to the 10,000 ids a lane can encode with one row per id.
    """
    return F.broadcast(df)
