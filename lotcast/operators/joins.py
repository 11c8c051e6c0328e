"""Joins against tables whose size is bounded by the schedule rather than the data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Row bound under which a schedule-sized side (one row per tick, file or day) is
# broadcast. Ten years of ten-minute ticks is about 526,000 rows of a few dozen bytes.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when a count proves it has at most ``max_rows`` rows.

    Beyond the bound the plain DataFrame is returned and the planner shuffles both
    sides instead, so an unexpectedly large side never lands whole on every executor.
    """
    return F.broadcast(df) if df.count() <= max_rows else df
