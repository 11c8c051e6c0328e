"""Day-type flag and time-of-day buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lotcast.schemas import FALLBACK_BUCKET, HOUR_BUCKETS


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def hour_bucket(hour: Column | str, buckets=HOUR_BUCKETS, fallback: str = FALLBACK_BUCKET) -> Column:
    """Name of the bucket holding a clock hour; null, negative or out-of-range hours fall back."""
    hour = _col(hour)
    expr = None
    for first, last, name in buckets:
        cond = hour.between(first, last)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit(fallback))


def bucket_of_hour(hour: int | None, buckets=HOUR_BUCKETS, fallback: str = FALLBACK_BUCKET) -> str:
    """The same rule for one driver-side value."""
    for first, last, name in buckets:
        if hour is not None and first <= hour <= last:
            return name
    return fallback


def hour_of_time(time_text: Column | str) -> Column:
    """Clock hour of an ``HH:mm`` text; null when it does not parse."""
    return F.substring_index(_col(time_text), ":", 1).try_cast("int")


def is_weekday(day: Column | str) -> Column:
    """1 for Monday to Friday (day index 0-4), else 0; null stays null."""
    return (_col(day) < 5).cast("long")
