"""Column expressions: local clock fields, buckets, snapshot names and rounding."""

from lotcast.functions.buckets import hour_bucket, hour_of_time, is_weekday
from lotcast.functions.clock import (
    captured_at_from_name,
    local_clock,
    offset_micros,
    snapshot_id,
    snapshot_name,
)

__all__ = [
    "captured_at_from_name",
    "hour_bucket",
    "hour_of_time",
    "is_weekday",
    "local_clock",
    "offset_micros",
    "snapshot_id",
    "snapshot_name",
]
