"""Small hand-made readings with known answers. All values are invented."""

from __future__ import annotations

import datetime as dt


from lotcast.functions import snapshot_id, snapshot_name
from lotcast.operators.readings import clean_readings, derive_calendar
from lotcast.schemas import READING_SCHEMA

UTC = dt.timezone.utc
LOCAL = dt.timezone(dt.timedelta(hours=8))

# CarParkID, Area, Development, Location, AvailableLots, LotType, Agency, Date, Day, Time
GOLDEN_READINGS = [
    ("001", "North", "Alpha Mall", "p1", 10, "C", "LTA", "2024-01-04", 3, "07:00"),
    ("001", "North", "Alpha Mall", "p1", 20, "C", "LTA", "2024-01-04", 3, "09:00"),
    ("001", "North", "Alpha Mall", "p1", 30, "C", "LTA", "2024-01-04", 3, "11:50"),
    ("001", "North", "Alpha Mall", "p1", 41, "C", "LTA", "2024-01-05", 4, "08:00"),
    ("002", "North", "Alpha Mall", "p2", 60, "C", "LTA", "2024-01-05", 4, "08:00"),
    ("H7", None, 'Blk "7", East', "p3", 12, "C", "HDB", "2024-01-05", 4, "08:00"),
    ("001", "North", "Alpha Mall", "p1", 5, "C", "LTA", "2024-01-05", 4, "12:00"),
    ("001", "North", "Alpha Mall", "p1", 90, "C", "LTA", "2024-01-06", 5, "08:00"),
    ("001", "North", "Alpha Mall", "p1", 70, "C", "LTA", "2024-01-08", 0, "06:50"),
    ("001", "North", "Alpha Mall", "p1", 30, "C", "LTA", "2024-01-08", 0, "09:00"),
    ("002", "North", "Alpha Mall", "p2", None, "C", "LTA", "2024-01-08", 0, "09:00"),
    ("001", "North", "Alpha Mall", "p1", 35, "C", "LTA", "2024-01-08", 0, "09:10"),
    ("002", "North", "Alpha Mall", "p2", 50, "C", "LTA", "2024-01-08", 0, "09:10"),
    ("H7", None, 'Blk "7", East', "p3", 8, "C", "HDB", "2024-01-08", 0, "09:10"),
    ("U9", "South", "Gamma Yard", "p4", 0, "Y", "URA", "2024-01-08", 0, "09:10"),
]

# Monday 2024-01-08 09:10 local: the morning bucket is being scored.
GOLDEN_AS_OF = dt.datetime(2024, 1, 8, 9, 10, tzinfo=LOCAL)


def local_instant(date: str, time: str) -> dt.datetime:
    return dt.datetime.fromisoformat(f"{date}T{time}:00").replace(tzinfo=LOCAL).astimezone(UTC)


def readings_frame(spark, rows=GOLDEN_READINGS):
    """Readings with each (Date, Time) captured as one snapshot at that local time."""
    df = spark.createDataFrame(rows, READING_SCHEMA)
    stamps = spark.createDataFrame(
        sorted({(r[7], r[9], local_instant(r[7], r[9])) for r in rows}), "Date string, Time string, captured_at timestamp"
    )
    df = df.join(stamps, ["Date", "Time"])
    return df.withColumns(
        {
            "snapshot_id": snapshot_id("captured_at"),
            "snapshot_file": snapshot_name("captured_at"),
        }
    )


def final_frame(spark, rows=GOLDEN_READINGS):
    return derive_calendar(clean_readings(readings_frame(spark, rows)))
