"""From landed snapshot rows to the typed, cleaned reading history.

``snapshot_history`` keeps the rows of files the manifest lists with the declared
header, read by position, and tags each with its capture instant. ``final_readings``
then trims and fills the categoricals and adds the day type and time-of-day bucket.
No row is dropped by cleaning, and repeated rows are kept: each is a reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotcast.functions import captured_at_from_name, hour_bucket, hour_of_time, is_weekday, snapshot_id
from lotcast.operators.joins import broadcast_if_small
from lotcast.schemas import CATEGORICAL_COLUMNS, DECLARED_HEADER, LOCAL_OFFSET, READING_COLUMNS, UNKNOWN


def manifest_snapshots(snapshot_files: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    """One row per listed file with its capture instant, snapshot id and header check."""
    return snapshot_files.select(
        F.col("object_name").alias("snapshot_file"),
        F.col("tick_at"),
        F.col("try_number"),
        F.col("landed_at"),
        F.col("header"),
        captured_at_from_name("object_name", offset).alias("captured_at"),
    ).select(
        "*",
        snapshot_id("captured_at").alias("snapshot_id"),
        (F.col("header") == F.lit(DECLARED_HEADER)).alias("header_ok"),
    )


def snapshot_history(lot_readings: DataFrame, snapshot_files: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    """Rows of every landed file whose manifest header is the declared one.

    A file whose header is in another order carries its values under the wrong names
    when read by position, and a file the manifest lacks has no known header, so both
    are left out. The manifest grows with ticks, not with car parks; it is broadcast
    when a count shows it is small.
    """
    listed = manifest_snapshots(snapshot_files, offset).where("header_ok").select(
        "snapshot_file", "snapshot_id", "captured_at"
    )
    rows = lot_readings.select("snapshot_file", *READING_COLUMNS)
    return rows.join(broadcast_if_small(listed), "snapshot_file", "inner").select(
        "snapshot_file", "snapshot_id", "captured_at", *READING_COLUMNS
    )


def clean_readings(readings: DataFrame, columns=CATEGORICAL_COLUMNS, unknown: str = UNKNOWN) -> DataFrame:
    """Trim the categoricals; a null, empty or blank value becomes ``unknown``.

    Case and inner spacing are kept: ``KELVARA`` and ``Kelvara`` stay different levels.
    """
    return readings.withColumns({c: F.coalesce(F.nullif(F.trim(F.col(c)), F.lit("")), F.lit(unknown)) for c in columns})


def derive_calendar(readings: DataFrame) -> DataFrame:
    """Add ``IsWeekDay`` from the stamped weekday and ``Hour`` from the stamped time."""
    return readings.withColumns(
        {
            "IsWeekDay": is_weekday("Day"),
            "Hour": hour_bucket(hour_of_time("Time")),
        }
    )


def final_readings(lot_readings: DataFrame, snapshot_files: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    """Cleaned readings with day type and bucket, one row per landed reading."""
    return derive_calendar(clean_readings(snapshot_history(lot_readings, snapshot_files, offset)))
