"""Jobs over the reading history: the gate, the label table and the split sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotcast.operators import profiles
from lotcast.operators.readings import final_readings
from lotcast.plans.common_sql import FINAL_READINGS_CTE, LABELLED_DAILY_ROWS_CTE
from lotcast.sources.tables import FeedTables


def load_final_readings(spark: SparkSession, root: str) -> DataFrame:
    tables = FeedTables(spark, root)
    return final_readings(tables.lot_readings, tables.snapshot_files)


def bucket_counts(spark: SparkSession, root: str) -> DataFrame:
    """Readings per day type and bucket: the counts the training gate looks at."""
    return profiles.bucket_counts(load_final_readings(spark, root))


BUCKET_COUNTS_SQL = (
    FINAL_READINGS_CTE
    + """
SELECT IsWeekDay, Hour, count(*) AS records FROM final_readings GROUP BY ALL
"""
)


def sufficiency_gate(spark: SparkSession, root: str, min_records: int = profiles.DEFAULT_MIN_RECORDS) -> DataFrame:
    """Whether every existing day-type and bucket group has enough readings to train."""
    return profiles.sufficiency_gate(profiles.bucket_counts(load_final_readings(spark, root)), min_records)


SUFFICIENCY_GATE_SQL = (
    FINAL_READINGS_CTE
    + """,
counts AS (SELECT IsWeekDay, Hour, count(*) AS records FROM final_readings GROUP BY ALL)
SELECT coalesce(min(records) >= 500, false) AS sufficient, count(*) AS n_groups,
       min(records) AS smallest_group, CAST(500 AS BIGINT) AS min_records
FROM counts
"""
)


def availability_profile(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Typical free lots per development, lot type and agency, by day type and bucket."""
    return profiles.availability_profile(load_final_readings(spark, root), as_of)


AVAILABILITY_PROFILE_SQL = (
    LABELLED_DAILY_ROWS_CTE
    + """
SELECT Area, Development, LotType, Agency, IsWeekDay, Hour, AvgAvailableLots FROM labels
"""
)


def split_sizes(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Row counts of the daily table and of its training and scoring splits."""
    final = load_final_readings(spark, root)
    if as_of is None:
        as_of = profiles.default_as_of(final)
    flagged = profiles.flag_holdout(profiles.daily_bucket_average(final), as_of if as_of is not None else 0)
    return profiles.split_sizes(flagged)


SPLIT_SIZES_SQL = (
    LABELLED_DAILY_ROWS_CTE
    + """
SELECT count(*) AS n_rows, count(*) FILTER (WHERE istrain = 1) AS n_train,
       count(*) FILTER (WHERE istrain = 0) AS n_score
FROM flagged
"""
)


def daily_bucket_average(spark: SparkSession, root: str) -> DataFrame:
    """Mean free lots per car park, local date and bucket: the grain the model works on."""
    return profiles.daily_bucket_average(load_final_readings(spark, root))


DAILY_BUCKET_AVERAGE_SQL = (
    LABELLED_DAILY_ROWS_CTE
    + """
SELECT CarParkID, Area, Development, LotType, Agency, Date, IsWeekDay, Hour, DayAvgAvailableLots FROM daily
"""
)


def labelled_daily_rows(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Daily rows with the holdout flag and their profile label: what the model trains and scores on."""
    return profiles.labelled_daily_rows(load_final_readings(spark, root), as_of)


LABELLED_DAILY_ROWS_SQL = (
    LABELLED_DAILY_ROWS_CTE
    + """
SELECT CarParkID, Area, Development, LotType, Agency, Date, IsWeekDay, Hour, DayAvgAvailableLots, istrain,
       AvgAvailableLots
FROM labelled
"""
)


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Every cleaned reading of the newest snapshot; a car park missing from it is absent."""
    from lotcast.operators.results import newest_snapshot

    return newest_snapshot(load_final_readings(spark, root))


LATEST_SNAPSHOT_SQL = (
    FINAL_READINGS_CTE
    + """
SELECT snapshot_file, snapshot_id, captured_utc AT TIME ZONE 'UTC' AS captured_at, CarParkID, Area, Development,
       Location, AvailableLots, LotType, Agency, Date, Day, Time, IsWeekDay, Hour
FROM final_readings WHERE captured_utc = (SELECT max(captured_utc) FROM final_readings)
"""
)
