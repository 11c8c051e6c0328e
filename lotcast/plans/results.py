"""Jobs that report prediction error against the readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotcast.operators import results
from lotcast.operators.readings import final_readings, manifest_snapshots
from lotcast.plans.common_sql import FINAL_READINGS_CTE
from lotcast.sources.tables import FeedTables


def _inputs(spark: SparkSession, root: str):
    t = FeedTables(spark, root)
    snapshots = manifest_snapshots(t.snapshot_files).where("header_ok").select("snapshot_id", "captured_at")
    return final_readings(t.lot_readings, t.snapshot_files), t.published_predictions, snapshots


def results_avail(spark: SparkSession, root: str) -> DataFrame:
    """Newest readings beside the prediction in force when they were captured."""
    final, published, _ = _inputs(spark, root)
    # Without the manifest's list, only the version in force for the newest snapshot is looked at.
    return results.results_avail(final, published)


def results_history(spark: SparkSession, root: str) -> DataFrame:
    """All landed readings beside the prediction in force when each was captured."""
    return results.results_history(*_inputs(spark, root))


def error_by_development(spark: SparkSession, root: str) -> DataFrame:
    """Prediction error per development for the newest snapshot."""
    return results.error_summary(results_avail(spark, root), "Development")


def least_error_developments(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The developments whose predictions were closest to the newest readings."""
    summary = results.error_summary(results_avail(spark, root), "Development")
    return results.least_error(summary, "Development", k)


def error_by_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Prediction error of each snapshot against the version in force, over time."""
    return results.error_summary(results.results_history(*_inputs(spark, root)), "snapshot_id")


def error_by_development_history(spark: SparkSession, root: str) -> DataFrame:
    """Prediction error per development over every landed snapshot."""
    return results.error_summary(results.results_history(*_inputs(spark, root)), "Development")


RESULTS_HISTORY_CTE = (
    FINAL_READINGS_CTE
    + """,
versions AS (SELECT DISTINCT generation, published_at FROM published_predictions),
snaps AS (SELECT DISTINCT snapshot_id, captured_utc FROM final_readings),
ranked AS (
  SELECT s.snapshot_id, v.generation,
         row_number() OVER (PARTITION BY s.snapshot_id ORDER BY v.published_at DESC, v.generation DESC) AS rn
  FROM snaps s JOIN versions v ON epoch_us(v.published_at) <= epoch_us(s.captured_utc)
),
in_force AS (SELECT snapshot_id, generation FROM ranked WHERE rn = 1),
results_history AS (
  SELECT r.snapshot_id, r.captured_utc, r.CarParkID, r.Area, r.Development, r.AvailableLots, r.LotType,
         r.Agency, r.Date, r.IsWeekDay, r.Hour, p.predicted_avail,
         r.AvailableLots - p.predicted_avail AS prediction_error
  FROM final_readings r
  LEFT JOIN in_force i ON r.snapshot_id = i.snapshot_id
  LEFT JOIN published_predictions p
    ON p.generation = i.generation AND p.CarParkID = r.CarParkID AND p.Area = r.Area
   AND p.Development = r.Development AND p.LotType = r.LotType AND p.Agency = r.Agency
   AND p.Date = r.Date AND p.IsWeekDay = r.IsWeekDay AND p.Hour = r.Hour
),
results_avail AS (
  SELECT * FROM results_history WHERE captured_utc = (SELECT max(captured_utc) FROM final_readings)
)"""
)

_SUMMARY = """count(*) AS n_rows, count(prediction_error) AS n_predicted,
       CAST(sum(prediction_error) AS BIGINT) AS sum_error, avg(abs(prediction_error)) AS mean_abs_error"""

RESULTS_HISTORY_SQL = RESULTS_HISTORY_CTE + """
SELECT snapshot_id, captured_utc AT TIME ZONE 'UTC' AS captured_at, CarParkID, Area, Development,
       AvailableLots, LotType, Agency, Date, IsWeekDay, Hour, predicted_avail, prediction_error
FROM results_history
"""

ERROR_BY_DEVELOPMENT_SQL = RESULTS_HISTORY_CTE + f"""
SELECT Development, {_SUMMARY} FROM results_avail GROUP BY Development
"""

LEAST_ERROR_DEVELOPMENTS_SQL = RESULTS_HISTORY_CTE + f""",
summary AS (SELECT Development, {_SUMMARY} FROM results_avail GROUP BY Development)
SELECT Development, CAST(row_number() OVER (ORDER BY mean_abs_error, Development) AS BIGINT) AS rank,
       n_rows, n_predicted, sum_error, mean_abs_error
FROM summary WHERE mean_abs_error IS NOT NULL
ORDER BY mean_abs_error, Development LIMIT 10
"""

ERROR_BY_SNAPSHOT_SQL = RESULTS_HISTORY_CTE + f"""
SELECT snapshot_id, {_SUMMARY} FROM results_history GROUP BY snapshot_id
"""

ERROR_BY_DEVELOPMENT_HISTORY_SQL = RESULTS_HISTORY_CTE + f"""
SELECT Development, {_SUMMARY} FROM results_history GROUP BY Development
"""

RESULTS_AVAIL_SQL = RESULTS_HISTORY_CTE + """
SELECT CarParkID, Area, Development, AvailableLots, LotType, Agency, Date, IsWeekDay, Hour,
       predicted_avail, prediction_error
FROM results_avail
"""
