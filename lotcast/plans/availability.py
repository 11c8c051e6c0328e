"""Jobs for drivers and operators: room in all car parks over time, and the nearest room when one is full."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotcast.operators import availability
from lotcast.plans.common_sql import FINAL_READINGS_CTE
from lotcast.plans.history import load_final_readings


def free_lots_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Free lots in all car parks together at every snapshot."""
    return availability.free_lots_over_time(load_final_readings(spark, root))


def nearest_free_car_park(spark: SparkSession, root: str) -> DataFrame:
    """The nearest car park with room for every moment that another one was full."""
    return availability.nearest_free_car_park(load_final_readings(spark, root))


FREE_LOTS_OVER_TIME_SQL = FINAL_READINGS_CTE + """,
snaps AS (SELECT DISTINCT snapshot_id, captured_utc AS t FROM final_readings),
seen AS (
  SELECT park, lot_type, t, sum(lots) AS lots FROM (
    SELECT CarParkID AS park, upper(LotType) AS lot_type, captured_utc AS t, Location, min(AvailableLots) AS lots
    FROM final_readings WHERE CarParkID IS NOT NULL AND AvailableLots IS NOT NULL AND LotType <> 'Unknown' GROUP BY ALL
  ) GROUP BY ALL
),
stays AS (SELECT *, lead(t) OVER (PARTITION BY park, lot_type ORDER BY t) AS until FROM seen)
SELECT s.snapshot_id, lot_type AS LotType, s.t AT TIME ZONE 'UTC' AS captured_at, count(*) AS n_slots,
       count(*) FILTER (s.t > k.t) AS n_carried, CAST(sum(lots) AS BIGINT) AS free_lots
FROM snaps s JOIN stays k ON s.t >= k.t AND s.t < coalesce(k.until, k.t + INTERVAL 1 MICROSECOND)
GROUP BY ALL
"""

NEAREST_FREE_CAR_PARK_SQL = FINAL_READINGS_CTE + """,
places AS (
  SELECT snapshot_id, CarParkID AS park, upper(LotType) AS lot_type, AvailableLots AS lots,
         radians(CAST(split_part(Location, ' ', 1) AS DOUBLE)) AS lat, radians(CAST(split_part(Location, ' ', 2) AS DOUBLE)) AS lon
  FROM final_readings WHERE CarParkID IS NOT NULL
),
slots AS (SELECT snapshot_id, park, lot_type FROM places GROUP BY ALL HAVING max(lots) <= 0),
pairs AS (
  SELECT a.snapshot_id, a.park, a.lot_type, b.park AS other,
         2 * 6371000 * asin(sqrt(pow(sin((b.lat - a.lat) / 2), 2) + cos(a.lat) * cos(b.lat) * pow(sin((b.lon - a.lon) / 2), 2))) AS d
  FROM slots JOIN places a USING (snapshot_id, park, lot_type)
  JOIN places b ON b.snapshot_id = a.snapshot_id AND b.lot_type = a.lot_type AND b.park <> a.park AND b.lots > 0
  WHERE a.lat IS NOT NULL AND b.lat IS NOT NULL
),
best AS (SELECT snapshot_id, park, lot_type, min((d, other)) AS b FROM pairs GROUP BY ALL)
SELECT snapshot_id, park AS car_park_id, lot_type AS LotType, b[2] AS alternative_id, b[1] AS distance_m
FROM slots LEFT JOIN best USING (snapshot_id, park, lot_type)
"""
