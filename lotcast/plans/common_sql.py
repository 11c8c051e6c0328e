"""Shared DuckDB fragments for the reference queries of the jobs.

The reference queries restate what a job returns in plain SQL over the stored
tables, registered as views under their table names. Tests compare each job with
its reference query at small scale.
"""

# Manifest rows with capture instant (UTC), snapshot id and header check.
MANIFEST_CTE = r"""
manifest AS (
  SELECT object_name AS snapshot_file, tick_at, try_number, landed_at, header,
         try_strptime(regexp_extract(object_name, '_data_(.+)\.csv$', 1), '%d:%m:%Y_%H:%M:%S')
           - INTERVAL 8 HOUR AS captured_utc,
         header = 'CarParkID,Area,Development,Location,AvailableLots,LotType,Agency,Date,Day,Time' AS header_ok
  FROM snapshot_files
)"""

# Readings of files listed with the declared header, cleaned, with day type and bucket.
FINAL_READINGS_CTE = (
    "WITH"
    + MANIFEST_CTE
    + r""",
history AS (
  SELECT r.snapshot_file, strftime(m.captured_utc, '%Y%m%dT%H%M%SZ') AS snapshot_id,
         m.captured_utc, r.CarParkID, r.Area, r.Development, r.Location, r.AvailableLots,
         r.LotType, r.Agency, r.Date, r.Day, r.Time
  FROM lot_readings r JOIN manifest m ON r.snapshot_file = m.snapshot_file
  WHERE m.header_ok
),
final_readings AS (
  SELECT snapshot_file, snapshot_id, captured_utc, CarParkID,
         coalesce(nullif(trim(Area, ' '), ''), 'Unknown') AS Area,
         coalesce(nullif(trim(Development, ' '), ''), 'Unknown') AS Development,
         Location, AvailableLots,
         coalesce(nullif(trim(LotType, ' '), ''), 'Unknown') AS LotType,
         coalesce(nullif(trim(Agency, ' '), ''), 'Unknown') AS Agency,
         Date, Day, Time,
         CAST(Day < 5 AS BIGINT) AS IsWeekDay,
         CASE
           WHEN h BETWEEN 0 AND 1 THEN 'late'
           WHEN h BETWEEN 2 AND 6 THEN 'wee'
           WHEN h BETWEEN 7 AND 11 THEN 'morning'
           WHEN h BETWEEN 12 AND 13 THEN 'noon'
           WHEN h BETWEEN 14 AND 17 THEN 'afternoon'
           WHEN h BETWEEN 18 AND 21 THEN 'evening'
           ELSE 'night'
         END AS Hour
  FROM (SELECT *, TRY_CAST(trim(split_part(Time, ':', 1)) AS INTEGER) AS h FROM history)
)"""
)

# Default as-of: the newest snapshot, with its local date and bucket.
AS_OF_CTE = r""",
as_of AS (
  SELECT strftime(t + INTERVAL 8 HOUR, '%Y-%m-%d') AS cur_date,
         CASE
           WHEN hour(t + INTERVAL 8 HOUR) BETWEEN 0 AND 1 THEN 'late'
           WHEN hour(t + INTERVAL 8 HOUR) BETWEEN 2 AND 6 THEN 'wee'
           WHEN hour(t + INTERVAL 8 HOUR) BETWEEN 7 AND 11 THEN 'morning'
           WHEN hour(t + INTERVAL 8 HOUR) BETWEEN 12 AND 13 THEN 'noon'
           WHEN hour(t + INTERVAL 8 HOUR) BETWEEN 14 AND 17 THEN 'afternoon'
           WHEN hour(t + INTERVAL 8 HOUR) BETWEEN 18 AND 21 THEN 'evening'
           ELSE 'night'
         END AS cur_bucket
  FROM (SELECT max(captured_utc) AS t FROM final_readings)
)"""

# Daily rows with holdout flag and profile label, for the default as-of.
LABELLED_DAILY_ROWS_CTE = (
    FINAL_READINGS_CTE
    + AS_OF_CTE
    + r""",
daily AS (
  SELECT CarParkID, Area, Development, LotType, Agency, Date, IsWeekDay, Hour,
         avg(AvailableLots) AS DayAvgAvailableLots
  FROM final_readings
  GROUP BY ALL
),
flagged AS (
  SELECT d.*, CAST(CASE WHEN d.Date = a.cur_date AND d.Hour = a.cur_bucket THEN 0 ELSE 1 END AS BIGINT) AS istrain
  FROM daily d CROSS JOIN as_of a
),
labels AS (
  SELECT Area, Development, LotType, Agency, IsWeekDay, Hour,
         CAST(ceil(round(avg(DayAvgAvailableLots), 9)) AS BIGINT) AS AvgAvailableLots
  FROM flagged
  WHERE istrain = 1 AND Area IS NOT NULL AND Development IS NOT NULL AND LotType IS NOT NULL
    AND Agency IS NOT NULL AND IsWeekDay IS NOT NULL AND Hour IS NOT NULL
  GROUP BY ALL
),
labelled AS (
  SELECT f.*, l.AvgAvailableLots
  FROM flagged f LEFT JOIN labels l
    ON f.Area = l.Area AND f.Development = l.Development AND f.LotType = l.LotType
   AND f.Agency = l.Agency AND f.IsWeekDay = l.IsWeekDay AND f.Hour = l.Hour
)"""
)
