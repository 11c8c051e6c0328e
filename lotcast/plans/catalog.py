"""Jobs that watch the landing of snapshot files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotcast.operators import catalog
from lotcast.operators.readings import snapshot_history
from lotcast.plans.common_sql import FINAL_READINGS_CTE
from lotcast.sources.tables import FeedTables

# Capture instant (naive UTC) parsed from a file name column.
_NAME_TIME = r"try_strptime(regexp_extract({col}, '_data_(.+)\.csv$', 1), '%d:%m:%Y_%H:%M:%S') - INTERVAL 8 HOUR"


def snapshot_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every known snapshot file with capture instant, landing delay and size, newest first."""
    t = FeedTables(spark, root)
    return catalog.snapshot_catalog(t.lot_readings, t.snapshot_files)


SNAPSHOT_CATALOG_SQL = f"""
WITH counts AS (SELECT snapshot_file, count(*) AS n FROM lot_readings GROUP BY 1),
files AS (
  SELECT coalesce(c.snapshot_file, s.object_name) AS snapshot_file, s.tick_at, s.try_number,
         s.landed_at, s.header, c.n
  FROM counts c FULL OUTER JOIN snapshot_files s ON c.snapshot_file = s.object_name
),
t AS (SELECT *, {_NAME_TIME.format(col='snapshot_file')} AS cu FROM files)
SELECT snapshot_file, strftime(cu, '%Y%m%dT%H%M%SZ') AS snapshot_id, cu AT TIME ZONE 'UTC' AS captured_at,
       tick_at, try_number, landed_at, header,
       CAST(floor((epoch_us(landed_at) - epoch_us(cu)) / 1000000.0) AS BIGINT) AS landing_delay_seconds,
       CAST(coalesce(n, 0) AS BIGINT) AS n_rows,
       CAST(dense_rank() OVER (ORDER BY cu DESC NULLS LAST) AS BIGINT) AS capture_rank
FROM t
"""


def snapshot_header_check(spark: SparkSession, root: str) -> DataFrame:
    """Files whose header is not the declared one, or that the manifest lacks."""
    t = FeedTables(spark, root)
    return catalog.snapshot_header_check(t.lot_readings, t.snapshot_files)


SNAPSHOT_HEADER_CHECK_SQL = """
WITH counts AS (SELECT snapshot_file, count(*) AS n FROM lot_readings GROUP BY 1),
files AS (
  SELECT coalesce(c.snapshot_file, s.object_name) AS snapshot_file, s.header, c.n
  FROM counts c FULL OUTER JOIN snapshot_files s ON c.snapshot_file = s.object_name
)
SELECT snapshot_file, header, CAST(coalesce(n, 0) AS BIGINT) AS n_rows
FROM files
WHERE (header IS NULL AND n IS NOT NULL)
   OR header <> 'CarParkID,Area,Development,Location,AvailableLots,LotType,Agency,Date,Day,Time'
"""


def clock_disagreement(spark: SparkSession, root: str) -> DataFrame:
    """Snapshots whose stamped date, weekday or time differ from the time in their name."""
    t = FeedTables(spark, root)
    return catalog.clock_disagreement(snapshot_history(t.lot_readings, t.snapshot_files))


CLOCK_DISAGREEMENT_SQL = (
    FINAL_READINGS_CTE
    + """,
named AS (
  SELECT snapshot_file, Date, Day, Time,
         strftime(captured_utc + INTERVAL 8 HOUR, '%Y-%m-%d') AS name_date,
         CAST(isodow(captured_utc + INTERVAL 8 HOUR) - 1 AS BIGINT) AS name_day,
         strftime(captured_utc + INTERVAL 8 HOUR, '%H:%M') AS name_time
  FROM history
)
SELECT snapshot_file, name_date, name_day, name_time, Date, Day, Time, count(*) AS n_rows
FROM named
WHERE Date IS DISTINCT FROM name_date OR Day IS DISTINCT FROM name_day OR Time IS DISTINCT FROM name_time
   OR Date IS NULL OR Day IS NULL OR Time IS NULL OR name_date IS NULL
GROUP BY ALL
"""
)


def snapshot_sizes(spark: SparkSession, root: str) -> DataFrame:
    """Rows, distinct rows, car parks and slots of every snapshot in the history."""
    t = FeedTables(spark, root)
    return catalog.snapshot_sizes(snapshot_history(t.lot_readings, t.snapshot_files))


SNAPSHOT_SIZES_SQL = (
    FINAL_READINGS_CTE
    + """
SELECT snapshot_id, count(*) AS n_rows,
       count(DISTINCT row(CarParkID, Area, Development, Location, AvailableLots, LotType, Agency, Date, Day, Time))
         AS n_distinct_rows,
       count(DISTINCT CarParkID) AS n_car_parks,
       count(DISTINCT CASE WHEN CarParkID IS NOT NULL THEN row(CarParkID, LotType) END) AS n_slots
FROM history
GROUP BY snapshot_id
"""
)


def missing_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Ticks of the usual schedule that left no landed file."""
    return catalog.missing_ticks(spark, FeedTables(spark, root).snapshot_files)


MISSING_TICKS_SQL = """
WITH t AS (SELECT DISTINCT tick_at FROM snapshot_files WHERE tick_at IS NOT NULL),
g AS (SELECT epoch_us(tick_at) - epoch_us(lag(tick_at) OVER (ORDER BY tick_at)) AS gap FROM t),
iv AS (SELECT gap FROM g WHERE gap IS NOT NULL GROUP BY gap ORDER BY count(*) DESC, gap ASC LIMIT 1),
b AS (SELECT min(epoch_us(tick_at)) AS lo, max(epoch_us(tick_at)) AS hi FROM t),
expected AS (SELECT unnest(range(lo, hi + 1, gap)) AS us FROM b, iv)
SELECT make_timestamp(us) AT TIME ZONE 'UTC' AS tick_at,
       strftime(make_timestamp(us) + INTERVAL 8 HOUR, '%Y-%m-%d %H:%M') AS local_time
FROM expected
WHERE us NOT IN (SELECT epoch_us(tick_at) FROM t)
"""


def retried_ticks(spark: SparkSession, root: str) -> DataFrame:
    """Ticks that landed more than one file, usually a retried poll."""
    t = FeedTables(spark, root)
    return catalog.retried_ticks(t.lot_readings, t.snapshot_files)


RETRIED_TICKS_SQL = f"""
WITH counts AS (SELECT snapshot_file, count(*) AS n FROM lot_readings GROUP BY 1),
f AS (
  SELECT s.tick_at, s.object_name, {_NAME_TIME.format(col='s.object_name')} AS cu, c.n
  FROM snapshot_files s LEFT JOIN counts c ON c.snapshot_file = s.object_name
  WHERE s.tick_at IS NOT NULL
)
SELECT tick_at, count(*) AS n_files, list(object_name ORDER BY cu NULLS FIRST, object_name) AS files,
       CAST(coalesce(sum(n), 0) AS BIGINT) AS n_rows
FROM f GROUP BY tick_at HAVING count(*) >= 2
"""


def out_of_order_landings(spark: SparkSession, root: str) -> DataFrame:
    """Files overtaken by later-captured files that landed before them."""
    return catalog.out_of_order_landings(FeedTables(spark, root).snapshot_files)


OUT_OF_ORDER_LANDINGS_SQL = f"""
WITH f AS (
  SELECT object_name, cu AT TIME ZONE 'UTC' AS captured_at, landed_at, epoch_us(cu) AS c, epoch_us(landed_at) AS l
  FROM (SELECT *, {_NAME_TIME.format(col='object_name')} AS cu FROM snapshot_files)
  WHERE cu IS NOT NULL AND landed_at IS NOT NULL
)
SELECT i.object_name, i.captured_at, i.landed_at, count(*) AS overtaken_by,
       CAST(floor((i.l - i.c) / 1000000.0) AS BIGINT) AS delay_seconds
FROM f i JOIN f j ON j.c > i.c AND j.l < i.l
GROUP BY i.object_name, i.captured_at, i.landed_at, i.l, i.c
"""
