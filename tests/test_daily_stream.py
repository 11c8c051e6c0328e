"""The daily means of the stream when readings land long after their day."""

from pyspark.sql import functions as F

from lotcast.schemas import DECLARED_HEADER, READING_COLUMNS
from lotcast.streaming.daily_average import read_daily_average, start_bucket_average
from lotcast.streaming.sources import stream_landed_readings
from tests.fixtures import readings_frame


def _reading(lots, date, time):
    return ("001", "North", "Alpha Mall", "p1", lots, "C", "LTA", date, 0, time)


def test_readings_count_however_late_they_land(spark, scratch_dir):
    waves = [
        [_reading(10, "2024-01-08", "08:00")],
        [_reading(50, "2024-06-03", "08:00")],
        [_reading(30, "2024-01-08", "09:00"), _reading(7, "2024-01-01", "09:00")],
    ]
    landed = readings_frame(spark, [row for wave in waves for row in wave])
    manifest = landed.select(
        F.col("snapshot_file").alias("object_name"),
        F.col("captured_at").alias("tick_at"),
        F.lit(1).alias("try_number"),
        F.col("captured_at").alias("landed_at"),
        F.lit(DECLARED_HEADER).alias("header"),
    )
    landing, table, checkpoint = (f"{scratch_dir}/{name}" for name in ("landing", "table", "checkpoint"))
    for wave in waves:
        rows = readings_frame(spark, wave).select("snapshot_file", *READING_COLUMNS)
        rows.write.mode("append").partitionBy("snapshot_file").parquet(landing)
        stream = stream_landed_readings(spark, landing)
        start_bucket_average(stream, lambda: manifest, table, checkpoint, available_now=True).awaitTermination()
    means = {r["Date"]: r["DayAvgAvailableLots"] for r in read_daily_average(spark, table).collect()}
    assert {str(day): mean for day, mean in means.items()} == {"2024-01-01": 7, "2024-01-08": 20, "2024-06-03": 50}
