"""Daily bucket means kept current as snapshots land, without state in the stream.

Each micro-batch adds its own sums and counts per (local day of the capture, grain) to a
table split by local day, so it rewrites only the days it touched. The totals live in
that table: the stream keeps no state that could grow, and needs no watermark, so a
reading counts however late it lands.

A daily mean is the total over the days a grain spans: a reading stamped just before
midnight but captured just after it lands in the next day's part, and still counts
towards its own date's mean.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotcast.functions.clock import offset_micros
from lotcast.schemas import GRAIN, LOCAL_OFFSET
from lotcast.streaming import tables
from lotcast.streaming.manifest import Manifest, listed_readings

# The part of the stored table: the local day's start as epoch microseconds.
DAY = "day_us"
KEYS = [DAY, "day_start", *GRAIN]


def local_day_window(offset: str = LOCAL_OFFSET):
    """One-day tumbling window starting at local midnight for a fixed offset."""
    shift_hours = (-offset_micros(offset) // 3_600_000_000) % 24
    return F.window("captured_at", "1 day", "1 day", f"{shift_hours} hours")


def start_bucket_average(
    readings_stream: DataFrame,
    manifest: Manifest,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    processing_time: str = "10 minutes",
    offset: str = LOCAL_OFFSET,
) -> StreamingQuery:
    """Start the query; ``available_now`` processes what has landed and then stops."""
    waiting = f"{checkpoint_path.rstrip('/')}/waiting"

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        final = listed_readings(batch, batch_id, manifest, waiting)
        sums = final.groupBy(local_day_window(offset).alias("day"), *GRAIN).agg(
            F.sum("AvailableLots").alias("lots_sum"), F.count("AvailableLots").alias("lots_n")
        )
        sums = sums.select(
            F.unix_micros("day.start").alias(DAY), F.col("day.start").alias("day_start"), *GRAIN, "lots_sum", "lots_n"
        ).persist()
        try:
            tables.add_to_parts(sums, KEYS, DAY, table_path, batch_id)
        finally:
            sums.unpersist()

    writer = readings_stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(add_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()


def read_daily_average(spark: SparkSession, table_path: str) -> DataFrame:
    """The daily table as the stream has built it: one mean per grain."""
    stored = tables.latest_parts(spark, table_path, DAY)
    return stored.groupBy(*GRAIN).agg(
        (F.sum("lots_sum") / F.sum("lots_n")).alias("DayAvgAvailableLots")
    )
