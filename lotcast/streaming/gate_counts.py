"""Per-bucket reading counts behind the training gate, kept current as snapshots land.

Every micro-batch adds its counts to the stored ones and writes them as a version of its own.
The table holds one row per day type and bucket; a snapshot counts however late it lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotcast.operators import profiles
from lotcast.streaming import tables
from lotcast.streaming.manifest import Manifest, listed_readings

KEYS = ["IsWeekDay", "Hour"]


def start_gate_counts(
    readings_stream: DataFrame,
    manifest: Manifest,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    processing_time: str = "10 minutes",
) -> StreamingQuery:
    """Start the query; ``available_now`` processes what has landed and then stops."""
    waiting = f"{checkpoint_path.rstrip('/')}/waiting"

    def add_batch(batch: DataFrame, batch_id: int) -> None:
        counts = profiles.bucket_counts(listed_readings(batch, batch_id, manifest, waiting))
        earlier = tables.previous_version(batch.sparkSession, table_path, batch_id)
        if earlier is not None:
            counts = counts.unionByName(earlier).groupBy(*KEYS).agg(F.sum("records").alias("records"))
        tables.write_version(counts, table_path, batch_id)

    writer = readings_stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(add_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
