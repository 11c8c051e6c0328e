"""Continuous ingestion: each landed feed payload becomes a page of a stored snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotcast.operators.feed import flatten_payload, stamp_capture_time
from lotcast.schemas import LOCAL_OFFSET
from lotcast.sources.snapshots import write_snapshots


def start_ingest(
    payloads: DataFrame,
    history_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    processing_time: str = "10 minutes",
    offset: str = LOCAL_OFFSET,
) -> StreamingQuery:
    """Flatten, stamp and store every payload as it lands.

    A payload is one page of a snapshot and is known by its content. Pages of one capture that
    arrive in different micro-batches all stay, and a payload or batch that comes twice adds nothing.
    """

    def store(batch: DataFrame, batch_id: int) -> None:
        pages = batch.withColumn("page", F.sha2(F.to_json("value"), 256)).dropDuplicates(["captured_at", "page"])
        readings = stamp_capture_time(flatten_payload(pages, keep=["page"]), "captured_at", offset)
        write_snapshots(readings.withColumn("AvailableLots", F.col("AvailableLots").try_cast("long")), history_path)

    writer = payloads.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(store)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
