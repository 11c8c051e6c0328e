"""Landed feed payloads: JSON lines, one poll answer per line with its capture instant."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lotcast.schemas import FEED_RECORD_SCHEMA

PAYLOAD_SCHEMA = T.StructType(
    [
        T.StructField("captured_at", T.TimestampType()),
        T.StructField("value", T.ArrayType(FEED_RECORD_SCHEMA)),
    ]
)


def scan_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Read payload lines with an explicit schema: records bound by name, never inferred."""
    return spark.read.schema(PAYLOAD_SCHEMA).option("mode", "PERMISSIVE").json(path)


def stream_payloads(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same payloads as a file stream, for continuous ingestion."""
    reader = spark.readStream.schema(PAYLOAD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.json(path)
