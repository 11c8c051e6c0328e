"""Typed scans of the feed's stored tables.

Each table is one Parquet dataset under a root folder, named after the table. Scans
are lazy and typed; Catalyst prunes unused columns and pushes filters into the reader.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from lotcast.schemas import (
    FEED_RESPONSES_SCHEMA,
    LOT_READINGS_SCHEMA,
    PUBLISHED_PREDICTIONS_SCHEMA,
    SNAPSHOT_FILES_SCHEMA,
)

TABLE_SCHEMAS = {
    "lot_readings": LOT_READINGS_SCHEMA,
    "snapshot_files": SNAPSHOT_FILES_SCHEMA,
    "feed_responses": FEED_RESPONSES_SCHEMA,
    "published_predictions": PUBLISHED_PREDICTIONS_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one stored table with its declared column order and types."""
    schema = TABLE_SCHEMAS[name]
    df = spark.read.parquet(table_path(root, name))
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


@dataclass
class FeedTables:
    """The four stored tables of one feed, read lazily from ``root``."""

    spark: SparkSession
    root: str

    @property
    def lot_readings(self) -> DataFrame:
        return read_table(self.spark, self.root, "lot_readings")

    @property
    def snapshot_files(self) -> DataFrame:
        return read_table(self.spark, self.root, "snapshot_files")

    @property
    def feed_responses(self) -> DataFrame:
        return read_table(self.spark, self.root, "feed_responses")

    @property
    def published_predictions(self) -> DataFrame:
        return read_table(self.spark, self.root, "published_predictions")
