"""Streaming reads of landed snapshot files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lotcast.schemas import LOT_READINGS_SCHEMA, READING_COLUMNS

# No file is ever too old to be read, however late it lands.
MAX_FILE_AGE = "1000000d"


def stream_landed_readings(spark: SparkSession, landing_path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed rows as a stream of Parquet files, each with all rows of one or more snapshots.

    ``snapshot_file`` is a column of the files, or names the folder of each snapshot's own file.
    Files are taken oldest first, so snapshots arrive in landing order; a file always arrives
    whole in one micro-batch.
    """
    reader = spark.readStream.schema(LOT_READINGS_SCHEMA).option("maxFileAge", MAX_FILE_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing_path).select("snapshot_file", *READING_COLUMNS)
