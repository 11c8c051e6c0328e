"""Materialize an intermediate table that several branches of one job read."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and let every later branch read the stored result.

    With a checkpoint folder configured (the cluster's shared ``spark.checkpoint.dir``),
    the table is written there and its lineage cut, so a lost executor re-reads it
    instead of recomputing it. Without one, it is persisted to memory and disk.
    """
    if df.sparkSession.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    stored = df.persist(StorageLevel.MEMORY_AND_DISK)
    stored.count()
    return stored
