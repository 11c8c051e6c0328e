"""Stored training and scoring sets, with their readable attributes kept in each row."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def store_feature_sets(labelled: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Write the labelled daily rows split by ``istrain`` and read both splits back.

    Each split is its own partition, so reading one back touches only its files. The
    car park, profile and date stay in every row, so a scored row never has to be
    paired with its attributes by position.
    """
    labelled.write.mode("overwrite").partitionBy("istrain").parquet(path)
    stored = labelled.sparkSession.read.parquet(path)
    return stored.where(F.col("istrain") == 1), stored.where(F.col("istrain") == 0)
