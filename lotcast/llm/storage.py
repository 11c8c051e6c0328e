"""Written intermediate tables that cut lineage and survive a lost executor."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from lotcast.session import shared_dir


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the cluster's shared checkpoint folder and read it back."""
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/tables/{uuid.uuid4().hex}"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def shuffled(df: DataFrame) -> DataFrame:
    """Mark one side of a join as a table that grows with the input, so that the join shuffles it.

    Spark judges a stored table by its compressed files. It would gather one of many times their
    size on the driver and send it whole to every executor.
    """
    return df.hint("merge")
