"""Session settings the jobs are designed for, and the shared folder for durable state."""

from __future__ import annotations

from pyspark.sql import SparkSession

# Settings every job assumes: adaptive execution re-plans joins and partition counts
# from runtime sizes, splits skewed join partitions, and timestamps print in UTC.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(app_name: str = "lotcast", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """Folder shared by all executors for checkpoints and written intermediate tables.

    It is the cluster's ``spark.checkpoint.dir``, or a folder in the warehouse where that is
    unset. Jobs never use a machine-local temporary folder, because an executor lost
    mid-job must find its inputs again.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_intermediate"
    return path.rstrip("/")
