"""Per-development error summary over all compared snapshots, kept current as they land.

Each micro-batch compares its snapshots with the prediction version in force at their
capture, folds the per-development totals (rows, compared rows, summed error, summed
absolute error) into the running totals, and upserts the changed developments into
the summary table. The running totals are versioned by micro-batch inside the
checkpoint folder, next to the stream's progress, so a repeated or resumed batch
rebuilds exactly the same version.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotcast.operators.results import ERROR, compare_with_predictions
from lotcast.streaming import tables
from lotcast.streaming.manifest import Manifest, listed_readings

TOTALS = ["n_rows", "n_predicted", "sum_error", "abs_error"]


def batch_totals(results: DataFrame, key: str = "Development") -> DataFrame:
    err = F.col(ERROR)
    return results.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(err).alias("n_predicted"),
        F.sum(err).cast("long").alias("sum_error"),
        F.sum(F.abs(err)).cast("long").alias("abs_error"),
    )


def fold_totals(previous: DataFrame | None, delta: DataFrame, key: str = "Development") -> DataFrame:
    """Add a batch's totals to the running totals; a sum stays null until a row is compared."""
    if previous is None:
        return delta
    joined = previous.alias("p").join(delta.alias("d"), previous[key].eqNullSafe(delta[key]), "full_outer")
    out = [F.coalesce(F.col(f"p.{key}"), F.col(f"d.{key}")).alias(key)]
    for c in ["n_rows", "n_predicted"]:
        out.append((F.coalesce(F.col(f"p.{c}"), F.lit(0)) + F.coalesce(F.col(f"d.{c}"), F.lit(0))).alias(c))
    for c in ["sum_error", "abs_error"]:
        both_null = F.col(f"p.{c}").isNull() & F.col(f"d.{c}").isNull()
        total = F.coalesce(F.col(f"p.{c}"), F.lit(0)) + F.coalesce(F.col(f"d.{c}"), F.lit(0))
        out.append(F.when(both_null, F.lit(None)).otherwise(total).cast("long").alias(c))
    return joined.select(*out)


def summary_rows(totals: DataFrame, key: str = "Development") -> DataFrame:
    return totals.select(
        key,
        F.col("n_rows").cast("long"),
        F.col("n_predicted").cast("long"),
        F.col("sum_error").cast("long"),
        F.when(F.col("n_predicted") > 0, F.col("abs_error") / F.col("n_predicted")).alias("mean_abs_error"),
    )


def start_error_summary(
    readings_stream: DataFrame,
    manifest: Manifest,
    published: Callable[[], DataFrame],
    table_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    processing_time: str = "10 minutes",
) -> StreamingQuery:
    """Start the query; ``available_now`` processes what has landed and then stops.

    ``manifest`` and ``published`` are called in every micro-batch, so files and predictions that
    appear while the query runs are taken into account.
    """
    state_path, waiting = (f"{checkpoint_path.rstrip('/')}/{name}" for name in ("totals", "waiting"))

    def fold_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        results = compare_with_predictions(listed_readings(batch, batch_id, manifest, waiting), published())
        delta = batch_totals(results)
        previous = tables.previous_version(spark, state_path, batch_id)
        tables.write_version(fold_totals(previous, delta), state_path, batch_id)
        current = tables.previous_version(spark, state_path, batch_id + 1)
        changed = current.join(delta.select("Development"), current["Development"].eqNullSafe(delta["Development"]), "left_semi")
        tables.upsert(summary_rows(changed), ["Development"], table_path, batch_id)

    writer = readings_stream.writeStream.option("checkpointLocation", checkpoint_path).foreachBatch(fold_batch)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
