"""The job that rebuilds the stored tables which reports read by SQL name."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotcast.operators.readings import final_readings
from lotcast.operators.results import ERROR, newest_snapshot
from lotcast.plans.common_sql import FINAL_READINGS_CTE
from lotcast.schemas import GRAIN, PREDICTION_SCHEMA
from lotcast.session import shared_dir
from lotcast.sources.named_tables import replace_table
from lotcast.sources.tables import FeedTables

SUMS = {"sum_available": "AvailableLots", "sum_predicted": "predicted_avail", "sum_error": ERROR}


def summarize_by_date(table: DataFrame, name: str) -> DataFrame:
    """Rows, distinct developments and sums of a stored table for each date.

    Rows are first added up per development, so that counting these needs no second pass.
    """
    sums = [(F.sum(c) if c in table.columns else F.lit(None)).cast("long").alias(s) for s, c in SUMS.items()]
    parts = table.groupBy("Date", "Development").agg(F.count("*").alias("n_rows"), *sums)
    return parts.groupBy("Date").agg(
        F.sum("n_rows").alias("n_rows"), F.count("Development").alias("n_developments"), *[F.sum(s).alias(s) for s in SUMS]
    ).select(F.lit(name).alias("table_name"), "Date", "n_rows", "n_developments", *SUMS)


def refresh_stored_tables(spark: SparkSession, root: str, folder: str | None = None, prefix: str = "") -> DataFrame:
    """Rebuild ``final_readings``, ``latest_readings``, ``predictions`` and ``results``, and summarise them.

    The tables are stored in ``folder``, by default one in the cluster's shared folder, and named
    with ``prefix``, which may hold a database. The history is cleaned once: the other tables
    are made from the stored one.
    """
    tables = FeedTables(spark, root)
    folder = folder or f"{shared_dir(spark)}/stored"
    put = lambda df, name, order_by=None: replace_table(df, f"{prefix}{name}", folder, order_by)
    final = put(final_readings(tables.lot_readings, tables.snapshot_files), "final_readings", "Date")
    latest = put(newest_snapshot(final), "latest_readings")

    published = tables.published_predictions
    newest = published.agg(F.max("generation")).first()[0]
    columns = [f.name for f in PREDICTION_SCHEMA]
    predictions = put(published.where(F.col("generation") == newest).select("generation", "published_at", *columns), "predictions")
    compared = latest.join(predictions.select(*GRAIN, "predicted_avail"), GRAIN, "left")
    error = (F.col("AvailableLots") - F.col("predicted_avail")).alias(ERROR)
    results = put(compared.select(*latest.columns, "predicted_avail", error), "results")

    named = {"final_readings": final, "latest_readings": latest, "predictions": predictions, "results": results}
    return reduce(DataFrame.unionByName, [summarize_by_date(table, name) for name, table in named.items()])


REFRESH_STORED_TABLES_SQL = FINAL_READINGS_CTE + """,
latest AS (SELECT * FROM final_readings WHERE captured_utc = (SELECT max(captured_utc) FROM final_readings)),
predictions AS (SELECT * FROM published_predictions WHERE generation = (SELECT max(generation) FROM published_predictions)),
results AS (
  SELECT l.*, p.predicted_avail, l.AvailableLots - p.predicted_avail AS e
  FROM latest l LEFT JOIN predictions p
    ON l.CarParkID = p.CarParkID AND l.Area = p.Area AND l.Development = p.Development AND l.LotType = p.LotType
   AND l.Agency = p.Agency AND l.Date = p.Date AND l.IsWeekDay = p.IsWeekDay AND l.Hour = p.Hour
),
stored AS (
  SELECT 'final_readings' AS table_name, Date, Development, AvailableLots AS a, NULL AS p, NULL AS e FROM final_readings
  UNION ALL SELECT 'latest_readings', Date, Development, AvailableLots, NULL, NULL FROM latest
  UNION ALL SELECT 'predictions', Date, Development, NULL, predicted_avail, NULL FROM predictions
  UNION ALL SELECT 'results', Date, Development, AvailableLots, predicted_avail, e FROM results
)
SELECT table_name, Date, count(*) AS n_rows, count(DISTINCT Development) AS n_developments,
       CAST(sum(a) AS BIGINT) AS sum_available, CAST(sum(p) AS BIGINT) AS sum_predicted, CAST(sum(e) AS BIGINT) AS sum_error
FROM stored GROUP BY table_name, Date
"""
