"""Jobs over the raw feed answers that have not landed as snapshot files yet."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotcast.operators import feed
from lotcast.session import shared_dir
from lotcast.sources.snapshots import scan_snapshot_history, write_snapshots
from lotcast.sources.tables import FeedTables


def validate_feed_responses(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """Outcome of every stored answer: usable, or the reason it is quarantined.

    The answers that are not usable are written with their reasons to ``quarantine_path``,
    by default a new folder under the cluster's shared one.
    """
    path = quarantine_path or f"{shared_dir(spark)}/quarantine/{uuid.uuid4().hex}"
    quarantine_feed_responses(spark, root, path)
    return feed.classify_feed_responses(FeedTables(spark, root).feed_responses)


def quarantine_feed_responses(spark: SparkSession, root: str, quarantine_path: str) -> DataFrame:
    """Write the answers that are not usable, with their reasons, to ``quarantine_path``."""
    responses = FeedTables(spark, root).feed_responses
    return feed.quarantine_feed_responses(responses, feed.classify_feed_responses(responses), quarantine_path)


def feed_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings flattened from the usable answers, one snapshot per poll."""
    responses = FeedTables(spark, root).feed_responses
    return feed.feed_readings(responses, feed.classify_feed_responses(responses))


def ingest_landing_roundtrip(spark: SparkSession, root: str, landing_path: str | None = None) -> DataFrame:
    """Land the usable answers as header CSV snapshots, one per poll, and return what the files say.

    They land in ``landing_path``, by default a new folder under the cluster's shared one. Landing
    the same answers again adds no rows.
    """
    path = landing_path or f"{shared_dir(spark)}/landing/{uuid.uuid4().hex}"
    responses = FeedTables(spark, root).feed_responses
    usable = feed.classify_feed_responses(responses).where(F.col("outcome") == feed.OK)
    answers = responses.join(usable.select("response_id"), "response_id", "left_semi")
    page = F.concat_ws("-", "page_skip", F.sha2("body", 256)).alias("page")
    write_snapshots(feed.answer_readings(answers.select("*", page), ["page"]), path)
    landed = scan_snapshot_history(spark, path).withColumnRenamed("CarParkID", "car_park_id")
    return landed.select("snapshot_id", *[c for c in landed.columns if c != "snapshot_id"])


VALIDATE_FEED_RESPONSES_SQL = r"""
WITH base AS (
  SELECT response_id, status_code, requested_at, page_skip, body,
         CASE WHEN body IS NULL THEN NULL ELSE json_valid(body) AND json_type(body) = 'OBJECT' END AS is_obj
  FROM feed_responses
),
typed AS (
  SELECT *, CASE WHEN is_obj THEN json_type(body, '$.value') END AS vtype,
         min(response_id) OVER (PARTITION BY requested_at, page_skip, body) AS first_id
  FROM base
),
counted AS (
  SELECT response_id,
         CASE WHEN vtype = 'ARRAY' THEN json_array_length(body, '$.value') END AS n,
         CASE WHEN vtype = 'ARRAY' THEN (
           SELECT count(*) FROM (SELECT unnest(CAST(json_extract(body, '$.value') AS JSON[])) AS e) x
           WHERE coalesce(json_type(e) <> 'OBJECT', true)
              OR NOT list_has_all(json_keys(e), ['CarParkID','Area','Development','Location','AvailableLots','LotType','Agency'])
         ) END AS bad
  FROM typed
)
SELECT t.response_id, t.status_code,
       CASE WHEN t.body IS NULL THEN 'no_body'
            WHEN NOT t.is_obj THEN 'not_json'
            WHEN t.vtype IS DISTINCT FROM 'ARRAY' THEN 'no_value'
            WHEN t.first_id < t.response_id THEN 'duplicate'
            WHEN c.n = 0 THEN 'empty'
            ELSE 'ok' END AS outcome,
       CAST(c.n AS BIGINT) AS n_records, CAST(c.bad AS BIGINT) AS n_incomplete
FROM typed t JOIN counted c USING (response_id)
"""

INGEST_LANDING_ROUNDTRIP_SQL = f"""
WITH outcomes AS ({VALIDATE_FEED_RESPONSES_SQL}),
records AS (
  SELECT f.requested_at, unnest(CAST(json_extract(f.body, '$.value') AS JSON[])) AS r
  FROM feed_responses f JOIN outcomes o USING (response_id) WHERE o.outcome = 'ok'
)
SELECT strftime(requested_at, '%Y%m%dT%H%M%SZ') AS snapshot_id, nullif(r->>'CarParkID', '') AS car_park_id,
       nullif(r->>'Area', '') AS Area, nullif(r->>'Development', '') AS Development, nullif(r->>'Location', '') AS Location,
       TRY_CAST(r->>'AvailableLots' AS BIGINT) AS AvailableLots, nullif(r->>'LotType', '') AS LotType,
       nullif(r->>'Agency', '') AS Agency, strftime(requested_at + INTERVAL 8 HOUR, '%Y-%m-%d') AS Date,
       isodow(requested_at + INTERVAL 8 HOUR) - 1 AS Day, strftime(requested_at + INTERVAL 8 HOUR, '%H:%M') AS Time
FROM records
"""
