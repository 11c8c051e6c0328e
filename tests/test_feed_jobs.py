import pytest

from lotcast.plans import feed
from tests.compare import assert_same
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_validate_feed_responses_matches_reference_sql(spark, scale):
    root = data_root(scale)
    assert_same(feed.validate_feed_responses(spark, root), root, feed.VALIDATE_FEED_RESPONSES_SQL)


def test_landed_answers_read_back_whole_and_land_once(spark, scratch_dir):
    root = data_root("odd")
    for _ in range(2):
        assert_same(feed.ingest_landing_roundtrip(spark, root, scratch_dir), root, feed.INGEST_LANDING_ROUNDTRIP_SQL)


def test_bad_answers_are_quarantined_and_trailing_text_is_no_json(spark, scratch_dir):
    # Made-up answers.
    good = '{"value": []}'
    bodies = [good, good + " trailing", good + good, good + "," + good, "[1]", None]
    rows = [(i, None, None, 200, 0, body) for i, body in enumerate(bodies)]
    schema = "response_id long, requested_at timestamp, received_at timestamp, status_code int, page_skip int, body string"
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch_dir}/feed_responses.parquet")
    got = feed.validate_feed_responses(spark, scratch_dir, f"{scratch_dir}/quarantine")
    outcomes = {r["response_id"]: r["outcome"] for r in got.collect()}
    assert outcomes == {0: "empty", 1: "not_json", 2: "not_json", 3: "not_json", 4: "not_json", 5: "no_body"}
    written = spark.read.parquet(f"{scratch_dir}/quarantine")
    assert {r["response_id"]: r["outcome"] for r in written.collect()} == outcomes
