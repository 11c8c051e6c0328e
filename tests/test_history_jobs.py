import pytest

from lotcast.plans import history
from tests.compare import assert_same
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (history.bucket_counts, history.BUCKET_COUNTS_SQL),
        (history.sufficiency_gate, history.SUFFICIENCY_GATE_SQL),
        (history.availability_profile, history.AVAILABILITY_PROFILE_SQL),
        (history.split_sizes, history.SPLIT_SIZES_SQL),
        (history.daily_bucket_average, history.DAILY_BUCKET_AVERAGE_SQL),
        (history.labelled_daily_rows, history.LABELLED_DAILY_ROWS_SQL),
        (history.latest_snapshot, history.LATEST_SNAPSHOT_SQL),
    ],
)
def test_history_job_matches_reference_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same(job(spark, root), root, sql)
