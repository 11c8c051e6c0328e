import pytest

from lotcast.plans import results
from tests.compare import assert_same
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (results.error_by_development, results.ERROR_BY_DEVELOPMENT_SQL),
        (results.least_error_developments, results.LEAST_ERROR_DEVELOPMENTS_SQL),
        (results.error_by_snapshot, results.ERROR_BY_SNAPSHOT_SQL),
        (results.error_by_development_history, results.ERROR_BY_DEVELOPMENT_HISTORY_SQL),
        (results.results_history, results.RESULTS_HISTORY_SQL),
    ],
)
def test_results_job_matches_reference_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same(job(spark, root), root, sql)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_results_avail_matches_reference_sql(spark, scale):
    root = data_root(scale)
    assert_same(results.results_avail(spark, root), root, results.RESULTS_AVAIL_SQL)
