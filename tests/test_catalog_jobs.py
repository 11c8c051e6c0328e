import pytest

from lotcast.plans import catalog
from tests.compare import assert_same
from tests.conftest import data_root


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize(
    "job,sql",
    [
        (catalog.snapshot_catalog, catalog.SNAPSHOT_CATALOG_SQL),
        (catalog.snapshot_header_check, catalog.SNAPSHOT_HEADER_CHECK_SQL),
        (catalog.clock_disagreement, catalog.CLOCK_DISAGREEMENT_SQL),
        (catalog.snapshot_sizes, catalog.SNAPSHOT_SIZES_SQL),
        (catalog.missing_ticks, catalog.MISSING_TICKS_SQL),
        (catalog.retried_ticks, catalog.RETRIED_TICKS_SQL),
        (catalog.out_of_order_landings, catalog.OUT_OF_ORDER_LANDINGS_SQL),
    ],
)
def test_catalog_job_matches_reference_sql(spark, scale, job, sql):
    root = data_root(scale)
    assert_same(job(spark, root), root, sql)
