"""Large histories are shuffled as few times as a job needs. All rows are made up."""

from pyspark.sql import functions as F

from lotcast.operators import catalog
from tests.fixtures import final_frame


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_snapshot_sizes_do_not_multiply_the_readings(spark):
    final = final_frame(spark).checkpoint()
    twice = final.union(final.where("CarParkID = '001'"))
    sizes = catalog.snapshot_sizes(twice)
    assert "Expand" not in _plan(sizes)
    newest = sizes.orderBy(F.desc("snapshot_id")).first()
    assert newest[1:] == (5, 4, 4, 4)
