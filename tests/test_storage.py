import datetime as dt
import os
import random

import pytest
from lotcast.schemas import FEED_RESPONSES_SCHEMA

UTC = dt.timezone.utc


def _responses(spark):
    # Made-up feed answers covering every outcome.
    t = dt.datetime(2024, 1, 8, 1, 10, tzinfo=UTC)
    ok = '{"value":[{"Agency":"HDB","CarParkID":"007","Area":"","Development":"A","Location":"1 2","AvailableLots":"41","LotType":"C"},{"CarParkID":"8","AvailableLots":3}]}'
    rows = [
        (1, t, t, 200, 0, ok),
        (2, t, t, 200, 0, ok),
        (3, t, t, 503, 500, None),
        (4, t, t, 429, 0, "Too many requests"),
        (5, t, t, 200, 500, '{"odata.metadata":"x"}'),
        (6, t, t, 200, 1000, '{"value":[]}'),
        (7, t, t, None, 1500, '{"value":{"a":1}}'),
        (8, t, t, 200, 0, ok.replace('"A"', '"\\u0041"')),
    ]
    return spark.createDataFrame(rows, FEED_RESPONSES_SCHEMA)


def test_feature_sets_round_trip_by_split(spark, scratch_dir):
    from lotcast.operators import profiles
    from lotcast.sources.feature_sets import store_feature_sets
    from tests.fixtures import GOLDEN_AS_OF, final_frame

    labelled = profiles.labelled_daily_rows(final_frame(spark), GOLDEN_AS_OF)
    train, scoring = store_feature_sets(labelled, os.path.join(scratch_dir, "sets"))
    assert train.count() == 7 and scoring.count() == 4
    cols = ["CarParkID", "Date", "Hour", "DayAvgAvailableLots", "AvgAvailableLots"]
    assert sorted(map(tuple, scoring.select(*cols).collect()), key=repr) == sorted(
        map(tuple, profiles.scoring_rows(labelled).select(*cols).collect()), key=repr
    )
