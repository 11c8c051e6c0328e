"""Hand-made readings with answers worked out by hand."""

import datetime as dt

from pyspark.sql import functions as F

from lotcast.operators import encoding, profiles
from lotcast.schemas import GRAIN
from tests.fixtures import GOLDEN_AS_OF, UTC, final_frame


def _labelled(spark):
    return profiles.labelled_daily_rows(final_frame(spark), GOLDEN_AS_OF)


def test_labels_are_means_of_daily_means_rounded_up(spark):
    rows = _labelled(spark).select(
        "CarParkID", "Area", "Date", "IsWeekDay", "Hour", "DayAvgAvailableLots", "istrain", "AvgAvailableLots"
    ).collect()
    got = sorted(tuple(r) for r in rows)
    want = sorted(
        [
            ("001", "North", "2024-01-04", 1, "morning", 20.0, 1, 41),
            ("001", "North", "2024-01-05", 1, "morning", 41.0, 1, 41),
            ("002", "North", "2024-01-05", 1, "morning", 60.0, 1, 41),
            ("H7", "Unknown", "2024-01-05", 1, "morning", 12.0, 1, 12),
            ("001", "North", "2024-01-05", 1, "noon", 5.0, 1, 5),
            ("001", "North", "2024-01-06", 0, "morning", 90.0, 1, 90),
            ("001", "North", "2024-01-08", 1, "wee", 70.0, 1, 70),
            ("001", "North", "2024-01-08", 1, "morning", 32.5, 0, 41),
            ("002", "North", "2024-01-08", 1, "morning", 50.0, 0, 41),
            ("H7", "Unknown", "2024-01-08", 1, "morning", 8.0, 0, 12),
            ("U9", "South", "2024-01-08", 1, "morning", 0.0, 0, None),
        ]
    )
    assert got == want


def test_label_equals_windowed_mean_of_training_rows(spark):
    from pyspark.sql import Window

    labelled = _labelled(spark)
    w = Window.partitionBy("Area", "Development", "LotType", "Agency", "IsWeekDay", "Hour")
    check = labelled.withColumn(
        "windowed", F.ceil(F.round(F.avg(F.when(F.col("istrain") == 1, F.col("DayAvgAvailableLots"))).over(w), 9))
    )
    assert check.where(~F.col("windowed").eqNullSafe(F.col("AvgAvailableLots"))).count() == 0


def test_vocabulary_drops_each_columns_first_level(spark):
    vocab = encoding.one_hot_vocabulary(_labelled(spark))
    tokens = [r["token"] for r in vocab.orderBy("position").collect()]
    assert tokens == [
        "Area=South",
        "Area=Unknown",
        'Development=Blk "7", East',
        "Development=Gamma Yard",
        "LotType=Y",
        "Agency=LTA",
        "Agency=URA",
        "IsWeekDay=1",
        "Hour=noon",
        "Hour=wee",
    ]
    positions = [r["position"] for r in vocab.orderBy("position").collect()]
    assert positions == list(range(10))


def test_scoring_only_levels(spark):
    got = sorted(tuple(r) for r in encoding.scoring_only_levels(_labelled(spark)).collect())
    assert got == [("Agency", "URA"), ("Area", "South"), ("Development", "Gamma Yard"), ("LotType", "Y")]


def _published_labels(spark):
    """Labels of the scoring rows published as predictions one minute before the newest capture."""
    labelled = _labelled(spark)
    published_at = dt.datetime(2024, 1, 8, 1, 9, tzinfo=UTC)
    return profiles.scoring_rows(labelled).select(
        F.lit(1).cast("long").alias("generation"),
        F.lit(published_at).alias("published_at"),
        *GRAIN,
        F.col("AvgAvailableLots").alias("predicted_avail"),
    )
