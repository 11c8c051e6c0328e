"""Daily means, the holdout split, profile labels and the training gate.

The label of a profile (Area, Development, LotType, Agency, IsWeekDay, Hour) is a
mean of daily means: every car-park day counts once however many readings it has,
and car parks sharing a profile are pooled. The current date's current bucket is
held out: it is what gets scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotcast.functions import ceil_whole
from lotcast.functions.buckets import bucket_of_hour
from lotcast.functions.clock import as_micros, local_fields
from lotcast.schemas import GRAIN, LOCAL_OFFSET, PROFILE

DEFAULT_MIN_RECORDS = 500


def default_as_of(final: DataFrame) -> int | None:
    """Capture instant (epoch micros) of the newest snapshot: the tick being refreshed."""
    return final.agg(F.max(F.unix_micros("captured_at"))).first()[0]


def current_bucket(as_of, offset: str = LOCAL_OFFSET) -> tuple[str, str]:
    """Local date and bucket name of an instant; these identify the rows to score."""
    date, hour, _ = local_fields(as_micros(as_of), offset)
    return date, bucket_of_hour(hour)


def bucket_counts(final: DataFrame) -> DataFrame:
    """Readings per (IsWeekDay, Hour) group that occurs, repeated rows included."""
    return final.groupBy("IsWeekDay", "Hour").agg(F.count(F.lit(1)).alias("records"))


def sufficiency_gate(counts: DataFrame, min_records: int = DEFAULT_MIN_RECORDS) -> DataFrame:
    """One row: whether the smallest existing group holds at least ``min_records``.

    Absent groups do not count against the gate, and no groups at all fails it.
    """
    return counts.agg(
        F.coalesce(F.min("records") >= F.lit(min_records), F.lit(False)).alias("sufficient"),
        F.count(F.lit(1)).alias("n_groups"),
        F.min("records").alias("smallest_group"),
    ).withColumn("min_records", F.lit(min_records).cast("long"))


def daily_bucket_average(final: DataFrame) -> DataFrame:
    """Mean free lots per car park, date and bucket; null keys form groups, null lots are ignored."""
    return final.groupBy(*GRAIN).agg(F.avg("AvailableLots").alias("DayAvgAvailableLots"))


def flag_holdout(daily: DataFrame, as_of, offset: str = LOCAL_OFFSET) -> DataFrame:
    """``istrain`` = 0 for the as-of date's current bucket, else 1 (null and future dates too)."""
    date, bucket = current_bucket(as_of, offset)
    scoring = (F.col("Date") == F.lit(date)) & (F.col("Hour") == F.lit(bucket))
    return daily.withColumn("istrain", F.when(scoring, F.lit(0)).otherwise(F.lit(1)).cast("long"))


def profile_average(flagged: DataFrame) -> DataFrame:
    """Label per profile: the training rows' daily means averaged and rounded up.

    Rows with a null profile key get no label. A profile whose daily means are all
    null gets a null label.
    """
    train = flagged.where(F.col("istrain") == 1).na.drop(subset=PROFILE)
    return train.groupBy(*PROFILE).agg(ceil_whole(F.avg("DayAvgAvailableLots")).alias("AvgAvailableLots"))


def attach_label(flagged: DataFrame, labels: DataFrame) -> DataFrame:
    """Left join of each daily row to its profile label; unmatched rows keep a null label.

    Adaptive execution turns this into a broadcast join when the label table turns out
    small at run time, and splits a skewed profile otherwise.
    """
    return flagged.join(labels, PROFILE, "left").select(*GRAIN, "DayAvgAvailableLots", "istrain", "AvgAvailableLots")


def labelled_daily_rows(final: DataFrame, as_of=None, offset: str = LOCAL_OFFSET) -> DataFrame:
    """Daily rows with holdout flag and profile label; ``as_of`` defaults to the newest snapshot."""
    if as_of is None:
        as_of = default_as_of(final)
    flagged = flag_holdout(daily_bucket_average(final), as_of if as_of is not None else 0, offset)
    return attach_label(flagged, profile_average(flagged))


def availability_profile(final: DataFrame, as_of=None, offset: str = LOCAL_OFFSET) -> DataFrame:
    """The label table: typical free lots per profile, from training rows only."""
    if as_of is None:
        as_of = default_as_of(final)
    flagged = flag_holdout(daily_bucket_average(final), as_of if as_of is not None else 0, offset)
    return profile_average(flagged)


def split_sizes(flagged: DataFrame) -> DataFrame:
    """Row counts of the daily table and its two splits."""
    return flagged.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("istrain") == 1).alias("n_train"),
        F.count_if(F.col("istrain") == 0).alias("n_score"),
    )


def training_rows(labelled: DataFrame) -> DataFrame:
    """Rows a model can learn from: training split with a label and a daily mean."""
    return labelled.where(
        (F.col("istrain") == 1) & F.col("AvgAvailableLots").isNotNull() & F.col("DayAvgAvailableLots").isNotNull()
    )


def scoring_rows(labelled: DataFrame) -> DataFrame:
    """Rows of the current bucket, to be scored."""
    return labelled.where(F.col("istrain") == 0)


def sort_by_date(rows: DataFrame) -> DataFrame:
    """Rows in date order, the other grain columns breaking ties, for export."""
    return rows.orderBy("Date", *[c for c in GRAIN if c != "Date"])


def preview_rows(rows: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows in grain order: a small look at what will be scored."""
    return rows.orderBy(*GRAIN).limit(n)
