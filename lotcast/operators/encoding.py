"""Indicator encoding of the six profile columns.

Every observed level of a column becomes an indicator except the column's first
level in its own sort order (strings by code point, the day-type flag as an
integer), so each column is coded against a baseline. A null, the baseline and a
level never seen all encode as zeros. Levels are taken from training and scoring
rows together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotcast.operators.joins import broadcast_if_small
from lotcast.schemas import PROFILE

NUMERIC_LEVELS = {"IsWeekDay"}

# Largest vocabulary the driver will hold for a model; beyond it the job stops with an error.
MAX_VOCABULARY = 1_000_000


def _level_entry(name: str, index: int) -> Column:
    value = F.col(name)
    numeric = name in NUMERIC_LEVELS
    return F.when(
        value.isNotNull(),
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(index).alias("column_index"),
            (value.cast("long") if numeric else F.lit(None).cast("long")).alias("num_key"),
            (F.lit(None).cast("string") if numeric else value.cast("string")).alias("str_key"),
            value.cast("string").alias("level"),
        ),
    )


def profile_levels(rows: DataFrame, columns=PROFILE) -> DataFrame:
    """One row per (row, profile column) with a non-null value, keeping ``istrain``."""
    entries = F.filter(F.array(*[_level_entry(c, i) for i, c in enumerate(columns)]), lambda e: e.isNotNull())
    return rows.select("istrain", F.inline(entries))


def one_hot_vocabulary(rows: DataFrame, columns=PROFILE) -> DataFrame:
    """Indicator tokens ``column=level`` with their positions in the feature vector."""
    levels = profile_levels(rows, columns).drop("istrain").distinct()
    in_column = Window.partitionBy("column_index").orderBy("num_key", "str_key")
    levels = levels.withColumn("_r", F.row_number().over(in_column)).where(F.col("_r") > 1)
    sizes = levels.groupBy("column_index").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("column_index").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("column_index", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    vocab = levels.join(broadcast_if_small(offsets), "column_index")
    return vocab.select(
        (F.col("_off") + F.col("_r") - 2).cast("long").alias("position"),
        "column_name",
        "level",
        F.concat(F.col("column_name"), F.lit("="), F.col("level")).alias("token"),
    )


def vocabulary_list(vocabulary: DataFrame, limit: int = MAX_VOCABULARY) -> list[str]:
    """The tokens in position order, on the driver, for building the model."""
    size = vocabulary.count()
    if size > limit:
        raise ValueError(f"indicator vocabulary of {size} tokens exceeds the limit of {limit}")
    return [r["token"] for r in vocabulary.orderBy("position").select("token").collect()]


def feature_names(vocabulary: DataFrame, mean_column: str = "DayAvgAvailableLots") -> DataFrame:
    """Ordered model inputs: the current-bucket mean, then every indicator token."""
    spark = vocabulary.sparkSession
    head = spark.range(1).select(F.lit(0).cast("long").alias("position"), F.lit(mean_column).alias("feature"))
    tail = vocabulary.select((F.col("position") + 1).alias("position"), F.col("token").alias("feature"))
    return head.unionByName(tail)


def scoring_only_levels(rows: DataFrame, columns=PROFILE) -> DataFrame:
    """Levels seen in rows to score but in no training row: values the model never learned."""
    levels = profile_levels(rows, columns)
    seen = levels.groupBy("column_name", "level").agg(
        F.max((F.col("istrain") == 0).cast("int")).alias("_in_score"),
        F.max((F.col("istrain") == 1).cast("int")).alias("_in_train"),
    )
    return seen.where((F.col("_in_score") == 1) & (F.col("_in_train") == 0)).select("column_name", "level")
