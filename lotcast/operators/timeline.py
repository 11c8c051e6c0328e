"""Ordered computations over time without funnelling a table into one task.

Ranks, running totals and as-of lookups over a time column are computed in two
levels: a window partitioned by a coarse period (a day by default) does the work
inside each period, and a small table with one row per period carries the totals of
earlier periods forward. Only that per-period table, which grows with the calendar
and not with the data, is ever ordered as a whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotcast.functions.clock import MICROS_PER_DAY
from lotcast.operators.joins import broadcast_if_small

PERIOD = "_period"


def period_of(ts: Column | str, period_micros: int = MICROS_PER_DAY) -> Column:
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / F.lit(period_micros))


def dense_rank_desc(df: DataFrame, ts_col: str, out_col: str, period_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Add the dense rank of ``ts_col`` in descending order (1 = latest, nulls last)."""
    times = df.select(F.col(ts_col).alias("_t")).distinct().withColumn(PERIOD, period_of("_t", period_micros))
    in_period = Window.partitionBy(PERIOD).orderBy(F.col("_t").desc_nulls_last())
    ranked = times.withColumn("_r", F.dense_rank().over(in_period))
    sizes = times.groupBy(PERIOD).agg(F.count(F.lit(1)).alias("_n"))
    later = Window.orderBy(F.col(PERIOD).desc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(PERIOD, F.coalesce(F.sum("_n").over(later), F.lit(0)).alias("_off"))
    offsets = broadcast_if_small(offsets.withColumnRenamed(PERIOD, "_p"))
    ranks = ranked.join(offsets, ranked[PERIOD].eqNullSafe(offsets["_p"]), "left").select(
        "_t", (F.col("_off") + F.col("_r")).cast("long").alias(out_col)
    )
    return df.join(broadcast_if_small(ranks), df[ts_col].eqNullSafe(ranks["_t"]), "left").drop("_t")


def running_sums(
    df: DataFrame,
    ts_col: str,
    value_cols: list[str],
    tie_cols: list[str] | None = None,
    period_micros: int = MICROS_PER_DAY,
) -> DataFrame:
    """Add ``<col>_cum``: the sum of each value column over rows at or before this one.

    Rows are ordered by ``ts_col`` then ``tie_cols``; rows with a null time are left out.
    """
    tie_cols = tie_cols or []
    order = [F.col(ts_col)] + [F.col(c) for c in tie_cols]
    rows = df.where(F.col(ts_col).isNotNull()).withColumn(PERIOD, period_of(ts_col, period_micros))
    upto = Window.partitionBy(PERIOD).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumns({f"_in_{c}": F.sum(c).over(upto) for c in value_cols})
    totals = rows.groupBy(PERIOD).agg(*[F.sum(c).alias(f"_tot_{c}") for c in value_cols])
    before = Window.orderBy(PERIOD).rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        PERIOD, *[F.coalesce(F.sum(f"_tot_{c}").over(before), F.lit(0)).alias(f"_prev_{c}") for c in value_cols]
    )
    out = rows.join(broadcast_if_small(carried), PERIOD, "left")
    out = out.withColumns({f"{c}_cum": F.col(f"_prev_{c}") + F.col(f"_in_{c}") for c in value_cols})
    return out.drop(PERIOD, *[f"_in_{c}" for c in value_cols], *[f"_prev_{c}" for c in value_cols])


def latest_at_or_before(
    left: DataFrame,
    left_ts: str,
    right: DataFrame,
    right_ts: str,
    value_col: str,
    out_col: str,
    period_micros: int = MICROS_PER_DAY,
) -> DataFrame:
    """As-of lookup: for each left row, ``value_col`` of the latest right row at or before it.

    Right rows at exactly the left time count. Ties among right rows at one time are
    broken by the larger value. Left rows with a null time, or with no right row at or
    before them, get null.
    """
    marker = "_side"
    lhs = left.select(
        F.col(left_ts).alias("_t"),
        F.lit(1).alias(marker),
        F.lit(None).cast(right.schema[value_col].dataType).alias("_v"),
        F.struct(*[F.col(c) for c in left.columns]).alias("_row"),
    )
    rhs = right.where(F.col(right_ts).isNotNull()).select(
        F.col(right_ts).alias("_t"),
        F.lit(0).alias(marker),
        F.col(value_col).alias("_v"),
        F.lit(None).cast(lhs.schema["_row"].dataType).alias("_row"),
    )
    events = lhs.unionByName(rhs).withColumn(PERIOD, period_of("_t", period_micros))
    key = F.when(F.col(marker) == 0, F.struct(F.col("_t"), F.col("_v")))
    upto = (
        Window.partitionBy(PERIOD)
        .orderBy(F.col("_t"), F.col(marker))
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    events = events.withColumn("_in", F.max(key).over(upto))
    # Periods without a right row need a row too, to carry the latest one of earlier periods.
    last_per_period = events.groupBy(PERIOD).agg(F.max(key).alias("_last"))
    before = Window.orderBy(PERIOD).rowsBetween(Window.unboundedPreceding, -1)
    carried = last_per_period.select(PERIOD, F.max("_last").over(before).alias("_prev"))
    hits = events.where(F.col(marker) == 1).join(broadcast_if_small(carried), PERIOD, "left")
    hits = hits.withColumn(
        out_col,
        F.when(F.col("_t").isNotNull(), F.greatest(F.col("_in"), F.col("_prev"))["_v"]),
    )
    return hits.select(*[F.col(f"_row.{c}").alias(c) for c in left.columns], out_col)


def consecutive_gaps(df: DataFrame, ts_col: str, period_micros: int = MICROS_PER_DAY) -> DataFrame:
    """Distinct non-null times with ``gap_micros`` to the previous distinct time (null for the first)."""
    times = (
        df.select(F.col(ts_col).alias("_t"))
        .where(F.col("_t").isNotNull())
        .distinct()
        .withColumn(PERIOD, period_of("_t", period_micros))
    )
    in_period = Window.partitionBy(PERIOD).orderBy("_t")
    times = times.withColumn("_prev_t", F.lag("_t").over(in_period))
    ends = times.groupBy(PERIOD).agg(F.max("_t").alias("_end"))
    earlier = Window.orderBy(PERIOD)
    carried = ends.select(PERIOD, F.lag("_end").over(earlier).alias("_prev_end"))
    out = times.join(broadcast_if_small(carried), PERIOD, "left")
    prev = F.coalesce(F.col("_prev_t"), F.col("_prev_end"))
    return out.select(
        F.col("_t").alias(ts_col),
        (F.unix_micros("_t") - F.unix_micros(prev)).alias("gap_micros"),
    )
