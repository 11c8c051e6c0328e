"""When each car park was full, and for how long.

A slot is a car park and a lot type. Its states are put in order within each local day; what a
day passes on is only its first and last state, so the days of a slot are then joined through a
table with one row per slot and day. A car park with years of history is never ordered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lotcast.operators.timeline import PERIOD, period_of

SLOT = ["car_park_id", "LotType"]


def slot_states(final: DataFrame) -> DataFrame:
    """``(car_park_id, LotType, captured_at, full)`` for each snapshot that sees a slot.

    A slot is seen when it has a reading with a number of lots, and full when none is above 0, so
    a car park with several decks is full only when all are. Repeated rows change nothing.
    """
    seen = final.where(F.col("CarParkID").isNotNull() & F.col("LotType").isNotNull() & F.col("AvailableLots").isNotNull())
    slot = [F.col("CarParkID").alias("car_park_id"), F.upper("LotType").alias("LotType")]
    return seen.groupBy(*slot, "captured_at").agg((F.max("AvailableLots") <= 0).alias("full"))


def full_lot_spells(final: DataFrame) -> DataFrame:
    """One row per longest run of snapshots that all find a slot full.

    ``ended_at`` is the next snapshot that sees the slot, null when there is none.
    """
    states = slot_states(final).withColumn(PERIOD, period_of("captured_at"))
    day = Window.partitionBy(*SLOT, PERIOD).orderBy("captured_at")
    # A stretch is a run of equal states within one day.
    states = states.withColumn("changed", (~F.col("full").eqNullSafe(F.lag("full").over(day))).cast("int"))
    states = states.withColumn("stretch", F.sum("changed").over(day))
    stretches = states.groupBy(*SLOT, PERIOD, "stretch", "full").agg(
        F.min("captured_at").alias("first_at"), F.max("captured_at").alias("last_at"), F.count("*").alias("n")
    )

    # Full stretches inside a day are spells of their own; those at its borders may go on. Of each
    # day only the outermost stretches, at most two, take part in the second ordering.
    ends = Window.partitionBy(*SLOT, PERIOD)
    stretches = stretches.withColumns(
        {
            "next_in_day": F.lead("first_at").over(ends.orderBy("stretch")),
            "outer": (F.col("stretch") == 1) | (F.col("stretch") == F.max("stretch").over(ends)),
        }
    )
    inner = stretches.where(F.col("full") & ~F.col("outer")).select(
        *SLOT, F.col("first_at").alias("started_at"), F.col("last_at").alias("last_full_at"), F.col("next_in_day").alias("ended_at"), "n"
    )
    slot = Window.partitionBy(*SLOT).orderBy("first_at")
    outer = stretches.where("outer").withColumns(
        {
            # Only the last stretch of a day can go on in the next one.
            "begins": ~F.coalesce(F.lag("full").over(slot) & F.lag("next_in_day").over(slot).isNull(), F.lit(False)),
            "next_at": F.coalesce("next_in_day", F.lead("first_at").over(slot)),
        }
    )
    outer = outer.withColumn("spell", F.sum(F.col("begins").cast("int")).over(slot)).where("full")
    joined = outer.groupBy(*SLOT, "spell").agg(
        F.min("first_at").alias("started_at"),
        F.max("last_at").alias("last_full_at"),
        F.max_by("next_at", "first_at").alias("ended_at"),
        F.sum("n").alias("n"),
    )
    return inner.unionByName(joined.drop("spell")).withColumnRenamed("n", "n_snapshots")
