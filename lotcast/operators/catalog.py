"""Checks on the landed snapshot files and the landing manifest.

These jobs watch the feed itself: which files exist and when they landed, whether
their headers and clocks agree with what they claim, which scheduled ticks left
nothing, which were polled twice, and how late and out of order files arrive.
Per-file counts are aggregated from the readings first, so only one small row per
file meets the manifest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotcast.functions import captured_at_from_name, local_clock, snapshot_id
from lotcast.functions.clock import MICROS_PER_HOUR
from lotcast.operators.timeline import consecutive_gaps, dense_rank_desc
from lotcast.schemas import DECLARED_HEADER, LOCAL_OFFSET, READING_COLUMNS


def rows_per_file(lot_readings: DataFrame) -> DataFrame:
    """Landed rows per file name, repeated rows counted."""
    return lot_readings.groupBy("snapshot_file").agg(F.count(F.lit(1)).alias("n_rows"))


def whole_seconds_between(start, end):
    """Whole seconds from ``start`` to ``end``, rounded down."""
    return F.floor((F.unix_micros(end) - F.unix_micros(start)) / F.lit(1_000_000)).cast("long")


def snapshot_catalog(lot_readings: DataFrame, snapshot_files: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    """One row per known file with capture instant, landing delay, size and recency rank."""
    counts = rows_per_file(lot_readings)
    listed = snapshot_files.select(
        F.col("object_name").alias("snapshot_file"), "tick_at", "try_number", "landed_at", "header"
    )
    files = counts.join(listed, "snapshot_file", "full_outer")
    files = files.withColumn("captured_at", captured_at_from_name("snapshot_file", offset))
    files = files.select(
        "snapshot_file",
        snapshot_id("captured_at").alias("snapshot_id"),
        "captured_at",
        "tick_at",
        "try_number",
        "landed_at",
        "header",
        whole_seconds_between(F.col("captured_at"), F.col("landed_at")).alias("landing_delay_seconds"),
        F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
    )
    return dense_rank_desc(files, "captured_at", "capture_rank").orderBy("capture_rank", "snapshot_file")


def snapshot_header_check(lot_readings: DataFrame, snapshot_files: DataFrame) -> DataFrame:
    """Files the history leaves out: a header other than the declared one, or no manifest row."""
    counts = rows_per_file(lot_readings)
    listed = snapshot_files.select(F.col("object_name").alias("snapshot_file"), "header")
    files = counts.join(listed, "snapshot_file", "full_outer")
    unlisted = files["header"].isNull() & files["n_rows"].isNotNull()
    other_header = files["header"].isNotNull() & (files["header"] != F.lit(DECLARED_HEADER))
    return files.where(unlisted | other_header).select(
        "snapshot_file", "header", F.coalesce(F.col("n_rows"), F.lit(0)).cast("long").alias("n_rows")
    )


def clock_disagreement(history: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    """Stamped (Date, Day, Time) combinations that differ from the time in the file name."""
    combos = history.groupBy("snapshot_file", "captured_at", "Date", "Day", "Time").agg(
        F.count(F.lit(1)).alias("n_rows")
    )
    clock = local_clock("captured_at", offset)
    combos = combos.withColumns(
        {"name_date": clock.date_text, "name_day": clock.weekday, "name_time": clock.time_text}
    )

    def differs(a, b):
        return F.coalesce(F.col(a) != F.col(b), F.lit(True))

    return combos.where(differs("Date", "name_date") | differs("Day", "name_day") | differs("Time", "name_time")).select(
        "snapshot_file", "name_date", "name_day", "name_time", "Date", "Day", "Time", "n_rows"
    )


def snapshot_sizes(history: DataFrame) -> DataFrame:
    """Rows, distinct rows, car parks and (car park, lot type) slots of every snapshot.

    The readings are shuffled once, by snapshot and car park. Rows, slots and car parks are then
    counted one after the other where they lie.
    """
    dealt = history.select("snapshot_id", *READING_COLUMNS).repartition("snapshot_id", "CarParkID")
    rows = dealt.groupBy("snapshot_id", *READING_COLUMNS).agg(F.count("*").alias("n"))
    slots = rows.groupBy("snapshot_id", "CarParkID", "LotType").agg(F.sum("n").alias("n"), F.count("*").alias("n_distinct"))
    car_parks = slots.groupBy("snapshot_id", "CarParkID").agg(
        F.sum("n").alias("n"), F.sum("n_distinct").alias("n_distinct"), F.count("*").alias("n_slots")
    )
    named = F.col("CarParkID").isNotNull()
    return car_parks.groupBy("snapshot_id").agg(
        F.sum("n").alias("n_rows"),
        F.sum("n_distinct").alias("n_distinct_rows"),
        F.count_if(named).alias("n_car_parks"),
        F.sum(F.when(named, F.col("n_slots")).otherwise(0)).alias("n_slots"),
    )


def tick_interval(snapshot_files: DataFrame) -> int | None:
    """Most frequent gap (micros) between consecutive distinct ticks; ties go to the smallest."""
    gaps = consecutive_gaps(snapshot_files, "tick_at").where(F.col("gap_micros").isNotNull())
    top = gaps.groupBy("gap_micros").agg(F.count(F.lit(1)).alias("n")).orderBy(F.desc("n"), "gap_micros").first()
    return None if top is None else int(top["gap_micros"])


def missing_ticks(spark: SparkSession, snapshot_files: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    """Scheduled ticks, on the grid of the usual interval, that left no file."""
    interval = tick_interval(snapshot_files)
    bounds = snapshot_files.agg(
        F.min(F.unix_micros("tick_at")).alias("lo"), F.max(F.unix_micros("tick_at")).alias("hi")
    ).first()
    schema = "tick_at timestamp, local_time string"
    if interval is None or interval <= 0 or bounds["lo"] is None:
        return spark.createDataFrame([], schema)
    lo, hi = int(bounds["lo"]), int(bounds["hi"])
    expected = spark.range(0, (hi - lo) // interval + 1).select(
        F.timestamp_micros(F.lit(lo) + F.col("id") * F.lit(interval)).alias("tick_at")
    )
    seen = snapshot_files.select("tick_at").where(F.col("tick_at").isNotNull()).distinct()
    gaps = expected.join(seen, "tick_at", "left_anti")
    return gaps.select("tick_at", local_clock("tick_at", offset).minute_text.alias("local_time"))


def retried_ticks(lot_readings: DataFrame, snapshot_files: DataFrame, offset: str = LOCAL_OFFSET) -> DataFrame:
    """Ticks with two or more files, their names in capture order and the rows they hold."""
    files = snapshot_files.select(
        "tick_at", "object_name", captured_at_from_name("object_name", offset).alias("captured_at")
    ).where(F.col("tick_at").isNotNull())
    per_tick = Window.partitionBy("tick_at")
    files = files.withColumn("_n", F.count(F.lit(1)).over(per_tick)).where(F.col("_n") >= 2)
    counts = rows_per_file(lot_readings).withColumnRenamed("snapshot_file", "object_name")
    files = files.join(counts, "object_name", "left")
    ordered = F.array_sort(F.collect_list(F.struct("captured_at", "object_name")))
    return files.groupBy("tick_at").agg(
        F.count(F.lit(1)).alias("n_files"),
        F.transform(ordered, lambda s: s["object_name"]).alias("files"),
        F.coalesce(F.sum("n_rows"), F.lit(0)).cast("long").alias("n_rows"),
    )


def out_of_order_landings(snapshot_files: DataFrame, offset: str = LOCAL_OFFSET, bucket_micros: int = MICROS_PER_HOUR) -> DataFrame:
    """Files that landed after a later-captured file had already landed, with how many did.

    File j overtakes file i when j was captured later but landed earlier. Candidates
    are found with a bucketed range join instead of comparing all pairs: when a file is
    captured before it lands, j's capture falls inside i's capture-to-landing span;
    the rare file stamped as landing before its capture is matched the other way, by
    i's span end falling inside j's reversed span. Each pair is produced once.
    """
    files = snapshot_files.select(
        "object_name",
        captured_at_from_name("object_name", offset).alias("captured_at"),
        "landed_at",
    ).where(F.col("captured_at").isNotNull() & F.col("landed_at").isNotNull())
    c = F.unix_micros("captured_at")
    lnd = F.unix_micros("landed_at")
    files = files.select(
        "*",
        c.alias("c"),
        lnd.alias("l"),
        F.least(c, lnd).alias("lo"),
        F.greatest(c, lnd).alias("hi"),
    )

    def buckets(lo, hi):
        return F.explode(
            F.sequence(F.floor(lo / F.lit(bucket_micros)), F.floor(hi / F.lit(bucket_micros)))
        ).alias("bucket")

    i_side = files.select(
        F.col("object_name").alias("i_name"),
        F.col("c").alias("ci"),
        F.col("l").alias("li"),
        F.col("lo").alias("loi"),
        F.col("hi").alias("hii"),
    )
    j_side = files.select(F.col("object_name").alias("j_name"), F.col("c").alias("cj"), F.col("l").alias("lj"))

    # j captured inside i's span.
    span_i = i_side.select("*", buckets(F.col("loi"), F.col("hii")))
    point_j = j_side.withColumn("bucket", F.floor(F.col("cj") / F.lit(bucket_micros)))
    inside = span_i.join(point_j, "bucket").where(
        (F.col("cj") >= F.col("loi")) & (F.col("cj") <= F.col("hii"))
    )
    # j stamped as landing before its capture, captured after i's span ends.
    reversed_j = j_side.where(F.col("lj") < F.col("cj")).select("*", buckets(F.col("lj"), F.col("cj")))
    point_i = i_side.withColumn("bucket", F.floor(F.col("hii") / F.lit(bucket_micros)))
    around = point_i.join(reversed_j, "bucket").where(
        (F.col("cj") > F.col("hii")) & (F.col("hii") >= F.col("lj"))
    )
    pairs = inside.select("i_name", "ci", "li", "cj", "lj").unionByName(around.select("i_name", "ci", "li", "cj", "lj"))
    overtaking = pairs.where((F.col("cj") > F.col("ci")) & (F.col("lj") < F.col("li")))
    counts = overtaking.groupBy(F.col("i_name").alias("object_name")).agg(F.count(F.lit(1)).alias("overtaken_by"))
    return files.join(counts, "object_name", "inner").select(
        "object_name",
        "captured_at",
        "landed_at",
        F.col("overtaken_by").cast("long"),
        whole_seconds_between(F.col("captured_at"), F.col("landed_at")).alias("delay_seconds"),
    )
