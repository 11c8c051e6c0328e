import datetime as dt

from pyspark.sql import functions as F

from lotcast.functions import captured_at_from_name, hour_bucket, local_clock, snapshot_id, snapshot_name
from lotcast.operators import profiles

UTC = dt.timezone.utc


def test_hour_buckets_cover_the_day_and_fall_back_to_night(spark):
    df = spark.createDataFrame([(h,) for h in list(range(24)) + [-1, 24, None]], "h int")
    got = [r["b"] for r in df.select(hour_bucket("h").alias("b")).collect()]
    counts = {name: got[:24].count(name) for name in set(got[:24])}
    assert counts == {"late": 2, "wee": 5, "morning": 5, "noon": 2, "afternoon": 4, "evening": 4, "night": 2}
    assert got[24:] == ["night", "night", "night"]


def test_local_clock_crosses_midnight_at_the_offset(spark):
    df = spark.createDataFrame(
        [(dt.datetime(2024, 1, 5, 15, 59, 59, tzinfo=UTC),), (dt.datetime(2024, 1, 5, 16, 0, 0, tzinfo=UTC),)],
        "ts timestamp",
    )
    clock = local_clock("ts")
    got = [tuple(r) for r in df.select(clock.date_text, clock.weekday, clock.time_text).collect()]
    assert got == [("2024-01-05", 4, "23:59"), ("2024-01-06", 5, "00:00")]


def test_local_clock_ignores_session_time_zone(spark):
    df = spark.createDataFrame([(dt.datetime(2024, 1, 5, 16, 0, 0, tzinfo=UTC),)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        clock = local_clock("ts")
        row = df.select(clock.date_text.alias("d"), clock.time_text.alias("t"), snapshot_id("ts").alias("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert (row["d"], row["t"], row["s"]) == ("2024-01-06", "00:00", "20240105T160000Z")


def test_snapshot_name_round_trip(spark):
    local_midnight = dt.datetime(2024, 2, 1, 0, 0, 5, tzinfo=dt.timezone(dt.timedelta(hours=8)))
    df = spark.createDataFrame([(local_midnight,)], "ts timestamp")
    row = df.select(snapshot_name("ts").alias("n")).withColumn("back", captured_at_from_name("n")).first()
    assert row["n"] == "snapshot_data_01:02:2024_00:00:05.csv"
    names = spark.createDataFrame([("snapshot_data_31:02:2024_00:00:05.csv",), ("notes.txt",), (None,)], "n string")
    assert [r[0] for r in names.select(captured_at_from_name("n")).collect()] == [None, None, None]
    check = df.select(F.unix_micros("ts")).first()[0]
    assert spark.createDataFrame([(row["n"],)], "n string").select(F.unix_micros(captured_at_from_name("n"))).first()[0] == check


def test_gate_needs_every_existing_group_to_reach_the_threshold(spark):
    def decide(sizes):
        rows = [(1, f"b{i}", n) for i, n in enumerate(sizes)]
        counts = spark.createDataFrame(rows, "IsWeekDay long, Hour string, records long")
        return profiles.sufficiency_gate(counts, 500).first()

    assert decide([500, 500])["sufficient"] is True
    assert decide([500, 499])["sufficient"] is False
    assert decide([500])["sufficient"] is True
    empty = decide([])
    assert (empty["sufficient"], empty["n_groups"], empty["smallest_group"], empty["min_records"]) == (False, 0, None, 500)


def test_holdout_keeps_null_and_future_dates_in_training(spark):
    daily = spark.createDataFrame(
        [(None, "morning"), ("2024-01-09", "morning"), ("2024-01-08", "morning"), ("2024-01-08", "noon")],
        "Date string, Hour string",
    )
    as_of = dt.datetime(2024, 1, 8, 1, 10, tzinfo=UTC)
    got = [r["istrain"] for r in profiles.flag_holdout(daily, as_of).collect()]
    assert got == [1, 1, 0, 1]
