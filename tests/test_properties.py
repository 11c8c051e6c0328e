"""Properties on random dirty readings: a direct Python computation agrees with the jobs,
and results do not depend on row order or partitioning. All rows are made up."""

import datetime as dt
import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lotcast.operators import profiles
from lotcast.operators.readings import clean_readings, derive_calendar
from lotcast.schemas import READING_SCHEMA

AS_OF = dt.datetime(2024, 1, 8, 1, 10, tzinfo=dt.timezone.utc)  # Monday 09:10 local
DATES = ["2024-01-06", "2024-01-07", "2024-01-08", None]

row = st.tuples(
    st.sampled_from(["001", "1", "Z1", None]),
    st.sampled_from(["North", " North ", "NORTH", "", "   ", None]),
    st.sampled_from(["Alpha", "Alpha ", "Beta", None]),
    st.just("loc"),
    st.one_of(st.none(), st.integers(-5, 400)),
    st.sampled_from(["C", "c", "Y"]),
    st.sampled_from(["HDB", " HDB", "LTA"]),
    st.sampled_from(DATES),
    st.sampled_from([0, 4, 5, 6]),
    st.sampled_from(["00:30", "06:59", "07:00", "09:10", "11:59", "13:00", "22:15", "bad"]),
)


def bucket(time):
    try:
        h = int(time.split(":")[0])
    except ValueError:
        return "night"
    for lo, hi, name in [(0, 1, "late"), (2, 6, "wee"), (7, 11, "morning"), (12, 13, "noon"), (14, 17, "afternoon"), (18, 21, "evening")]:
        if lo <= h <= hi:
            return name
    return "night"


def clean(v):
    v = None if v is None else v.strip(" ")
    return "Unknown" if not v else v


def direct_labels(rows):
    daily = {}
    for cp, area, dev, _, lots, lt, ag, date, day, time in rows:
        key = (cp, clean(area), clean(dev), clean(lt), clean(ag), date, int(day < 5), bucket(time))
        daily.setdefault(key, []).append(lots)
    sums = {}
    for key, lots in daily.items():
        cp, area, dev, lt, ag, date, wd, hour = key
        if date == "2024-01-08" and hour == "morning":
            continue
        vals = [x for x in lots if x is not None]
        mean = sum(vals) / len(vals) if vals else None
        sums.setdefault((area, dev, lt, ag, wd, hour), []).append(mean)
    out = set()
    for p, means in sums.items():
        vals = [m for m in means if m is not None]
        label = math.ceil(round(sum(vals) / len(vals), 9)) if vals else None
        out.add(p + (label,))
    return out


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(row, min_size=1, max_size=40))
def test_labels_match_direct_computation_in_any_order(spark, rows):
    df = spark.createDataFrame(rows, READING_SCHEMA)
    final = derive_calendar(clean_readings(df))
    got = {tuple(r) for r in profiles.availability_profile(final, AS_OF).collect()}
    assert got == direct_labels(rows)
    shuffled = derive_calendar(clean_readings(spark.createDataFrame(list(reversed(rows)), READING_SCHEMA).repartition(3)))
    assert {tuple(r) for r in profiles.availability_profile(shuffled, AS_OF).collect()} == got
    flagged = profiles.flag_holdout(profiles.daily_bucket_average(final), AS_OF)
    sizes = profiles.split_sizes(flagged).first()
    assert sizes["n_rows"] == sizes["n_train"] + sizes["n_score"]
