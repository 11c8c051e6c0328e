"""Room in car parks over time and nearby, on made-up readings and the stored ones."""

import datetime as dt

import pytest

from lotcast.operators import availability
from lotcast.plans import availability as jobs
from tests.compare import assert_same
from tests.conftest import data_root

SCHEMA = "snapshot_id string, captured_at timestamp, CarParkID string, LotType string, Location string, AvailableLots long"


def at(hour):
    return f"s{hour}", dt.datetime(2024, 1, 1, hour)


def test_skipped_polls_are_carried_and_ended_slots_are_not(spark):
    rows = [
        (*at(1), "A", "C", "p", 5), (*at(1), "A", "c", "p", 4), (*at(1), "A", "C", None, 2), (*at(1), "B", "C", "q", 10),
        (*at(2), "B", "C", "q", 7), (*at(2), "A", "C", "p", None),
        (*at(3), "D", "Unknown", "q", 1),
        (*at(4), "A", "C", "p", 1),
        (*at(5), "E", "Y", "p", 3),
    ]
    got = availability.free_lots_over_time(spark.createDataFrame(rows, SCHEMA)).drop("captured_at").collect()
    # B ends at 2; A has 4 + 2 lots at 1, which stand until it is seen again at 4.
    assert sorted(map(tuple, got)) == [("s1", "C", 2, 0, 16), ("s2", "C", 2, 1, 13), ("s3", "C", 1, 1, 6), ("s4", "C", 1, 0, 1), ("s5", "Y", 1, 0, 3)]


def test_nearest_room_across_the_date_line_and_without_any(spark):
    rows = [
        (*at(1), "A", "C", "0.0 179.9999", 0), (*at(1), "B", "c", "0.0 -179.9999", 3), (*at(1), "C", "C", "0.0 179.9", 3),
        (*at(1), "D", "C", "40.0 0.0", -1), (*at(1), "E", "C", "nowhere", 0), (*at(1), "F", "C", "0.0 -179.9999", 1),
        (*at(2), "A", "C", "0.0 1.0", 0), (*at(2), "B", "Y", "0.0 1.0", 5), (*at(2), None, "C", "0.0 1.0", 5),
    ]
    got = availability.nearest_free_car_park(spark.createDataFrame(rows + rows[:2], SCHEMA)).collect()
    found = {(r["snapshot_id"], r["car_park_id"]): (r["alternative_id"], r["distance_m"]) for r in got}
    assert len(got) == 4 and found["s1", "E"] == found["s2", "A"] == (None, None)
    assert found["s1", "A"] == ("B", pytest.approx(22.239, abs=0.01))
    # Seen from D, nearly half the earth away, C lies a little nearer than B and F.
    assert found["s1", "D"][0] == "C" and found["s1", "D"][1] > 1e7


def test_places_around_are_listed_once_and_searches_go_on_beyond_them(spark):
    n = availability.NEIGHBOURS
    # A row of car parks, one every 11 metres. At 1 all but the last are full, at 2 all but the second.
    row = [(f"P{i:02}", "C", f"0.0 {i / 10_000:.4f}") for i in range(n + 5)]
    rows = [(*at(1), *park, int(park is row[-1])) for park in row] + [(*at(2), *park, int(park is not row[1])) for park in row]
    # The second place of P00 is far from all others but one, which is free and nearer than the end of the row.
    rows += [(*at(1), "P00", "C", "1.0 0.0", 0), (*at(1), "Q", "C", "1.0 0.0001", 1)]
    readings = spark.createDataFrame(rows, SCHEMA)
    got = {(r["snapshot_id"], r["car_park_id"]): r["alternative_id"] for r in availability.nearest_free_car_park(readings).collect()}
    assert got == {("s1", park[0]): row[-1][0] for park in row[1:-1]} | {("s1", "P00"): "Q", ("s2", "P01"): "P00"}

    placed = availability.with_place(readings).select("LotType", "lat", "lon", *"xyz").distinct()
    offered = placed.withColumnsRenamed({"lat": "to_lat", "lon": "to_lon"})
    lists = availability.nearest_places(placed, offered).groupBy("lat", "lon").count().collect()
    # Two places can be equally near, so a list may be one longer.
    assert len(lists) == n + 7 and {r["count"] for r in lists} <= {n, n + 1}


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.free_lots_over_time, jobs.FREE_LOTS_OVER_TIME_SQL),
        (jobs.nearest_free_car_park, jobs.NEAREST_FREE_CAR_PARK_SQL),
    ],
)
def test_stored_results_match_their_reference_queries(spark, job, sql):
    root = data_root("sf0.001")
    assert_same(job(spark, root), root, sql)
