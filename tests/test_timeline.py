"""Two-level ordered helpers against direct computations on small, irregular input."""

import datetime as dt
import random


from lotcast.operators import catalog
from lotcast.operators.timeline import consecutive_gaps, dense_rank_desc, latest_at_or_before, running_sums

UTC = dt.timezone.utc
BASE = dt.datetime(2026, 3, 1, tzinfo=UTC)


def _times(n, seed, with_nulls=True):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        if with_nulls and rnd.random() < 0.05:
            out.append(None)
        else:
            out.append(BASE + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 6)))
    out += out[:5]  # repeated times
    return out


def _micros(t):
    if t is None:
        return None
    if t.tzinfo is None:
        t = t.astimezone(UTC)
    delta = t - dt.datetime(1970, 1, 1, tzinfo=UTC)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def test_dense_rank_desc_matches_direct_rank(spark):
    times = _times(300, 1)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "id long, t timestamp")
    got = {r["id"]: r["rank"] for r in dense_rank_desc(df, "t", "rank").collect()}
    distinct = sorted({_micros(t) for t in times if t is not None}, reverse=True)
    for i, t in enumerate(times):
        want = len(distinct) + 1 if t is None else distinct.index(_micros(t)) + 1
        assert got[i] == want


def test_running_sums_match_prefix_sums(spark):
    times = [t for t in _times(300, 2) if t is not None]
    rows = [(i, t, i % 7) for i, t in enumerate(times)]
    df = spark.createDataFrame(rows, "id long, t timestamp, v long")
    got = {r["id"]: r["v_cum"] for r in running_sums(df, "t", ["v"], ["id"]).collect()}
    ordered = sorted(rows, key=lambda r: (_micros(r[1]), r[0]))
    total = 0
    for i, _, v in ordered:
        total += v
        assert got[i] == total


def test_latest_at_or_before_matches_scan(spark):
    lefts = _times(200, 3)
    rights = [t for t in _times(40, 4, with_nulls=False)]
    left = spark.createDataFrame([(i, t) for i, t in enumerate(lefts)], "id long, t timestamp")
    right = spark.createDataFrame([(_micros(t) // 7, t) for t in rights], "g long, p timestamp")
    got = {r["id"]: r["g"] for r in latest_at_or_before(left, "t", right, "p", "g", "g").collect()}
    for i, t in enumerate(lefts):
        if t is None:
            assert got[i] is None
            continue
        cands = [(_micros(p), _micros(p) // 7) for p in rights if _micros(p) <= _micros(t)]
        assert got[i] == (max(cands)[1] if cands else None)


def test_consecutive_gaps_span_empty_days(spark):
    times = [BASE, BASE + dt.timedelta(hours=1), BASE + dt.timedelta(days=3), BASE + dt.timedelta(days=3)]
    df = spark.createDataFrame([(t,) for t in times], "t timestamp")
    got = sorted((_micros(r["t"]), r["gap_micros"]) for r in consecutive_gaps(df, "t").collect())
    assert [g for _, g in got] == [None, 3_600_000_000, (3 * 24 - 1) * 3_600_000_000]


def test_out_of_order_landings_match_all_pairs(spark):
    rnd = random.Random(5)
    local = dt.timezone(dt.timedelta(hours=8))
    rows = []
    for i in range(120):
        captured = BASE + dt.timedelta(minutes=10 * i, seconds=rnd.randrange(0, 10))
        delay = dt.timedelta(seconds=rnd.choice([5, 30, 600, 3600 * 5, 3600 * 30]))
        if i % 17 == 0:
            delay = -dt.timedelta(hours=3)  # landing stamped before capture
        name = "snapshot_data_" + captured.astimezone(local).strftime("%d:%m:%Y_%H:%M:%S") + ".csv"
        rows.append((name, captured.replace(microsecond=0), captured + delay))
    df = spark.createDataFrame([(n, l) for n, _, l in rows], "object_name string, landed_at timestamp")
    got = {r["object_name"]: r["overtaken_by"] for r in catalog.out_of_order_landings(df).collect()}
    want = {}
    for ni, ci, li in rows:
        n = sum(1 for nj, cj, lj in rows if cj > ci and lj < li)
        if n:
            want[ni] = n
    assert got == want
