"""Forecasts of unseen hours, full-lot spells and named tables, on made-up readings and the stored ones."""

import datetime as dt
import itertools
import random

import pytest

from lotcast.operators import spells
from lotcast.plans import tables


def direct_spells(states):
    """Spells of one slot from its ordered (time, full) states."""
    for full, run in itertools.groupby(enumerate(states), key=lambda s: s[1][1]):
        run = list(run)
        if full:
            after = run[-1][0] + 1
            yield run[0][1][0], run[-1][1][0], states[after][0] if after < len(states) else None, len(run)


def test_spells_equal_a_direct_loop(spark):
    rng = random.Random(6)
    start = dt.datetime(2024, 1, 1)
    rows, want = [], []
    for park in range(12):
        states, full = [], False
        for step in range(120):
            full = full != (rng.random() < [0.05, 0.4][park % 2])
            at = start + dt.timedelta(hours=2 * step)
            if rng.random() < 0.8:
                decks = [rng.choice([0, -1])] * 2 if full else [0, 5]
                rows += [(f"P{park}", rng.choice("cC"), lots, at) for lots in decks + decks[:1]]
                states.append((at, full))
            else:
                rows.append((f"P{park}", "C", None, at))
        want += [(f"P{park}", "C", *spell) for spell in direct_spells(states)]
    final = spark.createDataFrame(rows + [(None, "C", 0, start)], "CarParkID string, LotType string, AvailableLots long, captured_at timestamp")
    got = spells.full_lot_spells(final)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
