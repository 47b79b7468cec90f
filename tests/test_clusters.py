"""Hot spots and near repeats against plain loops over random points."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter

import pytest

from blotter.operators.spacetime import hot_spots, near_repeats

POINTS = "incident_id long, ts timestamp_ntz, yr int, x_coordinate double, y_coordinate double"
START = dt.datetime(2019, 1, 1)


def _points(spark, rows):
    return spark.createDataFrame([(i, ts, ts.year, x, y) for i, (ts, x, y) in enumerate(rows)], POINTS)


def test_hot_spots_equal_sums_over_all_cells(spark):
    pick = random.Random(1)
    rows = [(START + dt.timedelta(days=pick.randrange(730)), pick.gauss(0, 25), pick.gauss(0, 25)) for _ in range(400)]
    odd = [(START, None, 1.0), (START, float("nan"), 1.0), (START, 1.0, float("inf")), (dt.datetime(2018, 12, 31), 1.0, 1.0)]
    counts = Counter((math.floor(x / 10), math.floor(y / 10), (ts.year - 2019) * 12 + ts.month - 1) for ts, x, y in rows)
    cells = [(c, r, m) for c, r in {key[:2] for key in counts} for m in range(24)]
    mean = len(rows) / len(cells)
    variance = sum((counts[key] - mean) ** 2 for key in cells) / len(cells)
    want = {}
    for c, r, m in cells:
        near = [key for key in cells if abs(key[0] - c) < 2 and abs(key[1] - r) < 2 and abs(key[2] - m) < 2]
        size = len(near)
        spread = math.sqrt(variance * (len(cells) * size - size * size) / (len(cells) - 1))
        want[c, r, dt.date(2019 + m // 12, m % 12 + 1, 1)] = (counts[c, r, m], (sum(counts[key] for key in near) - mean * size) / spread)
    got = {(r.grid_col, r.grid_row, r.month_start): (r.n, r.z) for r in hot_spots(_points(spark, rows + odd), 10, 2019, 2020).collect()}
    assert got.keys() == want.keys()
    assert all(got[key] == pytest.approx(want[key]) for key in want)


def test_hot_spots_of_equal_cells_or_none(spark):
    even = [(dt.datetime(2019, m, 5), 1.0, 1.0) for m in range(1, 13)]
    assert {(r.n, r.z) for r in hot_spots(_points(spark, even), 10, 2019, 2019).collect()} == {(1, None)}
    assert hot_spots(_points(spark, []), 10, 2019, 2019).collect() == []


@pytest.mark.parametrize("per_task", [20_000, 7])
def test_near_repeats_equal_all_pairs(spark, per_task):
    """Also with crowded cells dealt out to several tasks, and with both limits met exactly."""
    pick = random.Random(2)
    rows = [(START + dt.timedelta(hours=pick.randrange(2000)), float(pick.randrange(-90, 90)), float(pick.randrange(-90, 90))) for _ in range(500)]
    rows += [(START, 1000.0, 0.0), (START + dt.timedelta(days=3), 1030.0, 40.0), (START + dt.timedelta(days=3, seconds=1), 1000.0, 0.0)] * 2
    want = {}
    for i, (ts, x, y) in enumerate(rows):
        before = [t for t, a, b in rows if dt.timedelta(0) < ts - t <= dt.timedelta(days=3) and (x - a) ** 2 + (y - b) ** 2 <= 2500]
        want[i] = (ts, len(before), max(before, default=None))
    got = near_repeats(_points(spark, [*rows, (START, None, 0.0)]), feet=50, days=3, per_task=per_task).collect()
    assert {r.incident_id: (r.occurred, r.near_before, r.previous_at) for r in got} == want and len(got) == len(rows)
