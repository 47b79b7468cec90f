"""Validity intervals of made-up incidents, and the monthly summary kept by several runs."""

from __future__ import annotations

import datetime as dt
import random
from itertools import groupby
from blotter.operators.history import as_of, validity_intervals


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_intervals_follow_each_change(spark):
    """Also where states come back, are null, or last over several months."""
    pick, start, versions = random.Random(1), dt.datetime(2020, 1, 1), {}
    for key in range(40):
        for _ in range(pick.randrange(1, 30)):
            versions[key, start + dt.timedelta(days=pick.randrange(200))] = (pick.choice("ab"), pick.choice([None, None, True]))
    want = []
    for key, rows in groupby(sorted(versions, key=lambda v: v), key=lambda v: v[0]):
        firsts = [next(run)[1] for _, run in groupby(rows, key=lambda v: versions[v])]
        want += [(key, at, until, *versions[key, at]) for at, until in zip(firsts, [*firsts[1:], None])]
    rows = [(key, at, *state) for (key, at), state in versions.items()]
    pick.shuffle(rows)
    found = validity_intervals(spark.createDataFrame(rows, "id long, at timestamp_ntz, s string, flag boolean"), "id", "at", ["s", "flag"])
    assert _rows(found) == sorted(want, key=repr)

    moment = start + dt.timedelta(days=100)
    past = {key: versions[key, max(at for k, at in versions if k == key and at <= moment)] for key, at in versions if at <= moment}
    assert {r.id: (r.s, r.flag) for r in as_of(found, moment).collect()} == past


def _files(folder):
    return sorted(str(p.relative_to(folder)) for p in folder.rglob("*") if p.is_file())
