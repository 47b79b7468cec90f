"""Periodic runs against a search through all periods. All texts are made up."""

from __future__ import annotations

import random
from hashlib import sha256

import pyarrow as pa
import pytest

from blotter.llm import periodic_runs


def all_runs(words):
    """Start, length and smallest period of every run."""
    found, n = [], len(words)
    for q in range(1, n // 3 + 1):
        equal = [words[i] == words[i + q] for i in range(n - q)] + [False]
        start = None
        for i, same in enumerate(equal):
            if same and start is None:
                start = i
            if not same and start is not None:
                run = words[start:i + q]
                shorter = any(q % r == 0 and run[r:] == run[:-r] for r in range(1, q))
                if len(run) >= max(24, 3 * q) and not shorter:
                    found.append((start, len(run), q))
                start = None
    return sorted(found, key=lambda run: (run[0], run[2]))


def looped(pick):
    """Random words with stretches that repeat."""
    kinds, words = pick.choice([1, 2, 3, 60]), []
    while len(words) < pick.choice([20, 100, 350]):
        unit = [f"w{pick.randrange(kinds)}" for _ in range(pick.randrange(1, 60))]
        words += (unit * pick.randrange(1, 7))[:pick.randrange(1, 200)]
    return words


@pytest.mark.parametrize("largest", [periodic_runs.LARGEST, 16])
def test_runs_equal_a_search_through_all_periods(monkeypatch, largest):
    monkeypatch.setattr(periodic_runs, "LARGEST", largest)
    pick = random.Random(3)
    texts = [looped(pick) for _ in range(150)]
    got = periodic_runs._found(pa.array([" ".join(t) for t in texts])).to_pylist()
    assert [[tuple(run.values()) for run in found["runs"]] for found in got] == [all_runs(t) for t in texts]


def test_summary_of_odd_and_looped_texts(spark, texts):
    pick = random.Random(4)
    rows = [(i, text) for i, text in enumerate([*(t for t in texts if len(t or "") < 5000), *(" ".join(looped(pick)) for _ in range(40)), "a\tb\n" * 30, "x " * 20_000])]
    want = {}
    for i, text in rows:
        words = [w.decode() for w in (text or "").encode().split()]
        runs = all_runs(words) if len(words) < 5000 else [(0, len(words), 1)]
        gone = {k for start, length, q in runs for k in range(start + q, start + length)}
        best = min(runs, key=lambda r: (-r[1] / r[2], r[0], r[2]), default=None)
        digest = lambda text: sha256(text.encode()).hexdigest()
        want[i] = (len(runs), *(best or (None,) * 3), best and 1000 * best[1] // best[2],
                   digest("".join(f"{s},{n},{q}\n" for s, n, q in runs)), digest(" ".join(w for k, w in enumerate(words) if k not in gone)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert {r[0]: tuple(r)[1:] for r in periodic_runs.run_summary(docs).collect()} == want
    assert periodic_runs.run_summary(docs.limit(0)).count() == 0
