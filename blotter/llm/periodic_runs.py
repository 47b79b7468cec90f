"""Passages that repeat themselves: runs of words with a period, as a stuck generator or a form leaves them.

A run is a longest stretch of words in which words one period apart are equal,
at least three periods and 24 words long. Periods are searched at dyadic scales:
a run whose period is at least B and below 2B (below 16 for B = 8) contains a
block of B words, aligned to a multiple of B, that occurs again one period
later. So every aligned block is held against the window that follows it. The
sum of squared differences between the block and each place of the window comes
from one convolution, by a number-theoretic transform; where it is zero, the
distance becomes a seed. Seeds are extended word by word in both directions, so
only real runs remain, and those found are skipped at larger scales.

The transforms work modulo a prime, in double precision: no sum reaches 2**53,
so all numbers are exact whole numbers, and small transforms are single matrix
products.
"""

from __future__ import annotations

from bisect import bisect_right
from functools import cache

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from blotter.llm.staging import slices
from blotter.llm.words import hashed_words

LEAST_WORDS = 24
LEAST_PERIODS = 3
_SMALLEST = 8
#: Blocks grow up to this many words; longer periods take several windows.
LARGEST = 1 << 19

_PRIME, _GENERATOR = 7 * (1 << 20) + 1, 3
_RADIX = 64
#: Numbers that are transformed at a time.
_CHUNK = 1 << 17
_RUNS = "runs array<struct<start: long, length: long, period: long>>, n_words long, collapsed string"


def _residue(x: np.ndarray) -> np.ndarray:
    """The remainder of smallest size, modulo the prime."""
    return x - _PRIME * np.rint(x * (1 / _PRIME))


@cache
def _roots(size: int, inverse: bool) -> np.ndarray:
    """Powers of a root of unity of order ``size``."""
    root = pow(_GENERATOR, (_PRIME - 1) // size * (-1 if inverse else 1), _PRIME)
    powers = np.ones(1, np.int64)
    while len(powers) < size:
        powers = np.concatenate([powers, powers * pow(root, len(powers), _PRIME) % _PRIME])
    return _residue(powers.astype(float))


@cache
def _factors(radix: int, size: int, inverse: bool) -> np.ndarray:
    """Roots of order ``radix * size``, to the power of row times column."""
    return _roots(radix * size, inverse)[np.outer(np.arange(radix), np.arange(size)) % (radix * size)]


@cache
def _matrix(size: int, inverse: bool) -> np.ndarray:
    """The whole transform of ``size`` numbers."""
    return _roots(size, inverse)[np.outer(np.arange(size), np.arange(size)) % size]


def _forward(x: np.ndarray) -> np.ndarray:
    """Transform the rows of ``x``; the results of long rows are in an order that only _backward knows."""
    rows, size = x.shape
    if size <= _RADIX:
        return _residue(x @ _matrix(size, False))
    rest = size // _RADIX
    x = _residue(_matrix(_RADIX, False) @ x.reshape(rows, _RADIX, rest))
    return _forward(_residue(x * _factors(_RADIX, rest, False)).reshape(-1, rest)).reshape(rows, size)


def _backward(x: np.ndarray) -> np.ndarray:
    """Undo _forward, but for a factor of the row length."""
    rows, size = x.shape
    if size <= _RADIX:
        return _residue(x @ _matrix(size, True))
    rest = size // _RADIX
    x = _residue(_backward(x.reshape(-1, rest)).reshape(rows, _RADIX, rest) * _factors(_RADIX, rest, True))
    return _residue(_matrix(_RADIX, True) @ x).reshape(rows, size)


def _mismatches(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """Sum of squared differences of each block and every place of its window, modulo the prime."""
    width, size = blocks.shape[1], windows.shape[1]
    turned = np.zeros(windows.shape)
    turned[:, 0], turned[:, size - width + 1:] = blocks[:, 0], blocks[:, :0:-1]
    turned = _residue(turned * _residue(np.float64(-2 * pow(size, -1, _PRIME))))
    products = _backward(_residue(_forward(turned) * _forward(windows)))[:, :size - width + 1]
    squares = np.zeros((len(windows), size + 1))
    np.cumsum(_residue(windows * windows), axis=1, out=squares[:, 1:])
    own = _residue(blocks * blocks).sum(1, keepdims=True)
    return _residue(products + squares[:, width:] - squares[:, :size - width + 1] + own)


class _Known:
    """Runs found so far, and for every word the end and period of one that holds it."""

    def __init__(self, words: np.ndarray):
        self.runs: dict[tuple[int, int], int] = {}
        self.end, self.period = np.zeros(len(words), np.int64), np.ones(len(words), np.int64)

    def explains(self, at: np.ndarray, reach: np.ndarray, distance: np.ndarray) -> np.ndarray:
        """Whether the words from ``at`` to ``reach`` are in a run with a period that divides the distance."""
        return (self.end[at] >= reach) & (distance % self.period[at] == 0)

    def add(self, start: int, end: int, period: int) -> None:
        if (start, end) not in self.runs:
            self.runs[start, end] = period
            self.end[start:end], self.period[start:end] = end, period


def _equal_words(left: np.ndarray, right: np.ndarray) -> int:
    """How many words two arrays share from their beginnings on."""
    done, step = 0, 64
    while done < len(left):
        other = left[done:done + step] != right[done:done + step]
        if other.any():
            return done + int(other.argmax())
        done, step = done + step, step * 2
    return len(left)


def _extend(words: np.ndarray, low: int, high: int, at: int, distance: int) -> tuple[int, int]:
    """The stretch around ``at`` whose words equal those ``distance`` further on, within one text."""
    ahead = _equal_words(words[at:high - distance], words[at + distance:high])
    back = _equal_words(words[low:at][::-1], words[low + distance:at + distance][::-1])
    return at - back, at + ahead


def _seeds(values: np.ndarray, begin: np.ndarray, width: int, first: int, size: int, known: _Known) -> tuple[np.ndarray, np.ndarray]:
    """Aligned blocks of ``width`` words and the distances, from ``first`` on, at which they occur again."""
    starts = np.arange(0, len(values) - width, width)
    text = np.searchsorted(begin, starts, side="right") - 1
    room = begin[text + 1] - starts - width
    starts, room = starts[fits := (room >= first) & (np.diff(begin)[text] >= max(LEAST_WORDS, LEAST_PERIODS * first))], room[fits]
    padded = np.concatenate([values, np.zeros(first + size)])
    blocks, windows = sliding_window_view(padded, width), sliding_window_view(padded, size)
    at, distances, step = [starts[:0]], [starts[:0]], max(1, _CHUNK // size)
    places = max(2 * _SMALLEST, first + width) - first
    for low in range(0, len(starts), step):
        some = starts[low:low + step]
        row, place = np.nonzero(_mismatches(blocks[some], windows[some + first])[:, :places] == 0)
        distance = place + first
        new = (distance <= room[low:low + step][row]) & ~known.explains(some[row], some[row] + distance + width, distance)
        at.append(some[row[new]])
        distances.append(distance[new])
    return np.concatenate(at), np.concatenate(distances)


def _scales(longest: int) -> list[tuple[int, int, int]]:
    """Block length, least distance and window length of every search that texts of up to ``longest`` words need."""
    found, width = [(_SMALLEST, 1, 4 * _SMALLEST)], 2 * _SMALLEST
    while LEAST_PERIODS * width <= longest and width <= LARGEST:
        found.append((width, width, 2 * width))
        width *= 2
    width //= 2
    return found + [(width, first, 2 * width) for first in range(2 * width, longest // LEAST_PERIODS + 1, width)]


def runs_of_words(words: np.ndarray, begin: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, end and period of all runs, by start and then period; ``begin`` holds the texts' bounds in ``words``."""
    known, values = _Known(words), _residue((words % np.uint64(_PRIME)).astype(float))
    for width, first, size in _scales(int(np.diff(begin).max(initial=0))):
        at, distances = _seeds(values, begin, width, first, size, known)
        order = np.lexsort((at, distances))
        at, distances = at[order], distances[order]
        for same in np.split(np.arange(len(at)), np.flatnonzero(np.diff(distances)) + 1) if len(at) else ():
            places, distance, next_ = at[same].tolist(), int(distances[same[0]]), 0
            while next_ < len(places):
                start = places[next_]
                if known.explains(start, start + distance + width, distance):
                    end = int(known.end[start]) - distance
                else:
                    text = int(np.searchsorted(begin, start, side="right")) - 1
                    start, end = _extend(words, int(begin[text]), int(begin[text + 1]), start, distance)
                    if end - start + distance >= max(LEAST_WORDS, LEAST_PERIODS * distance):
                        known.add(start, end + distance, distance)
                next_ = max(next_ + 1, bisect_right(places, end - width))
    return sorted(((start, end, period) for (start, end), period in known.runs.items()), key=lambda run: (run[0], run[2]))


def _found(texts: pa.Array) -> pa.Array:
    made = []
    for part in slices(pa.record_batch({"text": texts})):
        words, begin = hashed_words(part["text"])
        runs = runs_of_words(words, begin)
        text = np.searchsorted(begin, np.array([start for start, _, _ in runs], np.int64), side="right") - 1
        change = np.zeros(len(words) + 1, np.int64)
        for start, end, period in runs:
            change[start + period] += 1
            change[end] -= 1
        gone, of_text = np.cumsum(change)[:-1] > 0, np.searchsorted(text, np.arange(part.num_rows + 1))
        for i, whole in enumerate(part["text"]):
            low, high = int(begin[i]), int(begin[i + 1])
            own = runs[of_text[i]:of_text[i + 1]]
            left = (whole.as_py() or "").encode().split()
            if own:
                left = [w for w, drop in zip(left, gone[low:high].tolist()) if not drop]
            listed = [{"start": start - low, "length": end - start, "period": period} for start, end, period in own]
            made.append({"runs": listed, "n_words": high - low, "collapsed": b" ".join(left).decode()})
    kind = pa.struct([("runs", pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))), ("n_words", pa.int64()), ("collapsed", pa.string())])
    return pa.array(made, kind)


def periodic_runs(text: Column) -> Column:
    """A struct of a text's runs, its number of words, and the text without repetitions.

    runs lists start (a word's number, from 0), length and period, by start and
    then period; runs may overlap. collapsed has each run's first period only,
    and one blank between words. Null, empty and short texts have no runs.
    """
    return F.arrow_udf(_found, _RUNS)(text)


def run_summary(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Per document: doc_id, number of runs, the one with most periods, and checksums of all runs and of the collapsed text.

    exponent_milli is a thousand times length by period, rounded down. Of equal
    ones the first run counts, and of those the one with the smallest period.
    """
    found = docs.select(F.col(f"`{id_column}`").alias("doc_id"), periodic_runs(F.col(f"`{text_column}`")).alias("found")).select("doc_id", "found.*")
    more = lambda run, best: run["length"] * best["period"] > best["length"] * run["period"]
    best = F.aggregate("runs", F.element_at("runs", 1), lambda best, run: F.when(more(run, best), run).otherwise(best))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return found.withColumn("best", F.when(F.size("runs") > 0, best)).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.floor(F.col("best.length") * 1000 / F.col("best.period")).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
