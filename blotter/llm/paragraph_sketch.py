"""Document fingerprints that tell how two versions differ.

A fingerprint is an invertible Bloom lookup table of a text's paragraphs. Each
paragraph digest is added to three cells, which hold a number of digests, their
sum and a sum of checks. Subtracting one table from another removes what both
texts have. A cell left with a single digest gives it away; taking that digest
out of its other cells opens more of them, until the tables are empty and all
paragraphs that differ are known. If some remain the tables were too small, and
the comparison starts again with larger ones.

A paragraph is a line, cut further after each full stop that a blank follows,
so that a text of one long line has several. Its repetitions count one by one.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from blotter.llm.words import mix

#: Cells of a stored fingerprint, and of the first attempt to compare two texts.
CELLS = 12
_HASHES = 3


def paragraph_digests(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit digest per paragraph of every text, and the number of the text it is from; null has none."""
    found, counts = [], []
    for text in texts:
        parts = [p for p in (text.as_py() or "").replace(". ", ".\n").split("\n") if p]
        found.extend(map(xxhash.xxh3_64_intdigest, parts))
        counts.append(len(parts))
    owner, digests = np.repeat(np.arange(len(texts)), counts), np.array(found, np.uint64)
    order = np.lexsort((digests, owner))
    owner, digests = owner[order], digests[order]
    new = np.ones(len(owner), bool)
    new[1:] = (digests[1:] != digests[:-1]) | (owner[1:] != owner[:-1])
    starts = np.flatnonzero(new)
    repetition = np.arange(len(owner)) - starts[np.cumsum(new) - 1] if len(owner) else owner
    return mix(digests + mix(repetition.astype(np.uint64))), owner


def _cells(digests: np.ndarray, owner: np.ndarray, cells: int) -> np.ndarray:
    """The cells that each digest belongs to, one in each third of its owner's table."""
    third = cells // _HASHES
    return np.stack([owner * cells + i * third + (mix(digests + np.uint64(i + 1)) % np.uint64(third)).astype(np.int64) for i in range(_HASHES)], 1)


def sketch(digests: np.ndarray, owner: np.ndarray, tables: int, cells: int) -> np.ndarray:
    """Tables of ``cells`` cells each: numbers, digest sums and check sums, modulo 2**64."""
    made, places = np.zeros((3, tables * cells), np.uint64), _cells(digests, owner, cells).ravel()
    np.add.at(made[0], places, np.uint64(1))
    np.add.at(made[1], places, np.repeat(digests, _HASHES))
    np.add.at(made[2], places, np.repeat(mix(~digests), _HASHES))
    return made


def peel(difference: np.ndarray, tables: int, cells: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Recover the digests of subtracted tables: digest, its table, +1 or -1, and which tables came out empty."""
    recovered, one = [], np.uint64(1)
    look = np.flatnonzero(difference[0])
    while len(look):
        count, total, check = difference[:, look]
        negative = count == ~np.uint64(0)
        digests = np.where(negative, -total, total)
        pure = ((count == one) | negative) & (mix(~digests) == np.where(negative, -check, check))
        if not pure.any():
            break
        table, sign = look[pure] // cells, np.where(negative[pure], -1, 1)
        single = np.unique(np.stack([table.astype(np.uint64), digests[pure]]), axis=1, return_index=True)[1]
        table, sign, digests = table[single], sign[single], digests[pure][single]
        recovered.append((digests, table, sign))
        places = _cells(digests, table, cells)
        for row, value in enumerate((np.full(len(digests), one), digests, mix(~digests))):
            np.subtract.at(difference[row], places.ravel(), np.repeat(np.where(sign < 0, -value, value), _HASHES))
        look = np.unique(places)
        look = look[difference[0][look] != 0]
    empty = ~difference.reshape(3, tables, cells).any((0, 2))
    if not recovered:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), empty
    return *(np.concatenate(c) for c in zip(*recovered)), empty


def differences(left: pa.Array, right: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Digests that only one text of a pair has: digest, number of the pair, +1 for left or -1 for right."""
    sides, found = (paragraph_digests(left), paragraph_digests(right)), []
    pairs, cells = np.arange(len(left)), CELLS
    while len(pairs):
        place = np.full(len(left), -1)
        place[pairs] = np.arange(len(pairs))
        tables = []
        for digests, owner in sides:
            open_ = place[owner] >= 0
            tables.append(sketch(digests[open_], place[owner[open_]], len(pairs), cells))
        digests, pair, sign, empty = peel(tables[0] - tables[1], len(pairs), cells)
        done = empty[pair]
        found.append((digests[done], pairs[pair[done]], sign[done]))
        pairs, cells = pairs[~empty], cells * 4
    return tuple(np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))


def _fingerprints(texts: pa.Array) -> pa.Array:
    digests, owner = paragraph_digests(texts)
    tables = sketch(digests, owner, len(texts), CELLS).reshape(3, len(texts), CELLS).transpose(1, 0, 2)
    return pa.array([base64.b64encode(np.ascontiguousarray(t)).decode() for t in tables], pa.string())


def _likeness(left: pa.Array, right: pa.Array) -> pa.Array:
    _, pair, sign = differences(left, right)
    here, there = (np.bincount(paragraph_digests(side)[1], minlength=len(side)) for side in (left, right))
    only_here, only_there = (np.bincount(pair[sign == s], minlength=len(left)) for s in (1, -1))
    union = here + only_there
    return pa.array(np.where(union > 0, (here - only_here) / np.maximum(1, union), 1.0))


def _changes(left: pa.Array, right: pa.Array) -> pa.Array:
    digests, pair, sign = differences(left, right)
    order = np.lexsort((digests, pair))
    columns = []
    for side in (1, -1):
        own = order[sign[order] == side]
        at = np.searchsorted(pair[own], np.arange(len(left) + 1))
        columns.append(pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array(digests[own].view(np.int64))))
    return pa.StructArray.from_arrays(columns, names=["only_left", "only_right"])


def fingerprint(text: Column) -> Column:
    """The text's sketch as base64; equal texts have equal ones, null counts as empty."""
    return F.arrow_udf(_fingerprints, "string")(text)


def likeness(left: Column, right: Column) -> Column:
    """Share of all paragraphs of two texts that both have, from their subtracted sketches; 1 if neither has any."""
    return F.arrow_udf(_likeness, "double")(left, right)


def changed_paragraphs(left: Column, right: Column) -> Column:
    """Digests of the paragraphs that only the left and only the right text has."""
    return F.arrow_udf(_changes, "only_left array<long>, only_right array<long>")(left, right)
