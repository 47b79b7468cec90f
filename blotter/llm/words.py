"""Words and word n-grams of whole Arrow batches as 64-bit hashes.

A word is a run of bytes outside ASCII white space (blank, tab, line feed,
vertical tab, form feed, carriage return). The functions work on the UTF-8
buffer of a text column, in slices of one megabyte, so that neither many
texts nor one very long text needs Python objects or large temporaries.
Words are told apart by a 64-bit polynomial hash; two different words of a
corpus share one with a probability of about 2**-64 per pair.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa

SLICE = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_WHITE_SPACE = [0x20, *range(0x09, 0x0E)]


@cache
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, modulo 2**64."""
    up, down = np.full(SLICE, _BASE, np.uint64), np.full(SLICE, pow(_BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


@cache
def _byte_values(fold_case: bool) -> np.ndarray:
    """A random 64-bit value per byte; white space counts nothing."""
    values = np.random.default_rng(20011).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    if fold_case:
        values[65:91] = values[97:123]
    values[_WHITE_SPACE] = 0
    return values


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def utf8_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts and the offset of each text in them; null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, texts.offset * 8)
    data = texts.buffers()[2]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def hashed_words(texts: pa.Array, fold_case: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and where each text's words begin in them.

    The second array has one entry more than there are texts. ``fold_case``
    reads A-Z as a-z.
    """
    data, offsets = utf8_buffer(texts)
    words, places = words_of(data, offsets, fold_case)
    return words, np.searchsorted(places, offsets)


def words_of(data: np.ndarray, offsets: np.ndarray, fold_case: bool) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of every word of the texts that ``offsets`` delimit in ``data``."""
    value, (up, down) = _byte_values(fold_case), _powers()
    hashes, starts = [], []
    open_start, open_hash = -1, 0  # a word that the end of a slice has cut
    for low in range(0, len(data), SLICE):
        piece = data[low:low + SLICE]
        solid = value[piece] != 0
        begins = solid.copy()
        begins[1:] &= ~solid[:-1]
        edges = offsets[np.searchsorted(offsets, low):np.searchsorted(offsets, low + len(piece))] - low
        begins[edges] = solid[edges]
        begins[0] = solid[0]
        at = np.flatnonzero(begins)
        if not len(at):
            found = np.zeros(0, np.uint64)
        else:
            found = np.add.reduceat(value[piece] * up[:len(piece)], at) * down[at]
        goes_on = open_start >= 0 and solid[0] and not (len(edges) and edges[0] == 0)
        if open_start >= 0:
            if goes_on:
                factor = pow(_BASE, low - open_start, 1 << 64)
                found[0] = np.uint64((open_hash + factor * int(found[0])) % (1 << 64))
                at = at.copy()
                at[0] = open_start - low
            else:
                hashes.append(np.array([open_hash], np.uint64))
                starts.append(np.array([open_start]))
        open_start = -1
        if solid[-1] and low + len(piece) < len(data):
            open_start, open_hash = int(at[-1]) + low, int(found[-1])
            at, found = at[:-1], found[:-1]
        hashes.append(found)
        starts.append(at + low)
    words = mix(np.concatenate(hashes)) if hashes else np.zeros(0, np.uint64)
    return words, np.concatenate(starts) if starts else np.zeros(0, np.int64)


def hashed_ngrams(words: np.ndarray, n: int) -> np.ndarray:
    """Hash of the n words from each position on; the last n - 1 positions are dropped.

    An n-gram that runs from one text into the next is the caller's to skip.
    Hashes of runs of 1, 2, 4, ... words are built from one another and put
    together to n, so that long n-grams cost little more than short ones.
    """
    count = max(0, len(words) - n + 1)
    total, done, run, size = np.zeros(count, np.uint64), 0, words, 1
    while count:
        factor = np.uint64(pow(_BASE, size, 1 << 64))
        if n & size:
            total = total * factor + run[done:done + count]
            done += size
        if done == n:
            break
        run = run[:-size] * factor + run[size:]
        size *= 2
    return mix(total)
