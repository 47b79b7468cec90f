"""Repeated passages, found by parsing documents relative to reference blocks.

A document is factored as in relative Lempel-Ziv compression: from each
position the parse follows the earliest other place that holds the same words
for as long as both go on alike, and then starts the next factor. The
reference is the whole corpus. It is dealt out as blocks: every window of
``window`` consecutive words belongs to the block named by the smallest hash
among its 8-word runs. Equal windows therefore meet in one block, neighbouring
windows mostly stay together as one segment, and no two documents are compared
as such. A factor ends where the reference, the segment or the match ends; the
next window is then looked up by itself, so none that spans a boundary is lost.
A block that would outgrow a task, as when many documents share a short run amid
different words, is dealt out by whole windows instead.

Segments that occur several times within one Arrow batch are settled there and
leave as a single copy, so thousands of copies of a text reach the shuffle as a
few rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.staging import keyed, map_arrow, text_hash, whole_runs
from blotter.llm.words import hashed_ngrams, hashed_words, mix

_ANCHOR_WORDS = 8
_HASH_BYTES = 6  # of a window; its anchor tells apart what these leave equal
#: Windows of one anchor that a task takes at most; each needs about 100 bytes there.
ANCHOR_WINDOWS = 1_000_000
#: One in so many documents is read to find the anchors with more.
COUNTED = 16
_SEGMENT = "anchor long, doc_id long, text_hash int, start int, n_words int, windows binary"
#: n_words of a row that still has to be looked up, and of one whose repeats are known.
_OPEN, _KNOWN = 0, -1


def _running_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of ``width`` values from each position on."""
    count, size = len(values) - width + 1, 1
    while size * 2 <= width:
        values = np.minimum(values[:-size], values[size:])
        size *= 2
    return np.minimum(values[:count], values[width - size:width - size + count])


def _binary(rows: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(rows))])


def _segments(batch: pa.RecordBatch, window: int, crowded: np.ndarray) -> pa.RecordBatch | None:
    """Cut every text into runs of windows with one anchor; settle those that repeat here.

    Windows with one of the ``crowded`` anchors, a sorted array, stand alone and have their own hash as anchor.
    """
    words, begin = hashed_words(batch["text"])
    if len(words) < window:
        return None
    short = min(_ANCHOR_WORDS, window)
    anchors = _running_minimum(hashed_ngrams(words, short), window - short + 1)
    hashes = hashed_ngrams(words, window)
    alone = np.isin(anchors, crowded)
    anchors = np.where(alone, mix(hashes), anchors)
    document = np.repeat(np.arange(len(begin) - 1), np.diff(begin))[:len(anchors)]
    position = np.arange(len(anchors))
    inside = position + window <= begin[document + 1]
    new = np.ones(len(anchors), bool)
    new[1:] = (anchors[1:] != anchors[:-1]) | (document[1:] != document[:-1])
    new |= alone
    first = np.flatnonzero(new & inside)
    if not len(first):
        return None
    ends = np.append(np.flatnonzero(new)[1:], len(anchors))[np.searchsorted(np.flatnonzero(new), first)]
    ends = np.minimum(ends, begin[document[first] + 1] - window + 1)
    summed = np.concatenate(([np.uint64(0)], np.cumsum(mix(hashes), dtype=np.uint64)))
    content = summed[ends] - summed[first] + hashes[first]
    _, kind, times = np.unique(content, return_inverse=True, return_counts=True)
    again = times[kind] > 1
    once = np.zeros(len(first), bool)
    once[np.unique(kind, return_index=True)[1]] = True
    doc_id, text = (batch[c].to_numpy()[document[first]] for c in ("doc_id", "text_hash"))
    start = (first - begin[document[first]]).astype(np.int32)
    sent = np.flatnonzero(once)
    lengths = (ends - first)[sent]
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    taken = np.repeat(first[sent] - offsets[:-1], lengths) + np.arange(offsets[-1])
    packed = hashes[taken].view(np.uint8).reshape(-1, 8)[:, :_HASH_BYTES]
    known = np.flatnonzero(again)
    rows = pa.record_batch([
        pa.array(np.concatenate([anchors[first[sent]], mix(content[known] + doc_id[known].view(np.uint64))]).view(np.int64)),
        pa.array(np.concatenate([doc_id[sent], doc_id[known]])),
        pa.array(np.concatenate([text[sent], text[known]])),
        pa.array(np.concatenate([start[sent], start[known]])),
        pa.array(np.concatenate([np.where(again[sent], _KNOWN, _OPEN), (ends - first)[known] + window - 1]).astype(np.int32)),
        _binary(packed, np.concatenate([offsets, np.full(len(known), offsets[-1])]) * _HASH_BYTES),
    ], names=["anchor", "doc_id", "text_hash", "start", "n_words", "windows"])
    return rows


def _factors(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    """Parse the segments of some anchors against all of them as the reference."""
    anchor, doc_id, text, start, n_words = (batch[c].to_numpy() for c in ("anchor", "doc_id", "text_hash", "start", "n_words"))
    settled = n_words > 0
    out_doc, out_text, out_start, out_words = [doc_id[settled]], [text[settled]], [start[settled]], [n_words[settled]]
    look = np.flatnonzero(~settled)
    if len(look):
        column = batch["windows"].take(pa.array(look))
        offsets = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, column.offset * 4).astype(np.int64) // _HASH_BYTES
        raw = np.frombuffer(column.buffers()[2], np.uint8, (offsets[-1] - offsets[0]) * _HASH_BYTES, offsets[0] * _HASH_BYTES).reshape(-1, _HASH_BYTES)
        offsets = offsets - offsets[0]
        full = np.zeros((len(raw), 8), np.uint8)
        full[:, :_HASH_BYTES] = raw
        segment = np.repeat(np.arange(len(look)), np.diff(offsets))
        hashes = mix(full.view(np.uint64).ravel() + mix(anchor[look].view(np.uint64))[segment])
        order = np.argsort(hashes, kind="stable")
        ordered = hashes[order]
        head = np.concatenate(([True], ordered[1:] != ordered[:-1]))
        at = np.flatnonzero(head)
        run = np.cumsum(head) - 1
        times = np.diff(np.append(at, len(order)))
        first, second = order[at], order[np.minimum(at + 1, len(order) - 1)]
        refers = np.empty(len(order), np.int64)
        refers[order] = np.where(times[run] < 2, -1, np.where(order == first[run], second[run], first[run]))
        found = refers >= 0
        open_ = n_words[look][segment] == _OPEN
        goes_on = np.zeros(len(found), bool)
        goes_on[1:] = found[1:] & found[:-1] & (segment[1:] == segment[:-1]) & (refers[1:] == refers[:-1] + 1) & (segment[refers[1:]] == segment[refers[:-1]])
        begins = np.flatnonzero(found & open_ & ~goes_on)
        stops = np.flatnonzero(found & open_ & ~np.append(goes_on[1:], False))
        owner = segment[begins]
        out_doc.append(doc_id[look][owner])
        out_text.append(text[look][owner])
        out_start.append((start[look][owner] + begins - offsets[owner]).astype(np.int32))
        out_words.append((stops - begins + window).astype(np.int32))
    return pa.record_batch([pa.array(np.concatenate(x)) for x in (out_doc, out_text, out_start, out_words)], names=["doc_id", "text_hash", "start", "n_words"])


def _crowded_anchors(texts: DataFrame, window: int) -> np.ndarray:
    """Anchors with more than ANCHOR_WINDOWS windows, by a count over one in COUNTED documents."""
    some = texts.where(F.pmod(F.xxhash64("doc_id", "text_hash"), F.lit(COUNTED)) == 0)
    segments = map_arrow(some, lambda batch: _segments(batch, window, np.zeros(0, np.uint64)), _SEGMENT).where(F.col("n_words") <= 0)
    sizes = segments.groupBy("anchor").agg((F.sum(F.length("windows")) / _HASH_BYTES).alias("n"))
    return np.sort(sizes.where(F.col("n") > ANCHOR_WINDOWS / COUNTED).select("anchor").toArrow()["anchor"].to_numpy().view(np.uint64))


def repeated_factors(docs: DataFrame, window: int = 35, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Factors of at least ``window`` words that also stand elsewhere in the corpus.

    Returns doc_id, text_hash (which tells apart texts that share an id), start
    (the first word's number in its document, from 0) and n_words, for every factor. Elsewhere may be the same document, overlapping
    places included; documents without an id are not read. Together the factors of a document cover exactly the words
    of its repeated windows; factors may overlap. Null and short texts have none.
    """
    texts = keyed(docs, id_column, text_column).where("doc_id is not null").withColumn("text_hash", text_hash("text"))
    crowded = _crowded_anchors(texts, window)
    segments = map_arrow(texts, lambda batch: _segments(batch, window, crowded), _SEGMENT)

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_runs(batches, ["anchor"]):
            yield _factors(batch, window)

    return segments.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(parse, "doc_id long, text_hash int, start int, n_words int")


def _covered(factors: list[dict] | None, n_words: int) -> np.ndarray:
    change = np.zeros(n_words + 1, np.int64)
    for factor in factors or ():
        change[factor["start"]] += 1
        change[factor["start"] + factor["n_words"]] -= 1
    return np.cumsum(change[:-1]) > 0


def _left_over(texts: pa.Array, factors: pa.Array) -> pa.Array:
    counts, removed, kept, digests = [], [], [], []
    for text, found in zip(texts, factors):
        words = (text.as_py() or "").encode().split()
        counts.append(len(words))
        if spans := found.as_py():
            gone = _covered(spans, len(words))
            words = [w for w, drop in zip(words, gone.tolist()) if not drop]
        removed.append(counts[-1] - len(words))
        kept.append(b" ".join(words))
        digests.append(sha256(kept[-1]).hexdigest())
    return pa.StructArray.from_arrays(
        [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string()), pa.array(digests, pa.string())],
        names=["n_words", "n_removed", "kept_text", "kept_sha256"])


def without_repeats(docs: DataFrame, factors: DataFrame, id_column: str = "doc_id", text_column: str = "text", into: str = "left_over") -> DataFrame:
    """Take the words of ``factors`` out of the texts.

    Adds a struct column ``into`` to ``docs``: n_words, n_removed, kept_text
    (the words left, joined by one blank; empty where none is left or the text
    is null) and kept_sha256 (of that text in UTF-8, lower-case hex).
    """
    spans = factors.groupBy(F.col("doc_id").alias("factors of"), F.col("text_hash").alias("factors in")).agg(F.collect_list(F.struct("start", "n_words")).alias("word factors"))
    hashed = docs.withColumn("hash of text", text_hash(text_column))
    found = hashed.join(spans, (F.col(f"`{id_column}`") == F.col("`factors of`")) & (F.col("`hash of text`") == F.col("`factors in`")), "left")
    left_over = F.arrow_udf(_left_over, "n_words long, n_removed long, kept_text string, kept_sha256 string")
    return found.withColumn(into, left_over(F.col(f"`{text_column}`"), F.col("`word factors`"))).drop("factors of", "factors in", "hash of text", "word factors")
