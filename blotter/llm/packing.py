"""Packing of tokenised documents into full sequences with a controlled mixture.

Every source is a queue of its documents' tokens. A window of many sequences
takes a quantum from each queue in proportion to the target mixture; what a
whole number of tokens leaves over is carried as a deficit into the next
window, as in deficit round-robin. Because quanta and deficits depend only on
the queues' lengths, the place of any token follows from its number in its
queue, and all partitions pack at once without waiting for one another. Queues
that run empty leave the round; the others go on in their own proportions.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blotter.llm.staging import release_memory, slices, staged
from blotter.llm.tokens import WordEncoder

_TOKENS = "doc_id long, source string, part int, place long, n_ids long, ids binary"
_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, source string"


def tokenised(docs: DataFrame, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """Ids of every whole text and ``end_id`` after them, with their place in the source's tokens of their partition.

    ``tokenizer`` is a file that every executor can read. Documents without a
    source form one queue, named by an empty text.
    """
    columns = docs.select(F.col(f"`{id_column}`").alias("doc_id"), F.col(f"`{text_column}`").alias("text"), F.coalesce(F.col(f"`{source_column}`").cast("string"), F.lit("")).alias("source"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, filled = WordEncoder(tokenizer), TaskContext.get().partitionId(), {}
        for batch in (part for whole in batches for part in slices(whole)):
            ids, at = encoder.encode(batch["text"])
            joined = np.insert(ids, at[1:], end_id)
            at = at + np.arange(len(at))
            sources, lengths, places = batch["source"].to_pylist(), np.diff(at), []
            for source, length in zip(sources, lengths.tolist()):
                places.append(filled.get(source, 0))
                filled[source] = places[-1] + length
            raw = pa.Array.from_buffers(pa.binary(), len(lengths), [None, pa.py_buffer((at * joined.itemsize).astype(np.int32)), pa.py_buffer(joined)])
            yield pa.record_batch({
                "doc_id": batch["doc_id"], "source": batch["source"], "part": pa.array(np.full(len(lengths), part, np.int32)),
                "place": pa.array(places, pa.int64()), "n_ids": pa.array(lengths), "ids": raw})
        encoder = None
        release_memory()

    return columns.mapInArrow(encode, _TOKENS)


class Round(NamedTuple):
    """A stretch during which the same queues are served, in ``windows`` windows."""

    first: int  # its first token's place in the packed corpus
    windows: int
    begins: list[int]  # each queue's tokens before it
    takes: list[int]  # each queue's tokens in it


def plan_rounds(tokens: dict[str, int], shares: dict[str, float] | None, window: int) -> list[Round]:
    """Serve queues by their shares until all are empty; by default all run empty together."""
    names = sorted(tokens)
    weights = [float(tokens[s] if shares is None else shares.get(s, 0)) for s in names]
    begins, left, rounds, first = [0] * len(names), [tokens[s] for s in names], [], 0
    while any(left):
        served = [i for i, n in enumerate(left) if n and weights[i] > 0] or [i for i, n in enumerate(left) if n]
        weight = {i: weights[i] if weights[i] > 0 else float(left[i]) for i in served}
        time = min(left[i] / weight[i] for i in served)
        takes = [min(n, max(1, round(time * weight[i]))) if i in weight else 0 for i, n in enumerate(left)]
        rounds.append(Round(first, -(-sum(takes) // window), list(begins), takes))
        begins, left, first = [b + t for b, t in zip(begins, takes)], [n - t for n, t in zip(left, takes)], first + sum(takes)
    return rounds


def packed(docs: DataFrame, tokenizer: str, end_id: int, length: int = 4096, window: int = 64, shares: dict[str, float] | None = None,
           id_column: str = "doc_id", text_column: str = "text", source_column: str = "source", with_ids: bool = False) -> DataFrame:
    """Pack all documents into sequences of ``length`` tokens; one row per piece of a document.

    Each window of ``window`` sequences holds the sources in the proportions of
    ``shares`` (by default those of the corpus). Returns doc_id, start (the
    document's tokens before the piece), length, ids_crc32 (of the ids as
    little-endian 32-bit numbers), doc_tokens, sequence_id, offset and source; ``with_ids`` adds the ids themselves.
    Only the last sequence may need padding. Null and empty texts are packed as
    their end token. The driver gets one total per source.
    """
    tokens = staged(tokenised(docs, tokenizer, end_id, id_column, text_column, source_column), "tokens")
    sums = tokens.groupBy("source", "part").agg(F.sum("n_ids").alias("n"))
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = staged(sums.select("source", "part", "n", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before")), "token-places")
    totals = {r["source"]: r["n"] for r in parts.groupBy("source").agg(F.sum("n").alias("n")).collect()}
    names, rounds = sorted(totals), plan_rounds(totals, shares, window * length)
    number, dtype = {s: i for i, s in enumerate(names)}, WordEncoder(tokenizer).dtype

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=4096)
        def layout(stage: int, at: int) -> tuple[list[int], list[int], list[int]]:
            """Of a window: each queue's first and last-but-one token in the round, and its first place."""
            now = rounds[stage]
            low = [at * take // now.windows for take in now.takes]
            high = [(at + 1) * take // now.windows for take in now.takes]
            places = np.cumsum([now.first + sum(low), *(h - l for l, h in zip(low, high))]).tolist()
            return low, high, places

        def pieces(source: int, begin: int, end: int) -> Iterator[tuple[int, int, int]]:
            """Place in the packed corpus, first and end token of each piece."""
            for stage, now in enumerate(rounds):
                shift, take = now.begins[source], now.takes[source]
                while begin < end and shift <= begin < shift + take:
                    at = ((begin - shift + 1) * now.windows - 1) // take
                    low, high, places = layout(stage, at)
                    place = places[source] + begin - shift - low[source]
                    stop = min(end, shift + high[source], begin + length - place % length)
                    yield place, begin, stop
                    begin = stop

        for batch in batches:
            rows = []
            for doc_id, source, base, place, n, ids in zip(*(batch[c].to_pylist() for c in ("doc_id", "source", "before", "place", "n_ids")), batch["ids"]):
                wide = np.frombuffer(ids.as_buffer(), dtype).astype("<u4")
                for at, begin, stop in pieces(number[source], base + place, base + place + n):
                    start = begin - base - place
                    rows.append((doc_id, start, stop - begin, zlib.crc32(wide[start:start + stop - begin]), n, at // length, at % length, source, *([wide[start:start + stop - begin].tobytes()] if with_ids else [])))
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], names=["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "source", *(["ids"] if with_ids else [])])

    return tokens.join(parts.drop("n"), ["source", "part"]).mapInArrow(cut, _PIECES + (", ids binary" if with_ids else ""))
