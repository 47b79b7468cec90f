"""Token sequences written in training order.

Documents become sequences of a fixed number of tokens. A keyed Feistel
network, applied again while its result is too large (cycle-walking), is a
permutation of exactly the numbers of all sequences: it gives each one its slot
in the training order without a sort by random numbers or a list of slots.
Slots are dealt out by range, and each range is written as one shard in which
every sequence takes the same number of bytes, so that a reader finds any slot
by arithmetic and reads on from there.

The order depends on the key and on how the documents are dealt out in
partitions. A repeated run writes equal shards; one that already holds the same
sequences is left as it is, and any other is replaced. The number of sequences
is written last, so that readers stop there even if an earlier run wrote more.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blotter.llm.staging import filesystem, keyed, release_memory, slices, staged, whole_runs
from blotter.llm.tokens import WordEncoder
from blotter.llm.words import mix

_ROUNDS = 6
#: The file that holds the number of sequences.
_COUNT = "sequences.txt"


def permuted(numbers: np.ndarray, count: int, key: int) -> np.ndarray:
    """Slots of the sequences ``numbers`` among ``count``: a permutation that ``key`` selects."""
    half = np.uint64(max(1, ((count - 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    slots = np.asarray(numbers, np.uint64).copy()
    walking = np.arange(len(slots))
    while len(walking):
        left, right = slots[walking] >> half, slots[walking] & mask
        for turn in range(_ROUNDS):
            left, right = right, left ^ (mix(right + np.uint64((key * _ROUNDS + turn) * 0x9E3779B97F4A7C15 % (1 << 64))) & mask)
        slots[walking] = (left << half) | right
        walking = walking[slots[walking] >= count]
    return slots.astype(np.int64)


def _sequences(docs: DataFrame, tokenizer: str, end_id: int, length: int) -> DataFrame:
    """The documents of each partition end to end, cut into sequences; the last one is filled up with end tokens."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number = WordEncoder(tokenizer), TaskContext.get().partitionId(), 0
        rest = np.zeros(0, encoder.dtype)

        def rows(ids: np.ndarray, used: int) -> pa.RecordBatch:
            nonlocal number
            packed = [pa.compress(s.tobytes(), codec="zstd", asbytes=True) for s in ids.reshape(-1, length)]
            filled = [min(length, used - i * length) for i in range(len(packed))]
            number += len(packed)
            return pa.record_batch({"part": pa.array([part] * len(packed), pa.int32()), "number": pa.array(range(number - len(packed), number), pa.int64()), "n_ids": pa.array(filled, pa.int32()), "ids": packed})

        for batch in (part for whole in batches for part in slices(whole)):
            ids, at = encoder.encode(batch["text"])
            ids = np.concatenate([rest, np.insert(ids, at[1:], end_id)])
            whole = len(ids) // length * length
            rest = ids[whole:]
            if whole:
                yield rows(ids[:whole], whole)
        if len(rest):
            yield rows(np.concatenate([rest, np.full(length - len(rest), end_id, rest.dtype)]), len(rest))
        encoder = None
        release_memory()

    return docs.mapInArrow(cut, "part int, number long, n_ids int, ids binary")


def write_training_order(docs: DataFrame, folder: str, tokenizer: str, end_id: int, length: int = 2048, per_shard: int = 4096, key: int = 1, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Write every document's tokens as shuffled sequences; one row per slot.

    Shard k holds the slots from k * per_shard on as shard-k.bin, little-endian
    ids of the tokenizer's narrowest type. Returns slot, shard, byte_offset,
    n_ids (without filling at the end) and ids_crc32 (of the stored bytes).
    Null and empty texts count as an end token; an empty table writes nothing.
    """
    sequences = staged(_sequences(keyed(docs, id_column, text_column), tokenizer, end_id, length), "sequences")
    sizes = sequences.groupBy("part").agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    parts = staged(sizes.select("part", before.alias("before")), "sequence-places")  # one row per input partition
    count, dtype = sequences.count(), WordEncoder(tokenizer).dtype
    stride = length * dtype.itemsize

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = permuted(batch["number"].to_numpy() + batch["before"].to_numpy(), count, key)
            yield pa.record_batch({"slot": slots, "shard": slots // per_shard, "n_ids": batch["n_ids"], "ids": batch["ids"]})

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_runs(batches, ["shard"]):
            shards = batch["shard"].to_numpy()
            for low, high in zip(edges := np.flatnonzero(np.diff(shards, prepend=-1)), np.append(edges[1:], len(shards))):
                stored = [pa.decompress(ids.as_buffer(), stride, codec="zstd", asbytes=True) for ids in batch["ids"].slice(low, high - low)]
                _write_once(f"{folder.rstrip('/')}/{shard_name(shards[low])}", stored, stride)
                rows = batch.slice(low, high - low)
                slots = rows["slot"].to_numpy()
                yield pa.record_batch({"slot": rows["slot"], "shard": rows["shard"], "byte_offset": slots % per_shard * stride, "n_ids": rows["n_ids"], "ids_crc32": pa.array([zlib.crc32(s) for s in stored], pa.int64())})

    placed = sequences.join(parts, "part").select("number", "before", "n_ids", "ids").mapInArrow(place, "slot long, shard long, n_ids int, ids binary")
    slots = staged(placed.repartitionByRange("shard").sortWithinPartitions("slot").mapInArrow(write, "slot long, shard long, byte_offset long, n_ids int, ids_crc32 long"), "slots")
    if count:
        _write_once(f"{folder.rstrip('/')}/{_COUNT}", [str(count).encode()], len(str(count)))
    return slots


def shard_name(shard: int) -> str:
    return f"shard-{shard:08d}.bin"


def _write_once(target: str, stored: list[bytes], stride: int) -> None:
    """Write under another name and rename, so that a shard is either whole or absent; leave one that is the same."""
    system, path = filesystem(target)
    found = system.get_file_info(path)
    if found.type == fs.FileType.File and found.size == len(stored) * stride:
        with system.open_input_file(path) as shard:
            if all(shard.read(stride) == ids for ids in stored):
                return
    system.create_dir(path.rsplit("/", 1)[0], recursive=True)
    unfinished = f"{path}.{uuid.uuid4().hex}"
    with system.open_output_stream(unfinished, compression=None) as out:
        for ids in stored:
            out.write(ids)
    system.move(unfinished, path)


def read_training_order(folder: str, dtype: np.dtype, slot: int = 0, length: int = 2048, per_shard: int = 4096) -> Iterator[np.ndarray]:
    """Sequences in training order from ``slot`` on, reading each shard from front to back."""
    stride = length * np.dtype(dtype).itemsize
    system, path = filesystem(f"{folder.rstrip('/')}/{_COUNT}")
    if system.get_file_info(path).type != fs.FileType.File:
        return
    with system.open_input_file(path) as file:
        count = int(file.read())
    while slot < count:
        system, path = filesystem(f"{folder.rstrip('/')}/{shard_name(slot // per_shard)}")
        with system.open_input_file(path) as shard:
            shard.seek(slot % per_shard * stride)
            for _ in range(min(count, (slot // per_shard + 1) * per_shard) - slot):
                yield np.frombuffer(shard.read(stride), dtype)
                slot += 1
