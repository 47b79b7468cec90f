"""Near-duplicate vectors through balanced binary codes.

Iterative quantisation learns a rotation of the principal components under
which the signs of the coordinates are close to the coordinates themselves and
evenly split, so that each sign is an informative bit. Runs of bits key
multi-index Hamming tables: vectors at a small angle differ in few bits and
agree wholly in some run. Vectors that share a table entry are compared by
their original values. Rotations are added until built pairs, just as near as
the threshold asks, meet as often as the wanted recall needs; the number of bits
per key follows the number of vectors, which keeps entries small at any size.

Equal vectors fold into one before all this. A large entry is dealt out as
pairs of blocks. A pair that meets in several tables counts in the first one,
so tasks return sums of links and local groups, never pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from blotter.llm.components import connected_components
from blotter.llm.staging import staged, whole_runs

#: Values, not vectors, that the driver gets to learn rotations from.
SAMPLE_VALUES = 2_000_000
BLOCK = 2048
_CODE_BITS = 64
#: Vectors per table entry, as a power of two, if all are spread evenly. Larger entries need fewer tables.
_ENTRY_BITS = 6
_BUILT_PAIRS = 4000


class Codes(NamedTuple):
    """Each rotation, with the centre it turns about, maps a vector to bits, ``bits`` of which make a key."""

    rotations: list[tuple[np.ndarray, np.ndarray]]
    bits: int

    def keys(self, units: np.ndarray) -> np.ndarray:
        """One number per vector and table."""
        found = []
        for centre, rotation in self.rotations:
            signs = (units - centre) @ rotation > 0
            for low in range(0, signs.shape[1] - self.bits + 1, self.bits):
                found.append(signs[:, low:low + self.bits] @ (1 << np.arange(self.bits)))
        return np.stack(found, 1).astype(np.int32)


def built_pairs(sample: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of the sample and partners at exactly this cosine: by turns in any direction and towards another vector."""
    random = np.random.default_rng(11)
    left, other = sample[random.integers(len(sample), size=(2, _BUILT_PAIRS))]
    other[::2] = random.standard_normal(other[::2].shape)
    other -= (other * left).sum(1, keepdims=True) * left
    other /= np.maximum(np.linalg.norm(other, axis=1, keepdims=True), 1e-9)
    return left, cosine * left + math.sqrt(1 - cosine * cosine) * other


def learn_codes(sample: np.ndarray, bits: int, cosine: float, recall: float, rounds: int = 30) -> Codes:
    """Iterative quantisation from random starts, until a share ``recall`` of built pairs agrees in some key.

    Vectors on either side of the centre differ in all bits however near they
    are. If the learned rotations therefore fall short, random ones about the
    origin follow, which a pair's cosine alone decides.
    """
    centre, width = sample.mean(0), sample.shape[1]
    _, axes = np.linalg.eigh(np.cov((sample - centre).T).reshape(width, width) if len(sample) > 1 else np.eye(width))
    axes = axes[:, ::-1][:, :_CODE_BITS]
    bits = min(bits, axes.shape[1])
    flat, codes, random = (sample - centre) @ axes, Codes([], bits), np.random.default_rng(7)
    agree = min(1 - 1e-9, (1 - math.acos(cosine) / math.pi) ** bits)
    learned = math.ceil(math.log(1 - recall) / math.log(1 - agree) / (axes.shape[1] // bits))
    left, right = built_pairs(sample, cosine)
    met = np.zeros(len(left), bool)
    while min(met[::2].mean(), met[1::2].mean()) < recall:
        if len(codes.rotations) < learned:
            rotation = np.linalg.qr(random.standard_normal((axes.shape[1], axes.shape[1])))[0]
            for _ in range(rounds):
                a, _, b = np.linalg.svd(flat.T @ np.where(flat @ rotation > 0, 1.0, -1.0))
                rotation = a @ b
            new = (centre, axes @ rotation)
        else:
            new = (np.zeros(width), np.linalg.qr(random.standard_normal((width, axes.shape[1])))[0])
        codes.rotations.append(new)
        one = Codes([new], bits)
        met |= (one.keys(left) == one.keys(right)).any(1)
    return codes


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """List values as rows, shorter ones filled up with zeros."""
    lengths = column.value_lengths().to_numpy()
    matrix = np.zeros((len(column), width))
    matrix[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return matrix


def _compare(ids: np.ndarray, copies: np.ndarray, block: np.ndarray, keys: np.ndarray, units: np.ndarray, table: int, across: bool, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of one entry: the linked vectors, the smallest id each reaches, and its links that no earlier table has.

    With ``across``, only pairs of vectors from different blocks are compared.
    """
    linked = units @ units.T >= cosine
    np.fill_diagonal(linked, False)
    if across:
        linked &= block[:, None] != block[None, :]
    some = np.flatnonzero(linked.any(1))
    if not len(some):
        return ids[some], ids[some], copies[some]
    linked = linked[np.ix_(some, some)]
    ids, copies, keys = ids[some], copies[some], keys[some]
    met = np.zeros_like(linked)
    for earlier in range(table):
        met |= keys[:, earlier][:, None] == keys[:, earlier][None, :]
    reached = ids.copy()
    while True:
        lower = np.minimum(reached, np.where(linked, reached[None, :], np.iinfo(np.int64).max).min(1))
        if (lower == reached).all():
            return ids, reached, (linked & ~met) @ copies
        reached = lower


def near_vectors(vectors: DataFrame, cosine: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding", recall: float = 0.99) -> DataFrame:
    """One row per vector: vec_id, n_links, component_id and kept.

    Vectors link if their cosine in double precision is ``cosine`` or more; no
    other pair is ever linked. There are enough tables to meet a pair right at the
    threshold with probability ``recall``, and nearer pairs more often. n_links is the number of other vectors linked directly,
    component_id the smallest id that links reach, and kept marks the vector
    with that id. Null, empty and zero vectors and those with null or
    non-finite components link with nothing; a shorter vector counts as filled
    up with zeros.
    """
    vector = F.col(f"`{vector_column}`").cast("array<double>")
    rows = vectors.select(F.col(f"`{id_column}`").cast("long").alias("vec_id"), vector.alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists("vector", lambda x: x != 0)
    distinct = staged(rows.where(sound & F.col("vec_id").isNotNull()).groupBy("vector").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "vectors")
    peak = F.array_max(F.transform("vector", F.abs))
    scaled = distinct.withColumn("scaled", F.transform("vector", lambda x: x / peak))
    norm = F.sqrt(F.aggregate("scaled", F.lit(0.0), lambda a, x: a + x * x))
    units = scaled.select(F.col("first").alias("vec_id"), "copies", F.transform("scaled", lambda x: x / norm).alias("unit"))
    count, width = distinct.agg(F.count("*"), F.max(F.size("vector"))).first()
    bits = min(24, max(8, math.ceil(math.log2(max(2, count))) - _ENTRY_BITS))
    sample = units.orderBy(F.xxhash64("vec_id")).limit(max(100, SAMPLE_VALUES // (width or 1))).select("unit").toArrow()["unit"].combine_chunks()
    codes = learn_codes(_matrix(sample, width), bits, cosine, recall) if count else Codes([(np.zeros(1), np.zeros((1, 1)))], 1)
    width = width or 1

    def enter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = codes.keys(_matrix(batch["unit"], width))
            listed = pa.ListArray.from_arrays(pa.array(np.arange(len(keys) + 1, dtype=np.int32) * keys.shape[1]), pa.array(keys.ravel()))
            yield pa.record_batch({"vec_id": batch["vec_id"], "copies": batch["copies"], "keys": listed, "unit": batch["unit"]})

    coded = staged(units.mapInArrow(enter, "vec_id long, copies long, keys array<int>, unit array<double>"), "vector-codes")
    places = coded.select("vec_id", F.posexplode("keys").alias("table", "key"))
    crowded = staged(places.groupBy("table", "key").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks")).where("blocks > 1"), "crowded")
    blocks = F.coalesce("blocks", F.lit(1))
    entries = (
        coded.select("*", F.posexplode("keys").alias("table", "key")).join(crowded, ["table", "key"], "left")
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .select("table", F.col("key").cast("long").alias("key"), F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "vec_id", "copies", "keys", "unit"))

    run = ["table", "key", "low", "high"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in whole_runs(batches, run):
            table, key, low, high = (batch[c].to_numpy() for c in ("table", "key", "low", "high"))
            change = np.flatnonzero((table[1:] != table[:-1]) | (key[1:] != key[:-1]) | (low[1:] != low[:-1]) | (high[1:] != high[:-1])) + 1
            starts = np.concatenate(([0], change))
            ends = np.append(change, len(table))
            ids, copies, block = (batch[c].to_numpy() for c in ("vec_id", "copies", "block"))
            keys, units = batch["keys"].flatten().to_numpy().reshape(len(ids), -1), _matrix(batch["unit"], width)
            made = [_compare(ids[a:b], copies[a:b], block[a:b], keys[a:b], units[a:b], int(table[a]), low[a] != high[a], cosine) for a, b in zip(starts, ends) if b - a > 1]
            if made:
                yield pa.record_batch([pa.array(np.concatenate(c)) for c in zip(*made)], names=["vec_id", "reached", "links"])

    linked = staged(entries.repartition(*run).sortWithinPartitions(*run).mapInArrow(link, "vec_id long, reached long, links long"), "vector-links")
    groups = connected_components(linked.select(F.col("vec_id").alias("a"), F.col("reached").alias("b"))).withColumnRenamed("node", "first")
    sums = linked.groupBy(F.col("vec_id").alias("first")).agg(F.sum("links").alias("links"))
    known = distinct.join(groups, "first", "left").join(sums, "first", "left")
    component = F.coalesce("component_id", "first", "vec_id")
    return rows.join(known, "vector", "left").select(
        "vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
