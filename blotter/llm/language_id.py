"""Language identification with a string kernel.

Two texts are alike as far as they share n-grams: the blended-spectrum
presence kernel counts the distinct byte n-grams of two and three bytes that
both hold, divided by the root of the product of their own numbers. Nyström
landmarks, some of the training texts, turn the kernel into a finite set of
features, on which ridge regression fits one scorer per language against the
rest. Only n-grams of landmarks can count, so that scoring a batch of texts is
the product of their presence matrix with one matrix for all languages.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from blotter.llm.staging import keyed, map_arrow, release_memory, slices
from blotter.llm.words import utf8_buffer

UNDETERMINED = "und"
_PAIR = 1 << 24  # codes of two-byte n-grams follow those of three bytes
_CODES = _PAIR + (1 << 16)
_ROWS = 64
#: Lengths in characters from which a least score holds; texts from the last one on are judged by whole texts.
_LENGTHS = (16, 32, 64, 128, 256)
#: Share of ordinary texts that may score too low. Beginnings, which stand in for short texts, hold more headings and keys than those.
_LOST, _LOST_SHORT = 0.001, 0.005
_STEPS = 100_000


class LanguageModel(NamedTuple):
    """languages[i] is scored by column i of weights, whose rows stand for ``codes``."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray


def _ngram_codes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all n-grams of the texts and the number of the text that each is from.

    A-Z count as a-z, white space as a blank, and every text has a blank at
    either end.
    """
    data, offsets = utf8_buffer(texts)
    fold = np.arange(256, dtype=np.int32)
    fold[65:91] += 32
    fold[9:14] = 32
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(offsets) + 2)
    padded = np.full(len(owner), 32, np.int32)
    padded[np.arange(len(data)) + 2 * np.repeat(np.arange(len(texts)), np.diff(offsets)) + 1] = fold[data]
    pairs = (padded[:-1] << 8) | padded[1:]
    triples = (pairs[:-1] << 8) | padded[2:]
    whole, both = owner[:-2] == owner[2:], owner[:-1] == owner[1:]
    return np.concatenate([triples[whole], pairs[both] + _PAIR]), np.concatenate([owner[:-2][whole], owner[:-1][both]])


def _presence(texts: pa.Array, place: np.ndarray, width: int) -> np.ndarray:
    """One row per text; ``place`` has each known n-gram's column, counted from 1, and 0 for the others."""
    codes, owner = _ngram_codes(texts)
    found = place[codes] - 1
    known = found >= 0
    matrix = np.zeros((len(texts), width), np.float32)
    matrix[owner[known], found[known]] = 1
    return matrix


def fit_language_model(docs: DataFrame, trainable: Column, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang",
                       per_language: int = 500, landmarks: int = 400, ridge: float = 1e-3) -> LanguageModel:
    """Learn from the texts that ``trainable`` selects and that have a language.

    At most ``per_language`` texts of each language are used, those with the
    smallest id hashes, whole. The driver gets their sets of distinct n-grams,
    not the texts. Without such texts the model knows no language.
    """
    language = F.col(f"`{language_column}`")
    labels = docs.where(trainable & language.isNotNull()).select(F.col(f"`{id_column}`").alias("doc_id"), language.alias("lang"))
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = labels.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_language)
    texts = keyed(docs, id_column, text_column).where(F.col("text").rlike(r"\p{L}")).join(F.broadcast(chosen), "doc_id")

    def sets(batch: pa.RecordBatch) -> pa.RecordBatch:
        codes, owner = _ngram_codes(batch["text"])
        distinct = np.unique(owner.astype(np.int64) * _CODES + codes)
        at = np.searchsorted(distinct, np.arange(batch.num_rows + 1) * _CODES)
        return pa.record_batch({"lang": batch["lang"], "place": batch["place"], "codes": pa.ListArray.from_arrays(pa.array(at.astype(np.int32)), pa.array((distinct % _CODES).astype(np.int32)))})

    rows = sorted(map_arrow(texts, sets, "lang string, place int, codes array<int>").toArrow().to_pylist(), key=lambda r: (r["place"], r["lang"]))
    if not rows:
        return LanguageModel([], np.zeros(0, np.int32), np.zeros((0, 0), np.float32))
    languages = sorted({r["lang"] for r in rows})
    marks = [np.array(r["codes"]) for r in rows[:landmarks]]
    codes = np.unique(np.concatenate(marks))
    place = np.full(_CODES, -1, np.int32)
    place[codes] = np.arange(len(codes))
    presence = np.zeros((len(rows), len(codes)), np.float32)
    for i, row in enumerate(rows):
        found = place[np.array(row["codes"])]
        presence[i, found[found >= 0]] = 1
    presence /= np.sqrt(np.maximum(1, presence.sum(1, keepdims=True)))
    basis = presence[:len(marks)]
    values, vectors = np.linalg.eigh((basis @ basis.T).astype(np.float64))
    kept = values > 1e-6 * values[-1]
    root = vectors[:, kept] / np.sqrt(values[kept])
    features = (presence @ basis.T) @ root
    targets = np.array([[r["lang"] == x for x in languages] for r in rows], np.float64)
    weights = np.linalg.solve(features.T @ features + ridge * len(rows) * np.eye(features.shape[1]), features.T @ targets)
    return LanguageModel(languages, codes.astype(np.int32), (basis.T @ (root @ weights)).astype(np.float32))


def language_column(spark: SparkSession, model: LanguageModel, text: Column) -> Column:
    """A struct of lang_pred and score for every whole text.

    score is the best language's output, between 0 and 1. Texts that are null
    or have no letter, and all texts under a model without languages, get
    ``und`` and 0.
    """
    if not model.languages:
        return F.struct(F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    shared = spark.sparkContext.broadcast(model)
    places: list[np.ndarray] = []

    def predict(texts: pa.Array, readable: pa.Array) -> pa.Array:
        languages, codes, weights = shared.value
        if not places:
            table = np.zeros(_CODES, np.int32)  # takes memory only where n-grams are known
            table[codes] = np.arange(1, len(codes) + 1)
            places.append(table)
        scores = [np.zeros((0, len(languages)), np.float32)]
        for part in slices(pa.record_batch({"text": texts})):
            for low in range(0, part.num_rows, _ROWS):
                matrix = _presence(part["text"].slice(low, _ROWS), places[0], len(codes))
                scores.append((matrix @ weights) / np.sqrt(np.maximum(1, matrix.sum(1, keepdims=True))))
        scores = np.concatenate(scores)
        matrix = None
        release_memory()
        read = readable.to_numpy(zero_copy_only=False)
        return pa.StructArray.from_arrays([
            pa.array(np.where(read, np.array(languages, object)[scores.argmax(1)], UNDETERMINED), pa.string()),
            pa.array(np.where(read, np.clip(scores.max(1), 0, 1), 0).astype(np.float64))], names=["lang_pred", "score"])

    readable = F.coalesce(text.rlike(r"\p{L}"), F.lit(False))
    # Spark would predict a text again for each filter on the result, in a second Python worker, if it could repeat the call.
    return F.arrow_udf(predict, "lang_pred string, score double").asNondeterministic()(text, readable)


def predict_language(docs: DataFrame, model: LanguageModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Predict the language of every whole text: doc_id, lang_pred, score, as ``language_column`` has them."""
    texts = keyed(docs, id_column, text_column)
    return texts.select("doc_id", language_column(docs.sparkSession, model, F.col("text")).alias("found")).select("doc_id", "found.*")


def least_scores(docs: DataFrame, model: LanguageModel, held_out: Column, text_column: str = "text", language_column: str = "lang") -> list[float]:
    """Scores that texts in the learned languages reach, one for each length in _LENGTHS.

    They come from all labelled texts that ``held_out`` selects, which the model
    has not seen. Short texts score lower and are rare, so the beginnings of
    others stand in for them. The language with the lowest scores decides.
    Without such texts every score is enough. Scores are counted in steps of
    1 / _STEPS, so that no task holds more than one count for each step.
    """
    text = F.col(f"`{text_column}`")
    labelled = docs.where(held_out & text.rlike(r"\p{L}")).select(text.alias("text"), F.col(f"`{language_column}`").alias("lang")).where("lang is not null")
    whole = F.when(F.length("text") >= _LENGTHS[-1], F.struct(F.lit(len(_LENGTHS) - 1).alias("at"), F.col("text").alias("text")))
    short = [F.when(F.length("text") >= n, F.struct(F.lit(i).alias("at"), F.substring("text", 1, n).alias("text"))) for i, n in enumerate(_LENGTHS[:-1])]
    parts = labelled.select("lang", F.explode(F.array_compact(F.array(whole, *short))).alias("part")).select("lang", "part.*")
    # In place of an id, each part carries its language and length through the prediction.
    grouped = parts.select((F.pmod(F.xxhash64("lang"), F.lit(1 << 40)) * len(_LENGTHS) + F.col("at")).alias("doc_id"), "text")
    scored = predict_language(grouped, model).where(F.col("lang_pred") != UNDETERMINED)
    counts = scored.groupBy("doc_id", (F.floor(F.col("score") * _STEPS) / _STEPS).alias("score")).agg(F.count("*").alias("n"))
    lows = counts.groupBy("doc_id").agg(F.percentile("score", F.array(F.lit(_LOST), F.lit(_LOST_SHORT)), F.col("n")).alias("low")).collect()
    least = []
    for i in range(len(_LENGTHS)):
        found = [row["low"][i < len(_LENGTHS) - 1] for row in lows if row["doc_id"] % len(_LENGTHS) == i]
        least.append(min(found) if found else least[-1] if least else 0.0)
    return least


def least_score(length: Column, least: list[float]) -> Column:
    """The one of ``least_scores`` for a text of this length."""
    needed = F.lit(least[0])
    for low, score in zip(_LENGTHS[1:], least[1:]):
        needed = F.when(length >= low, score).otherwise(needed)
    return needed
