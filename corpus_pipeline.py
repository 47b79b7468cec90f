"""Turn the documents table into packed training sequences.

STAGES names the steps in order. Each takes the documents that the one before
it kept and returns documents with the same columns, but for the last, which
returns the pieces of the packed sequences. The first stage adds a key to each
row, by which the others tell rows apart. ``run`` writes the result of every
stage to the shared folder and reads it again, so that a job that fails starts
anew from finished tables; what a stage sets aside for itself is then deleted.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import language_id, ngram_join, packing, relative_parse, secret_ownership
from blotter.llm.jobs import WORD_TOKENIZER, WORD_TOKENIZER_END, held_out, tokenizer_file
from blotter.llm.staging import passing_tables, staged

#: Sources that must hold a value, each in a text of its own, before it counts as a public example and stays readable.
PUBLIC_SOURCES = 5


#: Marks, in a column's metadata, the key that tells rows apart, as ids may repeat or be missing.
_ROW_KEY = "tells rows apart"


def _row_key(docs: DataFrame) -> str | None:
    """The name of the column that the first stage added."""
    return next((field.name for field in docs.schema if field.metadata.get(_ROW_KEY)), None)


def _keyed(docs: DataFrame) -> DataFrame:
    """Number the rows in a new column, under a name that the table does not have."""
    name = next(name for i in count() if (name := f"row_key_{i}") not in docs.columns)
    return docs.select("*", F.monotonically_increasing_id().alias(name, metadata={_ROW_KEY: True}))


def _with_row_keys(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with their row key and its name; new keys are written, so that they stay the same."""
    docs = docs if _row_key(docs) else staged(_keyed(docs), "row-keys")
    return docs, _row_key(docs)


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep texts in a language that the labelled documents teach; null texts and those without letters go."""
    held = held_out(F.col("doc_id"))
    model = language_id.fit_language_model(docs, ~held)
    least = language_id.least_scores(docs, model, held)
    judged = docs.withColumn("judged language", language_id.language_column(spark, model, F.col("text")))
    found = F.col("`judged language`")
    known = (found["lang_pred"] != language_id.UNDETERMINED) & (found["score"] >= language_id.least_score(F.length("text"), least))
    return _keyed(judged.where(known).select(*(f"`{c}`" for c in docs.columns)))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: five-word shingles, similarity 0.8.

    It is the one with the smallest id, and of rows that share this id the one with the smallest key.
    """
    docs, row = _with_row_keys(docs)
    alike = ngram_join.near_duplicates(docs, words=5, percent=80, id_column=row).where("n_links > 0").select(F.col("doc_id").alias(row), "component_id")
    grouped = staged(alike.join(docs.select(row, "doc_id"), row), "alike")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", row))[row]
    chosen = grouped.groupBy("component_id").agg(first.alias(row))
    rejected = staged(grouped.select(row).join(chosen, row, "left_anti"), "rejected")
    return docs.join(rejected, row, "left_anti").select(docs.columns)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take passages of 35 words or more that stand in several places out of all of them; other texts stay as they are."""
    docs, row = _with_row_keys(docs)
    cut = relative_parse.without_repeats(docs, relative_parse.repeated_factors(docs, window=35, id_column=row), id_column=row, into="cut text")
    text = F.when(F.col("`cut text`.n_removed") > 0, F.col("`cut text`.kept_text")).otherwise(F.col("text"))
    return cut.withColumn("text", text).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_live_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask credentials, but for values that PUBLIC_SOURCES or more hold; copies of one text count once."""
    docs, row = _with_row_keys(docs)
    spans = secret_ownership.find_secrets(docs, id_column=row, repository=F.col(row), owner=F.col("source"), public=PUBLIC_SOURCES, copies_once=True)
    masked = secret_ownership.redact(docs, spans.where(F.col("n_owners") < PUBLIC_SOURCES), id_column=row)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens that hold the sources in even proportions; every piece comes with its ids."""
    return packing.packed(docs, tokenizer_file(WORD_TOKENIZER), WORD_TOKENIZER_END, length=4096, with_ids=True)


STAGES = [
    ("language identification", known_languages),
    ("near-duplicate removal", one_of_each_group),
    ("repeated passage removal", without_repeated_passages),
    ("secret masking", without_live_secrets),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table of a folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        with passing_tables(spark):
            docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"), keep=True)
    return docs
