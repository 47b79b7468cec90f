"""Jobs over the corpus tables of a folder: one function per job, (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm import binary_codes, language_id, ngram_join, packing, personal_data, relative_parse, secret_ownership, sentence_pieces, training_order
from blotter.session import scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
WORD_TOKENIZER_END = 2
PIECE_MODEL = "piece_bpe_32k.model"


def tokenizer_file(name: str) -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def held_out(doc_id: Column) -> Column:
    """A third of the documents, by a hash of their ids, that models are not trained on."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model fitted on the documents that are not held out."""
    docs, held = _documents(spark, folder), held_out(F.col("doc_id"))
    model = language_id.fit_language_model(docs, ~held)
    return language_id.predict_language(docs, model).select("doc_id", held.alias("held_out"), "lang_pred", "score")


def repeated_passages_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the words of passages of 35 words or more that also stand elsewhere."""
    docs = _documents(spark, folder)
    kept = relative_parse.without_repeats(docs, relative_parse.repeated_factors(docs, window=35))
    return kept.select("doc_id", "left_over.n_words", "left_over.n_removed", "left_over.kept_sha256")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, judged by how many sources and documents hold each value."""
    docs = _documents(spark, folder)
    spans = secret_ownership.find_secrets(docs, repository=F.col("doc_id"), owner=F.col("source"))
    return secret_ownership.secret_summary(docs, spans)


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document, by fixed patterns and by weighed votes."""
    return personal_data.personal_data_summary(_documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of 4096 tokens that mix the sources evenly."""
    return packing.packed(_documents(spark, folder), tokenizer_file(WORD_TOKENIZER), WORD_TOKENIZER_END, length=4096)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose four-word shingles are alike by 85 percent or more."""
    return ngram_join.near_duplicates(_documents(spark, folder), words=4, percent=85)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return binary_codes.near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), cosine=0.9)


def training_order_shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as sequences of 2048 tokens, written in training order under the shared folder."""
    target = scratch_path(spark, "training-order")
    return training_order.write_training_order(_documents(spark, folder), target, tokenizer_file(WORD_TOKENIZER), WORD_TOKENIZER_END, length=2048)


def sentence_piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, by number and checksum, the words that two libraries encode differently, and whether decoding restores the text."""
    return sentence_pieces.encoded_pieces(_documents(spark, folder), tokenizer_file(PIECE_MODEL)).drop("ids")
