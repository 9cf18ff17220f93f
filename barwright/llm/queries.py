"""Jobs over a folder of input tables; each takes the session and the folder."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm import chat, fingerprints, language_model, licenses, line_dedup, mixing, near_dedup, neighbours, packing, quality, token_alignment, vector_dedup
from barwright.llm.tables import documents


def fifth() -> Column:
    """A document's part, 0 to 4, by a checksum of its doc_id as text."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate class of every document; see ``near_dedup.near_duplicates``."""
    return near_dedup.near_duplicates(spark, documents(spark, folder))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How often a mix of the sources in proportions 1 : 2 : 3 takes every document."""
    return mixing.mixture(spark, documents(spark, folder))


def rendered_conversations(spark: SparkSession, folder: str) -> DataFrame:
    """The training text of every conversation that no longer one begins with."""
    return chat.render(spark, spark.read.parquet(f"{folder.rstrip('/')}/conversations.parquet"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, learnt from four fifths of the labels.

    ``held_out`` marks the documents whose labels the model never sees.
    """
    docs = documents(spark, folder)
    held_out = fifth() == 0
    labels = spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet").where(~held_out)
    scores = quality.score(docs, quality.train(docs, labels))
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def word_tokenizer() -> str:
    """The JSON text of the word-piece tokenizer in the folder that TOKENIZER_DIR names."""
    return Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in sequences of 4096 tokens, with a checksum of its ids."""
    pieces = packing.packed(spark, documents(spark, folder), word_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "source")


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The license statements of every document; see ``licenses.license_statements``."""
    return licenses.license_statements(documents(spark, folder))


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Which lines of every document repeat an earlier line of any document, up to two edits."""
    return line_dedup.line_report(spark, documents(spark, folder))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth vector."""
    return neighbours.nearest(spark, spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))


def edited_document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and an edited version, and how alike they are."""
    return fingerprints.edited_fingerprints(spark, documents(spark, folder))


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """The log10 probability of every document under a model learnt from four fifths of them."""
    return language_model.scores(spark, documents(spark, folder), fifth() == 1)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer meet in every document."""
    models = Path(os.environ["TOKENIZER_DIR"])
    byte_model, piece_model = (models / "byte_bpe_50k.json").read_text(), (models / "piece_bpe_32k.model").read_bytes()
    return token_alignment.alignment_report(spark, documents(spark, folder), byte_model, piece_model)


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The group of every vector among those of its label with a cosine of at least 0.98."""
    return vector_dedup.near_duplicate_vectors(spark, spark.read.parquet(f"{folder.rstrip('/')}/embeddings.parquet"))
