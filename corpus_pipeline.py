"""From raw documents to packed training sequences.

Each stage takes (spark, docs, tables_dir) and returns the documents it keeps,
with the columns of ``documents``; the last one returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barwright.llm import line_dedup, mixing, near_dedup, packing, quality
from barwright.llm.queries import word_tokenizer
from barwright.llm.tables import documents, stored

#: Documents with a lower probability of good quality are dropped.
LEAST_QUALITY = 0.3


def drop_poor_documents(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    weights = quality.train(docs, spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet"))
    poor = quality.score(docs, weights).where(F.col("score") < LEAST_QUALITY).select("doc_id").distinct()
    return docs.join(stored(spark, poor, "poor"), "doc_id", "left_anti").select(docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that repeat earlier ones, but leave near copies of one document to the next stage."""
    return line_dedup.without_repeats(spark, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.keep_one(spark, docs).select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as its source's share of the mix asks."""
    return mixing.mixed(spark, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 4096."""
    return packing.packed(spark, docs, word_tokenizer())


STAGES = [
    ("quality classifier", drop_poor_documents),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each to what the one before has written."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES[:-1]:
        docs = stored(spark, stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
