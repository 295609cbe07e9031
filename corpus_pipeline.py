"""Turns raw documents into the token ids of a clean training corpus.

Each stage works on what the one before it kept, and is stored before the next begins:

1. documents without text in any language go;
2. of exact copies, the document with the smallest id stays;
3. of near copies, the document with the smallest id stays;
4. documents that hold benchmark passages go;
5. what is left is encoded into SentencePiece ids, with the bytes behind each piece.

A stage is a function of ``(spark, docs, sf_dir)``; ``sf_dir`` holds the other tables.  All
but the last return the columns of ``docs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxledger.llm import decontaminate, exact_dedup, language, near_dedup, sentence_pieces
from fxledger.sources.tables import new_run_dir, table_path


def keep_identified_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a language, as learned from the labels of the same documents."""
    return language.keep_identified(docs, language.learn_languages(docs))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of equal texts."""
    return exact_dedup.drop_exact_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near copies."""
    return near_dedup.drop_near_copies(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no passage of a benchmark item."""
    benchmark = spark.read.parquet(table_path(sf_dir, "benchmark"))
    return decontaminate.drop_contaminated(docs, benchmark)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Piece ids and byte spans of each document."""
    return sentence_pieces.encode_pieces(docs)


STAGES = [
    ("language identification", keep_identified_languages),
    ("exact deduplication", drop_exact_copies),
    ("near deduplication", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("tokenization", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``; each result is stored as Parquet."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    folder = new_run_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
