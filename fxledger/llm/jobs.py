"""The operators applied to the tables of a corpus folder, each in full.

Every job is a function of ``(spark, folder)``; ``folder`` holds ``documents.parquet``,
``benchmark.parquet``, ``pages.parquet`` and ``labels.parquet``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.llm import (
    decontaminate,
    exact_dedup,
    language,
    mixture,
    near_dedup,
    sentence_pieces,
    sharding,
    token_counts,
    token_files,
    toxicity,
    web_archive,
)
from fxledger.sources.tables import new_run_dir, table_path

#: Tokens that fit a training sequence.
CONTEXT_TOKENS = 1024
#: Text in a shard of training data.
SHARD_BYTES = 64 << 20
#: Pages carry no time of their own; all belong to one crawl.
CRAWL_TIME = datetime(2024, 1, 1)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, table))


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, the copy of its text that stays."""
    return exact_dedup.mark_exact_copies(read(spark, folder, "documents"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many words lie in benchmark passages, and whose they are."""
    hits = decontaminate.benchmark_hits(read(spark, folder, "documents"),
                                        read(spark, folder, "benchmark"))
    return hits.select(
        "doc_id", "n_words", decontaminate.words_inside("spans").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items").cast("binary"), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its tokens, and whether they exceed one training sequence."""
    counts = token_counts.count_tokens(read(spark, folder, "documents"))
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def fold(column: str, folds: int) -> Column:
    """A document's fold for splits into training and held-out rows."""
    return F.crc32(F.col(column).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its language as learned from three quarters of the labels."""
    docs = read(spark, folder, "documents")
    samples = language.learn_languages(docs.where(fold("doc_id", 4) != 2))
    found = language.predict_language(docs, samples)
    return found.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"),
                        "lang_pred", "score")


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, its fingerprint and the first document of its near copies."""
    return near_dedup.near_copies(read(spark, folder, "documents"))


def encoded_and_decoded(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, digests of its piece ids and of the text that they decode to."""
    return sentence_pieces.encode_and_decode(read(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how likely it is toxic, as learned from four fifths of the labels."""
    docs, labels = read(spark, folder, "documents"), read(spark, folder, "labels")
    model = toxicity.learn_toxicity(docs, labels.where(fold("doc_id", 5) != 0))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", (fold("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "matched")


def token_files_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents' token ids to files, and return what the files hold."""
    files = token_files.write_token_files(read(spark, folder, "documents"),
                                          new_run_dir(spark, "token-files"), end_id=1)
    return token_files.read_token_files(files)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document, how many of its words go into a mix of all sources by weight."""
    return mixture.mix_sources(read(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to web archives, and return what the archives hold."""
    index = web_archive.write_archives(read(spark, folder, "pages"),
                                       new_run_dir(spark, "archives"), CRAWL_TIME)
    return web_archive.read_archives(index)


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents into shards, and return per document the shard that holds it."""
    docs = read(spark, folder, "documents")
    written = sharding.write_shards(docs, sharding.assign_shards(docs, SHARD_BYTES),
                                    new_run_dir(spark, "shards"))
    return sharding.read_shards(written)
