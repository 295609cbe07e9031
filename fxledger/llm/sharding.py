"""Shards of limited size by extendible hashing.

Documents are put into buckets by the first bits of their hash.  Only buckets above the
byte limit are split on another bit, until each fits, so that a shard's name is the hash
prefix that leads to it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fxledger.sources.tables import shared_work_dir

#: Files that the rows of a shard are dealt into, each written by one task.
SHARD_FILES = 8


def assign_shards(docs: DataFrame, max_bytes: int, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes``, ``shard``, ``depth`` and ``shard_bytes`` of every row.

    ``shard`` is a hash prefix of ``depth`` bits, written in binary (empty if everything
    fits into one shard).  ``shard_bytes`` adds up the UTF-8 text of its rows and is at
    most ``max_bytes``, unless copies of one row alone hold more: rows with the same id and
    text stay together.  NULL texts have no bytes.

    Only ids and sizes are passed on, and after each step only those in buckets that are
    still too large.
    """
    shared_work_dir(docs.sparkSession)
    pending = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.octet_length(F.col(text_col).cast("string")), F.lit(0)).cast("long")
        .alias("n_bytes"), _code(id_col, text_col).alias("code")).checkpoint()
    total = pending.agg(F.sum("n_bytes")).first()[0] or 0
    # Fewer buckets than this could not hold all.
    depth = max(0, math.ceil(math.log2(max(1, total / max_bytes))))
    shards = None
    while True:
        sizes = (pending.groupBy(_prefix(depth).alias("bucket"))
                 .agg(F.sum("n_bytes").alias("shard_bytes"),
                      (F.min("code") == F.max("code")).alias("copies")))
        fits = (F.col("shard_bytes") <= max_bytes) | F.col("copies")
        placed = pending.withColumn("bucket", _prefix(depth)).join(sizes, "bucket")
        name = F.lpad(F.bin("bucket"), depth, "0") if depth else F.lit("")
        done = placed.where(fits).select("doc_id", "n_bytes", name.alias("shard"),
                                         F.lit(depth).alias("depth"), "shard_bytes")
        shards = done if shards is None else shards.unionByName(done)
        pending = placed.where(~fits).select("doc_id", "n_bytes", "code").checkpoint()
        if pending.isEmpty():
            return shards
        depth += 1


def write_shards(docs: DataFrame, shards: DataFrame, folder: str, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Write ``docs`` as Parquet with one folder for each shard; returns what they hold.

    ``folder`` must not exist yet.  The last column of the result is the shard's name; it is
    called ``shard``, with ``_`` behind it if ``docs`` has a column of that name.  An empty
    name is written as ``all``.  Rows find their shard by their hash, so only the few names
    are sent to them, and the texts are moved once.  A shard has up to ``SHARD_FILES`` files.
    """
    names = shards.select("shard", "depth").distinct().checkpoint()
    depths = [r.depth for r in names.select("depth").distinct().collect()]
    shard, taken = "shard", {c.lower() for c in docs.columns}
    while shard in taken:
        shard += "_"
    code = _code(id_col, text_col)
    prefixes = [F.substring(F.lpad(F.bin(code), 64, "0"), 1, d) for d in sorted(depths)]
    name = F.when(F.col(shard) == "", "all").otherwise(F.concat(F.lit("b"), shard))
    # The names are no prefixes of each other, so each row meets exactly one.
    placed = (docs.withColumn(shard, F.explode(F.array(*prefixes) if prefixes else
                                               F.array().cast("array<string>")))
              .join(F.broadcast(names.select(F.col("shard").alias(shard))), shard)
              .withColumn(shard, name))
    (placed.repartition(shard, F.pmod(F.xxhash64(id_col, text_col), F.lit(SHARD_FILES)))
     .write.partitionBy(shard).parquet(folder))
    return docs.sparkSession.read.schema(
        StructType([*docs.schema.fields]).add(shard, "string")).parquet(folder)


def read_shards(written: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The columns of ``assign_shards``, from the rows that written shards hold."""
    shard = F.col(written.columns[-1])
    rows = written.select(
        F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.octet_length(F.col(text_col).cast("string")), F.lit(0)).cast("long")
        .alias("n_bytes"),
        F.when(shard == "all", "").otherwise(F.substring(shard, 2, 64)).alias("shard"))
    sizes = rows.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes"))
    return rows.join(F.broadcast(sizes), "shard").select(
        "doc_id", "n_bytes", "shard", F.length("shard").alias("depth"), "shard_bytes")


def _code(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.col(id_col).cast("long"), F.col(text_col))


def _prefix(depth: int) -> Column:
    """The first bits of the hash, as a number."""
    return F.shiftrightunsigned("code", 64 - depth) if depth else F.lit(0).cast("long")
