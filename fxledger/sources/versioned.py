"""Tables that grow by versions: a change adds files and never rewrites stored ones.

A table is a folder with one sub-folder per version.  A version is written aside and
then moved into place by a single rename, so readers see all of it or nothing, and a
write that broke off can be repeated.  Readers settle which row of a key counts.
``compact`` writes what counts into a new table once many versions have piled up.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from fxledger.sources.writers import list_data_files, path_exists, publish, write_parquet

VERSION = "version"
#: Bits of the bitmap that tells which stored rows may be looked up (32 MB).
BITMAP_BITS = 1 << 28


def versions(spark: SparkSession, path: str) -> list[int]:
    """The numbers of the table's versions, oldest first; none if there is no table."""
    if not path_exists(spark, path):
        return []
    prefix = f"{VERSION}="
    return sorted(int(name[len(prefix):]) for name in list_data_files(spark, path)
                  if name.startswith(prefix))


def append_version(df: DataFrame, path: str, version: int | None = None) -> int:
    """Add the rows of ``df`` as a version, by default the next one, and return its number.

    A version that is already there stays as it is: it was stored by an earlier try.
    """
    spark = df.sparkSession
    if version is None:
        version = max(versions(spark, path), default=-1) + 1
    final = f"{path}/{VERSION}={version}"
    if not path_exists(spark, final):
        staged = f"{path}/_new-{uuid.uuid4().hex[:12]}"
        write_parquet(df, staged)
        publish(spark, staged, final)
    return version


def read_versions(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The rows of all versions, with their ``version``."""
    full = StructType([*schema.fields, StructField(VERSION, LongType(), True)])
    return spark.read.schema(full).parquet(path)


def read_version(spark: SparkSession, path: str, schema: StructType,
                 version: int | None = None) -> DataFrame:
    """The rows of one version, by default the newest."""
    if version is None:
        version = versions(spark, path)[-1]
    return spark.read.schema(schema).parquet(f"{path}/{VERSION}={version}")


def read_latest(spark: SparkSession, path: str, schema: StructType,
                keys: Sequence[str], before: int | None = None,
                among: DataFrame | None = None) -> DataFrame:
    """Per key, the row of the newest version that has one.

    With ``before``, only versions older than that count; there may be none.  A version
    holds at most one row of a key.  The choice is a group limit, made in each task before
    the shuffle; a table of one version needs none.

    ``among`` holds values of some or all keys.  Rows with other values are then left out,
    but for a few, before anything is shuffled.
    """
    counting = [v for v in versions(spark, path) if before is None or v < before]
    if before is not None and not counting:
        return spark.createDataFrame([], schema)
    rows = read_versions(spark, path, schema)
    if before is not None:
        rows = rows.filter(F.col(VERSION) < before)
    if among is not None:
        rows = _maybe_among(rows, among)
    if len(counting) > 1:
        newest = Window.partitionBy(*keys).orderBy(F.col(VERSION).desc())
        rows = rows.withColumn("__rank", F.row_number().over(newest)).filter("__rank = 1")
    return rows.select(*schema.fieldNames())


def _maybe_among(rows: DataFrame, among: DataFrame) -> DataFrame:
    """The ``rows`` whose values are in ``among``, and few others.

    Hashes of the values are marked in a bitmap, which is broadcast.  Its size is bounded, so
    a larger ``among`` lets more of the other rows through.  NULLs count as equal.
    """
    def marked(df: DataFrame) -> DataFrame:
        place = F.pmod(F.xxhash64(*among.columns), F.lit(BITMAP_BITS)) + 1
        return df.withColumns({"__bucket": F.bitmap_bucket_number(place),
                               "__bit": F.bitmap_bit_position(place)})

    bitmap = marked(among).groupBy("__bucket").agg(
        F.bitmap_construct_agg("__bit").alias("__bits"))
    byte = F.substring("__bits", (F.col("__bit") / 8).cast("int") + 1, 1)
    is_set = F.conv(F.hex(byte), 16, 10).cast("long").bitwiseAND(
        F.expr("shiftleft(1L, cast(__bit % 8 AS int))")) != 0
    return marked(rows).join(F.broadcast(bitmap), "__bucket").filter(is_set).select(
        *rows.columns)


def compact(spark: SparkSession, path: str, schema: StructType, keys: Sequence[str],
            target: str) -> None:
    """Write the rows that count as the only version of a new table at ``target``."""
    if path_exists(spark, target):
        raise FileExistsError(target)
    append_version(read_latest(spark, path, schema, keys), target)
