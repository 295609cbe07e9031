"""Dated versions of customers from successive files, and the version in force on a day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxledger.operators.dedup import keep_first

ATTRIBUTES = ("country", "customer_age", "customer_gender")


def attribute_history(files: DataFrame, key: str = "customer_id", date: str = "file_date",
                      attributes: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """One row per version: a run of files that give a customer the same attributes.

    Of several rows in one file the first by attributes counts.  NULL ids are one
    customer.  Files that miss a customer change nothing.  A window holds at most one
    row per file.
    """
    kept = keep_first(files.select(key, *attributes, date), [key, date], attributes)
    by_date = Window.partitionBy(key).orderBy(date)
    values = F.struct(*attributes)
    begun = kept.withColumn("__before", F.lag(values).over(by_date)).filter(
        ~values.eqNullSafe(F.col("__before")))
    return begun.select(
        key, *attributes, date,
        F.when(F.row_number().over(by_date) > 1, F.col(date)).alias("valid_from"),
        F.lead(date).over(by_date).alias("valid_to"),
        F.lead(F.lit(True)).over(by_date).isNull().alias("last_version"))


def with_version(facts: DataFrame, history: DataFrame, columns: Sequence[str],
                 key: str = "customer_id", date: str = "transaction_date") -> DataFrame:
    """``facts`` with ``columns`` of the version of their key in force on their date.

    They are NULL without such a version.  Versions of a key do not overlap, so no row
    is doubled.
    """
    known = history.select(F.col(key).alias("__key"), F.col("valid_from").alias("__from"),
                           F.col("valid_to").alias("__to"), *columns)
    day = F.col(date)
    in_force = ((F.col(key) == F.col("__key")) & day.isNotNull()
                & (F.col("__from").isNull() | (F.col("__from") <= day))
                & (F.col("__to").isNull() | (F.col("__to") > day)))
    return facts.join(known, in_force, "left").drop("__key", "__from", "__to")
