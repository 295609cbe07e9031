"""Merging a newly arrived batch of feed rows into stored tables.

``merge_clean_transactions`` adds a batch to the clean transactions: unseen ids are
added, and of ids seen again the version that the cleanse rule prefers counts, so the
result equals cleansing all rows at once.  ``refresh_ledger`` rebuilds the history of
the customers that the batch touches and adds just the ledger rows that changed.

Both tables grow by versions (see ``sources.versioned``).  No stored file is rewritten,
a merge that broke off can be repeated, and merging a batch twice changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fxledger.operators import cleanse
from fxledger.operators.ledger import LEDGER_COLUMNS, build_ledger
from fxledger.sources import LEDGER, TRANSACTIONS_CLEAN, shared_work_dir
from fxledger.sources.versioned import (
    append_version,
    read_latest,
    read_version,
    read_versions,
    versions,
)

#: What a ledger is built from: the clean columns without the last of ``TRANSACTION_ORDER``.
LEDGER_INPUTS = [c for c in TRANSACTIONS_CLEAN.fieldNames()
                 if c not in ("description", "ingested_at")]
LEDGER_CHANGES = StructType([*LEDGER.fields, StructField("change_type", StringType(), True)])


def merge_clean_transactions(spark: SparkSession, table: str, raw_batch: DataFrame) -> None:
    """Add a raw feed batch to the clean transactions; the first batch makes the table."""
    append_version(cleanse.clean_transactions(raw_batch), table)


def read_clean_transactions(spark: SparkSession, table: str,
                            columns: Sequence[str] | None = None) -> DataFrame:
    """One row per transaction id: the version that the cleanse rule prefers.

    ``columns``, by default all, may leave out the last ones of ``TRANSACTION_ORDER``.
    """
    rows = read_versions(spark, table, TRANSACTIONS_CLEAN).select(
        *(columns or TRANSACTIONS_CLEAN.fieldNames()))
    return cleanse.dedup_parsed_transactions(rows) if len(versions(spark, table)) > 1 else rows


def read_ledger(spark: SparkSession, table: str) -> DataFrame:
    """The ledger as its last refresh left it."""
    return read_latest(spark, table, LEDGER, ["transaction_id"])


def affected_customers(ledger: DataFrame, batch: DataFrame) -> DataFrame:
    """Customer ids whose history a batch, raw or clean, can change (NULL id included).

    A customer is touched when the batch brings a transaction of theirs, or
    when the batch's version of an id in the ledger moves that id away from them.
    """
    new_side = batch.select("customer_id")
    moved = ledger.join(batch.select("transaction_id"), "transaction_id",
                        "left_semi").select("customer_id")
    return new_side.unionByName(moved).distinct()


def ledger_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of ``new`` that ``old`` lacks or holds with other values, NULLs being equal.

    ``change_type`` is ``insert`` for a transaction that ``old`` lacks, else ``update``.
    """
    values = [c for c in LEDGER_COLUMNS if c != "transaction_id"]
    held = old.select(F.col("transaction_id").alias("__id"), F.struct(*values).alias("__held"))
    joined = new.join(held, F.col("transaction_id") == F.col("__id"), "left")
    return joined.filter(~F.struct(*values).eqNullSafe(F.col("__held"))).select(
        *LEDGER_COLUMNS,
        F.when(F.col("__id").isNull(), "insert").otherwise("update").alias("change_type"))


def refresh_ledger(spark: SparkSession, ledger_table: str, clean_table: str,
                   raw_batch: DataFrame, clean_customers: DataFrame,
                   conversion_rates: DataFrame) -> DataFrame:
    """Bring a stored ledger up to date with a raw feed batch; returns the changed rows.

    ``clean_table`` holds the clean transactions behind the ledger and is merged first.
    Earlier owners of a transaction are looked up in the ledger, which changes last, so
    a refresh that broke off can be run again.
    """
    if not versions(spark, ledger_table):
        raise FileNotFoundError(ledger_table)
    shared_work_dir(spark)
    ledger = read_ledger(spark, ledger_table)
    customers = affected_customers(ledger, raw_batch).checkpoint()
    merge_clean_transactions(spark, clean_table, raw_batch)

    def of_affected(rows: DataFrame) -> DataFrame:
        return rows.join(customers, rows["customer_id"].eqNullSafe(customers["customer_id"]),
                         "left_semi")

    history = of_affected(read_clean_transactions(spark, clean_table, LEDGER_INPUTS))
    rebuilt = build_ledger(history, clean_customers, conversion_rates)
    version = append_version(ledger_changes(ledger, rebuilt), ledger_table)
    return read_version(spark, ledger_table, LEDGER_CHANGES, version)
