"""What was known when: the versions of transactions as the feed brought them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxledger.operators.cleanse import TRANSACTION_ORDER, parse_transactions
from fxledger.operators.convert import convert_amounts
from fxledger.operators.dedup import keep_first
from fxledger.operators.enrich import lookup
from fxledger.operators.history import with_validity
from fxledger.operators.ledger import LEDGER_COLUMNS

VALUES = ["customer_id", "transaction_date", "country", "amount_in_eur"]


def preferred_versions(raw_transactions: DataFrame, arrived: Column) -> DataFrame:
    """Per transaction and time of arrival that changed it: the version before and since.

    ``best`` is the version that cleansing prefers among all that had ``arrived`` by then, and
    ``old`` the one before (NULL for the first).
    """
    kept = keep_first(parse_transactions(raw_transactions).withColumn("arrived", arrived),
                      ["transaction_id", "arrived"], TRANSACTION_ORDER)
    so_far = Window.partitionBy("transaction_id").orderBy("arrived")
    preferred = kept.withColumn("best", F.min(F.struct(*TRANSACTION_ORDER)).over(so_far))
    return preferred.select(
        "transaction_id", "arrived", "best", F.lag("best").over(so_far).alias("old")).filter(
        ~F.col("best").eqNullSafe(F.col("old")))


def known_versions(raw_transactions: DataFrame, customers: DataFrame, rates: DataFrame
                   ) -> DataFrame:
    """The ledger's values of each transaction, with the time in which they were known.

    One row per transaction and stretch of time, from ``known_from`` until before
    ``known_to`` (NULL: until now), in which the feed gave it the same customer, date,
    country and amount.
    """
    versions = preferred_versions(raw_transactions, F.col("ingested_at")).select(
        "transaction_id", "arrived", F.to_date("best.transaction_date").alias("transaction_date"),
        *[f"best.{c}" for c in ("customer_id", "transaction_type", "currency", "amount")])
    valued = lookup(convert_amounts(versions, rates), customers, "customer_id", ["country"])
    by_time = Window.partitionBy("transaction_id").orderBy("arrived")
    values = F.struct(*VALUES)
    changed = valued.withColumn("__before", F.lag(values).over(by_time)).filter(
        ~values.eqNullSafe(F.col("__before")))
    return changed.select("transaction_id", *VALUES, F.col("arrived").alias("known_from"),
                          F.lead("arrived").over(by_time).alias("known_to"))


def ledger_known_at(known: DataFrame, moment: dt.datetime) -> DataFrame:
    """The whole customer ledger as it was at ``moment``, intervals included."""
    at = F.lit(moment).cast("timestamp_ntz")
    then = known.filter((F.col("known_from") <= at)
                        & (F.col("known_to").isNull() | (F.col("known_to") > at)))
    return with_validity(then).select(*LEDGER_COLUMNS)
