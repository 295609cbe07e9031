"""The customer ledger: one row per clean transaction.

Each row carries the customer's country, the signed EUR amount at the same-day
cross rate and the customer's validity interval.  The country is attached to
the per-(customer, day) rows of the history step rather than to every
transaction, so the dimension join is as small as the calendar allows and a
dominant account does not skew it.  Rates are broadcast after a size check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.operators.convert import convert_amounts
from fxledger.operators.history import _K, day_boundaries, with_validity

LEDGER_COLUMNS = ["transaction_id", "transaction_date", "customer_id", "country",
                  "amount_in_eur", "valid_from", "valid_to", "last_transaction"]


def dated_transactions(clean_transactions: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """The columns of clean transactions the ledger needs, dated by calendar day.

    ``extra`` columns are kept too.
    """
    return clean_transactions.select(
        "transaction_id", "customer_id",
        F.to_date("transaction_date").alias("transaction_date"),
        "transaction_type", "currency", "amount", *extra)


def build_ledger(clean_transactions: DataFrame, clean_customers: DataFrame,
                 eur_rates: DataFrame, outflow: str = "out") -> DataFrame:
    """Build the ledger from clean tables and conversion rates.

    ``eur_rates`` comes from ``rates.conversion_rates(clean_rates, 'EUR')``.
    """
    tx = dated_transactions(clean_transactions)
    return ledger_of(convert_amounts(tx, eur_rates, outflow=outflow), tx, clean_customers)


def ledger_of(converted: DataFrame, dated: DataFrame, clean_customers: DataFrame,
              extra: Sequence[str] = ()) -> DataFrame:
    """The ledger of ``converted`` transactions, with their ``extra`` columns.

    ``dated`` are the same transactions before conversion; histories come from them.
    """
    days = day_boundaries(dated, "customer_id", "transaction_date", "transaction_id")
    countries = clean_customers.filter(F.col("customer_id").isNotNull()).select(
        F.col("customer_id").alias(_K), "country")
    days = days.join(countries, _K, "left")
    ledger = with_validity(converted, days=days)
    return ledger.select(*LEDGER_COLUMNS, *extra)
