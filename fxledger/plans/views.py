"""Named views and the two reports as parameterised Spark SQL.

Reporting tools often query session views with SQL.  The statements below never
paste values or names into the text: the view name goes through
``IDENTIFIER(:view)`` and dates and currencies are bound parameters, so a start
date such as 2023-01-01 stays a date rather than becoming the arithmetic
2023 - 1 - 1.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fxledger.plans.inputs import LedgerInputs

VIEW_NAMES = {
    "customers": "Customers",
    "transactions": "Transactions",
    "rates": "Exchange_rates",
    "ledger": "customer_transactions",
}

# Monthly net EUR, transactions and unique customers per country, over a ledger view.
# Amounts that the decimal cannot hold are added up as doubles.
MONTHLY_SUMMARY_VIEW_SQL = """
SELECT month, country, unique_users, transaction_count,
       coalesce(exact + beyond, exact, beyond) AS total_amount_eur
FROM (SELECT date_format(transaction_date, 'yyyy-MM') AS month,
             country,
             count(DISTINCT customer_id) AS unique_users,
             count(transaction_id) AS transaction_count,
             CAST(sum(TRY_CAST(amount_in_eur AS DECIMAL(30,3))) AS DOUBLE) AS exact,
             sum(CASE WHEN TRY_CAST(amount_in_eur AS DECIMAL(30,3)) IS NULL
                 THEN amount_in_eur END) AS beyond
      FROM IDENTIFIER(:view)
      GROUP BY ALL)
"""

# Step-by-step percent change of each base rate over a date window, over a rate view.
RATE_CHANGE_VIEW_SQL = """
SELECT from_currency, to_currency, effective_date,
       try_divide(LEAD(rate) OVER (PARTITION BY from_currency, to_currency
                                   ORDER BY effective_date) - rate, rate) * 100
         AS rate_change_percentage
FROM IDENTIFIER(:view)
WHERE from_currency = :base
  AND effective_date BETWEEN :start AND date_add(:start, :days)
ORDER BY effective_date, to_currency
"""


def register_views(inputs: LedgerInputs) -> dict[str, str]:
    """Register the clean tables and the ledger as session views."""
    frames = {"customers": inputs.customers, "transactions": inputs.transactions,
              "rates": inputs.rates, "ledger": inputs.ledger}
    for key, df in frames.items():
        df.createOrReplaceTempView(VIEW_NAMES[key])
    return dict(VIEW_NAMES)


def monthly_summary_sql(spark: SparkSession, view: str) -> DataFrame:
    """The monthly country summary as SQL over the ledger view ``view``."""
    return spark.sql(MONTHLY_SUMMARY_VIEW_SQL, args={"view": view})


def rate_change_sql(spark: SparkSession, view: str, start: dt.date, days: int = 15,
                    base: str = "GBP") -> DataFrame:
    """The rate-change report as SQL over the quote view ``view``."""
    return spark.sql(RATE_CHANGE_VIEW_SQL,
                     args={"view": view, "start": start, "days": days, "base": base})


def sql_over_views(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly country summary as SQL over the registered ledger view."""
    names = register_views(LedgerInputs(spark, folder))
    return monthly_summary_sql(spark, names["ledger"])


def rate_evolution_sql(spark: SparkSession, folder: str) -> DataFrame:
    """The rate-evolution report as SQL over the registered rate view."""
    names = register_views(LedgerInputs(spark, folder))
    return rate_change_sql(spark, names["rates"], dt.date(2023, 1, 1))
