"""Jobs that cast, cleanse and convert: each reads a delivery folder.

Every function takes the session and the folder holding the raw Parquet
deliveries and returns a DataFrame.  Jobs that produce a stored table write it
into the session's shared work folder and return the table as read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.operators import cleanse, convert, enrich, history, rates
from fxledger.plans.inputs import (
    LedgerInputs,
    number_sql,
    rounded_quotient_sql,
    with_clean_tables,
)
from fxledger.sources import new_run_dir
from fxledger.sources.writers import write_parquet


def _stored(spark: SparkSession, df: DataFrame, label: str) -> DataFrame:
    path = new_run_dir(spark, label)
    write_parquet(df, path)
    return spark.read.parquet(path)


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed customers: one row per customer id, values as delivered, stored."""
    return _stored(spark, LedgerInputs(spark, folder).customers, "clean_customers")


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed transactions: amounts parsed, earliest-dated row per id, stored."""
    return _stored(spark, LedgerInputs(spark, folder).transactions, "clean_transactions")


def clean_exchange_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Cleansed quotes: parsed, one per id, one per base, currency and day, stored."""
    return _stored(spark, LedgerInputs(spark, folder).rates, "clean_exchange_rates")


def cast_transaction_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw transaction row with its amount text parsed into a number."""
    return cleanse.cast_transaction_amounts(LedgerInputs(spark, folder).raw_transactions)


def cast_exchange_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw quote row with its date and rate text parsed."""
    return cleanse.cast_exchange_rates(LedgerInputs(spark, folder).raw_rates)


def cross_rates_eur(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rate into EUR of each GBP-quoted currency, rounded to 3 places."""
    return rates.cross_rates(LedgerInputs(spark, folder).rates, "EUR", "GBP", 3)


def cross_rates_usd(spark: SparkSession, folder: str) -> DataFrame:
    """Daily rate into USD of each GBP-quoted currency, rounded to 3 places."""
    return rates.cross_rates(LedgerInputs(spark, folder).rates, "USD", "GBP", 3)


def cross_rate_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Unrounded daily rate between every ordered pair of GBP-quoted currencies."""
    return rates.cross_rate_matrix(LedgerInputs(spark, folder).rates, "GBP")


def invert_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Every clean quote turned around."""
    return rates.invert_rates(LedgerInputs(spark, folder).rates)


def _converted(inputs: LedgerInputs, scale: int | None) -> DataFrame:
    conv = (inputs.conversion_rates if scale == 3
            else rates.conversion_rates(inputs.rates, "EUR", "GBP", scale))
    out = convert.convert_amounts(inputs.dated_transactions, conv)
    return out.select("transaction_id", "currency", "transaction_date", "amount",
                      "rate", "amount_in_eur")


def convert_amounts_eur(spark: SparkSession, folder: str) -> DataFrame:
    """Signed EUR amount of every clean transaction at the 3-place cross rate."""
    return _converted(LedgerInputs(spark, folder), 3)


def convert_amounts_eur_unrounded(spark: SparkSession, folder: str) -> DataFrame:
    """Signed EUR amount of every clean transaction at the exact cross rate."""
    return _converted(LedgerInputs(spark, folder), None)


def enrich_transactions_country(spark: SparkSession, folder: str) -> DataFrame:
    """Clean transactions with their customer's country (NULL when unknown)."""
    inputs = LedgerInputs(spark, folder)
    customers = inputs.customers.filter(F.col("customer_id").isNotNull())
    return enrich.lookup(inputs.transactions, customers, "customer_id", ["country"])


def transaction_validity_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer, the interval in which each clean transaction is the latest."""
    tx = LedgerInputs(spark, folder).dated_transactions.select(
        "transaction_id", "customer_id", "transaction_date")
    return history.with_validity(tx).select(
        "transaction_id", "customer_id", "transaction_date", "valid_from", "valid_to",
        "last_transaction")


def customer_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """The customer ledger, stored as a table and read back."""
    return _stored(spark, LedgerInputs(spark, folder).ledger, "customer_ledger")


# Rule SQL (DuckDB) of the jobs above, over the raw tables as views.
CLEAN_CUSTOMERS_SQL = with_clean_tables("SELECT * FROM clean_customers")
CLEAN_TRANSACTIONS_SQL = with_clean_tables("SELECT * FROM clean_transactions")
CLEAN_EXCHANGE_RATES_SQL = with_clean_tables("SELECT * FROM clean_rates")
CAST_TRANSACTION_AMOUNTS_SQL = (
    "SELECT transaction_id, amount AS amount_text, "
    f"{number_sql('amount')} AS amount FROM transactions_raw")
CAST_EXCHANGE_RATES_SQL = with_clean_tables("SELECT * FROM parsed_rates")
CROSS_RATES_EUR_SQL = with_clean_tables(
    "SELECT effective_date, from_currency, to_currency, "
    "CAST(milli AS DOUBLE) / 1000 AS rate FROM cross_eur")
CROSS_RATES_USD_SQL = with_clean_tables(
    "SELECT q.effective_date, q.to_currency AS from_currency, 'USD' AS to_currency, "
    f"CAST({rounded_quotient_sql('1000 * t.units', 'q.units')} AS DOUBLE) / 1000 AS rate "
    "FROM gbp_quotes q JOIN gbp_quotes t "
    "ON q.effective_date = t.effective_date AND t.to_currency = 'USD'")
CROSS_RATE_MATRIX_SQL = with_clean_tables(
    "SELECT q.effective_date, q.to_currency AS from_currency, t.to_currency, "
    "CASE WHEN q.rate <> 0 THEN t.rate / q.rate END AS rate "
    "FROM gbp_quotes q JOIN gbp_quotes t ON q.effective_date = t.effective_date")
INVERT_RATES_SQL = with_clean_tables(
    "SELECT exchange_rate_id, effective_date, to_currency AS from_currency, "
    "from_currency AS to_currency, "
    "CASE WHEN rate <> 0 THEN CAST(1 AS DOUBLE) / rate END AS rate FROM clean_rates")
CONVERT_AMOUNTS_EUR_SQL = with_clean_tables(
    "SELECT transaction_id, currency, transaction_date, amount, rate, "
    "CAST(eur_milli AS DOUBLE) / 1000 AS amount_in_eur FROM converted")
CONVERT_AMOUNTS_EUR_UNROUNDED_SQL = with_clean_tables(
    "SELECT t.transaction_id, t.currency, t.transaction_date, t.amount, "
    "CASE WHEN c.source_quote <> 0 THEN c.target_quote / c.source_quote END AS rate, "
    "CAST(CASE WHEN t.transaction_type = 'out' THEN -1 ELSE 1 END * "
    + rounded_quotient_sql("t.amount_units * c.target_units", "c.source_units * 100000")
    + " AS DOUBLE) / 1000 AS amount_in_eur "
    "FROM dated_transactions t LEFT JOIN cross_eur c "
    "ON t.currency = c.from_currency AND t.transaction_date = c.effective_date")
ENRICH_TRANSACTIONS_COUNTRY_SQL = with_clean_tables(
    "SELECT t.*, c.country FROM clean_transactions t "
    "LEFT JOIN clean_customers c ON t.customer_id = c.customer_id")
TRANSACTION_VALIDITY_INTERVALS_SQL = with_clean_tables(
    "SELECT transaction_id, customer_id, transaction_date, "
    "CASE WHEN row_number() OVER w > 1 THEN transaction_date END AS valid_from, "
    "lead(transaction_date) OVER w AS valid_to, "
    "lead(transaction_id) OVER w IS NULL AS last_transaction "
    "FROM dated_transactions WINDOW w AS (PARTITION BY customer_id "
    "ORDER BY transaction_date NULLS FIRST, transaction_id)")
CUSTOMER_LEDGER_SQL = with_clean_tables("SELECT * FROM ledger")


def staged_clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Clean transactions staged in executor memory (spilling to disk) for reuse.

    Worth it only when several consumers read the same clean table in one
    session; a lost executor's blocks are recomputed from lineage.
    """
    return stage(LedgerInputs(spark, folder).transactions)


def stage(df: DataFrame) -> DataFrame:
    return df.persist(StorageLevel.MEMORY_AND_DISK)


def cast_amount_column(spark: SparkSession, folder: str) -> DataFrame:
    """Raw transactions with ``amount`` cast to double by Spark's own rules.

    Unlike the cleanse parser this accepts whatever Spark's cast accepts; text
    it cannot convert gives NULL whatever the ANSI setting.
    """
    raw = LedgerInputs(spark, folder).raw_transactions
    return cleanse.cast_columns(raw, {"amount": "double"})


def ledger_columns(spark: SparkSession, folder: str) -> DataFrame:
    """The eight ledger columns, computed without storing the table."""
    return LedgerInputs(spark, folder).ledger


def gbp_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """Clean dated quotes of the GBP base feed (currency codes compared exactly)."""
    return rates.base_quotes(LedgerInputs(spark, folder).rates, "GBP")


def rates_in_window(spark: SparkSession, folder: str) -> DataFrame:
    """Clean quotes of every base dated from 2023-01-01 to 2023-01-16 inclusive."""
    return rates.date_window(LedgerInputs(spark, folder).rates, dt.date(2023, 1, 1), 15)


STAGED_CLEAN_TRANSACTIONS_SQL = CLEAN_TRANSACTIONS_SQL
LEDGER_COLUMNS_SQL = CUSTOMER_LEDGER_SQL
GBP_QUOTES_SQL = with_clean_tables(
    "SELECT * FROM clean_rates WHERE from_currency = 'GBP' AND effective_date IS NOT NULL")
RATES_IN_WINDOW_SQL = with_clean_tables(
    "SELECT * FROM clean_rates WHERE effective_date BETWEEN DATE '2023-01-01' "
    "AND DATE '2023-01-16'")
CAST_AMOUNT_COLUMN_SQL = (
    "SELECT transaction_id, customer_id, transaction_date, transaction_type, currency, "
    "TRY_CAST(amount AS DOUBLE) AS amount, description, ingested_at FROM transactions_raw")
