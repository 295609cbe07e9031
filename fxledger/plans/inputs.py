"""The clean tables and rates every job starts from, built lazily once per job."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from fxledger.operators import cleanse, rates
from fxledger.operators.convert import convert_amounts
from fxledger.operators.enrich import lookup
from fxledger.operators.ledger import build_ledger, dated_transactions
from fxledger.sources import RAW_SCHEMAS, read_customers, read_exchange_rates, read_transactions
from fxledger.sources.writers import read_by_header


class LedgerInputs:
    """Raw deliveries of one folder and the clean tables derived from them.

    Every property is a lazy DataFrame; nothing runs until an action.  Reusing
    one instance lets Spark reuse identical shuffles inside a single plan.
    """

    def __init__(self, spark: SparkSession, folder: str, base: str = "GBP",
                 target: str = "EUR"):
        self.spark = spark
        self.folder = folder
        self.base = base
        self.target = target

    @cached_property
    def raw_customers(self) -> DataFrame:
        return read_customers(self.spark, self.folder)

    @cached_property
    def raw_transactions(self) -> DataFrame:
        return read_transactions(self.spark, self.folder)

    @cached_property
    def raw_rates(self) -> DataFrame:
        return read_exchange_rates(self.spark, self.folder)

    @cached_property
    def customers(self) -> DataFrame:
        return cleanse.clean_customers(self.raw_customers)

    @cached_property
    def transactions(self) -> DataFrame:
        return cleanse.clean_transactions(self.raw_transactions)

    @cached_property
    def rates(self) -> DataFrame:
        return cleanse.clean_exchange_rates(self.raw_rates)

    @cached_property
    def conversion_rates(self) -> DataFrame:
        return rates.conversion_rates(self.rates, self.target, self.base)

    @cached_property
    def dated_transactions(self) -> DataFrame:
        return dated_transactions(self.transactions)

    @cached_property
    def converted(self) -> DataFrame:
        """Clean transactions with their signed amount in the target currency."""
        return convert_amounts(self.dated_transactions, self.conversion_rates)

    @cached_property
    def booked(self) -> DataFrame:
        """``converted`` with the customer's country: the ledger without its history."""
        return lookup(self.converted, self.customers, "customer_id", ["country"])

    @cached_property
    def ledger(self) -> DataFrame:
        return build_ledger(self.transactions, self.customers, self.conversion_rates)


class DelimitedInputs(LedgerInputs):
    """The same tables from three delimited files (or folders of them) with headers.

    With ``line_breaks=False`` large files are read by many tasks; no value may hold a
    line break then.
    """

    def __init__(self, spark: SparkSession, customers: str, transactions: str, rates: str,
                 sep: str = ",", line_breaks: bool = True):
        super().__init__(spark, "")
        self.paths = {"customers_raw": customers, "transactions_raw": transactions,
                      "exchange_rates_raw": rates}
        self.sep = sep
        self.line_breaks = line_breaks

    def _read(self, name: str) -> DataFrame:
        return read_by_header(self.spark, self.paths[name], RAW_SCHEMAS[name], self.sep,
                              self.line_breaks)

    @cached_property
    def raw_customers(self) -> DataFrame:
        return self._read("customers_raw")

    @cached_property
    def raw_transactions(self) -> DataFrame:
        return self._read("transactions_raw")

    @cached_property
    def raw_rates(self) -> DataFrame:
        return self._read("exchange_rates_raw")


# Rule SQL (DuckDB dialect) for the clean tables, the EUR cross rates and
# the ledger, over views named customers_raw, transactions_raw and
# exchange_rates_raw.  It restates the rules as plain windows and joins, with
# exact integer rounding, and is used to check the jobs above.
CLEAN_TABLES_SQL = r"""
clean_customers AS (
  SELECT customer_id, country, customer_age, customer_gender FROM customers_raw
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY country NULLS FIRST,
          customer_age NULLS FIRST, customer_gender NULLS FIRST) = 1
),
parsed_transactions AS (
  SELECT transaction_id, customer_id, transaction_date, transaction_type, currency,
         CASE WHEN regexp_full_match(amount, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*')
              THEN CAST(trim(amount, E' \t\r\n\f') AS DOUBLE) END AS amount,
         description, ingested_at
  FROM transactions_raw
),
clean_transactions AS (
  SELECT * FROM parsed_transactions
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY
          transaction_date NULLS FIRST, customer_id NULLS FIRST, transaction_type NULLS FIRST,
          currency NULLS FIRST, amount NULLS FIRST, description NULLS FIRST,
          ingested_at NULLS FIRST) = 1
),
parsed_rates AS (
  SELECT exchange_rate_id, from_currency, to_currency,
         CASE WHEN regexp_full_match(effective_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
              THEN TRY_CAST(effective_date AS DATE) END AS effective_date,
         CASE WHEN regexp_full_match(rate, '\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*')
              THEN CAST(trim(rate, E' \t\r\n\f') AS DOUBLE) END AS rate
  FROM exchange_rates_raw
),
rates_per_id AS (
  SELECT * FROM parsed_rates
  QUALIFY row_number() OVER (PARTITION BY exchange_rate_id ORDER BY effective_date NULLS FIRST,
          from_currency NULLS FIRST, to_currency NULLS FIRST, rate NULLS FIRST) = 1
),
clean_rates AS (
  SELECT * FROM rates_per_id
  QUALIFY row_number() OVER (PARTITION BY from_currency, to_currency, effective_date
          ORDER BY exchange_rate_id) = 1
),
gbp_quotes AS (
  SELECT effective_date, to_currency, rate,
         CAST(CAST(CAST(rate AS DECIMAL(18,6)) AS DECIMAL(38,6)) * 1000000 AS HUGEINT) AS units
  FROM clean_rates WHERE from_currency = 'GBP' AND effective_date IS NOT NULL
),
cross_eur AS (
  SELECT q.effective_date, q.to_currency AS from_currency, 'EUR' AS to_currency,
         t.units AS target_units, q.units AS source_units,
         t.rate AS target_quote, q.rate AS source_quote,
         CASE WHEN q.units <> 0 THEN sign(t.units) * sign(q.units)
              * ((2000 * abs(t.units) + abs(q.units)) // (2 * abs(q.units))) END AS milli
  FROM gbp_quotes q JOIN gbp_quotes t
    ON q.effective_date = t.effective_date AND t.to_currency = 'EUR'
),
dated_transactions AS (
  SELECT transaction_id, customer_id, CAST(transaction_date AS DATE) AS transaction_date,
         transaction_type, currency, amount,
         CAST(CAST(CAST(amount AS DECIMAL(18,8)) AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS amount_units
  FROM clean_transactions
),
converted AS (
  SELECT t.*, CAST(c.milli AS DOUBLE) / 1000 AS rate,
         CASE WHEN t.transaction_type = 'out' THEN -1 ELSE 1 END
         * sign(c.milli * t.amount_units)
         * ((2 * abs(c.milli * t.amount_units) + 100000000) // 200000000) AS eur_milli
  FROM dated_transactions t LEFT JOIN cross_eur c
    ON t.currency = c.from_currency AND t.transaction_date = c.effective_date
),
ledger AS (
  SELECT transaction_id, transaction_date, v.customer_id, cc.country,
         CAST(eur_milli AS DOUBLE) / 1000 AS amount_in_eur,
         CASE WHEN row_number() OVER w > 1 THEN transaction_date END AS valid_from,
         lead(transaction_date) OVER w AS valid_to,
         lead(transaction_id) OVER w IS NULL AS last_transaction
  FROM converted v LEFT JOIN clean_customers cc ON v.customer_id = cc.customer_id
  WINDOW w AS (PARTITION BY v.customer_id ORDER BY transaction_date NULLS FIRST, transaction_id)
)
"""


# DuckDB: the value of a decimal-number text, else NULL.
def number_sql(column: str) -> str:
    return (f"CASE WHEN regexp_full_match({column}, "
            r"'\s*[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?\s*') "
            f"THEN CAST(trim({column}, E' \\t\\r\\n\\f') AS DOUBLE) END")


# DuckDB: round(num / den) half away from zero, for integer num and den.
def rounded_quotient_sql(num: str, den: str) -> str:
    return (f"CASE WHEN ({den}) <> 0 THEN sign({num}) * sign({den}) * "
            f"((2 * abs({num}) + abs({den})) // (2 * abs({den}))) END")


def with_clean_tables(select_sql: str) -> str:
    """A full DuckDB statement: the clean-table CTEs followed by ``select_sql``."""
    return "WITH " + CLEAN_TABLES_SQL.strip() + "\n" + select_sql
