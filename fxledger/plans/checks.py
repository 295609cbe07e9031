"""Data-quality jobs: profiles, validation failures and quarantines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.operators import cleanse, convert, drift, quality
from fxledger.plans.inputs import LedgerInputs, number_sql, with_clean_tables
from fxledger.sources import RAW_SCHEMAS, new_run_dir, shared_work_dir
from fxledger.sources.writers import path_exists, write_parquet


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per raw table and column: rows, NULLs, distinct values and blank texts."""
    inputs = LedgerInputs(spark, folder)
    return quality.raw_column_profile({
        "transactions_raw": inputs.raw_transactions,
        "customers_raw": inputs.raw_customers,
        "exchange_rates_raw": inputs.raw_rates,
    })


def delivery_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """Columns of a month's delivery whose values have shifted since the month before."""
    shared_work_dir(spark)
    return drift.delivery_drift(LedgerInputs(spark, folder).raw_transactions)


def validation_report(spark: SparkSession, folder: str) -> DataFrame:
    """Failed checks of clean transactions and quotes, written as a table."""
    inputs = LedgerInputs(spark, folder)
    usable = inputs.conversion_rates.filter(F.col("rate").isNotNull())
    with_rate = convert.attach_rates(inputs.dated_transactions, usable)
    report = quality.validation_report(with_rate, inputs.customers, inputs.rates)
    path = new_run_dir(spark, "validation_report")
    write_parquet(report, path)
    return spark.read.parquet(path)


def quarantine_feed(spark: SparkSession, raw: DataFrame, run: str
                    ) -> tuple[DataFrame, DataFrame]:
    """Split raw feed rows into a quarantine and the rows accepted for cleansing.

    One pass writes both tables under ``run``: rows are partitioned by status,
    so the quarantine lands in ``status=quarantined`` (with its reason) and the
    accepted rows in ``status=accepted``.  Returns both, as read back.
    """
    flagged = quality.quarantine_reason(raw).withColumn(
        "status", F.when(F.col("reason").isNull(), "accepted").otherwise("quarantined"))
    write_parquet(flagged, run, partition_by=["status"])
    schema = flagged.drop("status").schema

    def part(status: str) -> DataFrame:
        path = f"{run}/status={status}"
        if not path_exists(spark, path):
            return spark.createDataFrame([], schema)
        return spark.read.parquet(path).select(*schema.fieldNames())

    return part("quarantined"), part("accepted").drop("reason")


def transaction_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Raw transaction rows that cannot be booked, with the first reason found."""
    raw = LedgerInputs(spark, folder).raw_transactions
    quarantined, _ = quarantine_feed(spark, raw, new_run_dir(spark, "transaction_quarantine"))
    return quarantined


def duplicate_transaction_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per transaction id delivered more than once: copies and differing versions."""
    return quality.duplicate_transaction_report(LedgerInputs(spark, folder).raw_transactions)


def orphan_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Clean transactions whose customer is NULL or unknown to the customer file."""
    inputs = LedgerInputs(spark, folder)
    flagged = quality.with_customer_known(inputs.transactions, inputs.customers)
    return flagged.filter(~F.col("customer_known")).select(
        "transaction_id", "customer_id", "transaction_date", "currency", "amount")


def unconverted_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Clean transactions left without a EUR amount, with the reason."""
    inputs = LedgerInputs(spark, folder)
    conv = convert.convert_amounts(inputs.dated_transactions, inputs.conversion_rates)
    reason = (F.when(F.col("amount").isNull(), "no_amount")
              .when(F.col("transaction_date").isNull(), "no_date")
              .otherwise("no_rate"))
    return conv.filter(F.col("amount_in_eur").isNull()).select(
        "transaction_id", "currency", "transaction_date", reason.alias("reason"))


def rate_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Problems of the raw quote file, one row per quote id and problem."""
    raw = LedgerInputs(spark, folder).raw_rates
    first = cleanse.keep_first_quote_per_id(raw)
    return quality.rate_quality_report(raw, first, cleanse.dedup_quotes(first))


def customer_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Problems of the raw customer file, one row per customer id and problem."""
    return quality.customer_quality_report(LedgerInputs(spark, folder).raw_customers)


def dormant_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Clean customers with no clean transaction at all.

    Transaction customer ids are reduced to distinct values first (map-side),
    so the anti join meets one row per customer.
    """
    inputs = LedgerInputs(spark, folder)
    active = inputs.transactions.filter(F.col("customer_id").isNotNull()).select(
        "customer_id").distinct()
    return inputs.customers.join(active, "customer_id", "left_anti")


# Rule SQL (DuckDB) of the checks above, over the raw tables as views.
def _profile_sql() -> str:
    parts = []
    for table, schema in RAW_SCHEMAS.items():
        for field in schema.fields:
            c = field.name
            text = field.dataType.simpleString() == "string"
            blank = (f"count(*) FILTER (regexp_full_match({c}, '[ \\t\\r\\n]*'))"
                     if text else "CAST(NULL AS BIGINT)")
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                f"count(*) AS row_count, count(*) - count({c}) AS null_count, "
                f"count(DISTINCT {c}) AS distinct_count, {blank} AS blank_count "
                f"FROM {table}")
    return "\nUNION ALL\n".join(parts)


RAW_COLUMN_PROFILE_SQL = _profile_sql()
VALIDATION_REPORT_SQL = with_clean_tables(
    "SELECT 'transactions' AS source_table, t.transaction_id AS record_id, "
    "'bad_amount' AS check_name FROM clean_transactions t WHERE t.amount IS NULL "
    "UNION ALL SELECT 'transactions', t.transaction_id, 'unknown_customer' "
    "FROM clean_transactions t WHERE t.customer_id IS NULL OR t.customer_id NOT IN "
    "(SELECT customer_id FROM clean_customers WHERE customer_id IS NOT NULL) "
    "UNION ALL SELECT 'transactions', t.transaction_id, 'no_rate' FROM dated_transactions t "
    "WHERE NOT EXISTS (SELECT 1 FROM cross_eur c WHERE c.from_currency = t.currency "
    "AND c.effective_date = t.transaction_date AND c.milli IS NOT NULL) "
    "UNION ALL SELECT 'exchange_rates', exchange_rate_id, 'bad_date' FROM clean_rates "
    "WHERE effective_date IS NULL "
    "UNION ALL SELECT 'exchange_rates', exchange_rate_id, 'bad_rate' FROM clean_rates "
    "WHERE rate IS NULL OR rate <= 0")
TRANSACTION_QUARANTINE_SQL = (
    f"SELECT * FROM (SELECT *, CASE WHEN {number_sql('amount')} IS NULL THEN 'bad_amount' "
    "WHEN transaction_date IS NULL THEN 'missing_date' "
    "WHEN customer_id IS NULL THEN 'missing_customer' END AS reason FROM transactions_raw) "
    "WHERE reason IS NOT NULL")
DUPLICATE_TRANSACTION_REPORT_SQL = (
    "SELECT transaction_id, sum(n) AS copies, count(*) AS versions, count(*) > 1 AS conflicting, "
    "min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at "
    "FROM (SELECT *, count(*) AS n FROM transactions_raw GROUP BY ALL) "
    "GROUP BY transaction_id HAVING sum(n) > 1")
ORPHAN_TRANSACTIONS_SQL = with_clean_tables(
    "SELECT transaction_id, customer_id, transaction_date, currency, amount "
    "FROM clean_transactions t WHERE t.customer_id IS NULL OR NOT EXISTS "
    "(SELECT 1 FROM clean_customers c WHERE c.customer_id = t.customer_id)")
UNCONVERTED_TRANSACTIONS_SQL = with_clean_tables(
    "SELECT transaction_id, currency, transaction_date, CASE WHEN amount IS NULL "
    "THEN 'no_amount' WHEN transaction_date IS NULL THEN 'no_date' ELSE 'no_rate' END "
    "AS reason FROM converted WHERE eur_milli IS NULL")
RATE_QUALITY_REPORT_SQL = with_clean_tables(
    "SELECT DISTINCT exchange_rate_id, 'bad_date' AS issue FROM parsed_rates "
    "WHERE effective_date IS NULL "
    "UNION SELECT exchange_rate_id, 'bad_rate' FROM parsed_rates WHERE rate IS NULL "
    "UNION SELECT exchange_rate_id, 'non_positive_rate' FROM parsed_rates WHERE rate <= 0 "
    "UNION SELECT exchange_rate_id, 'repeated_id' FROM exchange_rates_raw "
    "GROUP BY exchange_rate_id HAVING count(*) > 1 "
    "UNION SELECT exchange_rate_id, 'second_quote' FROM rates_per_id "
    "WHERE exchange_rate_id NOT IN (SELECT exchange_rate_id FROM clean_rates)")
CUSTOMER_QUALITY_REPORT_SQL = (
    "SELECT DISTINCT customer_id, 'missing_id' AS issue FROM customers_raw "
    "WHERE customer_id IS NULL "
    "UNION SELECT customer_id, 'conflicting_versions' FROM "
    "(SELECT DISTINCT * FROM customers_raw) GROUP BY customer_id HAVING count(*) > 1 "
    "UNION SELECT customer_id, 'missing_country' FROM customers_raw "
    "WHERE country IS NULL OR regexp_full_match(country, '[ \\t\\r\\n]*') "
    "UNION SELECT customer_id, 'untrimmed_country' FROM customers_raw "
    "WHERE regexp_matches(country, '^[ \\t\\r\\n]|[ \\t\\r\\n]$') "
    "UNION SELECT customer_id, 'age_out_of_range' FROM customers_raw "
    "WHERE customer_age < 18 OR customer_age > 120 "
    "UNION SELECT customer_id, 'unknown_gender' FROM customers_raw "
    "WHERE customer_gender NOT IN ('Female', 'Male', 'Other')")
DORMANT_CUSTOMERS_SQL = with_clean_tables(
    "SELECT * FROM clean_customers c WHERE c.customer_id IS NULL OR NOT EXISTS "
    "(SELECT 1 FROM clean_transactions t WHERE t.customer_id = c.customer_id)")
DELIVERY_DRIFT_REPORT_SQL = f"""
WITH feed AS (
  SELECT strftime(ingested_at, '%Y-%m') AS month, {number_sql('amount')} AS amount,
         CAST(epoch_us(ingested_at) - epoch_us(transaction_date) AS DOUBLE) AS delay,
         currency, transaction_type FROM transactions_raw
), sizes AS (SELECT month, count(*) AS n FROM feed GROUP BY month
), months AS (
  SELECT month, n, lag(month) OVER (ORDER BY month) AS previous_month,
         lag(n) OVER (ORDER BY month) AS m FROM sizes
), measured AS (
  SELECT month, 'amount' AS measure, amount AS number, NULL AS word FROM feed
  UNION ALL SELECT month, 'delay', delay, NULL FROM feed
  UNION ALL SELECT month, 'currency', NULL, currency FROM feed
  UNION ALL SELECT month, 'transaction_type', NULL, transaction_type FROM feed
), shares AS (
  SELECT d.month, d.n, d.m, measure,
         count(*) FILTER (WHERE v.month = d.month) OVER upto / d.n
         - count(*) FILTER (WHERE v.month = d.previous_month) OVER upto / d.m AS gap
  FROM months d JOIN measured v ON v.month IN (d.month, d.previous_month)
  WHERE d.previous_month IS NOT NULL
  WINDOW upto AS (PARTITION BY d.month, measure
                  ORDER BY struct_pack(a := number IS NOT NULL, b := coalesce(number, 0),
                                       c := word IS NOT NULL, d := coalesce(word, '')))
)
SELECT month AS delivery_month, measure, n AS row_count, m AS previous_row_count,
       max(abs(gap)) AS distance, max(abs(gap)) > 0.05 + 1.63 * sqrt(1 / n + 1 / m) AS drifted
FROM shares GROUP BY month, measure, n, m"""
