"""Report jobs over the ledger, the clean tables and the quote file.

Each function takes the session and the raw delivery folder and returns the
report as a lazy DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.operators import activity, convert, history, percentiles, rates, reports
from fxledger.operators.ledger import build_ledger
from fxledger.plans.inputs import LedgerInputs, with_clean_tables
from fxledger.sources import new_run_dir
from fxledger.sources.writers import write_parquet

# The reporting window of the rate-evolution report: 16 dates from this day.
RATE_REPORT_START = dt.date(2023, 1, 1)
RATE_REPORT_DAYS = 15
# The day of the point-in-time customer view.
HISTORY_DAY = dt.date(2023, 6, 30)
# Dashboards ask for periods of whole months between these.
FIRST_MONTH, LAST_MONTH = dt.date(2019, 1, 1), dt.date(2024, 12, 1)

PERCENTILES = (0.5, 0.9, 0.99)
PERCENTILE_NAMES = ("p50", "p90", "p99")


def monthly_country_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Net EUR amount, transactions and unique customers per month and country.

    The report is also published as the session view ``monthly_country_summary``
    for reporting tools.
    """
    inputs = LedgerInputs(spark, folder)
    out = reports.monthly_country_summary(inputs.converted, customers=inputs.customers)
    out.createOrReplaceTempView("monthly_country_summary")
    return out


def monthly_summary_all_levels(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly summary by month, country, currency and direction, at every level."""
    inputs = LedgerInputs(spark, folder)
    return reports.monthly_summary_all_levels(inputs.converted, inputs.customers)


def active_customers_any_period(spark: SparkSession, folder: str) -> DataFrame:
    """About how many customers were active in every period of whole months.

    Summaries of days are written once; all periods are answered from them.
    """
    path = new_run_dir(spark, "activity_summaries")
    write_parquet(activity.activity_summaries(LedgerInputs(spark, folder).transactions), path)
    months = spark.range(1).select(F.explode(F.sequence(
        F.lit(FIRST_MONTH), F.lit(LAST_MONTH), F.expr("INTERVAL 1 MONTH"))).alias("first_day"))
    periods = months.select("first_day", F.explode(F.sequence(
        F.col("first_day"), F.lit(LAST_MONTH), F.expr("INTERVAL 1 MONTH"))).alias("last"))
    return activity.active_customers(
        spark.read.parquet(path), periods.select("first_day", F.last_day("last").alias("last_day")))


def monthly_summary_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The monthly country summary with a sketch-based unique customer count."""
    return reports.monthly_summary_approx(LedgerInputs(spark, folder).booked)


def monthly_inflow_outflow(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and country, EUR inflow and outflow kept apart, with their net."""
    return reports.monthly_inflow_outflow(LedgerInputs(spark, folder).booked)


def daily_country_net_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Daily net EUR flow per country with its running total over time."""
    return reports.daily_country_net_flow(LedgerInputs(spark, folder).booked)


def monthly_summary_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Per month and original currency: counts, original amount total and EUR total."""
    inputs = LedgerInputs(spark, folder)
    converted = convert.convert_amounts(inputs.dated_transactions, inputs.conversion_rates)
    return reports.monthly_summary_by_currency(converted)


def monthly_summary_by_demographic(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly EUR total, transactions and unique customers by gender and ten-year age band."""
    inputs = LedgerInputs(spark, folder)
    return reports.monthly_summary_by_demographic(inputs.converted, inputs.customers)


def country_currency_mix(spark: SparkSession, folder: str) -> DataFrame:
    """For outgoing transactions, each currency's share within each customer country."""
    inputs = LedgerInputs(spark, folder)
    return reports.country_currency_mix(inputs.transactions, inputs.customers)


def monthly_new_and_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Per month, how many customers transacted and how many for the first time."""
    return reports.monthly_new_and_active_customers(
        LedgerInputs(spark, folder).transactions)


def customer_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Customers by month of first transaction, counted in each later month they transact."""
    return reports.customer_retention_cohorts(LedgerInputs(spark, folder).transactions)


def _absolute_amounts(ledger: DataFrame) -> DataFrame:
    return ledger.select("country", F.abs(F.col("amount_in_eur")).alias("amount"))


def amount_percentiles_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of |EUR amount| per country."""
    amounts = _absolute_amounts(LedgerInputs(spark, folder).booked)
    return percentiles.nearest_rank_percentiles(amounts, ["country"], "amount",
                                                PERCENTILES, PERCENTILE_NAMES)


def amount_percentiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate percentiles of |EUR amount| per country from bounded summaries."""
    amounts = _absolute_amounts(LedgerInputs(spark, folder).booked)
    return percentiles.approx_percentiles(amounts, ["country"], "amount",
                                          PERCENTILES, PERCENTILE_NAMES)


def customer_lifetime_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: transaction count, converted count, net EUR flow, first and last dates."""
    inputs = LedgerInputs(spark, folder)
    return reports.customer_lifetime_totals(inputs.converted, inputs.customers)


def customer_gap_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer: count, mean and maximum of the days between consecutive transactions."""
    tx = LedgerInputs(spark, folder).dated_transactions.select(
        "transaction_id", "customer_id", "transaction_date")
    return reports.customer_gap_stats(history.with_validity(tx))


def top_customers_by_volume(spark: SparkSession, folder: str) -> DataFrame:
    """The ten customers with the largest total absolute EUR volume, ranked."""
    inputs = LedgerInputs(spark, folder)
    return reports.top_customers_by_volume(inputs.converted, inputs.customers, 10)


def first_ledger_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 ledger rows by transaction id, for inspection."""
    return reports.first_rows(LedgerInputs(spark, folder).ledger, 20)


def latest_transaction_per_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's current ledger row: the one flagged as last."""
    return reports.latest_rows(LedgerInputs(spark, folder).ledger)


def customer_history_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Point-in-time view: each customer's ledger row in force on 2023-06-30."""
    return reports.history_as_of(LedgerInputs(spark, folder).ledger, HISTORY_DAY)


def customer_profile_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Per customer country: clean customers, mean age and gender split."""
    return reports.customer_profile_by_country(LedgerInputs(spark, folder).customers)


def late_arrival_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per arrival month, feed rows on time, late or very late relative to booking."""
    return reports.late_arrival_summary(LedgerInputs(spark, folder).raw_transactions)


def conversion_coverage_by_currency(spark: SparkSession, folder: str) -> DataFrame:
    """Per currency text, how many clean transactions find a same-day EUR rate."""
    inputs = LedgerInputs(spark, folder)
    usable = inputs.conversion_rates.filter(F.col("rate").isNotNull())
    with_rate = convert.attach_rates(inputs.dated_transactions, usable)
    return reports.conversion_coverage_by_currency(with_rate)


def rate_evolution(spark: SparkSession, folder: str) -> DataFrame:
    """Day-to-day percent change of each GBP rate over 16 dates from 2023-01-01."""
    return rates.rate_evolution(LedgerInputs(spark, folder).rates, RATE_REPORT_START,
                                RATE_REPORT_DAYS, "GBP")


def rate_window_quotes(spark: SparkSession, folder: str) -> DataFrame:
    """The GBP quotes in force on the 16 dates from 2023-01-01, in date order."""
    return rates.rate_window_quotes(LedgerInputs(spark, folder).rates, RATE_REPORT_START,
                                    RATE_REPORT_DAYS, "GBP")


def daily_rate_change(spark: SparkSession, folder: str) -> DataFrame:
    """Percent change of every GBP rate to its next available quote, whole history."""
    changes = rates.daily_rate_change(LedgerInputs(spark, folder).rates, "GBP")
    return changes.select("from_currency", "to_currency", "effective_date", "next_date",
                          "rate_change_percentage")


def rate_jump_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """GBP quotes that move by at least 2 percent to the next available quote."""
    changes = rates.daily_rate_change(LedgerInputs(spark, folder).rates, "GBP")
    return rates.rate_jump_alerts(changes, 2.0)


def rate_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Calendar days on which a GBP-quoted currency has no usable quote."""
    return rates.rate_gaps(LedgerInputs(spark, folder).rates, "GBP")


def rate_monthly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly mean, range, quote count and day-to-day volatility of each GBP rate."""
    return rates.rate_monthly_stats(LedgerInputs(spark, folder).rates, "GBP")


# Rule SQL (DuckDB) of the reports above, over the raw tables as views.
def _money(col: str) -> str:
    return f"CAST(sum(CAST({col} AS DECIMAL(18,3))) AS DOUBLE)"


MONTHLY_COUNTRY_SUMMARY_SQL = with_clean_tables(
    "SELECT strftime(transaction_date, '%Y-%m') AS month, country, "
    "count(DISTINCT customer_id) AS unique_users, count(transaction_id) AS transaction_count, "
    f"{_money('amount_in_eur')} AS total_amount_eur FROM ledger GROUP BY ALL")
MONTHLY_INFLOW_OUTFLOW_SQL = with_clean_tables(
    "SELECT month, country, CAST(inflow AS DOUBLE) AS inflow_eur, "
    "CAST(outflow AS DOUBLE) AS outflow_eur, CAST(inflow - outflow AS DOUBLE) AS net_eur "
    "FROM (SELECT strftime(transaction_date, '%Y-%m') AS month, country, "
    "coalesce(sum(CASE WHEN a > 0 THEN a END), 0) AS inflow, "
    "coalesce(sum(CASE WHEN a < 0 THEN -a END), 0) AS outflow "
    "FROM (SELECT *, CAST(amount_in_eur AS DECIMAL(18,3)) AS a FROM ledger) GROUP BY ALL)")
DAILY_COUNTRY_NET_FLOW_SQL = with_clean_tables(
    "SELECT transaction_date, country, n AS transaction_count, "
    "CAST(net AS DOUBLE) AS net_amount_eur, "
    "CAST(sum(coalesce(net, 0)) OVER (PARTITION BY country ORDER BY transaction_date "
    "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DOUBLE) AS cumulative_net_eur "
    "FROM (SELECT transaction_date, country, count(*) AS n, "
    "sum(CAST(amount_in_eur AS DECIMAL(18,3))) AS net FROM ledger "
    "WHERE transaction_date IS NOT NULL GROUP BY ALL)")
MONTHLY_SUMMARY_BY_CURRENCY_SQL = with_clean_tables(
    "SELECT strftime(transaction_date, '%Y-%m') AS month, currency, "
    "count(*) AS transaction_count, "
    "CAST(sum(CAST(amount AS DECIMAL(28,8))) AS DOUBLE) AS amount_total, "
    "count(eur_milli) AS converted_count, "
    "CAST(sum(eur_milli) AS DOUBLE) / 1000 AS total_amount_eur FROM converted GROUP BY ALL")
MONTHLY_SUMMARY_BY_DEMOGRAPHIC_SQL = with_clean_tables(
    "SELECT strftime(l.transaction_date, '%Y-%m') AS month, c.customer_gender, "
    "CAST(floor(c.customer_age / 10) * 10 AS INTEGER) AS age_band, "
    "count(DISTINCT l.customer_id) AS unique_users, count(*) AS transaction_count, "
    f"{_money('l.amount_in_eur')} AS total_amount_eur "
    "FROM ledger l LEFT JOIN clean_customers c ON l.customer_id = c.customer_id GROUP BY ALL")
COUNTRY_CURRENCY_MIX_SQL = with_clean_tables(
    "SELECT country, currency, n AS transaction_count, "
    "n / sum(n) OVER (PARTITION BY country) AS share FROM ("
    "SELECT c.country, t.currency, count(*) AS n FROM clean_transactions t "
    "LEFT JOIN clean_customers c ON t.customer_id = c.customer_id "
    "WHERE t.transaction_type = 'out' GROUP BY ALL)")
_ACTIVITY = (
    "activity AS (SELECT DISTINCT customer_id, strftime(transaction_date, '%Y-%m') AS month "
    "FROM clean_transactions WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL), "
    "cohorts AS (SELECT customer_id, min(month) AS cohort_month FROM activity GROUP BY ALL) ")
MONTHLY_NEW_AND_ACTIVE_CUSTOMERS_SQL = with_clean_tables(
    ", " + _ACTIVITY
    + "SELECT a.month, a.active_customers, coalesce(n.new_customers, 0) AS new_customers "
    "FROM (SELECT month, count(*) AS active_customers FROM activity GROUP BY ALL) a "
    "LEFT JOIN (SELECT cohort_month, count(*) AS new_customers FROM cohorts GROUP BY ALL) n "
    "ON a.month = n.cohort_month")
CUSTOMER_RETENTION_COHORTS_SQL = with_clean_tables(
    ", " + _ACTIVITY
    + "SELECT cohort_month, month AS activity_month, "
    "CAST((CAST(left(month, 4) AS INT) - CAST(left(cohort_month, 4) AS INT)) * 12 "
    "+ CAST(right(month, 2) AS INT) - CAST(right(cohort_month, 2) AS INT) AS INTEGER) "
    "AS months_since, count(*) AS customers "
    "FROM activity JOIN cohorts USING (customer_id) GROUP BY ALL")
AMOUNT_PERCENTILES_BY_COUNTRY_SQL = with_clean_tables(
    "SELECT country, max(n) AS n, "
    "max(CASE WHEN rn = (n + 1) // 2 THEN v END) AS p50, "
    "max(CASE WHEN rn = (9 * n + 9) // 10 THEN v END) AS p90, "
    "max(CASE WHEN rn = (99 * n + 99) // 100 THEN v END) AS p99 FROM ("
    "SELECT country, abs(amount_in_eur) AS v, "
    "row_number() OVER (PARTITION BY country ORDER BY abs(amount_in_eur)) AS rn, "
    "count(*) OVER (PARTITION BY country) AS n FROM ledger "
    "WHERE amount_in_eur IS NOT NULL) GROUP BY ALL")
CUSTOMER_LIFETIME_TOTALS_SQL = with_clean_tables(
    "SELECT customer_id, max(country) AS country, count(*) AS transaction_count, "
    "count(amount_in_eur) AS converted_count, "
    f"{_money('amount_in_eur')} AS net_amount_eur, "
    "min(transaction_date) AS first_date, max(transaction_date) AS last_date "
    "FROM ledger GROUP BY ALL")
CUSTOMER_GAP_STATS_SQL = with_clean_tables(
    "SELECT customer_id, count(*) AS gap_count, avg(gap) AS avg_gap_days, "
    "CAST(max(gap) AS INTEGER) AS max_gap_days FROM ("
    "SELECT customer_id, datediff('day', transaction_date, valid_to) AS gap FROM ledger "
    "WHERE customer_id IS NOT NULL AND valid_to IS NOT NULL "
    "AND transaction_date IS NOT NULL) GROUP BY ALL")
TOP_CUSTOMERS_BY_VOLUME_SQL = with_clean_tables(
    "SELECT CAST(row_number() OVER (ORDER BY volume DESC, customer_id) AS INTEGER) "
    "AS volume_rank, customer_id, country, CAST(volume AS DOUBLE) AS volume_eur, "
    "transaction_count FROM (SELECT customer_id, max(country) AS country, "
    "sum(abs(CAST(amount_in_eur AS DECIMAL(18,3)))) AS volume, count(*) AS transaction_count "
    "FROM ledger WHERE customer_id IS NOT NULL GROUP BY ALL) WHERE volume IS NOT NULL "
    "QUALIFY volume_rank <= 10")
FIRST_LEDGER_ROWS_SQL = with_clean_tables(
    "SELECT * FROM ledger ORDER BY transaction_id LIMIT 20")
LATEST_TRANSACTION_PER_CUSTOMER_SQL = with_clean_tables(
    "SELECT customer_id, transaction_id, transaction_date, country, amount_in_eur "
    "FROM ledger WHERE last_transaction")
CUSTOMER_HISTORY_AS_OF_SQL = with_clean_tables(
    "SELECT customer_id, transaction_id, transaction_date, valid_to, amount_in_eur "
    "FROM ledger WHERE customer_id IS NOT NULL AND transaction_date <= DATE '2023-06-30' "
    "QUALIFY row_number() OVER (PARTITION BY customer_id "
    "ORDER BY transaction_date DESC, transaction_id DESC) = 1")
CUSTOMER_PROFILE_BY_COUNTRY_SQL = with_clean_tables(
    "SELECT country, count(*) AS customers, avg(customer_age) AS avg_age, "
    "count(*) FILTER (customer_gender = 'Female') AS female, "
    "count(*) FILTER (customer_gender = 'Male') AS male, "
    "count(*) FILTER (customer_gender = 'Other') AS other, "
    "count(*) FILTER (customer_gender IS NULL "
    "OR customer_gender NOT IN ('Female', 'Male', 'Other')) AS unknown_gender "
    "FROM clean_customers GROUP BY ALL")
LATE_ARRIVAL_SUMMARY_SQL = (
    "SELECT strftime(ingested_at, '%Y-%m') AS ingest_month, "
    "CASE WHEN transaction_date IS NULL THEN 'no_date' "
    "WHEN d < 0 THEN 'before_booking' WHEN d <= 48 * 3600000000 THEN 'within_2_days' "
    "WHEN d <= 240 * 3600000000 THEN '2_to_10_days' ELSE 'over_10_days' END AS bucket, "
    "count(*) AS row_count FROM (SELECT *, epoch_us(ingested_at) - epoch_us(transaction_date) "
    "AS d FROM transactions_raw) GROUP BY ALL")
CONVERSION_COVERAGE_BY_CURRENCY_SQL = with_clean_tables(
    "SELECT currency, count(*) AS transaction_count, count(eur_milli) AS converted_count, "
    "count(eur_milli) / count(*) AS share_converted FROM ("
    "SELECT t.currency, c.milli AS eur_milli FROM dated_transactions t LEFT JOIN cross_eur c "
    "ON t.currency = c.from_currency AND t.transaction_date = c.effective_date "
    "AND c.milli IS NOT NULL) GROUP BY ALL")
_CHANGE = ("CASE WHEN rate <> 0 THEN (lead(rate) OVER w - rate) / rate * 100 END "
           "AS rate_change_percentage")
_BY_CURRENCY = "WINDOW w AS (PARTITION BY to_currency ORDER BY effective_date)"
RATE_EVOLUTION_SQL = with_clean_tables(
    f"SELECT from_currency, to_currency, effective_date, {_CHANGE} FROM clean_rates "
    "WHERE from_currency = 'GBP' AND effective_date BETWEEN DATE '2023-01-01' "
    f"AND DATE '2023-01-16' {_BY_CURRENCY} ORDER BY effective_date, to_currency")
RATE_WINDOW_QUOTES_SQL = with_clean_tables(
    "SELECT * FROM clean_rates WHERE from_currency = 'GBP' AND effective_date BETWEEN "
    "DATE '2023-01-01' AND DATE '2023-01-16' ORDER BY effective_date, to_currency")
DAILY_RATE_CHANGE_SQL = with_clean_tables(
    "SELECT from_currency, to_currency, effective_date, "
    f"lead(effective_date) OVER w AS next_date, {_CHANGE} FROM clean_rates "
    f"WHERE from_currency = 'GBP' AND effective_date IS NOT NULL {_BY_CURRENCY}")
RATE_JUMP_ALERTS_SQL = with_clean_tables(
    "SELECT to_currency, effective_date, next_date, rate, next_rate, rate_change_percentage "
    "FROM (SELECT to_currency, effective_date, rate, lead(effective_date) OVER w AS next_date, "
    f"lead(rate) OVER w AS next_rate, {_CHANGE} FROM clean_rates "
    f"WHERE from_currency = 'GBP' AND effective_date IS NOT NULL {_BY_CURRENCY}) "
    "WHERE abs(rate_change_percentage) >= 2.0")
RATE_GAPS_SQL = with_clean_tables(
    ", gbp AS (SELECT * FROM clean_rates WHERE from_currency = 'GBP'), "
    "days AS (SELECT CAST(unnest(generate_series(min(effective_date), max(effective_date), "
    "INTERVAL 1 DAY)) AS DATE) AS d FROM gbp) "
    "SELECT c.to_currency, days.d AS missing_date "
    "FROM (SELECT DISTINCT to_currency FROM gbp) c CROSS JOIN days "
    "WHERE NOT EXISTS (SELECT 1 FROM gbp g WHERE g.to_currency = c.to_currency "
    "AND g.effective_date = days.d AND g.rate > 0)")
RATE_MONTHLY_STATS_SQL = with_clean_tables(
    ", moves AS (SELECT to_currency, strftime(effective_date, '%Y-%m') AS month, "
    f"{_CHANGE} FROM clean_rates WHERE from_currency = 'GBP' AND effective_date IS NOT NULL "
    f"{_BY_CURRENCY}) "
    "SELECT l.to_currency, l.month, quote_days, avg_rate, min_rate, max_rate, change_stddev "
    "FROM (SELECT to_currency, strftime(effective_date, '%Y-%m') AS month, "
    "count(*) AS quote_days, CAST(sum(CAST(rate AS DECIMAL(18,6))) AS DOUBLE) / count(rate) "
    "AS avg_rate, min(rate) AS min_rate, "
    "max(rate) AS max_rate FROM clean_rates WHERE from_currency = 'GBP' "
    "AND effective_date IS NOT NULL AND rate IS NOT NULL GROUP BY ALL) l "
    "LEFT JOIN (SELECT to_currency, month, CASE WHEN len(v) >= 2 THEN sqrt(list_reduce("
    "list_transform(v, lambda x: (x - s / len(v)) * (x - s / len(v))), "
    "lambda a, x: a + x, CAST(0 AS DOUBLE)) / (len(v) - 1)) END AS change_stddev "
    "FROM (SELECT *, list_reduce(v, lambda a, x: a + x, CAST(0 AS DOUBLE)) AS s FROM ("
    "SELECT to_currency, month, list_sort(list(rate_change_percentage) "
    "FILTER (rate_change_percentage IS NOT NULL)) AS v FROM moves GROUP BY ALL))) m "
    "ON l.to_currency = m.to_currency AND l.month = m.month")


def ledger_in_usd(spark: SparkSession, folder: str) -> DataFrame:
    """The customer ledger with amounts converted into USD instead of EUR.

    Same rules as the EUR ledger; the reporting currency is a parameter of
    ``rates.conversion_rates``.  Amounts are in ``amount_in_usd``.
    """
    inputs = LedgerInputs(spark, folder)
    usd = rates.conversion_rates(inputs.rates, "USD", "GBP")
    return build_ledger(inputs.transactions, inputs.customers, usd).withColumnRenamed(
        "amount_in_eur", "amount_in_usd")


def convert_amounts_eur_carry_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Signed EUR amounts at the latest cross rate quoted on or before the day.

    Days the quote file misses borrow the previous quote instead of leaving the
    amount NULL; ``quote_date`` says which day's rate was used.
    """
    inputs = LedgerInputs(spark, folder)
    return convert.convert_at_latest_rates(
        inputs.dated_transactions, inputs.conversion_rates).select(
        "transaction_id", "currency", "transaction_date", "amount", "rate",
        F.col("rate_date").alias("quote_date"), "amount_in_eur")


LEDGER_IN_USD_SQL = with_clean_tables(
    ", cross_usd AS (SELECT q.effective_date, q.to_currency AS from_currency, "
    "CASE WHEN q.units <> 0 THEN sign(t.units) * sign(q.units) * ((2000 * abs(t.units) "
    "+ abs(q.units)) // (2 * abs(q.units))) END AS milli FROM gbp_quotes q JOIN gbp_quotes t "
    "ON q.effective_date = t.effective_date AND t.to_currency = 'USD'), "
    "usd_converted AS (SELECT t.*, CASE WHEN t.transaction_type = 'out' THEN -1 ELSE 1 END "
    "* sign(c.milli * t.amount_units) * ((2 * abs(c.milli * t.amount_units) + 100000000) "
    "// 200000000) AS usd_milli FROM dated_transactions t LEFT JOIN cross_usd c "
    "ON t.currency = c.from_currency AND t.transaction_date = c.effective_date) "
    "SELECT transaction_id, transaction_date, v.customer_id, cc.country, "
    "CAST(usd_milli AS DOUBLE) / 1000 AS amount_in_eur, "
    "CASE WHEN row_number() OVER w > 1 THEN transaction_date END AS valid_from, "
    "lead(transaction_date) OVER w AS valid_to, "
    "lead(transaction_id) OVER w IS NULL AS last_transaction "
    "FROM usd_converted v LEFT JOIN clean_customers cc ON v.customer_id = cc.customer_id "
    "WINDOW w AS (PARTITION BY v.customer_id ORDER BY transaction_date NULLS FIRST, "
    "transaction_id)")
CONVERT_AMOUNTS_EUR_CARRY_FORWARD_SQL = with_clean_tables(
    ", usable AS (SELECT * FROM cross_eur WHERE milli IS NOT NULL) "
    "SELECT t.transaction_id, t.currency, t.transaction_date, t.amount, "
    "CAST(u.milli AS DOUBLE) / 1000 AS rate, u.effective_date AS quote_date, "
    "CAST(CASE WHEN t.transaction_type = 'out' THEN -1 ELSE 1 END "
    "* sign(u.milli * t.amount_units) * ((2 * abs(u.milli * t.amount_units) + 100000000) "
    "// 200000000) AS DOUBLE) / 1000 AS amount_in_eur "
    "FROM dated_transactions t LEFT JOIN LATERAL (SELECT * FROM usable u "
    "WHERE u.from_currency = t.currency AND u.effective_date <= t.transaction_date "
    "ORDER BY u.effective_date DESC LIMIT 1) u ON TRUE")
