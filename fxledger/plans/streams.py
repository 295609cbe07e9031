"""Streaming jobs over a delivery folder, run to completion on what is there.

Each function streams the folder's ``transactions_raw.parquet`` with an
``availableNow`` trigger into a fresh folder under the shared work folder and
returns the resulting table.  In production the same ``FeedStreams`` methods
run with a processing-time trigger against the landing folder of the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fxledger.operators.quality import reconcile
from fxledger.plans.inputs import LedgerInputs, number_sql, with_clean_tables
from fxledger.sources import new_run_dir, streamed_path
from fxledger.streaming import FeedStreams
from fxledger.streaming.feed import CONVERTED_FEED, LATE_FEED

FEED = "transactions_raw"
QUOTES = "exchange_rates_raw"


def feed_streams(spark: SparkSession, folder: str) -> FeedStreams:
    """The streaming jobs over a folder's feed file, with static rates and customers."""
    inputs = LedgerInputs(spark, folder)
    return FeedStreams(spark, streamed_path(folder, FEED), new_run_dir(spark, "feed"),
                       rates=inputs.conversion_rates, customers=inputs.customers,
                       file_glob="*")


def stream_dedup_first_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction id once, as first delivered, kept up to date as the feed streams in."""
    return feed_streams(spark, folder).dedup_first_arrival()


def stream_transaction_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Each transaction id once, parsed and converted to EUR, appended as it streams in."""
    streams = feed_streams(spark, folder)
    streams.customers = None
    return spark.read.parquet(streams.transaction_ledger()).select(
        *CONVERTED_FEED.fieldNames())


def stream_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Per-month, per-country counts and EUR totals kept up to date from the stream."""
    streams = feed_streams(spark, folder)
    streams.transaction_ledger()
    return streams.monthly_totals()


def stream_daily_country_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Daily event-time windows per country, leaving out rows that arrive too late."""
    streams = feed_streams(spark, folder)
    streams.transaction_ledger()
    return streams.daily_country_windows().drop("last_ingested_at")


def stream_customer_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's running EUR balance, upserted by customer id."""
    streams = feed_streams(spark, folder)
    streams.transaction_ledger()
    return streams.customer_balances()


def stream_late_arrival_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Feed rows delivered more than three days after booking, with their delay."""
    late, _ = feed_streams(spark, folder).late_arrival_split(3)
    return spark.read.schema(LATE_FEED).parquet(late)


def stream_rate_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The converted feed with quotes streamed in too: amounts follow their quotes."""
    streams = FeedStreams(spark, streamed_path(folder, FEED), new_run_dir(spark, "feed"),
                          file_glob="*")
    streams.dedup_first_arrival()
    streams.rate_feed(streamed_path(folder, QUOTES), "*")
    return streams.converted_at_landed_rates().select(
        "transaction_id", "customer_id", "transaction_date", "transaction_type", "currency",
        "amount", "rate", "amount_in_eur", "ingested_at")


def batch_stream_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Transactions that the batch ledger and the streamed ledger hold differently.

    The batch keeps the earliest-dated version of a transaction, the stream the first
    to arrive, so they part where a transaction was sent again with other values.
    """
    batch = LedgerInputs(spark, folder).converted
    return reconcile(batch, stream_transaction_ledger(spark, folder))


# Rule SQL (DuckDB): what each stream's table holds once the whole feed
# has been processed, over the raw tables as views.
FIRST_ARRIVAL_SQL = (
    "first_arrival AS (SELECT * FROM transactions_raw QUALIFY row_number() OVER ("
    "PARTITION BY transaction_id ORDER BY ingested_at NULLS FIRST, customer_id NULLS FIRST, "
    "transaction_date NULLS FIRST, transaction_type NULLS FIRST, currency NULLS FIRST, "
    "amount NULLS FIRST, description NULLS FIRST) = 1), "
    "stream_converted AS (SELECT f.transaction_id, f.customer_id, "
    "CAST(f.transaction_date AS DATE) AS transaction_date, f.transaction_type, f.currency, "
    f"{number_sql('f.amount')} AS amount, f.ingested_at FROM first_arrival f), "
    "stream_ledger AS (SELECT s.transaction_id, s.customer_id, s.transaction_date, "
    "s.transaction_type, s.currency, s.amount, CAST(CASE WHEN s.transaction_type = 'out' "
    "THEN -1 ELSE 1 END * sign(c.milli * u.units) * ((2 * abs(c.milli * u.units) "
    "+ 100000000) // 200000000) AS DOUBLE) / 1000 AS amount_in_eur, s.ingested_at "
    "FROM stream_converted s CROSS JOIN LATERAL (SELECT CAST(CAST(CAST(s.amount AS "
    "DECIMAL(18,8)) AS DECIMAL(38,8)) * 100000000 AS HUGEINT) AS units) u "
    "LEFT JOIN cross_eur c ON s.currency = c.from_currency "
    "AND s.transaction_date = c.effective_date), "
    "stream_with_country AS (SELECT l.*, cc.country FROM stream_ledger l "
    "LEFT JOIN clean_customers cc ON l.customer_id = cc.customer_id)")


def _streamed(select_sql: str) -> str:
    return with_clean_tables(", " + FIRST_ARRIVAL_SQL + " " + select_sql)


STREAM_DEDUP_FIRST_ARRIVAL_SQL = _streamed("SELECT * FROM first_arrival")
STREAM_TRANSACTION_LEDGER_SQL = _streamed("SELECT * FROM stream_ledger")
STREAM_MONTHLY_TOTALS_SQL = _streamed(
    "SELECT strftime(transaction_date, '%Y-%m') AS month, country, "
    "count(*) AS transaction_count, "
    "CAST(sum(CAST(amount_in_eur AS DECIMAL(18,3))) AS DOUBLE) AS total_amount_eur "
    "FROM stream_with_country GROUP BY ALL")
STREAM_DAILY_COUNTRY_WINDOWS_SQL = _streamed(
    "SELECT transaction_date AS window_start, country, count(*) AS transaction_count, "
    "CAST(sum(CAST(amount_in_eur AS DECIMAL(18,3))) AS DOUBLE) AS total_amount_eur "
    "FROM stream_with_country WHERE transaction_date IS NOT NULL "
    "AND ingested_at <= CAST(transaction_date AS TIMESTAMP) + INTERVAL 3 DAY GROUP BY ALL")
STREAM_CUSTOMER_BALANCES_SQL = _streamed(
    "SELECT customer_id, count(*) AS transaction_count, "
    "CAST(sum(CAST(amount_in_eur AS DECIMAL(18,3))) AS DOUBLE) AS net_amount_eur, "
    "max(ingested_at) AS last_ingested_at FROM stream_ledger "
    "WHERE customer_id IS NOT NULL GROUP BY ALL")
STREAM_LATE_ARRIVAL_QUARANTINE_SQL = (
    "SELECT *, CAST(floor((epoch_us(ingested_at) - epoch_us(transaction_date)) "
    "/ 3600000000) AS BIGINT) AS delay_hours FROM transactions_raw "
    "WHERE transaction_date IS NOT NULL "
    "AND epoch_us(ingested_at) - epoch_us(transaction_date) > 72 * 3600000000")
STREAM_RATE_FEED_SQL = _streamed(
    "SELECT s.transaction_id, s.customer_id, s.transaction_date, s.transaction_type, "
    "s.currency, s.amount, CAST(c.milli AS DOUBLE) / 1000 AS rate, s.amount_in_eur, "
    "s.ingested_at FROM stream_ledger s LEFT JOIN cross_eur c ON s.currency = c.from_currency "
    "AND s.transaction_date = c.effective_date")
BATCH_STREAM_RECONCILIATION_SQL = _streamed(
    "SELECT coalesce(b.transaction_id, s.transaction_id) AS transaction_id, "
    "b.customer_id AS batch_customer_id, s.customer_id AS stream_customer_id, "
    "b.transaction_date AS batch_date, s.transaction_date AS stream_date, "
    "b.amount_in_eur AS batch_amount_in_eur, s.amount_in_eur AS stream_amount_in_eur "
    "FROM ledger b FULL JOIN stream_ledger s ON b.transaction_id = s.transaction_id "
    "WHERE b.transaction_id IS NULL OR s.transaction_id IS NULL "
    "OR b.customer_id IS DISTINCT FROM s.customer_id "
    "OR b.transaction_date IS DISTINCT FROM s.transaction_date "
    "OR b.amount_in_eur IS DISTINCT FROM s.amount_in_eur")
