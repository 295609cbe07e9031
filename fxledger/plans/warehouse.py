"""Tables for a reporting warehouse: dated customer versions and a star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fxledger.operators.versions import attribute_history, with_version
from fxledger.plans.inputs import LedgerInputs, with_clean_tables
from fxledger.sources import new_run_dir, read_customer_files
from fxledger.sources.writers import write_parquet

#: Dimension tables: their key, and the column of the fact table that refers to it.
DIMENSIONS = {"customer_versions": ("customer_version_key", "customer_version_key"),
              "currencies": ("currency", "currency"), "days": ("day", "transaction_date")}


def customer_attribute_history(spark: SparkSession, folder: str) -> DataFrame:
    """The versions of each customer across all customer files, written as a table."""
    path = new_run_dir(spark, "customer_history")
    write_parquet(attribute_history(read_customer_files(spark, folder)), path)
    return spark.read.parquet(path)


def write_star_schema(transactions: DataFrame, history: DataFrame, folder: str) -> None:
    """Write the fact table ``transactions`` and the tables of ``DIMENSIONS``.

    ``transactions`` are converted and dated.  A version's key is a hash of its customer
    and first day, so it stays the same when the tables are loaded again or customers are
    added.  The load fails if two versions share a key or a key is not found.
    """
    spark = transactions.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        write_parquet(df, f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    versions = stored(history.withColumn(
        "customer_version_key", F.xxhash64("customer_id", "file_date")), "customer_versions")
    if versions.groupBy("customer_version_key").count().filter("count > 1").take(1):
        raise ValueError("two customer versions have the same key")
    facts = stored(with_version(
        transactions, versions, ["customer_version_key", "country", "customer_age"]).select(
        "transaction_id", "transaction_date", "customer_id", "customer_version_key", "country",
        "customer_age", "transaction_type", "currency", "amount", "amount_in_eur"),
        "transactions")
    stored(facts.select("currency").filter("currency IS NOT NULL").distinct(), "currencies")
    span = facts.agg(F.min("transaction_date").alias("first"), F.max("transaction_date").alias(
        "last")).filter("first IS NOT NULL")
    day = F.col("day")
    stored(span.select(F.explode(F.sequence("first", "last")).alias("day")).select(
        "day", F.date_format(day, "yyyy-MM").alias("month"), F.quarter(day).alias("quarter"),
        F.year(day).alias("year"), F.weekday(day).alias("weekday")), "days")
    for name, (key, column) in DIMENSIONS.items():
        used = facts.select(F.col(column).alias(key)).filter(F.col(key).isNotNull()).distinct()
        if used.join(spark.read.parquet(f"{folder}/{name}"), key, "left_anti").take(1):
            raise ValueError(f"{name} lacks keys that transactions refer to")


def star_schema_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the star schema; returns its fact table, one row per clean transaction."""
    output = new_run_dir(spark, "star_schema")
    write_star_schema(LedgerInputs(spark, folder).converted,
                      attribute_history(read_customer_files(spark, folder)), output)
    return spark.read.parquet(f"{output}/transactions")


# Rule SQL (DuckDB) of the jobs above, over the raw tables as views.
_HISTORY = (
    "files AS (SELECT * FROM customer_files_raw QUALIFY row_number() OVER (PARTITION BY "
    "customer_id, file_date ORDER BY country NULLS FIRST, customer_age NULLS FIRST, "
    "customer_gender NULLS FIRST) = 1), "
    "begun AS (SELECT * FROM files WINDOW w AS (PARTITION BY customer_id ORDER BY file_date) "
    "QUALIFY row_number() OVER w = 1 "
    "OR country IS DISTINCT FROM lag(country) OVER w "
    "OR customer_age IS DISTINCT FROM lag(customer_age) OVER w "
    "OR customer_gender IS DISTINCT FROM lag(customer_gender) OVER w), "
    "history AS (SELECT customer_id, country, customer_age, customer_gender, file_date, "
    "CASE WHEN row_number() OVER w > 1 THEN file_date END AS valid_from, "
    "lead(file_date) OVER w AS valid_to, lead(file_date) OVER w IS NULL AS last_version "
    "FROM begun WINDOW w AS (PARTITION BY customer_id ORDER BY file_date)) ")
CUSTOMER_ATTRIBUTE_HISTORY_SQL = "WITH " + _HISTORY + "SELECT * FROM history"
#: Without customer_version_key, whose values are free.
STAR_SCHEMA_LOAD_SQL = with_clean_tables(
    ", " + _HISTORY + "SELECT t.transaction_id, t.transaction_date, t.customer_id, h.country, "
    "h.customer_age, t.transaction_type, t.currency, t.amount, "
    "CAST(t.eur_milli AS DOUBLE) / 1000 AS amount_in_eur FROM converted t LEFT JOIN history h "
    "ON t.customer_id = h.customer_id AND t.transaction_date IS NOT NULL "
    "AND (h.valid_from IS NULL OR h.valid_from <= t.transaction_date) "
    "AND (h.valid_to IS NULL OR h.valid_to > t.transaction_date)")
