"""Cast and deduplicate the three raw deliveries.

Each cleanse step is a projection (parsing text into types) followed by
``keep_first``; both are lazy and fuse with the scan.  Values are otherwise kept
as delivered: no trimming, case folding or range checks, which belong to the
quality reports instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.functions import parse_iso_date, parse_number
from fxledger.operators.dedup import keep_first


def cast_columns(df: DataFrame, types: dict[str, str], strict: bool = False) -> DataFrame:
    """Replace the named columns by their cast values, keeping column order.

    By default a value that does not convert gives NULL (``try_cast``); with
    ``strict`` a bad value raises, whatever the session's ANSI setting.
    """
    missing = [c for c in types if c not in df.columns]
    if missing:
        raise ValueError(f"no such columns: {missing}")
    if strict:
        return df.withColumns({
            c: F.when(F.col(c).isNotNull() & F.col(c).try_cast(t).isNull(),
                      F.raise_error(F.lit(f"cannot cast {c} to {t}")))
            .otherwise(F.col(c).try_cast(t))
            for c, t in types.items()})
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def cast_transaction_amounts(raw_transactions: DataFrame) -> DataFrame:
    """Every raw transaction row with its amount text and parsed value."""
    return raw_transactions.select(
        "transaction_id",
        F.col("amount").alias("amount_text"),
        parse_number(F.col("amount")).alias("amount"),
    )


def cast_exchange_rates(raw_rates: DataFrame) -> DataFrame:
    """Every raw quote row with its date and rate parsed."""
    return raw_rates.withColumns({
        "effective_date": parse_iso_date(F.col("effective_date")),
        "rate": parse_number(F.col("rate")),
    })


def parse_transactions(raw_transactions: DataFrame) -> DataFrame:
    """Raw transaction rows with ``amount`` parsed into a double."""
    return raw_transactions.withColumn("amount", parse_number(F.col("amount")))


def clean_customers(raw_customers: DataFrame) -> DataFrame:
    """One row per customer id: the version sorting first on country, age, gender."""
    return keep_first(raw_customers, ["customer_id"],
                      ["country", "customer_age", "customer_gender"])


TRANSACTION_ORDER = ["transaction_date", "customer_id", "transaction_type", "currency",
                     "amount", "description", "ingested_at"]


def clean_transactions(raw_transactions: DataFrame) -> DataFrame:
    """Parse amounts, then keep the earliest-dated row per transaction id.

    A NULL date counts as earliest; ties go to the row sorting first on the other
    columns.  Works the same on already-clean rows, so re-cleansing a union of a
    clean table and new raw rows (after parsing) merges them.
    """
    return dedup_parsed_transactions(parse_transactions(raw_transactions))


def dedup_parsed_transactions(parsed: DataFrame) -> DataFrame:
    """``keep_first`` by transaction id over rows whose amount is already a double.

    Columns at the end of ``TRANSACTION_ORDER`` may be missing: they only part rows that are
    alike in all others.
    """
    return keep_first(parsed, ["transaction_id"],
                      [c for c in TRANSACTION_ORDER if c in parsed.columns])


def clean_exchange_rates(raw_rates: DataFrame) -> DataFrame:
    """Parse quotes, keep the earliest row per id, then the lowest id per pair and day."""
    return dedup_quotes(keep_first_quote_per_id(raw_rates))


def keep_first_quote_per_id(raw_rates: DataFrame) -> DataFrame:
    """Parsed quotes, one per exchange_rate_id (earliest date, NULL first)."""
    parsed = cast_exchange_rates(raw_rates)
    return keep_first(parsed, ["exchange_rate_id"],
                      ["effective_date", "from_currency", "to_currency", "rate"])


def dedup_quotes(quotes: DataFrame) -> DataFrame:
    """One quote per (from_currency, to_currency, effective_date): the lowest id."""
    kept = keep_first(quotes, ["from_currency", "to_currency", "effective_date"],
                      ["exchange_rate_id"])
    return kept.select(*quotes.columns)
