"""Data-quality checks on the raw deliveries and the clean tables.

Each check yields rows naming a record and the problem found, so the results
can be stored, counted and joined like any other table.  Checks that need to
know whether a customer exists use ``enrich.lookup``.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.functions.parse import is_blank_text, parse_iso_date, parse_number
from fxledger.operators.enrich import lookup


def _issue_rows(df: DataFrame, id_col: str, checks: list[tuple[str, object]],
                id_alias: str) -> DataFrame:
    """One row per (id, check name) for every check true on a row, distinct."""
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return df.select(F.col(id_col).alias(id_alias),
                     F.explode(F.array_compact(flags)).alias("issue"))


def with_customer_known(transactions: DataFrame, clean_customers: DataFrame) -> DataFrame:
    """Transactions with ``customer_known``: the id is a clean customer id."""
    known = clean_customers.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", F.lit(True).alias("customer_known"))
    out = lookup(transactions, known, "customer_id", ["customer_known"])
    return out.withColumn("customer_known", F.coalesce(F.col("customer_known"),
                                                       F.lit(False)))


def validation_report(transactions_with_rate: DataFrame, clean_customers: DataFrame,
                      clean_rates: DataFrame) -> DataFrame:
    """One row per failed check of a clean transaction or a clean quote.

    ``transactions_with_rate`` are clean transactions with the ``rate`` found
    for their currency and calendar day (NULL when none).
    """
    tx = with_customer_known(transactions_with_rate, clean_customers)
    tx_checks = _issue_rows(tx, "transaction_id", [
        ("bad_amount", F.col("amount").isNull()),
        ("unknown_customer", ~F.col("customer_known")),
        ("no_rate", F.col("rate").isNull()),
    ], "record_id").select(F.lit("transactions").alias("source_table"), "record_id",
                           F.col("issue").alias("check_name"))
    rate_checks = _issue_rows(clean_rates, "exchange_rate_id", [
        ("bad_date", F.col("effective_date").isNull()),
        ("bad_rate", F.col("rate").isNull() | (F.col("rate") <= 0)),
    ], "record_id").select(F.lit("exchange_rates").alias("source_table"), "record_id",
                           F.col("issue").alias("check_name"))
    return tx_checks.unionByName(rate_checks)


def quarantine_reason(raw_transactions: DataFrame) -> DataFrame:
    """Raw transaction rows with ``reason``: the first problem found, or NULL."""
    reason = (F.when(parse_number(F.col("amount")).isNull(), "bad_amount")
              .when(F.col("transaction_date").isNull(), "missing_date")
              .when(F.col("customer_id").isNull(), "missing_customer"))
    return raw_transactions.withColumn("reason", reason)


def duplicate_transaction_report(raw_transactions: DataFrame) -> DataFrame:
    """Per transaction id delivered more than once: copies and distinct versions.

    Whole rows are counted per id first (map-side combined, NULLs equal to
    NULLs), so a flood of copies of one id is collapsed before the shuffle.
    """
    cols = raw_transactions.columns
    versions = raw_transactions.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    per_id = versions.groupBy("transaction_id").agg(
        F.sum("__n").alias("copies"),
        F.count(F.lit(1)).alias("versions"),
        F.min("ingested_at").alias("first_ingested_at"),
        F.max("ingested_at").alias("last_ingested_at"),
    ).filter(F.col("copies") > 1)
    return per_id.select("transaction_id", "copies", "versions",
                         (F.col("versions") > 1).alias("conflicting"),
                         "first_ingested_at", "last_ingested_at")


def rate_quality_report(raw_rates: DataFrame, first_per_id: DataFrame,
                        deduped: DataFrame) -> DataFrame:
    """Problems of the raw quote file, one row per (exchange_rate_id, issue).

    ``first_per_id`` and ``deduped`` are the two steps of the rate cleanse.
    """
    parsed_date = parse_iso_date(F.col("effective_date"))
    parsed_rate = parse_number(F.col("rate"))
    row_issues = _issue_rows(raw_rates, "exchange_rate_id", [
        ("bad_date", parsed_date.isNull()),
        ("bad_rate", parsed_rate.isNull()),
        ("non_positive_rate", parsed_rate <= 0),
    ], "exchange_rate_id")
    repeated = raw_rates.groupBy("exchange_rate_id").agg(
        F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select(
        "exchange_rate_id", F.lit("repeated_id").alias("issue"))
    second = first_per_id.select("exchange_rate_id").join(
        deduped.select("exchange_rate_id"), "exchange_rate_id", "left_anti").select(
        "exchange_rate_id", F.lit("second_quote").alias("issue"))
    return row_issues.unionByName(repeated).unionByName(second).distinct()


def customer_quality_report(raw_customers: DataFrame) -> DataFrame:
    """Problems of the raw customer file, one row per (customer_id, issue)."""
    country = F.col("country")
    age = F.col("customer_age")
    gender = F.col("customer_gender")
    row_issues = _issue_rows(raw_customers, "customer_id", [
        ("missing_id", F.col("customer_id").isNull()),
        ("missing_country", country.isNull() | is_blank_text(country)),
        ("untrimmed_country", country.rlike(r"^[ \t\r\n]|[ \t\r\n]\z")),
        ("age_out_of_range", age.isNotNull() & ((age < 18) | (age > 120))),
        ("unknown_gender", gender.isNotNull() & ~gender.isin("Female", "Male", "Other")),
    ], "customer_id")
    conflicting = raw_customers.distinct().groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n")).filter(F.col("n") > 1).select(
        "customer_id", F.lit("conflicting_versions").alias("issue"))
    return row_issues.unionByName(conflicting).distinct()


def raw_column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per raw table and column: rows, NULLs, distinct values and blank texts.

    Each table is unpivoted to (column, value as text) and counted per distinct
    value first -- one map-side combined aggregate for all columns -- then
    summarised per column.  Text forms of the typed columns are injective, so
    distinct texts are distinct values.
    """
    parts = []
    for name, df in tables.items():
        names = F.array(*[F.lit(c) for c in df.columns])
        is_text = F.array(*[F.lit(f.dataType.simpleString() == "string") for f in df.schema])
        # Columns go by their position until the end: every distinct value carries it.
        counted = df.select(F.posexplode(F.array(*[
            F.col(c).cast("string") for c in df.columns])).alias("at", "value")).groupBy(
            "at", "value").agg(F.count(F.lit(1)).alias("n"))
        parts.append(counted.groupBy("at").agg(
            F.sum("n").alias("row_count"),
            F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias(
                "null_count"),
            F.count("value").alias("distinct_count"),
            F.sum(F.when(is_blank_text(F.col("value")), F.col("n")).otherwise(0)).alias(
                "blank"),
        ).select(F.lit(name).alias("table_name"), names[F.col("at")].alias("column_name"),
                 F.col("row_count").cast("long"), F.col("null_count").cast("long"),
                 "distinct_count",
                 F.when(is_text[F.col("at")], F.col("blank")).cast("long").alias(
                     "blank_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def suspected_double_bookings(clean_transactions: DataFrame) -> DataFrame:
    """Bookings alike in customer, day, type, currency and amount under several ids."""
    usable = clean_transactions.filter(
        F.col("customer_id").isNotNull() & F.col("transaction_date").isNotNull()
        & F.col("amount").isNotNull())
    return usable.groupBy(
        "customer_id", F.to_date("transaction_date").alias("transaction_date"),
        "transaction_type", "currency", "amount").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.min("transaction_id").alias("first_transaction_id"),
        F.max("transaction_id").alias("last_transaction_id")).filter(F.col("bookings") > 1)


def reconcile(batch: DataFrame, stream: DataFrame) -> DataFrame:
    """Transactions that only one ledger has, or that the two hold with other values."""
    def side(ledger: DataFrame, name: str) -> DataFrame:
        return ledger.select("transaction_id", F.lit(True).alias(f"{name}_has"),
                             F.col("customer_id").alias(f"{name}_customer_id"),
                             F.col("transaction_date").alias(f"{name}_date"),
                             F.col("amount_in_eur").alias(f"{name}_amount_in_eur"))

    values = ("has", "customer_id", "date", "amount_in_eur")
    same = reduce(and_, [F.col(f"batch_{v}").eqNullSafe(F.col(f"stream_{v}")) for v in values])
    both = side(batch, "batch").join(side(stream, "stream"), "transaction_id", "full")
    return both.filter(~same).select(
        "transaction_id", *[f"{name}_{v}" for v in values[1:] for name in ("batch", "stream")])
