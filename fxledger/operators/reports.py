"""Reports over the ledger and the clean tables.

Every report is a grouped aggregation, which Spark combines map-side before the
shuffle.  Reports that need a customer attribute first aggregate the ledger per
customer (and period), so the join with the customer table meets at most one
row per customer and period -- a dominant account cannot skew it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fxledger.functions.aggregates import (
    OWN_CURRENCY_DECIMAL,
    money_sum,
    money_total,
    sum_totals,
    total_value,
)
from fxledger.functions.calendar import delay_micros, month_label, months_between_labels
from fxledger.operators.enrich import lookup


def monthly_country_summary(ledger: DataFrame, totals: dict[str, str] | None = None,
                            customers: DataFrame | None = None) -> DataFrame:
    """Net EUR amount, transaction count and unique customers per month and country.

    Rows are first aggregated per (month, country, customer), which also makes
    the customers distinct; a second aggregate per (month, country) then
    counts them.  Both steps combine map-side.  ``totals`` names the sums and the amounts
    they add up, by default ``total_amount_eur`` of ``amount_in_eur``.

    With ``customers`` the country comes from there and is looked up once a customer has
    one row a month, so that a dominant account weighs no more than any other.
    """
    totals = totals or {"total_amount_eur": "amount_in_eur"}
    known = ["country"] if customers is None else []
    per_customer = ledger.groupBy(
        month_label(F.col("transaction_date")).alias("month"), *known, "customer_id").agg(
        F.count("transaction_id").alias("n"),
        *[money_total(F.col(amount)).alias(name) for name, amount in totals.items()])
    if customers is not None:
        per_customer = lookup(per_customer, customers, "customer_id", ["country"])
    return per_customer.groupBy("month", "country").agg(
        F.count("customer_id").alias("unique_users"),
        F.sum("n").alias("transaction_count"),
        *[total_value(sum_totals(F.col(name))).alias(name) for name in totals],
    )


def monthly_summary_all_levels(converted: DataFrame, customers: DataFrame) -> DataFrame:
    """The monthly summary by month, country, currency and direction, and all subsets of these.

    ``level`` names the dimensions that a row keeps; the others are NULL in it.  Customers
    are counted exactly at each level, from rows that hold nothing but what tells them apart.
    As a customer has one country, levels without it add up the customers of all countries.
    """
    dimensions = ["month", "country", "currency", "transaction_type"]
    fine = lookup(converted.groupBy(
        month_label(F.col("transaction_date")).alias("month"), "currency", "transaction_type",
        "customer_id").agg(F.count("transaction_id").alias("n"),
                           money_total(F.col("amount_in_eur")).alias("total")),
        customers, "customer_id", ["country"])
    totals = fine.groupBy(*dimensions).agg(
        F.sum("n").alias("n"), sum_totals(F.col("total")).alias("total"))

    apart = [d for d in dimensions if d != "country"]
    subsets = [[d for i, d in enumerate(apart) if subset >> i & 1] for subset in range(8)]

    def name(level: list[str]) -> str:
        return ",".join(d for d in dimensions if d in level) or "all"

    names = F.array(*[F.array(F.lit(name(s)), F.lit(name([*s, "country"]))) for s in subsets])
    users = fine.filter("customer_id IS NOT NULL").withColumn(
        "subset", F.explode(F.array(*[F.lit(i) for i in range(8)]))).select(
        "subset", "country", "customer_id",
        *[F.when(F.col("subset").bitwiseAND(1 << i) > 0, F.col(d)).alias(d)
          for i, d in enumerate(apart)]).distinct().groupBy("subset", *dimensions).agg(
        F.count("customer_id").alias("users")).withColumn(
        "level", F.explode(names[F.col("subset")])).drop("subset")

    at_levels = totals.withColumn("level", F.explode(F.flatten(names))).unionByName(
        users, allowMissingColumns=True)
    kept = [F.when(F.find_in_set(F.lit(d), F.col("level")) > 0, F.col(d)).alias(d)
            for d in dimensions]
    return at_levels.select("level", *kept, "users", "n", "total").groupBy(
        "level", *dimensions).agg(
        F.coalesce(F.sum("users"), F.lit(0)).alias("unique_users"),
        F.sum("n").alias("transaction_count"),
        total_value(sum_totals(F.col("total"))).alias("total_amount_eur"))


def monthly_summary_approx(ledger: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """As ``monthly_country_summary`` with unique customers estimated by sketch.

    Each group keeps an HLL sketch of 2**lg_config_k registers (about 0.8 %
    relative standard error at the default) instead of the set of ids, so
    memory per group is fixed however many customers it holds; small groups
    are counted exactly while the sketch is still in list mode.
    """
    return ledger.groupBy(month_label(F.col("transaction_date")).alias("month"),
                          "country").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).alias(
            "approx_unique_users"),
        F.count("transaction_id").alias("transaction_count"),
        money_sum(F.col("amount_in_eur")).alias("total_amount_eur"),
    )


def monthly_inflow_outflow(ledger: DataFrame) -> DataFrame:
    """Per month and country: EUR inflow, outflow (as a positive number) and net."""
    amount = F.col("amount_in_eur")
    return ledger.groupBy(month_label(F.col("transaction_date")).alias("month"), "country").agg(
        *[F.coalesce(money_sum(part), F.lit(0.0)).alias(name) for name, part in (
            ("inflow_eur", F.when(amount > 0, amount)),
            ("outflow_eur", F.when(amount < 0, -amount)), ("net_eur", amount))])


def daily_country_net_flow(ledger: DataFrame) -> DataFrame:
    """Daily net EUR flow per country with its running total.

    The running total is a window per country over daily rows, so a partition
    holds one row per calendar day of that country.
    """
    daily = ledger.filter(F.col("transaction_date").isNotNull()).groupBy(
        "transaction_date", "country").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        money_total(F.col("amount_in_eur")).alias("net"),
    )
    w = Window.partitionBy("country").orderBy("transaction_date").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return daily.select(
        "transaction_date", "country", "transaction_count",
        total_value(F.col("net")).alias("net_amount_eur"),
        F.coalesce(total_value(sum_totals(F.col("net"), w)), F.lit(0.0)).alias(
            "cumulative_net_eur"),
    )


def monthly_summary_by_currency(converted: DataFrame) -> DataFrame:
    """Per month and original currency: counts, original total and EUR total."""
    return converted.groupBy(month_label(F.col("transaction_date")).alias("month"),
                             "currency").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        money_sum(F.col("amount"), OWN_CURRENCY_DECIMAL).alias("amount_total"),
        F.count("amount_in_eur").alias("converted_count"),
        money_sum(F.col("amount_in_eur")).alias("total_amount_eur"),
    )


def monthly_summary_by_demographic(ledger: DataFrame, clean_customers: DataFrame
                                   ) -> DataFrame:
    """Monthly EUR total, transactions and unique customers by gender and age band."""
    per_customer = ledger.groupBy(
        month_label(F.col("transaction_date")).alias("month"), "customer_id").agg(
        F.count(F.lit(1)).alias("n"),
        money_total(F.col("amount_in_eur")).alias("total"),
    )
    people = clean_customers.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", "customer_gender",
        (F.floor(F.col("customer_age") / 10) * 10).cast("int").alias("age_band"))
    joined = per_customer.join(people, "customer_id", "left")
    return joined.groupBy("month", "customer_gender", "age_band").agg(
        F.count("customer_id").alias("unique_users"),
        F.sum("n").alias("transaction_count"),
        total_value(sum_totals(F.col("total"))).alias("total_amount_eur"),
    )


def country_currency_mix(transactions: DataFrame, clean_customers: DataFrame,
                         outflow: str = "out") -> DataFrame:
    """For outgoing transactions, each currency's share within each customer country.

    Transactions are counted per (customer, currency) before the customer join.
    The share is a window per country over its currency rows.
    """
    outgoing = transactions.filter(F.col("transaction_type") == F.lit(outflow))
    per_customer = outgoing.groupBy("customer_id", "currency").agg(
        F.count(F.lit(1)).alias("n"))
    countries = clean_customers.filter(F.col("customer_id").isNotNull()).select(
        "customer_id", "country")
    per_country = per_customer.join(countries, "customer_id", "left").groupBy(
        "country", "currency").agg(F.sum("n").alias("transaction_count"))
    w = Window.partitionBy("country")
    return per_country.withColumn(
        "share", F.col("transaction_count") / F.sum("transaction_count").over(w))


def first_activity(transactions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct (customer, month) activity and each customer's first month."""
    dated = transactions.filter(F.col("customer_id").isNotNull()
                                & F.col("transaction_date").isNotNull())
    active = dated.select("customer_id",
                          month_label(F.col("transaction_date")).alias("month")
                          ).distinct()
    first = active.groupBy("customer_id").agg(F.min("month").alias("cohort_month"))
    return active, first


def monthly_new_and_active_customers(transactions: DataFrame) -> DataFrame:
    """Per month: customers who transacted, and those doing so for the first time."""
    active, first = first_activity(transactions)
    act = active.groupBy("month").agg(F.count(F.lit(1)).alias("active_customers"))
    new = first.groupBy(F.col("cohort_month").alias("month")).agg(
        F.count(F.lit(1)).alias("new_customers"))
    return act.join(new, "month", "left").select(
        "month", "active_customers",
        F.coalesce(F.col("new_customers"), F.lit(0)).cast("long").alias("new_customers"))


def customer_retention_cohorts(transactions: DataFrame) -> DataFrame:
    """Customers by month of first transaction, counted in each month they transact."""
    active, first = first_activity(transactions)
    joined = active.join(first, "customer_id")
    return joined.groupBy("cohort_month", F.col("month").alias("activity_month")).agg(
        F.count(F.lit(1)).alias("customers")).select(
        "cohort_month", "activity_month",
        months_between_labels(F.col("cohort_month"), F.col("activity_month")).alias(
            "months_since"),
        "customers")


def customer_lifetime_totals(converted: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer: country, counts, net EUR flow and first and last dates."""
    totals = converted.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count("amount_in_eur").alias("converted_count"),
        money_sum(F.col("amount_in_eur")).alias("net_amount_eur"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )
    return lookup(totals, customers, "customer_id", ["country"]).select(
        "customer_id", "country", *totals.columns[1:])


def customer_gap_stats(intervals: DataFrame) -> DataFrame:
    """Per customer: count, mean and maximum of days between consecutive transactions."""
    gaps = intervals.filter(F.col("customer_id").isNotNull()
                            & F.col("valid_to").isNotNull()
                            & F.col("transaction_date").isNotNull()).select(
        "customer_id", F.datediff("valid_to", "transaction_date").alias("gap"))
    return gaps.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("gap_count"),
        F.avg("gap").alias("avg_gap_days"),
        F.max("gap").cast("int").alias("max_gap_days"),
    )


def top_customers_by_volume(converted: DataFrame, customers: DataFrame, k: int = 10
                            ) -> DataFrame:
    """The ``k`` customers with the largest total absolute EUR volume.

    Volumes are aggregated per customer, then Spark's top-k (a bounded heap per
    partition) picks the ``k`` largest; only those ``k`` rows are ranked and looked up.
    """
    volumes = converted.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        money_total(F.abs("amount_in_eur")).alias("total"),
        F.count(F.lit(1)).alias("transaction_count"),
    ).withColumn("volume_eur", total_value(F.col("total"))).filter("volume_eur IS NOT NULL")
    # Doubles of large volumes can be equal where the exact parts are not.
    order = [F.col("volume_eur").desc(), F.col("total.exact").desc(), F.col("customer_id").asc()]
    top = volumes.orderBy(*order).limit(k).select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("volume_rank"),
        "customer_id", "volume_eur", "transaction_count")
    return lookup(top, customers, "customer_id", ["country"]).select(
        "volume_rank", "customer_id", "country", "volume_eur", "transaction_count")


def first_rows(df: DataFrame, n: int = 20, order: str = "transaction_id") -> DataFrame:
    """The ``n`` rows with the smallest ``order`` value, in that order."""
    return df.orderBy(order).limit(n)


def latest_rows(ledger: DataFrame) -> DataFrame:
    """Each customer's current ledger row: the one flagged as last."""
    return ledger.filter(F.col("last_transaction")).select(
        "customer_id", "transaction_id", "transaction_date", "country", "amount_in_eur")


def history_as_of(ledger: DataFrame, day: dt.date) -> DataFrame:
    """For each customer, the ledger row in force on ``day``.

    That is the customer's last row, in (date, id) order, dated on or before
    ``day``.  The pick is a map-side combined max of a struct per customer.
    """
    dated = ledger.filter(F.col("customer_id").isNotNull()
                          & (F.col("transaction_date") <= F.lit(day)))
    pick = F.max(F.struct("transaction_date", "transaction_id", "valid_to",
                          "amount_in_eur")).alias("row")
    return dated.groupBy("customer_id").agg(pick).select(
        "customer_id", "row.transaction_id", "row.transaction_date", "row.valid_to",
        "row.amount_in_eur")


def customer_profile_by_country(clean_customers: DataFrame) -> DataFrame:
    """Per country: clean customers, mean age and gender split."""
    g = F.col("customer_gender")
    known = g.isin("Female", "Male", "Other")
    return clean_customers.groupBy("country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("customer_age").alias("avg_age"),
        F.count(F.when(g == "Female", 1)).alias("female"),
        F.count(F.when(g == "Male", 1)).alias("male"),
        F.count(F.when(g == "Other", 1)).alias("other"),
        F.count(F.when(known.isNull() | ~known, 1)).alias("unknown_gender"),
    )


def late_arrival_summary(raw_transactions: DataFrame) -> DataFrame:
    """Per month of arrival: feed rows on time, late or very late to their booking."""
    delay = delay_micros(F.col("transaction_date"), F.col("ingested_at"))
    hour = 3_600_000_000
    bucket = (F.when(F.col("transaction_date").isNull(), "no_date")
              .when(delay < 0, "before_booking")
              .when(delay <= 48 * hour, "within_2_days")
              .when(delay <= 240 * hour, "2_to_10_days")
              .otherwise("over_10_days"))
    return raw_transactions.groupBy(
        month_label(F.col("ingested_at")).alias("ingest_month"),
        bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("row_count"))


def conversion_coverage_by_currency(transactions: DataFrame) -> DataFrame:
    """Per currency text: clean transactions and how many found a usable rate.

    ``transactions`` carries ``rate`` from ``convert.attach_rates``.
    """
    return transactions.groupBy("currency").agg(
        F.count(F.lit(1)).alias("transaction_count"),
        F.count("rate").alias("converted_count"),
    ).withColumn("share_converted",
                 F.col("converted_count") / F.col("transaction_count"))
