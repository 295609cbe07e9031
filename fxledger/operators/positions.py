"""Month by month: the value of currency positions, and how reported totals changed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxledger.functions.aggregates import (
    OWN_CURRENCY_DECIMAL,
    money_total,
    sum_totals,
    total_value,
)
from fxledger.functions.calendar import month_label
from fxledger.operators.convert import convert_amounts
from fxledger.operators.known import preferred_versions
from fxledger.operators.rates import quote_pairs


def _months(first: Column, last: Column) -> Column:
    """The first days of the months from ``first`` to ``last``, one row each."""
    return F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH")))


def month_end_revaluation(converted: DataFrame, clean_rates: DataFrame, outflow: str = "out",
                          target: str = "EUR", base: str = "GBP") -> DataFrame:
    """Each currency's position at the end of each month, at the latest rate by then.

    ``converted`` are clean transactions converted at unrounded rates; those without a
    converted amount take no part.  Rows are summed per currency and month first, so
    everything that follows is bounded by the calendar.
    """
    booked = converted.filter(F.col("amount_in_eur").isNotNull())
    amount = F.col("amount")
    moved = booked.groupBy("currency", F.trunc("transaction_date", "MM").alias("month")).agg(
        money_total(F.when(F.col("transaction_type") == F.lit(outflow), -amount)
                    .otherwise(amount), OWN_CURRENCY_DECIMAL).alias("position"),
        money_total(F.col("amount_in_eur")).alias("booked")).checkpoint()
    last_month = F.lit(moved.agg(F.max("month")).first()[0]).cast("date")

    by_month = Window.partitionBy("currency").orderBy("month")
    until_next = F.coalesce(F.add_months(F.lead("month").over(by_month), -1), last_month)
    held = moved.select(
        "currency", "month", until_next.alias("until"),
        sum_totals(F.col("position"), by_month).alias("position"),
        sum_totals(F.col("booked"), by_month).alias("booked"), F.lit(None).alias("quote"))
    held = held.withColumn("month", _months(F.col("month"), F.col("until"))).drop("until")

    usable = quote_pairs(clean_rates, target, base).filter("target_quote > 0 AND source_quote > 0")
    quotes = usable.groupBy(F.col("from_currency").alias("currency"),
                            F.trunc("effective_date", "MM").alias("month")).agg(
        F.max(F.struct("effective_date", "target_quote", "source_quote")).alias("quote"))
    # The default frame of an ordered window takes in all rows of the same month.
    latest = F.last("quote", ignorenulls=True).over(by_month)
    valued = held.withColumn("quote", F.col("quote").cast(quotes.schema["quote"].dataType)
                             ).unionByName(quotes, allowMissingColumns=True).withColumn(
        "quote", latest).filter(F.col("booked").isNotNull())
    rate = F.col("quote.target_quote") / F.col("quote.source_quote")
    result = valued.select(
        month_label(F.col("month")).alias("month"), "currency",
        total_value(F.col("position")).alias("position"),
        total_value(F.col("booked")).alias("booked_eur"),
        F.col("quote.effective_date").alias("rate_date"), rate.alias("month_end_rate"))
    return result.withColumn("value_eur", F.col("position") * F.col("month_end_rate")).withColumn(
        "gain_eur", F.round(F.col("value_eur") - F.col("booked_eur"), 2))


def monthly_total_restatements(raw_transactions: DataFrame, rates: DataFrame) -> DataFrame:
    """Each month's total as it stood at the end of every month of arrival.

    A transaction counts with the version that cleansing prefers among those that have
    arrived.  Only a change of that version matters: it takes the old amount out of its
    month and puts the new one in.  Totals are running sums of such changes, so each row
    is read once and not once for every month of arrival.
    """
    arrived = F.trunc("ingested_at", "MM")
    entries = preferred_versions(raw_transactions, arrived).select("arrived", F.explode(F.array_compact(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("best").alias("row")),
        F.when(F.col("old").isNotNull(),
               F.struct(F.lit(-1).alias("sign"), F.col("old").alias("row")))))).alias("entry"))
    dated = entries.select(
        "arrived", "entry.sign", F.to_date("entry.row.transaction_date").alias("transaction_date"),
        *[f"entry.row.{c}" for c in ("transaction_type", "currency", "amount")])

    sign, amount = F.col("sign"), F.col("amount_in_eur")
    changes = convert_amounts(dated, rates).groupBy(
        "arrived", F.trunc("transaction_date", "MM").alias("month")).agg(
        F.sum(sign).alias("count"), F.sum(F.when(amount.isNotNull(), sign)).alias("converted"),
        money_total(F.when(sign > 0, amount).otherwise(-amount)).alias("change"))

    last_arrival = F.lit(raw_transactions.agg(F.max(arrived)).first()[0]).cast("date")
    by_arrival = Window.partitionBy("month").orderBy("arrived")
    until_next = F.coalesce(F.add_months(F.lead("arrived").over(by_arrival), -1), last_arrival)
    standing = changes.select(
        "month", "arrived", "change", until_next.alias("until"),
        *[F.sum(c).over(by_arrival).alias(f"all_{c}") for c in ("count", "converted")],
        sum_totals(F.col("change"), by_arrival).alias("all_change"))
    reported = standing.filter("all_count > 0").withColumn(
        "reported", _months(F.col("arrived"), F.col("until")))
    first = F.col("reported") == F.col("arrived")
    return reported.select(
        month_label(F.col("reported")).alias("reported_month"),
        month_label(F.col("month")).alias("month"),
        F.col("all_count").alias("transaction_count"),
        F.when(F.col("all_converted") > 0, total_value(F.col("all_change"))).alias(
            "total_amount_eur"),
        F.when(first, F.coalesce(total_value(F.col("change")), F.lit(0.0))).otherwise(0.0).alias(
            "change_eur"))
