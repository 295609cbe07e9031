"""Convert transaction amounts into one reporting currency.

Rates match on the exact currency text and the transaction's calendar date.  A day
without quotes gives a NULL amount, unless earlier rates are asked for.
The rate table is bounded by days x currencies; it is broadcast after its row
count is checked, and joined by shuffle beyond that bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.functions.money import signed_converted_amount
from fxledger.operators.rates import carried_forward_rates

# Largest rate table that is broadcast: 2 million rows is about a century of
# daily quotes for 50 currencies, some tens of MB.
MAX_BROADCAST_RATE_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int, cache: bool = False) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    With ``cache`` the counted rows are kept in executor memory for the join
    that follows, so the small table is computed once; a lost executor's part
    is recomputed from lineage.
    """
    if cache:
        df = df.persist()
    if df.count() <= max_rows:
        return F.broadcast(df)
    return df


def attach_rates(transactions: DataFrame, rates: DataFrame,
                 date_col: str = "transaction_date", currency_col: str = "currency",
                 checked_broadcast: bool = True, extra: Sequence[str] = ()) -> DataFrame:
    """Left-join each transaction to the rate of its currency on its calendar date.

    ``transactions[date_col]`` must already be a date.  ``rates`` has columns
    effective_date, from_currency, rate and multiplier (see
    ``rates.conversion_rates``).  Adds ``rate``, ``multiplier`` and the
    ``extra`` columns.
    """
    lookup = rates.select(
        F.col("effective_date").alias("__rate_date"),
        F.col("from_currency").alias("__rate_currency"),
        "rate", "multiplier", *extra)
    if checked_broadcast:
        lookup = broadcast_if_small(lookup, MAX_BROADCAST_RATE_ROWS, cache=True)
    cond = ((F.col(currency_col) == F.col("__rate_currency"))
            & (F.col(date_col) == F.col("__rate_date")))
    return transactions.join(lookup, cond, "left").drop("__rate_date", "__rate_currency")


def convert_at_latest_rates(transactions: DataFrame, rates: DataFrame,
                            outflow: str = "out", scale: int = 3) -> DataFrame:
    """As ``convert_amounts``, at the latest rate on or before the transaction's day.

    Adds ``rate``, ``rate_date`` (the day it was quoted for) and ``amount_in_eur``.
    """
    known = broadcast_if_small(carried_forward_rates(rates), MAX_BROADCAST_RATE_ROWS, cache=True)
    last_day = known.agg(F.max("effective_date")).first()[0]
    # Rates reach up to the last quoted day; later transactions look that day up.
    last, day = F.lit(last_day).cast("date"), F.col("transaction_date")
    dated = transactions.withColumn("__day", F.when(day > last, last).otherwise(day))
    joined = attach_rates(dated, known, "__day", checked_broadcast=False, extra=["quote_date"])
    return joined.withColumn("amount_in_eur", signed_converted_amount(
        F.col("multiplier"), F.col("rate"), F.col("amount"), F.col("transaction_type"),
        outflow, scale)).withColumnRenamed("quote_date", "rate_date").drop("multiplier", "__day")


def convert_amounts(transactions: DataFrame, rates: DataFrame, outflow: str = "out",
                    scale: int = 3, checked_broadcast: bool = True) -> DataFrame:
    """Transactions with ``rate`` and signed ``amount_in_eur`` added.

    ``transactions`` needs transaction_date (a date), currency, amount (double)
    and transaction_type.  The converted amount is ``round(rate * amount, 3)``
    computed on exact decimals, negated only for the exact ``outflow`` label.
    """
    joined = attach_rates(transactions, rates, checked_broadcast=checked_broadcast)
    return joined.withColumn(
        "amount_in_eur",
        signed_converted_amount(F.col("multiplier"), F.col("rate"), F.col("amount"),
                                F.col("transaction_type"), outflow, scale),
    ).drop("multiplier")
