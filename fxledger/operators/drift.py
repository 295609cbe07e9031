"""How far the values of a delivery have moved from those of the delivery before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fxledger.functions.calendar import delay_micros, month_label
from fxledger.functions.parse import parse_number
from fxledger.operators.blocks import running_totals

#: A distance up to this is never called drift.
TOLERATED = 0.05
#: Chance alone moves a delivery beyond this factor (over the root of its rows) in 1 of 100 cases.
CHANCE_FACTOR = 1.63


def delivery_drift(raw: DataFrame) -> DataFrame:
    """Each month's delivered feed rows against the latest month before that has any.

    For the amount, the delay from booking to arrival, the currency and the transaction type,
    ``distance`` is the largest difference between the two months' shares of rows whose value
    is at most some value.  NULL is below all values; text is ordered by code point.

    Equal values are counted first.  The shares are running sums over those counts, spread
    over tasks along the values, so neither a large month nor a frequent value meets in one.
    """
    month = month_label(F.col("ingested_at"))
    delay = delay_micros(F.col("transaction_date"), F.col("ingested_at"))
    nothing, no_text = F.lit(None).cast("double"), F.lit(None).cast("string")
    measures = [("amount", parse_number(F.col("amount")), no_text),
                ("delay", delay.cast("double"), no_text),
                ("currency", nothing, F.col("currency")),
                ("transaction_type", nothing, F.col("transaction_type"))]
    values = raw.select(month.alias("month"), F.inline(F.array(*[
        F.struct(F.lit(name).alias("measure"), number.alias("number"), text.alias("text"))
        for name, number, text in measures])))
    counts = values.groupBy("month", "measure", "number", "text").agg(F.count("*").alias("n"))

    in_order = Window.orderBy("month")  # one row a month
    months = raw.groupBy(month.alias("month")).agg(F.count("*").alias("row_count")).select(
        "month", "row_count", F.lag("row_count").over(in_order).alias("previous_row_count"),
        F.lead("month").over(in_order).alias("next_month"))
    # Each count serves its own month, and the next one as what went before.
    def side(delivery: str, now: Column, before: Column) -> Column:
        return F.struct(F.col(delivery).alias("delivery_month"), now.alias("now"),
                        before.alias("before"))

    count, zero = F.col("n"), F.lit(0).cast("long")
    sides = counts.join(F.broadcast(months.select("month", "next_month")), "month").select(
        "measure", "number", "text",
        F.inline(F.array(side("month", count, zero), side("next_month", zero, count))))
    compared = months.filter("previous_row_count IS NOT NULL").select(
        F.col("month").alias("delivery_month"), "row_count", "previous_row_count")
    sums = running_totals(sides.filter("delivery_month IS NOT NULL"),
                          ["delivery_month", "measure"], ["number", "text"], ["now", "before"])
    gap = F.abs(F.col("now") / F.col("row_count") - F.col("before") / F.col("previous_row_count"))
    chance = CHANCE_FACTOR * F.sqrt(1 / F.col("row_count") + 1 / F.col("previous_row_count"))
    return (sums.join(F.broadcast(compared), "delivery_month")
            .groupBy("delivery_month", "measure", "row_count", "previous_row_count")
            .agg(F.max(gap).alias("distance"))
            .withColumn("drifted", F.col("distance") > TOLERATED + chance))
