"""Transactions at which an account is far busier than it usually is."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.functions.aggregates import MONEY_DECIMAL
from fxledger.functions.calendar import delay_micros
from fxledger.operators.blocks import running_totals

HOUR = 3_600_000_000  # in microseconds
EPOCH = "1970-01-01 00:00:00"


def velocity_alerts(converted: DataFrame, recent_hours: int = 24, usual_days: int = 30,
                    at_least: int = 3, factor: int = 5) -> DataFrame:
    """Transactions whose customer made many in the last hours, and few in the days before.

    ``converted`` has the full ``booked_at`` time beside ``amount_in_eur``.  A transaction is
    listed if its customer made ``at_least`` so many in the ``recent_hours`` up to it, and
    more than ``factor`` times the daily mean of the ``usual_days`` before those.

    Each transaction enters the recent count at its time, moves on to the usual count when
    the hours are over and leaves that after the days.  Running totals of these steps give
    both counts at any time, so the work does not depend on how many lie in a window.
    """
    known = converted.filter("customer_id IS NOT NULL AND booked_at IS NOT NULL")
    amount = F.abs("amount_in_eur")
    exact = amount.try_cast(MONEY_DECIMAL)
    at_once = known.groupBy("customer_id", "booked_at").agg(
        F.count("*").alias("recent_count"), F.count("amount_in_eur").alias("converted"),
        F.sum((exact * 1000).cast("decimal(38,0)")).alias("thousandths"),
        F.count(F.when(exact.isNull(), amount)).alias("large_count"),
        F.sum(F.when(exact.isNull(), amount)).alias("large"))
    recent = ["recent_count", "converted", "thousandths", "large_count", "large"]
    none = F.lit(0).cast("long")
    time = delay_micros(F.lit(EPOCH).cast("timestamp_ntz"), F.col("booked_at"))
    leave = [F.struct((time + recent_hours * HOUR).alias("at"), *[(-F.col(c)).alias(c) for c in recent],
                      F.col("recent_count").alias("usual_count"), F.lit(False).alias("real")),
             F.struct((time + (recent_hours + 24 * usual_days) * HOUR).alias("at"),
                      *[F.lit(0).cast(at_once.schema[c].dataType).alias(c) for c in recent],
                      (-F.col("recent_count")).alias("usual_count"), F.lit(False).alias("real"))]
    enter = F.struct(time.alias("at"), *recent, none.alias("usual_count"),
                     F.lit(True).alias("real"))
    steps = at_once.select("customer_id", "booked_at",
                           F.explode(F.array(enter, *leave)).alias("step")).select(
        "customer_id", "booked_at", "step.*")
    counts = running_totals(steps, ["customer_id"], ["at"], [*recent, "usual_count"])
    busy = counts.filter(
        F.col("real") & (F.col("recent_count") >= at_least)
        & (F.col("recent_count") * usual_days > factor * F.col("usual_count")))
    volume = (F.col("thousandths").cast("double") / 1000
              + F.when(F.col("large_count") > 0, F.col("large")).otherwise(0.0))
    busy = busy.select(
        F.col("customer_id").alias("__customer"), F.col("booked_at").alias("__at"),
        "recent_count", "usual_count",
        F.when(F.col("converted") > 0, volume).alias("recent_volume_eur"))
    same = (F.col("customer_id") == F.col("__customer")) & (F.col("booked_at") == F.col("__at"))
    return known.join(busy, same).select(
        "transaction_id", "customer_id", F.col("booked_at").alias("transaction_date"),
        "recent_count", "usual_count", "recent_volume_eur")
