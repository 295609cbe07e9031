"""Distinct customers of any period, from stored summaries instead of transactions.

Each day's customers are kept as a sketch, and sketches of neighbouring days are merged into
runs of 2, 4, 8 and more days.  Any period is made up of a few such runs, so a question reads
some tens of sketches however long the period is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Sketches have two to this power registers: an error of about 0.8 %.  Small sets are exact.
SKETCH_POWER = 14
#: The longest run has two to this power days, about eleven years.
LONGEST_RUN = 12


def activity_summaries(transactions: DataFrame) -> DataFrame:
    """One sketch of the active customers for each day, and for each run of days.

    A run of ``level`` l covers the 2^l days from day number ``run`` * 2^l on.  Rows without
    a customer or date are left out.
    """
    days = (transactions.filter("customer_id IS NOT NULL AND transaction_date IS NOT NULL")
            .groupBy(F.unix_date(F.to_date("transaction_date")).alias("day"))
            .agg(F.hll_sketch_agg("customer_id", SKETCH_POWER).alias("customers")))
    levels = F.explode(F.sequence(F.lit(0), F.lit(LONGEST_RUN))).alias("level")
    return (days.select("day", "customers", levels)
            .groupBy("level", F.expr("shiftright(day, level)").alias("run"))
            .agg(F.hll_union_agg("customers").alias("customers")))


def active_customers(summaries: DataFrame, periods: DataFrame) -> DataFrame:
    """``periods`` (``first_day`` to ``last_day``, both included) with ``approx_customers``.

    A customer who is active on many days of a period counts once.  A period without
    transactions has 0.  Equal periods give one row.
    """
    bounds = periods.select(
        "first_day", "last_day", F.unix_date("first_day").alias("begin"),
        (F.unix_date("last_day") + 1).alias("end"),
        F.explode(F.sequence(F.lit(0), F.lit(LONGEST_RUN))).alias("level"))
    # Whole runs inside the period.  Those at an odd edge are not part of a longer run inside.
    inside = bounds.selectExpr("first_day", "last_day", "level",
                               "-shiftright(-begin, level) AS low", "shiftright(end, level) AS high")
    runs = F.expr(f"""CASE WHEN low >= high THEN NULL
                      WHEN level = {LONGEST_RUN} THEN sequence(low, high - 1)
                      ELSE filter(array(if(low & 1 = 1, low, NULL), if(high & 1 = 1, high - 1, NULL)),
                                  run -> run IS NOT NULL) END""")
    parts = inside.select("first_day", "last_day", "level", F.explode_outer(runs).alias("run"))
    merged = F.hll_sketch_estimate(F.hll_union_agg("customers"))
    return (parts.join(summaries, ["level", "run"], "left").groupBy("first_day", "last_day")
            .agg(F.coalesce(merged, F.lit(0)).cast("long").alias("approx_customers")))
