"""Active customers from stored summaries against counting them, for made-up transactions."""

import datetime as dt
import random

from pyspark.sql import functions as F

from fxledger.operators import cleanse
from fxledger.operators.activity import active_customers, activity_summaries
from fxledger.plans.reporting import active_customers_any_period
from fxledger.sources import read_transactions


def _periods(spark, spans):
    return spark.createDataFrame(spans, "first_day date, last_day date")


def test_few_customers_are_counted_exactly(spark):
    rng = random.Random(5)
    first = dt.date(1969, 11, 1)  # day numbers are negative before 1970
    rows = [(rng.choice([None, *range(15)]), rng.choice([None, *range(90)])) for _ in range(120)]
    table = spark.createDataFrame(
        [(c, None if d is None else dt.datetime.combine(first, dt.time(9)) + dt.timedelta(d))
         for c, d in rows], "customer_id long, transaction_date timestamp_ntz")
    spans = {(a, b) for a in range(0, 95, 3) for b in range(a, 95, 4)}
    days = [(first + dt.timedelta(a), first + dt.timedelta(b)) for a, b in spans]
    got = active_customers(activity_summaries(table), _periods(spark, days)).collect()
    assert {(r[0], r[1]): r[2] for r in got} == {
        (first + dt.timedelta(a), first + dt.timedelta(b)):
        len({c for c, d in rows if c is not None and d is not None and a <= d <= b})
        for a, b in spans}


def test_many_customers_over_decades(spark):
    table = spark.range(200_000).select(
        F.expr("id % 50000").alias("customer_id"),
        F.expr("timestamp_ntz'1990-01-01' + make_dt_interval(cast(id % 12000 AS int))")
        .alias("transaction_date")).checkpoint()
    spans = [(dt.date(1980, 1, 1), dt.date(2030, 1, 1)), (dt.date(1990, 1, 2), dt.date(1999, 5, 5)),
             (dt.date(2001, 3, 1), dt.date(2001, 3, 31)), (dt.date(1970, 1, 1), dt.date(1971, 1, 1))]
    for r in active_customers(activity_summaries(table), _periods(spark, spans)).collect():
        exact = table.filter(F.to_date("transaction_date").between(*r[:2])).select(
            "customer_id").distinct().count()
        assert abs(r.approx_customers - exact) <= exact * 0.05


def test_every_period_of_a_delivery(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = active_customers_any_period(spark, folder).toPandas()
    assert len(got) == 72 * 73 // 2
    seen = cleanse.clean_transactions(read_transactions(spark, folder)).select(
        "customer_id", F.to_date("transaction_date").alias("day")).dropna().toPandas()
    for r in got.sample(150, random_state=1).itertuples():
        exact = seen[(seen.day >= r.first_day) & (seen.day <= r.last_day)].customer_id.nunique()
        assert abs(r.approx_customers - exact) <= exact * 0.05
