"""Amounts and quotes beyond the exact decimals keep their value.  Worked out by hand."""

from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from fxledger.functions.aggregates import money_sum
from fxledger.functions.money import rounded_ratio, signed_converted_amount
from fxledger.operators import positions, reports
from fxledger.plans.views import monthly_summary_sql


def _converted(spark, rate, amount):
    df = spark.createDataFrame([(rate, amount)], "rate double, amount double")
    return df.select(signed_converted_amount(
        F.col("rate").cast("decimal(14,3)"), F.col("rate"), F.col("amount"), F.lit("out"))
    ).first()[0]


def test_no_parsed_amount_is_lost(spark):
    assert _converted(spark, 1.0, 12345678901.50) == -12345678901.5
    assert _converted(spark, 2.0, 0.123456789) == -0.247
    # Beyond the decimals, the last digit of a double may differ.
    assert _converted(spark, 1.5, 1e25) == pytest.approx(-1.5e25, rel=1e-15)
    assert _converted(spark, 1.005, 100.5) == -101.003  # 101.0025 exactly, half up
    assert _converted(spark, None, 5.0) is None


def test_fine_quotes_are_not_cut(spark):
    df = spark.createDataFrame([(1.2, 0.0000004), (1.2, 0.0), (0.0000004, 1.0)],
                               "a double, b double")
    got = [r[0] for r in df.select(rounded_ratio(F.col("a"), F.col("b"))).collect()]
    assert got == [3000000.0, None, 0.0]


def test_sums_of_large_amounts(spark):
    df = spark.createDataFrame([(1e25,), (1e25,), (0.5,), (None,)], "amount double")
    assert df.select(money_sum(F.col("amount"))).first()[0] == 2e25


@pytest.mark.parametrize("large", [1e16, 1e27, 1e30, 1e300])
def test_reports_leave_no_amount_out(spark, large):
    rows = spark.createDataFrame(
        [(1, 7, "2023-01-05", large), (2, 7, "2023-01-06", 5.0), (3, 8, "2023-02-01", None),
         (4, 8, "2023-03-01", 0.125), (5, 9, "2023-03-01", 0.25)],
        "transaction_id long, customer_id long, day string, amount_in_eur double").select(
        "*", F.to_date("day").alias("transaction_date"), F.lit("EUR").alias("currency"),
        F.lit("in").alias("transaction_type"), F.col("amount_in_eur").alias("amount"))
    people = spark.createDataFrame([(7, "Chile"), (8, "Chile"), (9, "Chile")],
                                   "customer_id long, country string")
    want = {("2023-01", 1, 2, large + 5), ("2023-02", 1, 1, None), ("2023-03", 2, 2, 0.375)}

    def figures(report):
        return {(r.month, r.unique_users, r.transaction_count, r.total_amount_eur)
                for r in report.collect()}

    assert figures(reports.monthly_country_summary(rows, customers=people)) == want
    rows.join(people, "customer_id").createOrReplaceTempView("booked")
    assert figures(monthly_summary_sql(spark, "booked")) == want
    by_currency = reports.monthly_summary_by_currency(rows).filter("month = '2023-01'").first()
    assert by_currency.amount_total == by_currency.total_amount_eur == large + 5
    top = reports.top_customers_by_volume(rows, people, 2).collect()
    assert [(r.customer_id, r.volume_eur) for r in top] == [(7, large + 5), (9, 0.25)]
    quotes = spark.createDataFrame([("GBP", "EUR", "2023-01-31", 1.0)],
                                   "from_currency string, to_currency string, day string, "
                                   "rate double").withColumn("effective_date", F.to_date("day"))
    held = positions.month_end_revaluation(rows, quotes).collect()
    assert [r.position for r in sorted(held, key=lambda r: r.month)] == [
        large + 5, large + 5, float(Decimal(large) + Decimal("5.375"))]
