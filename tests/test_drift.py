"""Drift between made-up monthly deliveries."""

from pyspark.sql import functions as F

from fxledger.operators.drift import delivery_drift
from fxledger.sources import TRANSACTIONS_RAW


def _deliveries(spark, shift):
    """Three alike months of 4,000 rows and a gap; ``shift`` changes the last one."""
    month = F.element_at(F.array(*map(F.lit, ["2023-01-15", "2023-02-15", "2023-05-15"])),
                         (F.col("id") % 3 + 1).cast("int"))
    late = F.when(month == "2023-05-15", shift).otherwise(0)
    rows = spark.range(12_000).select(
        F.col("id").alias("transaction_id"), F.col("id").alias("customer_id"),
        (month.cast("timestamp_ntz") - F.make_dt_interval(F.pmod(F.xxhash64("id"), F.lit(5)).cast("int")))
        .alias("transaction_date"), F.lit("out").alias("transaction_type"),
        F.when(F.rand(3) < 0.1 + late, None).otherwise("EUR").alias("currency"),
        F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1000)).cast("string").alias("amount"),
        F.lit(None).cast("string").alias("description"),
        month.cast("timestamp_ntz").alias("ingested_at"))
    return rows.select(*TRANSACTIONS_RAW.fieldNames())


def test_alike_months_are_quiet_and_a_shift_is_flagged(spark):
    quiet = delivery_drift(_deliveries(spark, 0)).collect()
    assert len(quiet) == 8 and not any(r.drifted for r in quiet)
    assert {r.delivery_month for r in quiet} == {"2023-02", "2023-05"}
    assert {r.distance for r in quiet if r.measure == "transaction_type"} == {0.0}
    shifted = delivery_drift(_deliveries(spark, 0.2)).collect()
    assert [(r.delivery_month, r.measure) for r in shifted if r.drifted] == [("2023-05", "currency")]
    assert abs(next(r.distance for r in shifted if r.drifted) - 0.2) < 0.03


def test_one_month_has_nothing_to_compare(spark):
    raw = _deliveries(spark, 0)
    assert delivery_drift(raw.filter("ingested_at < '2023-02-01'")).count() == 0
    assert delivery_drift(raw.limit(0)).count() == 0
