"""Physical plans: no Python evaluation, no Cartesian product, no single-task window."""

import re

import pytest
from pyspark.sql import functions as F

from fxledger.plans import checks, cleansing, reporting
from fxledger.plans.inputs import LedgerInputs
from fxledger.operators import reports

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
             "BroadcastNestedLoopJoin")

JOBS = [cleansing.customer_ledger, cleansing.enrich_transactions_country,
        cleansing.transaction_validity_intervals, reporting.monthly_country_summary,
        reporting.daily_country_net_flow, reporting.monthly_summary_by_demographic,
        reporting.amount_percentiles_by_country, reporting.customer_history_as_of,
        reporting.customer_retention_cohorts, reporting.rate_gaps,
        checks.validation_report, checks.duplicate_transaction_report,
        checks.raw_column_profile]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_is_partitioned_and_jvm_only(spark, data_dir, job):
    plan = _plan(job(spark, f"{data_dir}/sf0.001"))
    for bad in FORBIDDEN:
        assert bad not in plan
    assert "SinglePartition" not in plan


def test_top_k_ranks_only_k_rows_in_one_task(spark, data_dir):
    plan = _plan(reporting.top_customers_by_volume(spark, f"{data_dir}/sf0.001"))
    assert "TakeOrderedAndProject" in plan and "limit=10" in plan


def test_ledger_broadcasts_the_checked_rate_table(spark, data_dir):
    plan = _plan(LedgerInputs(spark, f"{data_dir}/sf0.001").ledger)
    assert "BroadcastHashJoin" in plan


def test_scan_reads_only_needed_columns(spark, data_dir):
    inputs = LedgerInputs(spark, f"{data_dir}/sf0.001")
    plan = _plan(reports.late_arrival_summary(inputs.raw_transactions))
    assert "ReadSchema: struct<transaction_date:timestamp_ntz,ingested_at:timestamp_ntz>" in plan


@pytest.mark.parametrize("report", [
    lambda rows, people: reports.monthly_country_summary(rows, customers=people),
    reports.customer_lifetime_totals, reports.top_customers_by_volume],
    ids=["monthly_country_summary", "customer_lifetime_totals", "top_customers_by_volume"])
def test_rows_of_a_dominant_account_never_meet_in_one_task(spark, report):
    rows = spark.range(1000).select(
        F.col("id").alias("transaction_id"), F.lit(1.5).alias("amount_in_eur"),
        F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(7).alias("customer_id"),
        F.date_add(F.lit("2023-01-01").cast("date"), (F.col("id") % 90).cast("int"))
        .alias("transaction_date"))
    people = spark.createDataFrame([(7, "Chile")], "customer_id long, country string")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        lines = _plan(report(rows, people)).splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    source = next(i for i, line in enumerate(lines) if "Range (0, 1000" in line)
    # Between the rows and their first shuffle, each task adds up what it has.
    first = max(i for i, line in enumerate(lines[:source]) if "Exchange" in line)
    assert any(re.search("Aggregate.*partial_", line) for line in lines[first:source])
