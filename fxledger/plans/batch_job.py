"""The whole batch job and the file exports around it.

``run_ledger_job`` reads the three deliveries with declared schemas, cleanses
them, builds the ledger and both reports, and writes every table.  All tables
are written into a staging folder first and published under their final names
only after every write succeeded, so a failing read or step leaves nothing
half-written under a final name.  Row counts are measured while the tables are
written (``DataFrame.observe``), not by extra passes.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from fxledger.operators import rates, reports
from fxledger.operators.ledger import build_ledger
from fxledger.plans.inputs import LedgerInputs, with_clean_tables
from fxledger.plans.reporting import RATE_REPORT_DAYS, RATE_REPORT_START
from fxledger.sources import LEDGER, TRANSACTIONS_RAW, new_run_dir
from fxledger.sources.clustered import read_clustered, write_clustered
from fxledger.sources.writers import (
    list_data_files,
    publish,
    read_delimited,
    read_large_file,
    write_counted,
    write_delimited,
    write_parquet,
)

TABLES = ("customers_clean", "transactions_clean", "exchange_rates_clean", "ledger",
          "monthly_country_summary", "rate_evolution")


@dataclass
class JobResult:
    """Where the job wrote its tables and the row counts per stage."""

    output: str
    stage_counts: list[tuple[str, int]]

    def table(self, spark: SparkSession, name: str) -> DataFrame:
        return spark.read.parquet(f"{self.output}/{name}")


def run_ledger_job(spark: SparkSession, folder: str, output: str,
                   rates_from: dt.date = RATE_REPORT_START) -> JobResult:
    """``run_job`` on the Parquet deliveries in ``folder``."""
    return run_job(LedgerInputs(spark, folder), output, rates_from)


def run_job(inputs: LedgerInputs, output: str,
            rates_from: dt.date = RATE_REPORT_START) -> JobResult:
    """Run the batch job on ``inputs``, writing its tables under ``output``.

    The rate report starts at ``rates_from``.  A run that fails leaves the tables of
    earlier runs as they were, and can be repeated.  Tables of an earlier run are
    moved to ``_replaced-<run>`` under ``output``, where they stay until you remove them.
    The caller's session is used and left running; errors propagate with their cause.

    Raw rows are counted in passes of their own.  For Parquet they read only file
    footers, while a count taken inside the first stage of a cleanse would be too high
    after the loss of an executor.
    """
    spark, run = inputs.spark, uuid.uuid4().hex[:12]
    # Of its own for each run, so that nothing a broken run left is in the way.
    staging = f"{output}/_staging-{run}"
    counts: dict[str, int] = {}

    for stage, df in (("customers_raw", inputs.raw_customers),
                      ("transactions_raw", inputs.raw_transactions),
                      ("exchange_rates_raw", inputs.raw_rates)):
        counts[stage] = int(df.count())

    counts["customers_clean"] = write_counted(
        inputs.customers, f"{staging}/customers_clean", "customers_clean")
    counts["transactions_clean"] = write_counted(
        inputs.transactions, f"{staging}/transactions_clean", "transactions_clean")
    counts["exchange_rates_clean"] = write_counted(
        inputs.rates, f"{staging}/exchange_rates_clean", "exchange_rates_clean")

    # Downstream steps read the written clean tables: the lineage is cut there.
    customers = spark.read.parquet(f"{staging}/customers_clean")
    transactions = spark.read.parquet(f"{staging}/transactions_clean")
    clean_rates = spark.read.parquet(f"{staging}/exchange_rates_clean")
    ledger_df = build_ledger(transactions, customers,
                             rates.conversion_rates(clean_rates, "EUR", "GBP"))
    counts["ledger"] = write_counted(ledger_df, f"{staging}/ledger", "ledger")

    ledger = spark.read.parquet(f"{staging}/ledger")
    write_parquet(reports.monthly_country_summary(ledger),
                  f"{staging}/monthly_country_summary")
    write_parquet(rates.rate_evolution(clean_rates, rates_from, RATE_REPORT_DAYS),
                  f"{staging}/rate_evolution")

    order = ["customers_raw", "customers_clean", "transactions_raw", "transactions_clean",
             "exchange_rates_raw", "exchange_rates_clean", "ledger"]
    stage_counts = [(s, counts[s]) for s in order]
    write_parquet(spark.createDataFrame(stage_counts, "stage string, row_count bigint"),
                  f"{staging}/stage_row_counts")
    for name in (*TABLES, "stage_row_counts"):
        publish(spark, f"{staging}/{name}", f"{output}/{name}",
                replaced=f"{output}/_replaced-{run}/{name}")
    result = JobResult(output, stage_counts)
    result.table(spark, "monthly_country_summary").createOrReplaceTempView(
        "monthly_country_summary")
    return result


def ledger_batch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole job into a fresh folder and return the published ledger."""
    result = run_ledger_job(spark, folder, new_run_dir(spark, "ledger_job"))
    return result.table(spark, "ledger")


def stage_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of every stage of the batch job, measured while it writes."""
    result = run_ledger_job(spark, folder, new_run_dir(spark, "ledger_job"))
    return result.table(spark, "stage_row_counts")


def csv_ingest_inferred_schema(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Land the three deliveries as comma-separated files, read back inferring types.

    Returns the three inferred DataFrames by table name.  Inference costs an
    extra pass over each file; production jobs read with declared schemas.
    """
    inputs = LedgerInputs(spark, folder)
    run = new_run_dir(spark, "csv_ingest")
    out = {}
    for name, df in (("customers_raw", inputs.raw_customers),
                     ("transactions_raw", inputs.raw_transactions),
                     ("exchange_rates_raw", inputs.raw_rates)):
        path = f"{run}/{name}"
        write_delimited(df, path, sep=",", single_file=False)
        out[name] = (spark.read.option("header", True).option("inferSchema", True)
                     .option("multiLine", True).option("escape", '"').csv(path))
    return out


def csv_ingest_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """The transaction feed as read back from comma-separated text, types inferred."""
    return csv_ingest_inferred_schema(spark, folder)["transactions_raw"]


def raw_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Land the feed as comma-separated text with a header and read it back.

    NULL and empty text stay apart, embedded separators, quotes and line breaks
    are quoted, blanks at either end are kept and timestamps keep microseconds.
    """
    raw = LedgerInputs(spark, folder).raw_transactions
    path = new_run_dir(spark, "raw_csv")
    write_delimited(raw, path, sep=",", single_file=False)
    return read_delimited(spark, path, TRANSACTIONS_RAW, sep=",")


def export_ledger(spark: SparkSession, ledger: DataFrame, target: str) -> DataFrame:
    """Write ``ledger`` as one pipe-delimited file with a header into ``target``.

    Fails, leaving it unchanged, when ``target`` exists.  Returns the file as
    read back with the ledger schema.
    """
    write_delimited(ledger.select(*LEDGER.fieldNames()), target, sep="|",
                    single_file=True)
    files = list_data_files(spark, target)
    if len(files) != 1:
        raise RuntimeError(f"expected one data file in {target}, found {files}")
    return read_large_file(spark, target, LEDGER, sep="|")


def ledger_delimited_export(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger exported as one pipe-delimited file and read back."""
    ledger = LedgerInputs(spark, folder).ledger
    return export_ledger(spark, ledger, new_run_dir(spark, "ledger_export"))


def write_month_partitioned(ledger: DataFrame, target: str) -> None:
    """Write ``ledger`` as Parquet partitioned by 'yyyy-MM' transaction month.

    Rewriting replaces the whole table.  NULL dates go to Spark's NULL
    partition (``month=__HIVE_DEFAULT_PARTITION__``), which reads back as NULL.
    """
    with_month = ledger.withColumn("month", F.date_format("transaction_date", "yyyy-MM"))
    # Rebalance clusters rows by month so that each task writes few files, while
    # adaptive execution splits a month too large for one task and merges small
    # ones.
    (with_month.hint("rebalance", "month").write.mode("overwrite")
     .option("partitionOverwriteMode", "static").partitionBy("month").parquet(target))


def read_month_partitioned(spark: SparkSession, target: str) -> DataFrame:
    """A month-partitioned ledger table read back with its declared columns."""
    schema = StructType(LEDGER.fields + [StructField("month", StringType(), True)])
    return spark.read.schema(schema).parquet(target).select(*schema.fieldNames())


def ledger_month_partitioned_write(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger written as a month-partitioned table and read back."""
    ledger = LedgerInputs(spark, folder).ledger
    target = new_run_dir(spark, "ledger_by_month")
    write_month_partitioned(ledger, target)
    return read_month_partitioned(spark, target)


def ledger_clustered_table(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger stored for quick lookups of a customer or a day, with each row's file."""
    run = new_run_dir(spark, "ledger_clustered")
    write_parquet(LedgerInputs(spark, folder).ledger, f"{run}/ledger")
    write_clustered(spark.read.parquet(f"{run}/ledger"), f"{run}/clustered")
    return read_clustered(spark, f"{run}/clustered")


# Rule SQL (DuckDB) of the jobs above, over the raw tables as views.
LEDGER_BATCH_JOB_SQL = with_clean_tables("SELECT * FROM ledger")
STAGE_ROW_COUNTS_SQL = with_clean_tables(
    "SELECT 'customers_raw' AS stage, count(*) AS row_count FROM customers_raw "
    "UNION ALL SELECT 'customers_clean', count(*) FROM clean_customers "
    "UNION ALL SELECT 'transactions_raw', count(*) FROM transactions_raw "
    "UNION ALL SELECT 'transactions_clean', count(*) FROM clean_transactions "
    "UNION ALL SELECT 'exchange_rates_raw', count(*) FROM exchange_rates_raw "
    "UNION ALL SELECT 'exchange_rates_clean', count(*) FROM clean_rates "
    "UNION ALL SELECT 'ledger', count(*) FROM ledger")
RAW_CSV_ROUNDTRIP_SQL = "SELECT * FROM transactions_raw"
LEDGER_DELIMITED_EXPORT_SQL = LEDGER_BATCH_JOB_SQL
LEDGER_MONTH_PARTITIONED_WRITE_SQL = with_clean_tables(
    "SELECT *, strftime(transaction_date, '%Y-%m') AS month FROM ledger")
