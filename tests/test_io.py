"""Delimited text, partitioned tables, the batch job and its failure modes.

The rows below are made up for the tests; some deliberately hold separators,
quotes, line breaks and blanks to exercise quoting.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fxledger.plans import batch_job
from fxledger.plans.inputs import DelimitedInputs, LedgerInputs
from fxledger.sources import LEDGER, TRANSACTIONS_RAW, read_transactions, writers
from fxledger.sources.writers import read_delimited, read_large_file, write_delimited
from tests.compare import diff, spark_rows

TS = dt.datetime(2024, 1, 2, 3, 4, 5, 123456)
ODD_TEXTS = ["plain", "", None, "a,b", 'say "hi"', "line\nbreak", "  padded  ", "Ñandú|x",
             "back\\slash", "\0"]


def odd_feed(spark):
    rows = [(i, i, TS, "in", "EUR", t, t, TS) for i, t in enumerate(ODD_TEXTS)]
    return spark.createDataFrame(rows, TRANSACTIONS_RAW)


@pytest.mark.parametrize("sep", [",", "|"])
def test_delimited_round_trip_is_lossless(spark, scratch, sep):
    df = odd_feed(spark)
    path = os.path.join(scratch, "out")
    write_delimited(df, path, sep=sep)
    back = read_delimited(spark, path, TRANSACTIONS_RAW, sep=sep)
    assert not diff(spark_rows(back), spark_rows(df))
    assert [r for r in back.collect() if r["transaction_id"] == 2][0]["amount"] is None
    assert [r for r in back.collect() if r["transaction_id"] == 1][0]["amount"] == ""


def test_a_large_file_is_read_by_many_tasks(spark, data_dir, scratch):
    raw, path = read_transactions(spark, f"{data_dir}/sf0.01"), f"{scratch}/feed"
    write_delimited(raw, path, sep=",")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "512k")
    try:
        whole = read_delimited(spark, path, TRANSACTIONS_RAW, ",")
        parts = read_delimited(spark, path, TRANSACTIONS_RAW, ",", line_breaks=False)
        assert whole.rdd.getNumPartitions() == 1 and parts.rdd.getNumPartitions() > 4
        assert parts.exceptAll(raw).isEmpty() and parts.count() == raw.count()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_unannounced_line_breaks_are_an_error(spark, scratch):
    write_delimited(odd_feed(spark), f"{scratch}/feed")  # holds values with line breaks
    with pytest.raises(Exception, match="(?i)malformed"):
        read_delimited(spark, f"{scratch}/feed", TRANSACTIONS_RAW, line_breaks=False).collect()


def test_part_files_of_text_have_a_bounded_number_of_rows(spark, scratch, monkeypatch):
    monkeypatch.setattr(writers, "ROWS_PER_TEXT_FILE", 10)
    target = os.path.join(scratch, "parts")
    write_delimited(spark.range(35).coalesce(1), target, single_file=False)
    assert len([f for f in os.listdir(target) if f.endswith(".csv")]) == 4
    assert read_delimited(spark, target, "id long").count() == 35


def test_delimited_write_refuses_an_existing_target(spark, scratch):
    path = os.path.join(scratch, "out")
    write_delimited(odd_feed(spark), path)
    before = sorted(os.listdir(path))
    with pytest.raises(Exception):
        write_delimited(odd_feed(spark), path)
    assert sorted(os.listdir(path)) == before


def _ledger_rows(spark):
    d = dt.date(2024, 1, 1)
    return spark.createDataFrame(
        [(1, d, 5, "Côte d'Ivoire", -1.5, None, d, False),
         (2, d, 5, "A|B", 2.0, d, None, True),
         (3, None, None, None, None, None, None, True)], LEDGER)


def test_ledger_export_writes_one_pipe_file(spark, scratch):
    target = os.path.join(scratch, "export")
    back = batch_job.export_ledger(spark, _ledger_rows(spark), target)
    files = [f for f in os.listdir(target) if not f.startswith(("_", "."))]
    assert len(files) == 1
    with open(os.path.join(target, files[0]), encoding="utf-8") as fh:
        assert fh.readline().strip() == "|".join(LEDGER.fieldNames())
    assert not diff(spark_rows(back), spark_rows(_ledger_rows(spark)))
    with pytest.raises(Exception):
        batch_job.export_ledger(spark, _ledger_rows(spark), target)


@pytest.mark.parametrize("part_bytes", ["61b", "400b", "64k"])
def test_values_with_line_breaks_are_read_in_parts(spark, scratch, part_bytes):
    """Made-up names; parts end inside values, and some values are longer than a part."""
    names = ["plain", "two\nlines", 'a "quoted"\n\nname', "\n", '"\n"', "", None, "a|b",
             "carriage\rreturn", "x" * 300, "long\n" * 40, '"', "  blanks  ", '\n"|"\n']
    day = dt.date(2024, 1, 1)
    rows = spark.createDataFrame(
        [(i, day, i % 7, names[i * i % 31 % len(names)], i / 4, None, day, i % 2 == 0)
         for i in range(200)], LEDGER).repartition(5)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    target = f"{scratch}/export"
    write_delimited(rows, target)
    spark.conf.set("spark.sql.files.maxPartitionBytes", part_bytes)
    try:
        back = read_large_file(spark, target, LEDGER)
        assert not diff(spark_rows(back), spark_rows(rows))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


class JoiningStore:
    """Stands for a store that joins files itself, and like HDFS refuses empty ones."""

    def __init__(self, fs):
        self.fs = fs

    def __getattr__(self, name):
        return getattr(self.fs, name)

    def getUri(self):
        return self

    def getScheme(self):
        return "joining"

    def concat(self, whole, parts):
        texts = []
        for part in (whole, *parts):
            with open(part.toUri().getPath(), "rb") as file:
                texts.append(file.read())
            self.fs.delete(part, False)
        assert all(texts)
        with open(whole.toUri().getPath(), "wb") as file:
            file.write(b"".join(texts))


@pytest.mark.parametrize("rows", [0, 3, 35])
@pytest.mark.parametrize("joining", [True, False])
def test_parts_are_joined_into_one_file(spark, scratch, monkeypatch, rows, joining):
    store_of = writers._store_of
    if joining:
        monkeypatch.setattr(writers, "_joins_files", lambda *_: True)
        monkeypatch.setattr(writers, "_store_of", lambda *a: (
            JoiningStore(store_of(*a)[0]), store_of(*a)[1]))
    written = []
    write_text = writers._write_text
    monkeypatch.setattr(writers, "_write_text", lambda df, *a, **k: (
        written.append(df.rdd.getNumPartitions()), write_text(df, *a, **k)))
    target = f"{scratch}/new/folder"
    numbers = spark.range(0, rows, numPartitions=8)
    write_delimited(numbers, target)
    assert written[-1] == numbers.rdd.getNumPartitions()  # no task gathers all rows
    names = [n for n in os.listdir(target) if not n.startswith(("_", "."))]
    assert len(names) == 1 and os.listdir(f"{scratch}/new") == ["folder"]
    with open(f"{target}/{names[0]}", encoding="utf-8") as file:
        assert file.read().split() == ["id", *map(str, range(rows))]
    assert read_delimited(spark, target, "id long").count() == rows


def test_a_single_file_is_read_by_many_tasks(spark, data_dir, scratch):
    ledger = LedgerInputs(spark, f"{data_dir}/sf0.01").ledger.repartition(6).cache()

    def rows_of_largest_task(df):
        return max(r[0] for r in df.groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"))
                   .select("n").collect())

    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256k")
    try:
        back = batch_job.export_ledger(spark, ledger, f"{scratch}/export")
        assert rows_of_largest_task(back) < ledger.count() / 3
        assert not diff(spark_rows(back), spark_rows(ledger))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_month_partitioned_write_replaces_and_prunes(spark, scratch):
    target = os.path.join(scratch, "by_month")
    batch_job.write_month_partitioned(_ledger_rows(spark), target)
    batch_job.write_month_partitioned(_ledger_rows(spark), target)
    back = batch_job.read_month_partitioned(spark, target)
    assert back.count() == 3
    jan = back.filter(F.col("month") == "2024-01")
    assert sorted(r["transaction_id"] for r in jan.collect()) == [1, 2]
    assert back.filter(F.col("month").isNull()).count() == 1


def test_batch_job_publishes_every_table(spark, data_dir, scratch):
    out = os.path.join(scratch, "job")
    result = batch_job.run_ledger_job(spark, f"{data_dir}/sf0.001", out)
    for name in batch_job.TABLES + ("stage_row_counts",):
        assert os.path.isdir(os.path.join(out, name))
    counts = dict(result.stage_counts)
    assert counts["transactions_clean"] == counts["ledger"]
    assert counts["customers_clean"] <= counts["customers_raw"]
    assert spark.table("monthly_country_summary").count() > 0


def test_batch_job_on_text_files_can_run_again(spark, data_dir, scratch):
    """Columns in another order; then a bad delivery, which must leave the tables alone."""
    inputs = LedgerInputs(spark, f"{data_dir}/sf0.001")
    paths = [os.path.join(scratch, name) for name in ("customers", "transactions", "rates")]
    for path, raw in zip(paths, (inputs.raw_customers, inputs.raw_transactions,
                                 inputs.raw_rates)):
        write_delimited(raw.select(*reversed(raw.columns)), path, sep=",", single_file=False)
    out, want = os.path.join(scratch, "job"), spark_rows(inputs.ledger)
    for _ in range(2):
        result = batch_job.run_job(DelimitedInputs(spark, *paths), out, dt.date(2024, 2, 20))
        assert not diff(spark_rows(result.table(spark, "ledger")), want)
    days = result.table(spark, "rate_evolution").agg(F.min("effective_date"),
                                                     F.max("effective_date")).first()
    assert dt.date(2024, 2, 20) <= days[0] and days[1] <= dt.date(2024, 3, 6)
    bad = os.path.join(scratch, "bad")
    write_delimited(inputs.raw_rates.drop("rate"), bad, sep=",")
    with pytest.raises(ValueError, match="no column rate"):
        batch_job.run_job(DelimitedInputs(spark, *paths[:2], bad), out)
    assert not diff(spark_rows(result.table(spark, "ledger")), want)


def test_missing_input_raises_and_leaves_session_usable(spark, scratch):
    out = os.path.join(scratch, "job")
    with pytest.raises(Exception):
        batch_job.run_ledger_job(spark, os.path.join(scratch, "nowhere"), out)
    assert not os.path.exists(os.path.join(out, "ledger"))
    assert spark.range(3).count() == 3


def test_quarantine_and_accepted_rows_cover_the_feed(spark, data_dir, scratch):
    from fxledger.plans.checks import quarantine_feed
    from fxledger.plans.inputs import LedgerInputs

    raw = LedgerInputs(spark, f"{data_dir}/sf0.001").raw_transactions
    bad, good = quarantine_feed(spark, raw, os.path.join(scratch, "q"))
    assert bad.count() + good.count() == raw.count()
    assert good.columns == raw.columns
    assert bad.filter(F.col("reason").isNull()).count() == 0


def test_csv_ingest_infers_types(spark, data_dir):
    frames = batch_job.csv_ingest_inferred_schema(spark, f"{data_dir}/sf0.001")
    assert set(frames) == {"customers_raw", "transactions_raw", "exchange_rates_raw"}
    types = dict(frames["customers_raw"].dtypes)
    assert types["customer_age"] == "int" and types["country"] == "string"
    assert dict(frames["transactions_raw"].dtypes)["transaction_id"] == "bigint"
    assert frames["transactions_raw"].count() == spark.read.parquet(
        f"{data_dir}/sf0.001/transactions_raw.parquet").count()
