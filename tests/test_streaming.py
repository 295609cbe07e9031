"""Streaming jobs: results over the whole feed, and restarts without loss or repeats.

The feed is split into two files that land one after the other, standing in
for a feed that keeps arriving; a second run of each query resumes from its
checkpoint.
"""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from fxledger.operators import rates
from fxledger.plans import streams as jobs
from fxledger.plans.inputs import LedgerInputs
from fxledger.sources import TRANSACTIONS_RAW
from fxledger.streaming import FeedStreams
from tests import feeds
from tests.compare import diff, spark_rows

SPLIT = "2022-01-01 00:00:00"


@pytest.fixture
def landing(spark, data_dir, scratch):
    raw = LedgerInputs(spark, f"{data_dir}/sf0.001").raw_transactions
    src = os.path.join(scratch, "landing")
    early = F.col("ingested_at") < F.lit(SPLIT).cast("timestamp_ntz")
    return raw, early, src


def _land(df, src, name):
    tmp = src + "-" + name
    df.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    os.makedirs(src, exist_ok=True)
    os.rename(os.path.join(tmp, part), os.path.join(src, f"{name}.parquet"))


def test_first_arrival_survives_a_restart(spark, landing, scratch):
    raw, early, src = landing
    work = os.path.join(scratch, "work")
    _land(raw.filter(early), src, "part1")
    streams = FeedStreams(spark, src, work)
    streams.dedup_first_arrival()
    _land(raw.filter(~early), src, "part2")
    FeedStreams(spark, src, work).dedup_first_arrival()
    got = FeedStreams(spark, src, work).dedup_first_arrival()
    assert got.count() == raw.select("transaction_id").distinct().count()
    from fxledger.operators.dedup import keep_first

    want = keep_first(raw, ["transaction_id"], ["ingested_at"])
    assert not diff(spark_rows(got), spark_rows(want))


@pytest.mark.parametrize("cuts", [[3], [1, 1, 1], [2, 1], [1, 2]])
def test_first_arrival_does_not_depend_on_how_the_feed_is_cut(spark, scratch, cuts):
    at = dt.datetime(2023, 1, 1)
    rows = [(1, 5, at, "in", "EUR", "2", None, at), (1, 5, at, "in", "EUR", "1", None, at),
            (1, 5, at, "in", "EUR", "0", None, at + dt.timedelta(seconds=1))]
    for i, size in enumerate(cuts):
        part, rows = rows[:size], rows[size:]
        _land(spark.createDataFrame(part, TRANSACTIONS_RAW), f"{scratch}/landing", f"part{i}")
        got = FeedStreams(spark, f"{scratch}/landing", f"{scratch}/work").dedup_first_arrival()
    assert [(r.transaction_id, r.amount) for r in got.collect()] == [(1, "1")]


def test_balances_and_totals_count_each_id_once(spark, data_dir, landing, scratch):
    raw, early, src = landing
    inputs = LedgerInputs(spark, f"{data_dir}/sf0.001")
    conv = rates.conversion_rates(inputs.rates, "EUR")
    work = os.path.join(scratch, "work")
    _land(raw.filter(early), src, "part1")
    s = FeedStreams(spark, src, work, rates=conv, customers=inputs.customers)
    s.transaction_ledger()
    s.customer_balances()
    s.monthly_totals()
    _land(raw.filter(~early), src, "part2")
    _land(raw.filter(early), src, "part3")  # the first part delivered again
    s = FeedStreams(spark, src, work, rates=conv, customers=inputs.customers)
    s.transaction_ledger()
    balances = s.customer_balances()
    totals = s.monthly_totals()
    n_ids = raw.select("transaction_id").distinct().count()
    assert totals.agg(F.sum("transaction_count")).first()[0] == n_ids
    assert balances.count() == balances.select("customer_id").distinct().count()
    ledger = spark.read.parquet(s.path("converted_feed"))
    assert ledger.count() == n_ids


def test_late_split_covers_every_row(spark, landing, scratch):
    raw, early, src = landing
    _land(raw, src, "all")
    late, on_time = FeedStreams(spark, src, os.path.join(scratch, "w")).late_arrival_split(3)
    n_late, n_on = spark.read.parquet(late).count(), spark.read.parquet(on_time).count()
    assert n_late + n_on == raw.count()
    assert spark.read.parquet(late).filter(F.col("delay_hours") < 72).count() == 0


def test_closed_daily_windows_are_final(spark, data_dir, landing, scratch):
    raw, early, src = landing
    inputs = LedgerInputs(spark, f"{data_dir}/sf0.001")
    conv = rates.conversion_rates(inputs.rates, "EUR")
    _land(raw, src, "all")
    s = FeedStreams(spark, src, os.path.join(scratch, "w"), rates=conv,
                    customers=inputs.customers)
    s.transaction_ledger()
    current = s.daily_country_windows()
    closed = s.read("daily_windows_closed")
    assert closed.count() > 0
    assert closed.count() == closed.select("window_start", "country").distinct().count()
    cond = [closed["window_start"] == current["window_start"],
            closed["country"].eqNullSafe(current["country"]),
            closed["transaction_count"] == current["transaction_count"]]
    assert closed.join(current, cond, "left_anti").count() == 0


def test_continuous_trigger_keeps_running_until_stopped(spark, landing, scratch):
    raw, early, src = landing
    _land(raw.filter(early), src, "part1")
    s = FeedStreams(spark, src, os.path.join(scratch, "w"), trigger_interval="1 second")
    s.dedup_first_arrival()
    try:
        query = s.queries[0]
        query.processAllAvailable()
        _land(raw.filter(~early), src, "part2")
        query.processAllAvailable()
        assert query.isActive
    finally:
        for q in s.queries:
            q.stop()
    got = s.read("first_arrival")
    assert got.count() == raw.select("transaction_id").distinct().count()


def test_chained_queries_run_side_by_side(spark, data_dir, landing, scratch):
    raw, early, src = landing
    inputs = LedgerInputs(spark, f"{data_dir}/sf0.001")
    conv = rates.conversion_rates(inputs.rates, "EUR")
    _land(raw.filter(early), src, "part1")
    s = FeedStreams(spark, src, os.path.join(scratch, "w"), rates=conv,
                    customers=inputs.customers, trigger_interval="1 second")
    s.transaction_ledger()
    s.customer_balances()
    try:
        ledger_q, balance_q = s.queries
        for q in (ledger_q, balance_q):
            q.processAllAvailable()
        _land(raw.filter(~early), src, "part2")
        for q in (ledger_q, balance_q):
            q.processAllAvailable()
    finally:
        for q in s.queries:
            q.stop()
    balances = s.read("customer_balances")
    ids = raw.filter(F.col("customer_id").isNotNull()).select("transaction_id").distinct()
    assert balances.agg(F.sum("transaction_count")).first()[0] == ids.count()


FEED = ("transaction_id long, customer_id long, transaction_date timestamp_ntz, "
        "transaction_type string, currency string, amount string, description string, "
        "ingested_at timestamp_ntz")


def _row(number, booked, arrived, amount="10.00", currency="EUR"):
    """A made-up feed row."""
    return (number, 1, dt.datetime.fromisoformat(booked), "in", currency, amount, None,
            dt.datetime.fromisoformat(arrived))


def test_a_row_dated_ahead_closes_no_earlier_day(spark, scratch):
    src, work = os.path.join(scratch, "in"), os.path.join(scratch, "w")
    quotes = spark.createDataFrame([(1, "GBP", "EUR", dt.date(2024, 1, 2), 1.2)],
                                   "exchange_rate_id long, from_currency string, "
                                   "to_currency string, effective_date date, rate double")
    people = spark.createDataFrame([(1, "France")], "customer_id long, country string")
    for name, landed in (("a", [_row(1, "2024-01-01", "2024-01-01T10:00"),
                                _row(2, "2024-02-12", "2024-01-01T11:00")]),
                         ("b", [_row(3, "2024-01-02", "2024-01-02T10:00"),
                                _row(4, "2024-01-09", "2024-01-09T10:00")])):
        _land(spark.createDataFrame(landed, FEED), src, name)
        s = FeedStreams(spark, src, work, rates=rates.conversion_rates(quotes, "EUR"),
                        customers=people)
        s.transaction_ledger()
        current = s.daily_country_windows()
    found = {str(r["window_start"]): (r["transaction_count"], r["total_amount_eur"])
             for r in current.collect()}
    assert found == {"2024-01-01": (1, None), "2024-01-02": (1, 10.0), "2024-01-09": (1, None),
                     "2024-02-12": (1, None)}
    closed = [str(r["window_start"]) for r in s.read("daily_windows_closed").collect()]
    assert sorted(closed) == ["2024-01-01", "2024-01-02"]


def test_amounts_follow_quotes_that_land_later(spark, scratch):
    src, quotes_dir = os.path.join(scratch, "in"), os.path.join(scratch, "quotes")
    _land(spark.createDataFrame([_row(1, "2024-01-02", "2024-01-02T10:00", "10", "USD")], FEED),
          src, "a")
    s = FeedStreams(spark, src, os.path.join(scratch, "w"))
    s.dedup_first_arrival()
    assert [r["amount_in_eur"] for r in s.converted_at_landed_rates().collect()] == [None]
    columns = ("exchange_rate_id long, from_currency string, to_currency string, "
               "effective_date string, rate string")
    # Made-up quotes; the second file has one that cleansing prefers, having a lower id.
    for name, landed, want in (("a", [(5, "GBP", "EUR", "2024-01-02", "1.2"),
                                      (6, "GBP", "USD", "2024-01-02", "1.5")], 8.0),
                               ("b", [(4, "GBP", "USD", "2024-01-02", "1.6")], 7.5)):
        _land(spark.createDataFrame(landed, columns), quotes_dir, name)
        s.rate_feed(quotes_dir)
        assert [r["amount_in_eur"] for r in s.converted_at_landed_rates().collect()] == [want]


@pytest.fixture(scope="module")
def in_parts(spark, tmp_path_factory):
    """A delivery whose tables are folders of part files."""
    folder = str(tmp_path_factory.mktemp("delivery"))
    for name, rows in (("transactions_raw", feeds.transactions(spark)),
                       ("customers_raw", feeds.customers(spark)),
                       ("exchange_rates_raw", feeds.quotes(spark))):
        rows.repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_reconciliation_reads_a_feed_in_parts(spark, in_parts):
    jobs.stream_transaction_ledger(spark, in_parts).createOrReplaceTempView("streamed")
    LedgerInputs(spark, in_parts).converted.createOrReplaceTempView("batch")
    values = "transaction_id, customer_id, transaction_date, amount_in_eur"
    differing = spark.sql(f"SELECT {values} FROM batch EXCEPT SELECT {values} FROM streamed")
    got = jobs.batch_stream_reconciliation(spark, in_parts)
    assert got.count() == differing.count()


def test_late_rows_of_a_feed_in_parts(spark, in_parts):
    raw = LedgerInputs(spark, in_parts).raw_transactions
    late = raw.filter("ingested_at > transaction_date + INTERVAL 3 DAYS")
    got = jobs.stream_late_arrival_quarantine(spark, in_parts)
    assert got.count() == late.count() > 0


@pytest.mark.parametrize("job", [jobs.stream_transaction_ledger, jobs.stream_rate_feed])
def test_converted_feed_in_parts(spark, in_parts, job):
    ids = LedgerInputs(spark, in_parts).raw_transactions.select("transaction_id").distinct()
    got = job(spark, in_parts)
    assert got.count() == ids.count()
    assert got.filter("amount_in_eur IS NOT NULL").count() > 0


@pytest.mark.parametrize("job", [jobs.stream_late_arrival_quarantine,
                                 jobs.stream_transaction_ledger])
def test_a_feed_without_files_gives_an_empty_table(spark, in_parts, tmp_path, job):
    for name in ("customers_raw", "exchange_rates_raw"):
        (tmp_path / f"{name}.parquet").symlink_to(f"{in_parts}/{name}.parquet")
    (tmp_path / "transactions_raw.parquet").mkdir()
    got = job(spark, str(tmp_path))
    assert got.columns == job(spark, in_parts).columns
    assert got.isEmpty()
