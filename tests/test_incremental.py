"""Merging a feed batch gives what cleansing everything at once gives.

The feed of the smallest delivery is split by arrival time here, so that the
merge functions have a stored table and a new batch to work on.
"""

import os

import pytest
from pyspark.sql import functions as F

from fxledger.operators import cleanse
from fxledger.operators.ledger import build_ledger
from fxledger.plans import incremental
from fxledger.plans.inputs import LedgerInputs
from fxledger.sources.versioned import append_version, compact, read_latest
from tests import feeds
from tests.compare import diff, spark_rows

SPLIT = "2023-01-01 00:00:00"


@pytest.fixture
def parts(spark, data_dir):
    inputs = LedgerInputs(spark, f"{data_dir}/sf0.001")
    early = F.col("ingested_at") < F.lit(SPLIT).cast("timestamp_ntz")
    raw = inputs.raw_transactions
    return inputs, raw.filter(early), raw.filter(~early)


def _files(path):
    out = {}
    for root, _, names in os.walk(path):
        for n in names:
            if n.endswith(".parquet"):
                p = os.path.join(root, n)
                out[p] = os.path.getmtime(p)
    return out


@pytest.fixture
def stored(spark, parts, scratch):
    """Clean transactions and ledger of the first load."""
    inputs, first, _ = parts
    clean, ledger = os.path.join(scratch, "clean"), os.path.join(scratch, "ledger")
    incremental.merge_clean_transactions(spark, clean, first)
    append_version(build_ledger(incremental.read_clean_transactions(spark, clean),
                                inputs.customers, inputs.conversion_rates), ledger)
    return ledger, clean


def test_merge_equals_full_cleanse_and_is_idempotent(spark, parts, stored):
    inputs, _, batch = parts
    _, table = stored
    before = _files(table)
    for _ in range(2):
        incremental.merge_clean_transactions(spark, table, batch)
        got = spark_rows(incremental.read_clean_transactions(spark, table))
        assert not diff(got, spark_rows(inputs.transactions))
    after = _files(table)
    assert all(after[path] == time for path, time in before.items()), "stored files stay"


def test_refresh_equals_full_ledger_and_returns_the_changes(spark, parts, stored):
    inputs, _, batch = parts
    ledger, clean = stored
    old = incremental.read_ledger(spark, ledger).toPandas().set_index("transaction_id")
    changes = incremental.refresh_ledger(spark, ledger, clean, batch, inputs.customers,
                                         inputs.conversion_rates)
    assert not diff(spark_rows(incremental.read_ledger(spark, ledger)),
                    spark_rows(inputs.ledger))
    kinds = {r["transaction_id"]: r["change_type"] for r in changes.collect()}
    assert {i for i, kind in kinds.items() if kind == "update"} == set(kinds) & set(old.index)
    assert 0 < len(kinds) < inputs.ledger.count()
    again = incremental.refresh_ledger(spark, ledger, clean, batch, inputs.customers,
                                       inputs.conversion_rates)
    assert again.count() == 0


def test_refresh_can_be_repeated_after_it_broke_off(spark, parts, stored, monkeypatch):
    """A transaction that moved to another customer must not stay with the first."""
    inputs, first, _ = parts
    ledger, clean = stored
    moved = first.limit(1).withColumn("customer_id", F.lit(12345678).cast("long")).withColumn(
        "transaction_date", F.lit("2018-06-01").cast("timestamp_ntz"))
    args = (spark, ledger, clean, moved, inputs.customers, inputs.conversion_rates)
    with monkeypatch.context() as broken:
        broken.setattr(incremental, "build_ledger", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incremental.refresh_ledger(*args)
    incremental.refresh_ledger(*args)
    want = build_ledger(cleanse.clean_transactions(first.unionByName(moved)), inputs.customers,
                        inputs.conversion_rates)
    assert not diff(spark_rows(incremental.read_ledger(spark, ledger)), spark_rows(want))


def test_an_empty_first_load_can_be_refreshed(spark, parts, scratch):
    inputs, first, batch = parts
    clean, ledger = os.path.join(scratch, "clean"), os.path.join(scratch, "ledger")
    incremental.merge_clean_transactions(spark, clean, first.limit(0))
    append_version(build_ledger(incremental.read_clean_transactions(spark, clean),
                                inputs.customers, inputs.conversion_rates), ledger)
    incremental.refresh_ledger(spark, ledger, clean, batch, inputs.customers,
                               inputs.conversion_rates)
    want = build_ledger(cleanse.clean_transactions(batch), inputs.customers,
                        inputs.conversion_rates)
    assert not diff(spark_rows(incremental.read_ledger(spark, ledger)), spark_rows(want))


def test_compacting_keeps_the_rows_that_count(spark, scratch):
    rows = "id long, value string"
    table, target = os.path.join(scratch, "t"), os.path.join(scratch, "compact")
    append_version(spark.createDataFrame([(1, "a"), (2, "b"), (None, "c")], rows), table)
    newer = spark.createDataFrame([(2, "d"), (None, None)], rows)
    append_version(newer, table)
    compact(spark, table, newer.schema, ["id"], target)
    got = read_latest(spark, target, newer.schema, ["id"])
    assert {tuple(r) for r in got.collect()} == {(1, "a"), (2, "d"), (None, None)}


def test_ledger_inputs_do_not_need_the_whole_rows(spark, scratch):
    table = f"{scratch}/clean"
    raw = feeds.transactions(spark)
    incremental.merge_clean_transactions(spark, table, raw.filter("transaction_id % 3 > 0"))
    incremental.merge_clean_transactions(spark, table, raw.filter("transaction_id % 3 < 2"))
    columns = incremental.LEDGER_INPUTS
    got = incremental.read_clean_transactions(spark, table, columns)
    want = incremental.read_clean_transactions(spark, table).select(*columns)
    assert got.columns == columns
    assert not diff(spark_rows(got), spark_rows(want))
