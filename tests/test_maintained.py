"""The maintained summary equals a full rebuild after every delivery."""

import pytest
from pyspark.sql import functions as F

from fxledger.operators import cleanse, rates, reports
from fxledger.operators.convert import convert_amounts
from fxledger.operators.ledger import dated_transactions
from fxledger.plans import maintained
from fxledger.sources.versioned import append_version, read_latest
from tests import feeds
from tests.compare import diff, spark_rows


def test_equals_a_rebuild_after_every_delivery(spark, scratch, monkeypatch):
    raw = feeds.transactions(spark, size=250, days=40).withColumn(
        "part", F.when(F.col("ingested_at") < "2023-01-20", 0).when(
            F.col("ingested_at") < "2023-02-05", 1).otherwise(2)).checkpoint()
    people = feeds.customers(spark)
    conversion = rates.conversion_rates(cleanse.clean_exchange_rates(feeds.quotes(spark)))
    table = {}
    for part in range(3):
        batch = raw.filter(F.col("part") == part).drop("part")
        if part == 1:  # breaks off before the summary is stored, and is taken again
            store = maintained.append_version
            monkeypatch.setattr(maintained, "append_version", lambda df, path, number: (
                store(df, path, number) if "transactions" in path else 1 / 0))
            with pytest.raises(ZeroDivisionError):
                maintained.take_delivery(spark, scratch, batch, people, conversion)
            monkeypatch.undo()
        changes = maintained.take_delivery(spark, scratch, batch, people, conversion).collect()
        so_far = cleanse.clean_transactions(raw.filter(F.col("part") <= part).drop("part"))
        want = reports.monthly_country_summary(
            convert_amounts(dated_transactions(so_far), conversion), customers=people)
        want = spark_rows(want.select(*maintained.REPORT))
        assert not diff(spark_rows(maintained.read_summary(spark, scratch)), want)
        # Applied one after another, the changes give the summary too, and none is idle.
        for r in changes:
            assert table.get(r[:2]) != tuple(r)
            table[r[:2]] = tuple(r)
        assert len(want) == sum(r[3] > 0 for r in table.values())
    again = maintained.take_delivery(spark, scratch, raw.drop("part"), people, conversion)
    assert again.isEmpty()
    assert maintained.take_delivery(spark, scratch, raw.drop("part"), people, conversion,
                                    number=0).count() > 0
    assert not diff(spark_rows(maintained.read_summary(spark, scratch)), want)


def test_looks_up_only_the_stored_rows_of_wanted_keys(spark, scratch):
    rows = spark.range(20_000).select(
        F.when(F.col("id") > 0, F.col("id")).alias("key"), F.lit("old").alias("value"))
    append_version(rows, scratch)
    append_version(rows.filter("key % 2 = 0 OR key IS NULL").withColumn("value", F.lit("new")),
                   scratch)
    wanted = rows.select("key").filter("key % 1000 = 1 OR key % 1000 = 2 OR key IS NULL")
    found = read_latest(spark, scratch, rows.schema, ["key"], among=wanted)
    got = {r.key: r.value for r in found.collect()}
    assert {r.key: "old" if r.key and r.key % 2 else "new" for r in wanted.collect()
            }.items() <= got.items()
    assert len(got) < 50
