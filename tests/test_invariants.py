"""Laws of the operators, checked against brute force on built rows.

The built feeds below are made up for the tests: one account holds a third of
all rows, ids repeat, and NULLs appear in every column that allows them.
"""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fxledger.operators import cleanse, history, percentiles, reports
from fxledger.operators.dedup import keep_first
from fxledger.operators.enrich import lookup
from fxledger.sources import TRANSACTIONS_RAW
from tests.compare import diff, rows_of, spark_rows


def skewed_feed(spark, n=3000, seed=7):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        cust = 9999999 if i % 3 == 0 else rnd.choice([None, 1, 2, 3, 4, 5, 6, 7, 8, 9])
        day = None if rnd.random() < 0.02 else dt.datetime(2024, 1, 1) + dt.timedelta(
            days=rnd.randrange(40), hours=rnd.randrange(24))
        tid = rnd.randrange(n // 2)
        amount = rnd.choice(["1.50", " 2.25 ", "N/A", None, "1e2", "-4"])
        rows.append((tid, cust, day, rnd.choice(["in", "out", None]), "EUR", amount,
                     None, dt.datetime(2024, 3, 1) + dt.timedelta(minutes=i)))
    return spark.createDataFrame(rows, TRANSACTIONS_RAW)


def brute_validity(tx):
    w = Window.partitionBy("customer_id").orderBy(
        F.col("transaction_date").asc_nulls_first(), "transaction_id")
    return tx.select(
        "transaction_id",
        F.when(F.row_number().over(w) > 1, F.col("transaction_date")).alias("valid_from"),
        F.lead("transaction_date").over(w).alias("valid_to"),
        F.lead("transaction_id").over(w).isNull().alias("last_transaction"))


def test_history_matches_a_plain_window_under_skew(spark):
    clean = cleanse.clean_transactions(skewed_feed(spark))
    tx = clean.select("transaction_id", "customer_id",
                      F.to_date("transaction_date").alias("transaction_date"))
    ours = history.with_validity(tx).select("transaction_id", "valid_from", "valid_to",
                                            "last_transaction")
    assert not diff(spark_rows(ours), spark_rows(brute_validity(tx)))


def test_one_latest_row_per_customer(spark):
    clean = cleanse.clean_transactions(skewed_feed(spark))
    tx = clean.select("transaction_id", "customer_id",
                      F.to_date("transaction_date").alias("transaction_date"))
    out = history.with_validity(tx)
    per = out.groupBy("customer_id").agg(F.sum(F.col("last_transaction").cast("int")).alias("n"))
    assert {r["n"] for r in per.collect()} == {1}


def test_dedup_is_idempotent_and_ignores_partitioning(spark):
    raw = skewed_feed(spark)
    once = cleanse.clean_transactions(raw)
    assert not diff(spark_rows(once), spark_rows(cleanse.dedup_parsed_transactions(once)))
    shuffled = cleanse.clean_transactions(raw.repartition(13).orderBy(F.rand(3)))
    assert not diff(spark_rows(once), spark_rows(shuffled))
    assert once.count() == raw.select("transaction_id").distinct().count()


def _nulls_first(v):
    return (0,) if v is None else (1, v)


def test_keep_first_matches_python_sort(spark):
    raw = skewed_feed(spark).withColumn("amount", F.col("amount").try_cast("double"))
    ours = keep_first(raw, ["transaction_id"], cleanse.TRANSACTION_ORDER)
    cols = raw.columns
    order = cleanse.TRANSACTION_ORDER + [c for c in cols if c not in cleanse.TRANSACTION_ORDER
                                         and c != "transaction_id"]
    best = {}
    for r in raw.collect():
        key = tuple(_nulls_first(r[c]) for c in order)
        if r["transaction_id"] not in best or key < best[r["transaction_id"]][0]:
            best[r["transaction_id"]] = (key, tuple(r))
    want = rows_of(v for _, v in best.values())
    assert not diff(spark_rows(ours), want)


def test_lookup_keeps_every_row(spark):
    facts = skewed_feed(spark).select("transaction_id", "customer_id")
    dim = spark.createDataFrame([(9999999, "United Kingdom"), (3, "France"), (None, "X")],
                                "customer_id long, country string")
    ours = lookup(facts, dim.filter(F.col("customer_id").isNotNull()), "customer_id",
                  ["country"])
    plain = facts.join(dim.filter(F.col("customer_id").isNotNull()), "customer_id", "left")
    assert not diff(spark_rows(ours.select("transaction_id", "customer_id", "country")),
                    spark_rows(plain.select("transaction_id", "customer_id", "country")))


def _brute_percentiles(values, qs):
    vs = sorted(values)
    return [vs[max(1, math.ceil(q * len(vs) - 1e-12)) - 1] for q in qs]


def test_exact_percentiles_match_brute_force(spark):
    rnd = random.Random(1)
    rows = [(rnd.choice(["A", "B", None]), rnd.choice([None, round(rnd.lognormvariate(3, 2), 3),
                                                       0.0, 5.0, 5.0]))
            for _ in range(4000)]
    rows += [("C", 1.5)]
    df = spark.createDataFrame(rows, "g string, v double")
    qs = (0.5, 0.9, 0.99)
    out = {r["g"]: (r["n"], r["p50"], r["p90"], r["p99"]) for r in
           percentiles.nearest_rank_percentiles(df, ["g"], "v", qs, ["p50", "p90", "p99"]
                                                ).collect()}
    for g in ("A", "B", None, "C"):
        vals = [v for k, v in rows if k == g and v is not None]
        assert out[g] == (len(vals), *_brute_percentiles(vals, qs))


def test_approximate_percentiles_stay_within_rank_error(spark):
    rnd = random.Random(2)
    rows = [(rnd.choice(["A", "B"]), round(rnd.expovariate(0.01), 3)) for _ in range(5000)]
    df = spark.createDataFrame(rows, "g string, v double")
    qs = (0.5, 0.9, 0.99)
    out = percentiles.approx_percentiles(df, ["g"], "v", qs, ["p50", "p90", "p99"]).collect()
    for r in out:
        vals = sorted(v for k, v in rows if k == r["g"])
        n = len(vals)
        for q, name in zip(qs, ["p50", "p90", "p99"]):
            target = math.ceil(q * n)
            positions = [i + 1 for i, v in enumerate(vals) if v == r[name]]
            assert positions and min(abs(p - target) for p in positions) <= math.ceil(0.01 * n)


@pytest.mark.parametrize("n_customers", [1, 19, 300, 5000])
def test_sketch_counts_within_bound(spark, n_customers):
    ledger = spark.range(n_customers * 3).select(
        (F.col("id") % n_customers).alias("customer_id"),
        F.lit(dt.date(2024, 1, 5)).alias("transaction_date"),
        F.lit("France").alias("country"), F.col("id").alias("transaction_id"),
        F.lit(1.0).alias("amount_in_eur"))
    got = reports.monthly_summary_approx(ledger).first()["approx_unique_users"]
    assert abs(got - n_customers) <= int(0.05 * n_customers)


def test_monthly_counts_add_up_to_the_ledger(spark, data_dir):
    from fxledger.plans.inputs import LedgerInputs

    ledger = LedgerInputs(spark, f"{data_dir}/sf0.001").ledger
    summary = reports.monthly_country_summary(ledger).agg(
        F.sum("transaction_count").alias("n"), F.sum("total_amount_eur").alias("t")).first()
    whole = ledger.agg(F.count(F.lit(1)).alias("n"),
                       F.sum(F.col("amount_in_eur").cast("decimal(18,3)")).alias("t")).first()
    assert summary["n"] == whole["n"]
    assert abs(summary["t"] - float(whole["t"])) < 1e-6
