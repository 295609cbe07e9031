"""Hand-worked cases of the cleanse, rate and history rules on small rows."""

import datetime as dt

from pyspark.sql import functions as F

from fxledger.operators import cleanse, convert, history, rates
from fxledger.operators.dedup import keep_first
from fxledger.operators.ledger import build_ledger
from fxledger.sources import CUSTOMERS_RAW, EXCHANGE_RATES_RAW, TRANSACTIONS_RAW

D = dt.date(2020, 2, 16)
SAMPLE_QUOTES = [(1238, "GBP", "USD", "2020-02-16", "1.305168"),
                 (6392, "GBP", "JPY", "2020-02-16", "143.300879"),
                 (1239, "GBP", "GBP", "2020-02-16", "1.000000"),
                 (1237, "GBP", "EUR", "2020-02-16", "1.203874")]


def quotes(spark, rows=SAMPLE_QUOTES):
    return cleanse.clean_exchange_rates(spark.createDataFrame(rows, EXCHANGE_RATES_RAW))


def by_currency(df):
    return {r["from_currency"]: r["rate"] for r in df.collect()}


def test_customer_dedup_keeps_one_row_per_id(spark):
    rows = [(3794, "United States", 57, "Other"), (3844, "France", 62, "Female")] * 2
    out = cleanse.clean_customers(spark.createDataFrame(rows, CUSTOMERS_RAW))
    assert sorted(tuple(r) for r in out.collect()) == sorted(set(rows))


def test_cross_rates_to_usd(spark):
    got = by_currency(rates.cross_rates(quotes(spark), "USD"))
    assert got == {"USD": 1.0, "JPY": 0.009, "GBP": 1.305, "EUR": 1.084}


def test_cross_rates_to_eur(spark):
    got = by_currency(rates.cross_rates(quotes(spark), "EUR"))
    assert got == {"GBP": 1.204, "USD": 0.922, "EUR": 1.0, "JPY": 0.008}


def test_cross_rates_need_the_target_and_identity_quotes(spark):
    no_gbp = [q for q in SAMPLE_QUOTES if q[2] != "GBP"]
    assert "GBP" not in by_currency(rates.cross_rates(quotes(spark, no_gbp), "EUR"))
    no_eur = [q for q in SAMPLE_QUOTES if q[2] != "EUR"]
    assert rates.cross_rates(quotes(spark, no_eur), "EUR").count() == 0


def test_other_bases_are_not_mixed_in(spark):
    rows = SAMPLE_QUOTES + [(9000, "USD", "EUR", "2020-02-16", "0.5"),
                            (9001, "USD", "CAD", "2020-02-16", "2.0")]
    got = by_currency(rates.cross_rates(quotes(spark, rows), "EUR"))
    assert got == {"GBP": 1.204, "USD": 0.922, "EUR": 1.0, "JPY": 0.008}


def test_zero_quote_gives_null_rate(spark):
    rows = [(1, "GBP", "EUR", "2020-02-16", "1.2"), (2, "GBP", "USD", "2020-02-16", "0")]
    got = by_currency(rates.cross_rates(quotes(spark, rows), "EUR"))
    assert got["USD"] is None and got["EUR"] == 1.0


def _tx(spark, rows):
    schema = "transaction_id long, customer_id long, transaction_date date, " \
             "transaction_type string, currency string, amount double"
    return spark.createDataFrame(rows, schema)


def test_signed_conversion(spark):
    conv = rates.conversion_rates(quotes(spark), "EUR")
    tx = _tx(spark, [(1, 1, D, "in", "USD", 100.0), (2, 1, D, "out", "USD", 100.0),
                     (3, 1, D, "OUT", "USD", 100.0), (4, 1, D, None, "USD", 100.0),
                     (5, 1, D, "in", "USD", 0.25), (6, 1, D, "out", "USD", 0.25),
                     (7, 1, D, "in", "JPY", 10000.0),
                     (8, 1, D + dt.timedelta(days=1), "in", "EUR", 100.0)])
    got = {r["transaction_id"]: r["amount_in_eur"]
           for r in convert.convert_amounts(tx, conv).collect()}
    assert got == {1: 92.2, 2: -92.2, 3: 92.2, 4: 92.2, 5: 0.231, 6: -0.231, 7: 80.0,
                   8: None}


def test_unrounded_conversion_avoids_the_three_place_loss(spark):
    conv = rates.conversion_rates(quotes(spark), "EUR", scale=None)
    tx = _tx(spark, [(7, 1, D, "in", "JPY", 10000.0)])
    assert convert.convert_amounts(tx, conv).first()["amount_in_eur"] == 84.01


def test_validity_intervals_with_same_day_rows(spark):
    jan = [dt.date(2024, 1, d) for d in (1, 5, 5, 9)]
    tx = _tx(spark, [(i + 1, 7, d, "in", "EUR", 1.0) for i, d in enumerate(jan)])
    got = {r["transaction_id"]: (r["valid_from"], r["valid_to"], r["last_transaction"])
           for r in history.with_validity(tx).collect()}
    assert got == {1: (None, jan[1], False), 2: (jan[1], jan[1], False),
                   3: (jan[1], jan[3], False), 4: (jan[3], None, True)}


def test_null_dates_sort_first_and_are_not_last(spark):
    tx = _tx(spark, [(10, 7, None, "in", "EUR", 1.0), (20, 7, None, "in", "EUR", 1.0),
                     (5, 7, dt.date(2024, 1, 3), "in", "EUR", 1.0)])
    got = {r["transaction_id"]: (r["valid_from"], r["valid_to"], r["last_transaction"])
           for r in history.with_validity(tx).collect()}
    assert got == {10: (None, None, False), 20: (None, dt.date(2024, 1, 3), False),
                   5: (dt.date(2024, 1, 3), None, True)}


def test_null_customers_share_one_history(spark):
    tx = _tx(spark, [(1, None, dt.date(2024, 1, 1), "in", "EUR", 1.0),
                     (2, None, dt.date(2024, 1, 2), "in", "EUR", 1.0)])
    flags = {r["transaction_id"]: r["last_transaction"]
             for r in history.with_validity(tx).collect()}
    assert flags == {1: False, 2: True}


def test_transaction_dedup_keeps_earliest_and_null_date_first(spark):
    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [(1, 5, t2, "in", "EUR", "1.00", "b", t2), (1, 5, t1, "in", "EUR", "2.00", "a", t2),
            (2, 5, t1, "in", "EUR", "1.00", None, t2), (2, 5, None, "in", "EUR", "3", None, t2)]
    out = {r["transaction_id"]: r for r in
           cleanse.clean_transactions(spark.createDataFrame(rows, TRANSACTIONS_RAW)).collect()}
    assert out[1]["amount"] == 2.0 and out[1]["transaction_date"] == t1
    assert out[2]["transaction_date"] is None and out[2]["amount"] == 3.0


def test_keep_first_survives_a_row_number_column(spark):
    df = spark.createDataFrame([(None, 2, 1), (None, 1, 2)], "k long, row_number int, v int")
    out = keep_first(df, ["k"], ["row_number"]).collect()
    assert [tuple(r) for r in out] == [(None, 1, 2)]


def test_amount_and_date_parsing(spark):
    rows = [(1, None, None, None, None, a, None, dt.datetime(2024, 1, 1))
            for a in [" 45.10 ", "1.2e3", "", "N/A", "12,50", None, "-3", "+7.5"]]
    raw = spark.createDataFrame(rows, TRANSACTIONS_RAW)
    got = [r["amount"] for r in cleanse.cast_transaction_amounts(raw).collect()]
    assert got == [45.1, 1200.0, None, None, None, None, -3.0, 7.5]
    q = spark.createDataFrame(
        [(1, "GBP", "EUR", d, "1.0") for d in ["2021-02-28", "2021-02-30", "15/03/2021", None]],
        EXCHANGE_RATES_RAW)
    got = [r["effective_date"] for r in cleanse.cast_exchange_rates(q).collect()]
    assert got == [dt.date(2021, 2, 28), None, None, None]


def test_second_quote_for_a_pair_and_day_keeps_the_lower_id(spark):
    rows = SAMPLE_QUOTES + [(1300, "GBP", "EUR", "2020-02-16", "1.5")]
    clean = quotes(spark, rows)
    eur = clean.filter(F.col("to_currency") == "EUR").collect()
    assert [r["exchange_rate_id"] for r in eur] == [1237]


def test_rate_evolution_window_and_next_rate(spark):
    start = dt.date(2024, 1, 1)
    rows = [(i, "GBP", "EUR", d, r) for i, (d, r) in enumerate(
        [("2024-01-01", "100"), ("2024-01-02", "110"), ("2024-01-16", "99"),
         ("2024-01-17", "50")])]
    got = [(r["effective_date"].day, r["rate_change_percentage"])
           for r in rates.rate_evolution(quotes(spark, rows), start).collect()]
    assert got[0] == (1, 10.0) and got[2] == (16, None) and len(got) == 3
    assert abs(got[1][1] + 10.0) < 1e-9


def test_ledger_on_sample_rows(spark):
    customers = cleanse.clean_customers(spark.createDataFrame(
        [(1, "France", 30, "Female")], CUSTOMERS_RAW))
    tx = spark.createDataFrame([
        (10, 1, dt.datetime(2020, 2, 16, 9, 30), "in", "USD", 100.0, None,
         dt.datetime(2020, 2, 16, 10)),
        (11, 2, dt.datetime(2020, 2, 17), "out", "EUR", 5.0, None, dt.datetime(2020, 2, 17)),
    ], "transaction_id long, customer_id long, transaction_date timestamp_ntz, "
       "transaction_type string, currency string, amount double, description string, "
       "ingested_at timestamp_ntz")
    led = {r["transaction_id"]: r for r in
           build_ledger(tx, customers, rates.conversion_rates(quotes(spark))).collect()}
    assert led[10]["country"] == "France" and led[10]["amount_in_eur"] == 92.2
    assert led[11]["country"] is None and led[11]["amount_in_eur"] is None
    assert led[10]["last_transaction"] and led[11]["last_transaction"]


def test_cross_rate_matrix_is_reciprocal(spark):
    m = rates.cross_rate_matrix(quotes(spark))
    assert m.count() == 16
    back = m.alias("a").join(m.alias("b"), (F.col("a.from_currency") == F.col("b.to_currency"))
                             & (F.col("a.to_currency") == F.col("b.from_currency"))
                             & (F.col("a.effective_date") == F.col("b.effective_date")))
    products = [r[0] for r in back.select(F.col("a.rate") * F.col("b.rate")).collect()]
    assert len(products) == 16 and all(abs(p - 1) < 1e-12 for p in products)


def test_rate_gaps_by_hand(spark):
    rows = [(1, "GBP", "EUR", "2024-01-01", "1.1"), (2, "GBP", "EUR", "2024-01-04", "0"),
            (3, "GBP", "EUR", "2024-01-05", "1.2"), (4, "GBP", "USD", "2024-01-03", "1.3")]
    got = sorted((r["to_currency"], r["missing_date"].day)
                 for r in rates.rate_gaps(quotes(spark, rows)).collect())
    assert got == [("EUR", 2), ("EUR", 3), ("EUR", 4), ("USD", 1), ("USD", 2), ("USD", 4),
                   ("USD", 5)]
