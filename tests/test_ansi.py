"""Parsing and rate arithmetic give the same results with ANSI mode on and off."""

import datetime as dt

import pytest

from fxledger.operators import cleanse, rates
from fxledger.sources import EXCHANGE_RATES_RAW, TRANSACTIONS_RAW

AMOUNTS = [" 45.10 ", "1.2e3", "", "N/A", "12,50", None, "-3"]
QUOTES = [(1, "GBP", "EUR", "2020-02-16", "1.203874"), (2, "GBP", "USD", "2020-02-16", "0"),
          (3, "GBP", "JPY", "2020-02-30", "n/a"), (4, "GBP", "GBP", "2020-02-16", "1.0")]


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def test_amount_parsing_ignores_ansi(spark, ansi):
    rows = [(1, None, None, None, None, a, None, dt.datetime(2024, 1, 1)) for a in AMOUNTS]
    raw = spark.createDataFrame(rows, TRANSACTIONS_RAW)
    got = [r["amount"] for r in cleanse.cast_transaction_amounts(raw).collect()]
    assert got == [45.1, 1200.0, None, None, None, None, -3.0]


def test_zero_and_bad_quotes_ignore_ansi(spark, ansi):
    clean = cleanse.clean_exchange_rates(spark.createDataFrame(QUOTES, EXCHANGE_RATES_RAW))
    got = {r["from_currency"]: r["rate"] for r in rates.cross_rates(clean, "EUR").collect()}
    assert got == {"EUR": 1.0, "USD": None, "GBP": 1.204}
    inverted = {r["exchange_rate_id"]: r["rate"] for r in rates.invert_rates(clean).collect()}
    assert inverted[2] is None and inverted[4] == 1.0


def test_strict_cast_raises_on_bad_text(spark, ansi):
    raw = spark.createDataFrame([(1, None, None, None, None, "x", None, None)],
                                TRANSACTIONS_RAW)
    assert cleanse.cast_columns(raw, {"amount": "double"}).first()["amount"] is None
    with pytest.raises(Exception):
        cleanse.cast_columns(raw, {"amount": "double"}, strict=True).collect()
    with pytest.raises(ValueError):
        cleanse.cast_columns(raw, {"nope": "double"})
