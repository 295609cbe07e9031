"""Small made-up feeds for tests, with repeats, re-sends and missing values."""

from __future__ import annotations

import datetime as dt
import random

from fxledger.sources import CUSTOMERS_RAW, EXCHANGE_RATES_RAW, TRANSACTIONS_RAW

START = dt.datetime(2023, 1, 1)
BUSY = 7


def transactions(spark, seed=0, size=400, days=60):
    """A feed in which one account holds half of all rows."""
    rng = random.Random(seed)
    rows = []
    for i in range(size):
        booked = START + dt.timedelta(days=rng.randrange(days), hours=rng.randrange(0, 24, 6))
        row = [rng.randrange(size), rng.choice([BUSY, BUSY, BUSY, 1, 2, None]),
               rng.choice([booked] * 30 + [None]), rng.choice(["in", "out", "out", None, "OUT"]),
               rng.choice(["EUR", "EUR", "USD", "XXX", None]),
               rng.choice(["10", "20.50", "0.01", "300", "-5", "0", "n/a", None, "5e22"]), None,
               (booked or START) + dt.timedelta(days=rng.choice([0, 0, 1, 40]))]
        rows += [tuple(row)] * rng.choice([1, 1, 1, 2])
    return spark.createDataFrame(rows, TRANSACTIONS_RAW)


def customers(spark):
    return spark.createDataFrame([(BUSY, "Chile", 30, "Other"), (1, "Peru", None, None),
                                  (None, "Nowhere", 1, None)], CUSTOMERS_RAW)


def quotes(spark, days=60):
    rows, i = [], 0
    for day in range(days):
        for currency, rate in (("GBP", 1.0), ("EUR", 1.2 + day / 100), ("USD", 1.3)):
            i += 1
            if day % 7 or currency != "USD":
                rows.append((i, "GBP", currency, str((START + dt.timedelta(day)).date()),
                             str(rate)))
    return spark.createDataFrame(rows, EXCHANGE_RATES_RAW)
