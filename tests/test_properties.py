"""Property tests: generated feeds, checked against plain Python."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from fxledger.operators import history
from fxledger.operators.dedup import keep_first
from tests.compare import diff, rows_of, spark_rows

ROWS = st.lists(
    st.tuples(st.integers(0, 6), st.one_of(st.none(), st.integers(0, 3)),
              st.one_of(st.none(), st.integers(0, 9)), st.one_of(st.none(), st.sampled_from(
                  ["a", "b", "B", "é", ""]))),
    min_size=1, max_size=40)

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _key(v):
    return (0,) if v is None else (1, v)


@SETTINGS
@given(rows=ROWS)
def test_keep_first_is_the_python_minimum(spark, rows):
    df = spark.createDataFrame(rows, "k int, a int, b int, s string")
    got = spark_rows(keep_first(df, ["k"], ["b"]))
    best = {}
    for r in rows:
        key = (_key(r[2]), _key(r[1]), _key(r[3]))
        if r[0] not in best or key < best[r[0]][0]:
            best[r[0]] = (key, r)
    assert not diff(got, rows_of(v for _, v in best.values()))


@SETTINGS
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 3)),
                               st.one_of(st.none(), st.integers(0, 5))),
                     min_size=1, max_size=40))
def test_validity_matches_python(spark, rows):
    base = dt.date(2024, 1, 1)
    data = [(i, c, None if d is None else base + dt.timedelta(days=d))
            for i, (c, d) in enumerate(rows)]
    df = spark.createDataFrame(data, "transaction_id long, customer_id int, "
                                     "transaction_date date")
    got = spark_rows(history.with_validity(df).select(
        "transaction_id", "valid_from", "valid_to", "last_transaction"))
    want = []
    for c in {r[1] for r in data}:
        mine = sorted([r for r in data if r[1] == c], key=lambda r: (_key(r[2]), r[0]))
        for j, r in enumerate(mine):
            nxt = mine[j + 1][2] if j + 1 < len(mine) else None
            want.append((r[0], None if j == 0 else r[2], nxt, j == len(mine) - 1))
    assert not diff(got, rows_of(want))


QUOTE = st.integers(1, 400_000_000).map(lambda u: f"{u / 1_000_000:.6f}")
AMOUNT = st.integers(-10_000_000, 10_000_000).map(lambda c: f"{c / 100:.2f}")


@SETTINGS
@given(pairs=st.lists(st.tuples(QUOTE, QUOTE, AMOUNT), min_size=1, max_size=25))
def test_conversion_rounds_exact_decimals_half_away_from_zero(spark, pairs):
    from decimal import ROUND_HALF_UP, Decimal

    from fxledger.operators import cleanse, convert, rates
    from fxledger.sources import EXCHANGE_RATES_RAW

    day = dt.date(2024, 1, 1)
    quotes, tx, want = [], [], {}
    for i, (eur, src, amount) in enumerate(pairs):
        d = day + dt.timedelta(days=i)
        ccy = "XXX"
        quotes += [(2 * i, "GBP", "EUR", d.isoformat(), eur),
                   (2 * i + 1, "GBP", ccy, d.isoformat(), src)]
        tx.append((i, 1, d, "in", ccy, float(amount)))
        rate = (Decimal(eur) / Decimal(src)).quantize(Decimal("0.001"), ROUND_HALF_UP)
        value = (rate * Decimal(amount)).quantize(Decimal("0.001"), ROUND_HALF_UP)
        want[i] = (float(rate), float(value))
    clean = cleanse.clean_exchange_rates(spark.createDataFrame(quotes, EXCHANGE_RATES_RAW))
    conv = rates.conversion_rates(clean, "EUR")
    df = spark.createDataFrame(tx, "transaction_id long, customer_id long, "
                               "transaction_date date, transaction_type string, "
                               "currency string, amount double")
    got = {r["transaction_id"]: (r["rate"], r["amount_in_eur"])
           for r in convert.convert_amounts(df, conv).collect()}
    assert got == want
