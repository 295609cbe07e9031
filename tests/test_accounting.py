"""Lots, alerts, known versions and rate paths against plain Python, on made-up feeds."""

import datetime as dt
import math
import re
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import permutations, product

import pytest
from pyspark.sql import functions as F

from fxledger.operators import cleanse, convert, known, rates, reports, velocity
from fxledger.operators.ledger import build_ledger, dated_transactions
from fxledger.sources import EXCHANGE_RATES_CLEAN
from tests import feeds


@pytest.fixture(scope="module")
def feed(spark):
    raw = feeds.transactions(spark)
    clean_rates = cleanse.clean_exchange_rates(feeds.quotes(spark))
    return raw.checkpoint(), feeds.customers(spark), clean_rates.checkpoint()


def lots_by_queue(rows):
    """Pays out what came in first, transaction by transaction."""
    accounts = defaultdict(lambda: ([], []))
    for r in sorted(rows, key=lambda r: (r.transaction_date is not None,
                                         r.transaction_date or dt.date.min, r.transaction_id)):
        if r.customer_id is not None and r.currency is not None and r.amount:
            paid_out = (r.transaction_type == "out") != (r.amount < 0)
            accounts[r.customer_id, r.currency][paid_out].append(
                [r.transaction_id, Fraction(str(abs(r.amount))), r.rate])
    for account, (came_in, went_out) in accounts.items():
        while came_in and went_out:
            (i, left, old), (o, due, new) = came_in[0], went_out[0]
            amount = min(left, due)
            gain = None if old is None or new is None else round(float(amount) * (new - old), 2)
            yield *account, i, o, float(amount), gain
            for queue in (came_in, went_out):
                queue[0][1] -= amount
                if not queue[0][1]:
                    queue.pop(0)
        yield from ((*account, i, None, float(left), None) for i, left, _ in came_in)
        yield from ((*account, None, o, float(due), None) for o, due, _ in went_out)


def test_alerts_equal_counting_by_hand(spark, feed):
    raw, _, clean_rates = feed
    timed = cleanse.clean_transactions(raw).withColumn("booked_at", F.col("transaction_date"))
    rows = convert.convert_amounts(dated_transactions(timed, ["booked_at"]),
                                   rates.conversion_rates(clean_rates)).checkpoint()
    known_rows = [r for r in rows.collect() if r.customer_id is not None and r.booked_at]
    day, want = dt.timedelta(days=1), {}
    for r in known_rows:
        own = [(r.booked_at - o.booked_at, o) for o in known_rows if o.customer_id == r.customer_id]
        recent = [o for age, o in own if dt.timedelta() <= age < day]
        usual = sum(day <= age < 11 * day for age, _ in own)
        if len(recent) >= 3 and len(recent) > 2 * usual / 10:
            amounts = [abs(o.amount_in_eur) for o in recent if o.amount_in_eur is not None]
            want[r.transaction_id] = (len(recent), usual, sum(amounts) if amounts else None)
    got = {r.transaction_id: (r.recent_count, r.usual_count, r.recent_volume_eur)
           for r in velocity.velocity_alerts(rows, 24, 10, 3, 2).collect()}
    assert got.keys() == want.keys() and len(got) > 5
    for key, (recent, usual, volume) in want.items():
        assert got[key] == (recent, usual, volume and pytest.approx(volume))


def test_known_ledger_equals_the_ledger_of_that_time(spark, feed):
    raw, people, clean_rates = feed
    conversion = rates.conversion_rates(clean_rates)
    versions = known.known_versions(raw, people, conversion).checkpoint()
    moments = [dt.datetime(2022, 1, 1), feeds.START + dt.timedelta(days=9, hours=6),
               feeds.START + dt.timedelta(days=45), dt.datetime(2024, 1, 1)]
    for moment in moments:
        arrived = raw.filter(F.col("ingested_at") <= F.lit(moment).cast("timestamp_ntz"))
        want = build_ledger(cleanse.clean_transactions(arrived), people, conversion)
        got = known.ledger_known_at(versions, moment)
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, want.collect()))
    stretches = defaultdict(list)
    for r in versions.collect():
        stretches[r.transaction_id].append(r)
    assert max(map(len, stretches.values())) > 1
    for rows in stretches.values():
        rows.sort(key=lambda r: r.known_from)
        assert rows[-1].known_to is None
        for a, b in zip(rows, rows[1:]):
            assert a.known_to == b.known_from and a[1:5] != b[1:5]


def test_summary_at_every_level(spark, feed):
    raw, people, clean_rates = feed
    rows = convert.convert_amounts(dated_transactions(cleanse.clean_transactions(raw)),
                                   rates.conversion_rates(clean_rates)).checkpoint()
    countries = {feeds.BUSY: "Chile", 1: "Peru"}
    names = ["month", "country", "currency", "transaction_type"]
    groups = defaultdict(list)
    for r in rows.collect():
        values = (r.transaction_date and f"{r.transaction_date:%Y-%m}",
                  countries.get(r.customer_id), r.currency, r.transaction_type)
        for chosen in product([False, True], repeat=4):
            level = ",".join(n for n, kept in zip(names, chosen) if kept) or "all"
            groups[level, *(v if kept else None for v, kept in zip(values, chosen))].append(r)
    got = {tuple(r)[:5]: tuple(r)[5:] for r in
           reports.monthly_summary_all_levels(rows, people).collect()}
    assert got.keys() == groups.keys() and len({key[0] for key in got}) == 16
    for key, members in groups.items():
        amounts = [r.amount_in_eur for r in members if r.amount_in_eur is not None]
        users = {r.customer_id for r in members} - {None}
        # Each double stands for its value up to its last digit, which shows in 5e22 only.
        exact = pytest.approx(float(sum(map(Fraction, amounts))), rel=1e-15,
                              abs=sum(map(math.ulp, amounts)))
        assert got[key] == (len(users), len(members), exact if amounts else None)


def test_customers_are_told_apart_without_their_totals(spark, feed):
    raw, people, clean_rates = feed
    converted = convert.convert_amounts(dated_transactions(cleanse.clean_transactions(raw)),
                                        rates.conversion_rates(clean_rates, "EUR"))
    summary = reports.monthly_summary_all_levels(converted, cleanse.clean_customers(people))
    plan = summary._jdf.queryExecution().optimizedPlan().toString()
    repeated = [line for line in plan.splitlines()
                if re.search(r"Aggregate \[(level|subset)#.*customer_id#", line)]
    assert repeated and not any("sum(" in line for line in repeated)


def best_by_trying_all(day_quotes, target):
    hops = defaultdict(float)
    for a, b, rate in day_quotes:
        hops[a, b], hops[b, a] = max(hops[a, b], rate), max(hops[b, a], 1 / rate)
    names = {n for pair in hops for n in pair}
    best = {}
    for steps in range(len(names)):
        for chain in permutations(names, steps + 1):
            if chain[-1] == target and all(pair in hops for pair in zip(chain, chain[1:])):
                rate = 1.0
                for pair in zip(chain, chain[1:]):
                    rate *= hops[pair]
                if chain[0] not in best or best[chain[0]][0] == steps and rate > best[chain[0]][1]:
                    best[chain[0]] = (steps, rate)
    return best


def test_paths_equal_trying_all_chains(spark):
    days = {
        "2023-01-01": [("GBP", "EUR", 1.2), ("GBP", "JPY", 150.0), ("USD", "EUR", 0.9),
                       ("USD", "JPY", 110.0), ("EUR", "EUR", 1.0)],
        "2023-01-02": [("GBP", "USD", 1.3), ("USD", "JPY", 110.0), ("JPY", "CHF", 0.01),
                       ("CHF", "EUR", 1.1), ("SEK", "NOK", 1.0), ("GBP", "CHF", 1.1)],
        "2023-01-03": [("GBP", "USD", 1.3)]}
    rows = [(i, a, b, dt.date.fromisoformat(day), rate)
            for day, quotes in days.items() for i, (a, b, rate) in enumerate(quotes)]
    rows += [(90, "USD", "EUR", None, 2.0), (91, "USD", "EUR", dt.date(2023, 1, 3), 0.0)]
    found = rates.best_paths(spark.createDataFrame(rows, EXCHANGE_RATES_CLEAN)).collect()
    want = {(day, name): best for day, quotes in days.items()
            for name, best in best_by_trying_all(quotes, "EUR").items()}
    got = {(str(r.effective_date), r.from_currency): (r.steps, pytest.approx(r.rate)) for r in found}
    assert got == want
    for r in found:
        chain = r.path.split(">")
        assert (chain[0], chain[-1], len(chain)) == (r.from_currency, "EUR", r.steps + 1)
    assert next(r.path for r in found if r.from_currency == "JPY" and r.steps == 2
                and r.effective_date.day == 1) == "JPY>USD>EUR"
