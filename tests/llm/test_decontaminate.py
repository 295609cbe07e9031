import re
from collections import Counter

import pytest

from fxledger.llm import decontaminate
from fxledger.llm.decontaminate import benchmark_hits, words_inside
from tests.llm.texts import babble, documents, odd_rows


def _words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def _brute_force(rows, items):
    out = set()
    for doc_id, text, *_ in rows:
        words, hit, found = _words(text), set(), set()
        for item_id, item in items:
            own = _words(item)
            n = min(10, len(own))
            windows = {tuple(own[i:i + n]) for i in range(len(own) - n + 1)} if n else set()
            for i in range(len(words) - n + 1):
                if tuple(words[i:i + n]) in windows:
                    hit.update(range(i, i + n))
                    found.add(str(item_id))
        out.add((doc_id, len(words), len(hit), tuple(sorted(found))))
    return out


def _corpus():
    items = [(i, babble(i, 12 + i % 30)) for i in range(30)]
    items += [(30, "Short item!"), (31, "one"), (32, None), (33, "..."), (34, "a a a a a a a a a a a a"),
              (35, babble(3, 15)), (36, babble(900, 9)), (37, "École d'été à Paris")]
    texts = []
    for i in range(80):
        other = babble(1000 + i, 50)
        item = _words(items[i % 30][1])
        cut = item[i % 4:i % 4 + 8 + i % 7]
        texts.append(f"{other} {'; '.join(cut).upper()} {other}")
    texts += [" ".join(["a"] * n) for n in (9, 10, 25)]
    texts += ["A short ITEM, the short-item one", "école d été à paris", babble(900, 9), babble(3, 15)]
    return [(i, t, None, None, None) for i, t in enumerate(texts)] + [
        (1000 + r[0], *r[1:]) for r in odd_rows()], items


@pytest.mark.parametrize("filter_power", [decontaminate.FILTER_POWER, 6])
@pytest.mark.parametrize("broadcast", ["10MB", "-1"])
def test_equals_brute_force_over_all_windows(spark, monkeypatch, filter_power, broadcast):
    # The smallest filter is full, so that every fingerprint reaches the join.
    monkeypatch.setattr(decontaminate, "FILTER_POWER", filter_power)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    try:
        _compare_with_brute_force(spark)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def _compare_with_brute_force(spark):
    rows, items = _corpus()
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    # Repeated and missing ids keep rows of their own.
    again = [(7, *rows[0][1:]), (7, *rows[1][1:]), (None, *rows[2][1:]), (None, None, *rows[3][2:])]
    got = benchmark_hits(documents(spark, rows + again), benchmark).select(
        "doc_id", "n_words", words_inside("spans"), "items")
    want = _brute_force(rows, items)
    both = [r for row in [*rows, *again] for r in _brute_force([row], items)]
    assert Counter((a, b, c, tuple(d)) for a, b, c, d in got.collect()) == Counter(both)
    assert sum(1 for r in want if r[2]) > 30


def test_empty_tables(spark):
    rows, items = _corpus()
    none = spark.createDataFrame([], "item_id long, text string")
    assert {len(r.spans) for r in benchmark_hits(documents(spark, rows), none).collect()} == {0}
    some = spark.createDataFrame(items, "item_id long, text string")
    assert benchmark_hits(documents(spark, []), some).count() == 0
