import random
from collections import Counter

import pytest

from fxledger.llm.mixture import mix_sources, mixed_texts, source_targets
from tests.llm.texts import ODD_TEXTS, babble, documents


def targets_by_hand(sizes, weights, most=3):
    """Shares the excess again and again, as one would on paper."""
    names = sorted((s for s in sizes if s is not None)) + [None] * (None in sizes)
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), float(sum(sizes.values()))
    while open_:
        share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] >= most * sizes[s]}
        if not full:
            return target | share
        target |= {s: float(most * sizes[s]) for s in full}
        left -= sum(target[s] for s in full)
        open_ -= full
    return target


@pytest.mark.parametrize("sizes", [
    {"a": 100, "b": 3000, "c": 50, None: 7}, {"a": 1}, {"a": 0, "b": 0}, {"b": 5, "a": 0},
    {f"s{i}": i * i for i in range(20)}, {"a": 10, "b": 1000, "c": 1, "d": 1}])
def test_targets(spark, sizes):
    rows = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in source_targets(rows, (5, 2, 1), 3).collect()}
    assert got == pytest.approx(targets_by_hand(sizes, (5, 2, 1)))


def odd_documents(seed=0):
    rng = random.Random(seed)
    rows = [(i, babble(i, 1 + i % 40), "en", rng.choice(["big"] * 8 + ["Small", "tiny", None]), 1)
            for i in range(500)]
    rows += [(1000 + i, t, "en", "big", 1) for i, t in enumerate(ODD_TEXTS)]
    rows += [(7, "the same row " * 5, "en", "copies", 1)] * 60 + [(None, "no id", None, None, 1)] * 3
    rng.shuffle(rows)
    return rows


def test_every_source_meets_its_target(spark):
    rows = odd_documents()
    got = mix_sources(documents(spark, rows)).collect()
    assert Counter((r.doc_id, r.source, r.size) for r in got) == Counter(
        (i, s, len((t or "").encode().split())) for i, t, _, s, _ in rows)
    sizes, taken = Counter(), Counter()
    for r in got:
        sizes[r.source] += r.size
        taken[r.source] += r.taken
        assert 0 <= r.taken <= 3 * r.size
    want = targets_by_hand(sizes, (5, 2, 1))
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(want[r.source])
        assert abs(taken[r.source] - r.target) <= 0.5 + 1e-6
    # Within a source, all but one document are taken a whole number of times.
    parts = Counter(r.source for r in got if r.size and r.taken % r.size)
    assert set(parts.values()) <= {1}


def test_reruns_agree_whatever_the_order_of_rows(spark):
    first, again = (Counter(map(tuple, mix_sources(documents(spark, rows).repartition(n)).collect()))
                    for rows, n in ((odd_documents(), 2), (odd_documents()[::-1], 7)))
    assert first == again


def test_texts_of_the_mix(spark):
    docs = documents(spark, odd_documents()).withColumnRenamed("n_chars", "taken")
    mix = mix_sources(docs)
    texts = mixed_texts(docs, mix).collect()
    words = Counter()
    for r in texts:
        words[r.source, r.doc_id] += len(r.text.encode().split())
    want = Counter()
    for r in mix.collect():
        want[r.source, r.doc_id] += r.taken
    assert words == +want


def test_no_rows_and_no_words(spark):
    assert mix_sources(documents(spark, [])).count() == 0
    none = mix_sources(documents(spark, [(1, None, None, None, 1), (2, " ", "", "s", 0)])).collect()
    assert [(r.size, r.target, r.taken) for r in none] == [(0, 0.0, 0)] * 2
