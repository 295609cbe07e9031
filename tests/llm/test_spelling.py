import random
from itertools import combinations

import pytest

from fxledger.llm import spelling
from fxledger.llm.spelling import Acceptor, count_words, group_variants, one_edit_pairs, words_of
from tests.llm.texts import documents, odd_rows


def is_near(a, b):
    """Tries every edit."""
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def brute_force(counts, factor=5):
    near = {w: [v for v in counts if is_near(w, v)] for w in counts}
    form = {}
    for word, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[word] = best if best and counts[best] >= factor * counts[word] else None

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), counts[w], len(near[w]), counts.get(form[w]))
            for w in counts}


def some_words(seed, letters="abc", shortest=1, longest=8, size=300):
    rng = random.Random(seed)
    return {"".join(rng.choices(letters, k=rng.randint(shortest, longest))):
            5 ** rng.randrange(9) + rng.randrange(3) for _ in range(size)}


def test_the_acceptor_is_minimal_and_numbers_its_words():
    words = sorted(["tap", "taps", "top", "tops", "stop"])
    acceptor = Acceptor(words)
    assert len(acceptor.arcs) == 8  # before: tap, ap or op, p(s), (s), stop, top, op; end
    pairs = {frozenset((words[a], words[b])) for a, b in one_edit_pairs(acceptor, 9)}
    assert pairs == {frozenset(p) for p in combinations(words, 2) if is_near(*p)}


@pytest.mark.parametrize("partition_words", [50_000, 3])
def test_equals_trying_all_pairs(spark, monkeypatch, partition_words):
    monkeypatch.setattr(spelling, "PARTITION_WORDS", partition_words)
    counts = some_words(1) | some_words(2, "aé÷\U0001F642", 5, 7, 60)
    counts |= {"a" * 3000: 5, "a" * 3001: 90}
    rows = spark.createDataFrame([*counts.items(), (None, 7), ("none", None), ("", 3)],
                                 "word string, n long")
    got = group_variants(rows).collect()
    assert {tuple(r) for r in got} == brute_force(counts) and len(got) == len(counts)


def test_words_of_odd_texts(spark):
    docs = documents(spark, odd_rows(["Ärger ärger ÄRGER naïve_naïve x÷y"] * 3))
    found = words_of(docs)
    got = {r.word: r.n for r in count_words(found, 5, 3).collect()}
    assert got["naïve"] == 6 and got["Ärger"] == 6 and got["ärger"] == 3
    assert group_variants(count_words(words_of(documents(spark, [])))).count() == 0
