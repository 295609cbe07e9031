import random
import re

import numpy as np
import pytest
import xxhash

from fxledger.llm import near_dedup
from fxledger.llm.components import connected_components
from fxledger.llm.golay import GENERATOR, decode
from fxledger.llm.near_dedup import drop_near_copies, fuzzy_keys, links, near_copies
from tests.llm.texts import babble, documents, odd_rows


def _fingerprint(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _components(nodes, near):
    """The smallest node reachable from each, by comparing all pairs."""
    root = {n: n for n in nodes}
    def find(n):
        while root[n] != n:
            n = root[n]
        return n
    nodes = list(nodes)
    for i, a in enumerate(nodes):
        for b in nodes[:i]:
            if near(a, b):
                x, y = find(a), find(b)
                root[max(x, y)] = min(x, y)
    return {n: find(n) for n in nodes}


def test_every_word_is_near_its_codeword():
    words = np.arange(1 << 23)
    numbers = decode(words)
    assert (np.bincount(numbers) == 2048).all()
    codewords = np.zeros(4096, np.int64)
    for bit in range(12):  # multiples of the generator
        codewords[np.arange(4096) >> bit & 1 == 1] ^= GENERATOR << bit
    assert (np.bitwise_count(words ^ codewords[np.argsort(codewords >> 11)][numbers]) <= 3).all()


def test_near_fingerprints_share_a_key():
    rng = random.Random(1)
    for _ in range(3000):
        a = rng.getrandbits(64)
        b = a
        for bit in rng.sample(range(64), rng.randrange(5)):
            b ^= 1 << bit
        keys, place = fuzzy_keys(np.array([a, b], np.uint64))
        assert set(keys[place == 0]) & set(keys[place == 1])


def test_equals_comparing_all_pairs(spark):
    base = [babble(i, 120) for i in range(25)]
    rng = random.Random(5)
    texts = []
    for text in base * 8:
        words = text.split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = f"w{rng.randrange(400)}"
        texts.append(" ".join(words))
    rows = odd_rows(texts)
    prints = {r[0]: _fingerprint(r[1]) for r in rows}
    root = _components(prints, lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    got = near_copies(documents(spark, rows)).collect()
    assert {tuple(r) for r in got} == {(i, f"{prints[i]:016x}", root[i]) for i in prints}
    kept = drop_near_copies(documents(spark, rows))
    assert sorted(r.doc_id for r in kept.collect()) == sorted(set(root.values()))


@pytest.mark.parametrize("block", [near_dedup.BLOCK, 40])
def test_a_dense_group_stays_connected(spark, monkeypatch, block):
    monkeypatch.setattr(near_dedup, "BLOCK", block)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "64")
    rng = random.Random(2)
    prints = set()
    for centre in (0, (1 << 64) - 1, rng.getrandbits(64)):
        for _ in range(250):
            p = centre
            for bit in rng.sample(range(64), rng.randrange(6)):
                p ^= 1 << bit
            prints.add(p - (1 << 64) if p >> 63 else p)
    try:
        rows = spark.createDataFrame([(p,) for p in prints], "print long")
        found = connected_components(links(rows))
        got = {r.node: r.root for r in found.collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    want = _components(prints, lambda a, b: ((a ^ b) & (1 << 64) - 1).bit_count() <= 4)
    assert got == {n: r for n, r in want.items() if n != r}


def test_long_chains(spark):
    chain = [(i, i + 1) for i in range(200)] + [(500, 500), (700, 600), (700, 600)]
    got = connected_components(spark.createDataFrame(chain, "a long, b long"))
    assert {tuple(r) for r in got.collect()} == {(i, 0) for i in range(1, 201)} | {(700, 600)}


def test_missing_ids_and_no_rows(spark):
    rows = [(None, "a b c", None, None, None), (4, "a b c", None, None, None),
            (None, "x", None, None, None)]
    assert {r.component_id for r in near_copies(documents(spark, rows)).collect()} == {4, None}
    kept = drop_near_copies(documents(spark, rows)).collect()
    assert {(r.doc_id, r.text) for r in kept} == {(4, "a b c"), (None, "x")} and len(kept) == 2
    assert [r.doc_id for r in drop_near_copies(documents(spark, rows[:2])).collect()] == [4]
    assert near_copies(documents(spark, [])).count() == 0
