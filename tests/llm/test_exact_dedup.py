import hashlib
import re

from fxledger.llm.exact_dedup import drop_exact_copies, mark_exact_copies
from tests.llm.texts import documents, odd_rows


def _brute_force(rows):
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(doc_id)
    return {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest())
            for t, ids in groups.items() for i in ids}


def test_equals_grouping_by_text(spark):
    rows = odd_rows()
    got = mark_exact_copies(documents(spark, rows))
    assert got.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    assert {tuple(r) for r in got.collect()} == _brute_force(rows)


def test_a_group_over_many_ranges_stays_one_group(spark):
    rows = [(i, "same text" if i % 3 else f"text {i % 40}", None, None, None)
            for i in range(5000)]
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = {tuple(r) for r in mark_exact_copies(documents(spark, rows)).collect()}
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert got == _brute_force(rows)


def test_missing_and_repeated_ids(spark):
    rows = [(None, "x", None, None, None), (7, "x", None, None, None),
            (7, "x", None, None, None), (None, "y", None, None, None)]
    got = sorted(mark_exact_copies(documents(spark, rows)).drop("text_sha256").collect(), key=str)
    assert [tuple(r) for r in got] == [(7, 7, 3, False), (7, 7, 3, True), (None, 7, 3, False),
                                       (None, None, 1, True)]


def test_dropping_keeps_the_columns_and_the_smallest_id(spark):
    docs = documents(spark, [(5, "a b", "en", "s", 3), (2, "a  b", None, "t", 4),
                             (9, "c", "en", "s", 1)]).withColumnRenamed("source", "kept")
    left = drop_exact_copies(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {2, 9}


def test_no_rows(spark):
    assert mark_exact_copies(documents(spark, [])).count() == 0
