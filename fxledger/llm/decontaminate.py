"""Benchmark passages in documents, found by winnowing.

Of every window of neighbouring k-grams, only those with the smallest hash are kept
as fingerprints.  A passage that is long enough is a whole window on both sides, so
documents and benchmark items always share one of its fingerprints.  Fingerprints carry
the words around them, so after Spark has joined both sides, each shared one is
extended to the passage it lies in without reading any text again.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from fxledger.llm.batches import binary, pieces
from fxledger.llm.rows import drop_rows, number_rows

#: Words of a passage that counts as leaked.
PASSAGE_WORDS = 10
#: Words of a fingerprint's k-gram.  A window holds PASSAGE_WORDS - GRAM_WORDS + 1.
GRAM_WORDS = 5
#: Words kept on either side of a fingerprint: as far as a passage around it can reach.
REACH = PASSAGE_WORDS - GRAM_WORDS
#: The filter of known fingerprints has two to this power bits (8 MB), whatever the
#: benchmark's size.  A fuller filter lets more fingerprints through to the join.
FILTER_POWER = 26

# A-Z to lower case; every other ASCII character but a-z and 0-9 ends a word.
_WORD_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32
                    for b in bytes(range(256)).lower())
_FACTOR = np.uint64(0x9E3779B97F4A7C15)
# Codes of words are odd, so these ends of texts equal no word and not each other.
_DOCUMENT_END, _ITEM_END = np.uint64(0), np.uint64(2)

_ITEM_MARKS = "item_id string, need int, hash long, before array<long>, after array<long>"
_MARKED = ("row long, doc_id long, n_words long, marks array<struct<need:int,hash:long,"
           "before:array<long>,after:array<long>,at:array<int>>>")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id",
                   text_col: str = "text", item_id_col: str = "item_id",
                   item_text_col: str = "text") -> DataFrame:
    """One row per document row with the benchmark passages that it holds.

    A passage is any 10 consecutive words of an item, or the whole of a shorter item.
    Returns ``doc_id``, ``n_words``, ``spans`` (word positions inside any passage, as
    half-open ranges that may overlap) and ``items`` (ids of the items found, as
    sorted text).  A NULL or empty text has no words and no spans; items without
    words are never found, and items without an id give spans but no entry in
    ``items``.  An empty benchmark finds nothing.  Rows with a repeated or missing id
    each keep a result of their own.

    Words are compared by 64-bit hashes.  Documents are read once.  Only fingerprints
    that pass a filter of fixed size are joined with those of the benchmark.
    """
    items = benchmark.select(F.col(item_id_col).cast("string").alias("item_id"),
                             F.coalesce(F.col(item_text_col).cast("string"), F.lit(""))
                             .alias("text"))
    known = items.mapInArrow(_mark_items, _ITEM_MARKS).distinct()
    numbered, row = number_rows(docs)
    marked = numbered.select(
        F.col(row).alias("row"), F.col(id_col).cast("long").alias("doc_id"),
        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
    ).mapInArrow(_mark_documents(docs.sparkSession.sparkContext.broadcast(_filter(known))),
                 _MARKED)
    # A row without fingerprints stays, under a key of its own that no item has.
    mark = F.col("mark")
    ours = marked.select("row", "doc_id", "n_words", F.explode_outer("marks").alias("mark")).select(
        "row", "doc_id", "n_words", "mark", F.coalesce(mark.need, F.lit(0)).alias("need"),
        F.coalesce(mark.hash, F.xxhash64("row")).alias("hash"))
    left = _alike(mark.before, F.col("before"))
    right = _alike(mark.after, F.col("after"))
    size = F.when(F.col("need") < PASSAGE_WORDS, F.col("need")).otherwise(GRAM_WORDS)
    spans = F.when(left + size + right >= F.col("need"), F.transform(
        mark.at, lambda at: F.struct((at - left).alias("begin"), (at + size + right).alias("end"))))
    found = ours.join(known, ["need", "hash"], "left").select(
        "row", "doc_id", "n_words", "item_id", spans.alias("spans"))
    return found.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"), F.max("n_words").alias("n_words"),
        F.array_distinct(F.flatten(F.collect_set("spans"))).alias("spans"),
        F.sort_array(F.collect_set(F.when(F.col("spans").isNotNull(), F.col("item_id"))))
        .alias("items")).drop("row")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame,
                      text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` without any benchmark passage, with all their columns."""
    def found(numbered: DataFrame, row: str) -> DataFrame:
        hits = benchmark_hits(numbered, benchmark, row, text_col)
        return hits.where(F.size("spans") > 0).select("doc_id")

    return drop_rows(docs, found)


def words_inside(spans: str = "spans"):
    """How many word positions lie inside any of the (possibly overlapping) spans."""
    start = F.struct(F.lit(0).alias("total"), F.lit(0).alias("reach"))
    return F.aggregate(
        F.sort_array(spans), start,
        lambda seen, span: F.struct(
            (seen.total + F.greatest(F.lit(0), span.end - F.greatest(span.begin, seen.reach)))
            .alias("total"),
            F.greatest(seen.reach, span.end).alias("reach")),
        lambda seen: seen.total.cast("long"))


def split_words(text: bytes) -> list[bytes]:
    """Lower-cased words: runs of ASCII letters, digits and any non-ASCII character."""
    return text.translate(_WORD_BYTES).split()


def grams(codes: np.ndarray, k: int) -> np.ndarray:
    """A 64-bit hash of each run of ``k`` word codes."""
    n = max(0, len(codes) - k + 1)
    spread = codes.astype(np.uint64) * _FACTOR
    spread ^= spread >> np.uint64(29)
    out = np.zeros(n, np.uint64)
    for j in range(k):
        out *= _FACTOR
        out += spread[j:j + n]
    return out ^ (out >> np.uint64(32))


def winnow(hashes: np.ndarray, window: int) -> np.ndarray:
    """Positions holding the smallest hash of any window of neighbours, ties included."""
    n = len(hashes) - window + 1
    if n < 1:
        return np.zeros(0, np.int64)
    least = hashes[:n].copy()
    for j in range(1, window):
        np.minimum(least, hashes[j:j + n], out=least)
    # A position is chosen if the largest minimum among its windows is its own hash.
    most = np.zeros(len(hashes), np.uint64)
    for j in range(window):
        np.maximum(most[j:j + n], least, out=most[j:j + n])
    return np.flatnonzero(most == hashes)


def word_codes(texts: list[list[bytes]], end: np.uint64) -> np.ndarray:
    """Odd 64-bit hashes of the words of all texts in a row, with ``end`` after each text."""
    sizes = np.array([len(words) + 1 for words in texts], np.int64)
    codes = np.fromiter(map(xxh3_64_intdigest, chain.from_iterable((*t, b"") for t in texts)),
                        np.uint64, int(sizes.sum()))
    codes |= np.uint64(1)
    codes[np.cumsum(sizes) - 1] = end
    return codes


def _surroundings(codes: np.ndarray, at: np.ndarray, need: int,
                  end: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """The words before (nearest first) and after the k-grams at ``at``.

    Short items must match as a whole, so nothing around them counts.
    """
    if need < PASSAGE_WORDS:
        blank = np.full((len(at), REACH), end)
        return blank, blank
    padded = np.concatenate([np.full(REACH, end), codes, np.full(REACH, end)])
    steps = np.arange(REACH)
    return (padded[at[:, None] + REACH - 1 - steps],
            padded[at[:, None] + REACH + GRAM_WORDS + steps])


def _lists(values: np.ndarray) -> pa.Array:
    """The rows of a matrix as lists."""
    rows, width = values.shape
    return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1) * width, pa.int32()),
                                    pa.array(np.ascontiguousarray(values).view(np.int64).ravel()))


def _mark_items(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The fingerprints of benchmark items; a short item has one, made of all its words."""
    for batch in batches:
        for item_id, text in zip(batch.column("item_id"), binary(batch.column("text")).to_pylist()):
            words = split_words(text)
            if not words:
                continue
            codes, need = word_codes([words], _ITEM_END)[:-1], min(len(words), PASSAGE_WORDS)
            if need < PASSAGE_WORDS:
                hashes, at = grams(codes, need), np.zeros(1, np.int64)
            else:
                hashes = grams(codes, GRAM_WORDS)
                at = winnow(hashes, REACH + 1)
            before, after = _surroundings(codes, at, need, _ITEM_END)
            yield pa.record_batch(
                [pa.array([item_id.as_py()] * len(at), pa.string()),
                 pa.array(np.full(len(at), need, np.int32)), pa.array(hashes[at].view(np.int64)),
                 _lists(before), _lists(after)],
                names=["item_id", "need", "hash", "before", "after"])


def _filter(known: DataFrame) -> tuple[np.ndarray, list[int]]:
    """A bit for each fingerprint of the benchmark, and the lengths that passages have."""
    place = F.shiftrightunsigned("hash", 64 - FILTER_POWER)
    parts = known.select(place.alias("place"), "need").groupBy(
        F.shiftright("place", 6).alias("word")).agg(
        F.expr("bit_or(shiftleft(1L, cast(place & 63 AS int)))").alias("bits"),
        F.expr("bit_or(shiftleft(1, need))").alias("needs")).toArrow()
    bits = np.zeros(1 << (FILTER_POWER - 6), np.int64)
    bits[parts["word"].to_numpy()] = parts["bits"].to_numpy()
    needs = int(np.bitwise_or.reduce(parts["needs"].to_numpy().astype(np.int64), initial=0))
    return bits.view(np.uint64), [n for n in range(1, PASSAGE_WORDS + 1) if needs >> n & 1]


def _mark_documents(known):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits, needs = known.value
        for batch in pieces(batches, "text"):
            texts = [split_words(t) for t in binary(batch.column("text")).to_pylist()]
            sizes = np.array([len(t) for t in texts], np.int64)
            codes = word_codes(texts, _DOCUMENT_END)
            marks = [_known_marks(codes, need, bits) for need in needs]
            yield pa.record_batch(
                [batch.column("row"), batch.column("doc_id"), pa.array(sizes),
                 _marks_by_text(marks, np.cumsum(sizes + 1) - sizes - 1)],
                names=["row", "doc_id", "n_words", "marks"])
    return scan


def _known_marks(codes: np.ndarray, need: int, bits: np.ndarray) -> np.ndarray:
    """Position, need, hash and surroundings of the fingerprints that the filter knows."""
    hashes = grams(codes, GRAM_WORDS if need == PASSAGE_WORDS else need)
    at = winnow(hashes, REACH + 1) if need == PASSAGE_WORDS else np.arange(len(hashes))
    place = hashes[at] >> np.uint64(64 - (len(bits) * 64).bit_length() + 1)
    at = at[(bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)) == 1]
    before, after = _surroundings(codes, at, need, _DOCUMENT_END)
    return np.column_stack([at, np.full(len(at), need), hashes[at].view(np.int64),
                            before.view(np.int64), after.view(np.int64)])


def _marks_by_text(marks: list[np.ndarray], begins: np.ndarray) -> pa.Array:
    """For each text its fingerprints; equal ones are put together with all their places."""
    rows = np.concatenate([np.zeros((0, 3 + 2 * REACH), np.int64), *marks])
    text = np.searchsorted(begins, rows[:, 0], "right") - 1
    at = (rows[:, 0] - begins[text]).astype(np.int32)
    rows[:, 0] = text
    order = np.lexsort(rows.T[::-1])
    rows, at = rows[order], at[order]
    first = np.flatnonzero(np.r_[True, (rows[1:] != rows[:-1]).any(axis=1)][:len(rows)])
    places = pa.ListArray.from_arrays(pa.array(np.r_[first, len(rows)], pa.int32()), pa.array(at))
    rows = rows[first]
    fields = {"need": pa.array(rows[:, 1].astype(np.int32)), "hash": pa.array(rows[:, 2].copy()),
              "before": _lists(rows[:, 3:3 + REACH]), "after": _lists(rows[:, 3 + REACH:]),
              "at": places}
    ends = np.searchsorted(rows[:, 0], np.arange(len(begins) + 1))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()),
                                    pa.StructArray.from_arrays(fields.values(), list(fields)))


def _alike(ours: Column, theirs: Column) -> Column:
    """How many words agree, from the first on."""
    same, count = F.lit(True), F.lit(0)
    for i in range(REACH):
        same = same & (F.get(ours, F.lit(i)) == F.get(theirs, F.lit(i)))
        count = count + same.cast("int")
    return count
