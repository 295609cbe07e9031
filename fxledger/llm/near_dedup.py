"""Near copies by SimHash fingerprints and Golay-code fuzzy hashing.

A 64-bit fingerprint is cut into three segments.  If two fingerprints differ in at
most 4 bits, some pair of segments holds at most 2 of them.  Each segment is decoded to
the nearby codewords of the Golay code, and the codeword numbers of each pair of
segments are keys.  Fingerprints that close always share a key, so only rows with equal
keys are compared, bit by bit.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.llm.batches import binary, id_and_text, pieces
from fxledger.llm.components import connected_components
from fxledger.llm.golay import decode
from fxledger.llm.rows import keep_first_of_groups
from fxledger.sources.tables import shared_work_dir

#: Words in a shingle, and seed of its XXH64 hash.
SHINGLE_WORDS, HASH_SEED = 4, 42
#: Fingerprints are linked at up to this many differing bits.  The keys guarantee 4.
MAX_BITS = 4
#: First bit and length of the fingerprint's segments.
SEGMENTS = ((0, 22), (22, 21), (43, 21))
#: Fingerprints with one key that are compared in one go.  A larger set is dealt into
#: blocks of this size, and every two blocks are compared on their own.
BLOCK = 50_000


def near_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fingerprint`` and ``component_id``.

    ``fingerprint`` is in 16 hexadecimal digits.  ``component_id`` is the smallest id
    reachable over links, a link being at most ``MAX_BITS`` differing bits.  Texts with
    fewer words than a shingle are hashed whole; those without words (NULL too) have
    fingerprint zero and are linked like any other.  Missing ids are passed over when
    the smallest is sought, so ``component_id`` is missing only if all ids are.

    Copies share a fingerprint and are compared once, and a group of near copies gives
    links that hold it together, not all its pairs.
    """
    shared_work_dir(docs.sparkSession)
    prints = id_and_text(docs, id_col, text_col).mapInArrow(
        _fingerprints, "doc_id long, print long").checkpoint()
    groups = prints.groupBy("print").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(links(groups.select("print")))
    groups = (groups.join(roots, F.col("print") == F.col("node"), "left")
              .select("print", "first_id", F.coalesce("root", "print").alias("root")))
    smallest = groups.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = groups.join(smallest, "root").select("print", "component_id")
    return prints.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_copies(docs: DataFrame, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """One row of ``docs`` for each group of near copies, with all its columns.

    The row with the smallest id stays; see ``rows`` for missing and repeated ids.
    """
    def groups(numbered: DataFrame, row: str) -> DataFrame:
        return near_copies(numbered, row, text_col).select("doc_id", "component_id")

    return keep_first_of_groups(docs, groups, id_col)


def simhash(text: bytes) -> int:
    """The fingerprint of a UTF-8 text: each bit as most shingle hashes have it."""
    words = text.lower().split()  # on bytes, both treat ASCII only
    joined = b" ".join(words)
    if not words:
        return 0
    if len(words) <= SHINGLE_WORDS:
        return xxhash.xxh64_intdigest(joined, HASH_SEED)
    sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
    ends = np.cumsum(sizes) - 1
    begins = ends - sizes + 1
    digest, last = xxhash.xxh64_intdigest, SHINGLE_WORDS - 1
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in
                       zip(begins[:-last].tolist(), ends[last:].tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 8192):
        part = hashes[start:start + 8192].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return sum(1 << bit for bit in np.flatnonzero(2 * ones > len(hashes)).tolist())


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in pieces(batches, "text"):
        prints = np.array([simhash(t) for t in binary(batch.column("text")).to_pylist()],
                          np.uint64)
        yield pa.record_batch([batch.column("doc_id"), pa.array(prints.view(np.int64))],
                              names=["doc_id", "print"])


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys of fingerprints, and for each key the place of its fingerprint.

    Two fingerprints with at most 2 differing bits in a pair of segments have a
    fingerprint between them that is 1 bit from either at most.  So each takes the
    codewords of itself and of all its neighbours by one bit.
    """
    near = []
    for first, size in SEGMENTS:
        own = (prints >> np.uint64(first)).astype(np.int64) & ((1 << size) - 1)
        near.append(decode(own[:, None] ^ np.array([0, *(1 << b for b in range(size))])))
    keys = []
    for pair, (i, j) in enumerate(((0, 1), (0, 2), (1, 2))):
        changed_i = near[i] << 12 | near[j][:, :1]
        changed_j = near[i][:, :1] << 12 | near[j][:, 1:]
        keys.append(np.concatenate([changed_i, changed_j], axis=1) | pair << 24)
    keys = np.sort(np.concatenate(keys, axis=1), axis=1)
    new = np.ones(keys.shape, bool)
    new[:, 1:] = keys[:, 1:] != keys[:, :-1]
    return keys[new].astype(np.int32), np.nonzero(new)[0]


def links(prints: DataFrame) -> DataFrame:
    """Links between distinct fingerprints that connect all near ones, as ``a`` and ``b``.

    Fingerprints are in a column of integers.
    """
    keyed = prints.toDF("print").mapInArrow(_with_keys, "key int, print long")
    found = (keyed.repartition("key").sortWithinPartitions("key")
             .withColumn("block", F.lit(0)).withColumn("other", F.lit(0))
             .mapInArrow(_compare, _LINKS).checkpoint())
    # Sets that were too large come back by blocks; each meets every block of its key.
    large = found.where("key IS NOT NULL").selectExpr("key", "a AS print", "block")
    counts = large.groupBy("key").agg(F.max("block").alias("last"))
    met = (large.join(counts, "key")
           .withColumn("peer", F.explode(F.sequence(F.lit(0), "last")))
           .select("key", "print", F.least("block", "peer").alias("block"),
                   F.greatest("block", "peer").alias("other")))
    own = found.where("key IS NULL").select("a", "b")
    if large.isEmpty():
        return own
    order = ("key", "block", "other")
    return own.unionByName(met.repartition(*order).sortWithinPartitions(*order)
                           .mapInArrow(_compare_blocks, _LINKS).select("a", "b"))


_LINKS = "a long, b long, key int, block int"


def _with_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 4096):
            prints = batch.column("print").slice(start, 4096).to_numpy(zero_copy_only=False)
            keys, place = fuzzy_keys(prints.view(np.uint64))
            yield pa.record_batch([pa.array(keys), pa.array(prints[place])],
                                  names=["key", "print"])


def _compare(batches):
    return _links_by_key(batches, BLOCK)


def _compare_blocks(batches):
    return _links_by_key(batches, None)


def _links_by_key(batches: Iterator[pa.RecordBatch],
                  limit: int | None) -> Iterator[pa.RecordBatch]:
    """Links within each run of rows with one key, which may span batches.

    Beyond ``limit`` rows, those of a key come back uncompared, numbered by block.
    """
    held: list[np.ndarray] = []  # columns of the run that may go on
    returned = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64)
                         for c in ("key", "block", "other", "print")])
        rows = np.concatenate([*held, rows], axis=1)
        last = int(np.flatnonzero((rows[:3] != rows[:3, -1:]).any(axis=0)).max(initial=-1)) + 1
        if returned and last:
            # The run that was being returned ends inside this batch.
            end = int(np.flatnonzero((rows[:3] != rows[:3, :1]).any(axis=0))[0])
            yield _uncompared(rows[:, :end], returned)
            rows, last, returned = rows[:, end:], last - end, 0
        if last:
            yield _linked(rows[:, :last])
        held = [rows[:, last:]]
        while limit and held[0].shape[1] > limit:
            yield _uncompared(held[0][:, :limit], returned)
            held, returned = [held[0][:, limit:]], returned + 1
    if held:
        rows = held[0]
        yield _uncompared(rows, returned) if returned else _linked(rows)


def _uncompared(rows: np.ndarray, block: int) -> pa.RecordBatch:
    n = rows.shape[1]
    return pa.record_batch(
        [pa.array(rows[3]), pa.nulls(n, pa.int64()), pa.array(rows[0].astype(np.int32)),
         pa.array(np.full(n, block, np.int32))], names=["a", "b", "key", "block"])


def _linked(rows: np.ndarray) -> pa.RecordBatch:
    """Links within complete runs of rows with one key."""
    prints = rows[3].view(np.uint64)
    starts = np.flatnonzero(np.append(True, (rows[:3, 1:] != rows[:3, :-1]).any(axis=0)))
    sizes = np.diff(np.append(starts, len(prints)))
    few = 8
    small = np.repeat(np.where((sizes > 1) & (sizes <= few), np.arange(len(sizes)), -1), sizes)
    found = []
    for lag in range(1, few):
        at = np.flatnonzero((small[lag:] == small[:-lag]) & (small[lag:] >= 0))
        at = at[np.bitwise_count(prints[at] ^ prints[at + lag]) <= MAX_BITS]
        found.append(np.stack([prints[at], prints[at + lag]]))
    for start, size in zip(starts[sizes > few].tolist(), sizes[sizes > few].tolist()):
        found.extend(_forest(prints[start:start + size]))
    a, b = np.unique(np.concatenate(found, axis=1), axis=1).view(np.int64)
    none = pa.nulls(len(a), pa.int32())
    return pa.record_batch([pa.array(a), pa.array(b), none, none],
                           names=["a", "b", "key", "block"])


def _forest(prints: np.ndarray) -> Iterator[np.ndarray]:
    """As few links as connect all near fingerprints of one key.

    What has been reached is compared only with what has not, so a dense group costs
    about its size, not its square.
    """
    left = prints
    while len(left) > 1:
        reached, left = left[:1], left[1:]
        while len(reached) and len(left):
            some, reached = reached[:32], reached[32:]
            near = np.bitwise_count(some[:, None] ^ left) <= MAX_BITS
            hit = near.any(axis=0)
            yield np.stack([some[near.argmax(axis=0)[hit]], left[hit]])
            reached, left = np.concatenate([reached, left[hit]]), left[~hit]
