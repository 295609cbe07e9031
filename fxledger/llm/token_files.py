"""Token ids of documents in compressed binary files, in the order of their ids.

A file begins with ``TIDS``, the number of documents and a checksum; the ids of the
documents and their numbers of tokens follow as 64-bit integers, and then the blocks of
``id_coder``.  All numbers are little-endian.
"""

from __future__ import annotations

import functools
import string
import struct
import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import WhitespaceSplit

from fxledger.llm.batches import NO_ID, id_and_text, ids_array, ids_of, pieces
from fxledger.llm.id_coder import decode_ids, encode_ids
from fxledger.llm.storage import open_file, write_file
from fxledger.llm.vocabularies import PLAIN_TEXT, library_tokenizer, tokenizer_file
from fxledger.sources.tables import shared_work_dir

#: Ids after which a file is closed.
FILE_IDS = 4_000_000
#: Words whose ids a worker remembers before it forgets those not met for as long.
CACHE_SIZE = 400_000

#: Ids of runs of letters that a worker remembers before it begins anew.
KNOWN_IDS = 4_000_000
#: Text in which each different word is encoded once.
BATCH_BYTES = 32 << 20

#: Lists of ids: all ids, one list after another, and where each list ends.
_Lists = tuple[np.ndarray, np.ndarray]

_NO_LISTS: _Lists = np.zeros(0, np.uint32), np.zeros(0, np.int64)

_HEAD = struct.Struct("<4sQI")
#: Most words are Western letters, then perhaps signs.  No token holds both.  Apostrophes are
#: left out, as they may belong to the letters around them.
_WESTERN = "".join(c for c in map(chr, range(256)) if c.isalpha() and c not in "ªµº")
_SIGNS = string.punctuation.replace("'", "")


def write_token_files(docs: DataFrame, folder: str, end_id: int, tokenizer: str | None = None,
                      id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every row's whole text and write the ids to files below ``folder``.

    ``tokenizer`` is a file of the tokenizers library that cuts texts at white space and
    between letters and other signs; the default is ``word_bpe_49k.json`` in the folder
    ``TOKENIZER_DIR``.  No special tokens are added but ``end_id``, which ends each
    document, so a NULL or empty text is just that.  Ids must be below 65,536.  Documents without id come last.

    Returns one row per file: ``part`` and ``nth``, which order the files, ``path``,
    ``n_docs`` and ``n_ids``.  A task that is run again writes files of new names; only
    files that are returned belong to the table.
    """
    shared_work_dir(docs.sparkSession)
    tokenizer = tokenizer or tokenizer_file("word_bpe_49k.json")
    rank = F.coalesce("doc_id", F.lit(int(NO_ID)))
    return (id_and_text(docs, id_col, text_col).withColumn("rank", rank)
            .repartitionByRange("rank").sortWithinPartitions("rank").drop("rank")
            .mapInArrow(_writer(folder.rstrip("/"), end_id, tokenizer),
                        "part int, nth int, path string, n_docs long, n_ids long").checkpoint())


def read_token_files(files: DataFrame) -> DataFrame:
    """One row per document of the files that ``write_token_files`` returned.

    Returns ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens`` and
    ``ids_crc32`` (of the ids as 32-bit integers).  Damaged files raise an error.
    """
    order = Window.orderBy("part", "nth").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("path", F.coalesce(F.sum("n_ids").over(order), F.lit(0))
                          .alias("start"))
    return placed.repartition(max(1, files.count())).mapInArrow(
        _read, "doc_id long, start long, n_tokens long, ids_crc32 long")


class _WordIds(dict):
    """Ids of words, as bytes; a missing word is encoded and remembered."""

    def __init__(self, tokenizer: str):
        super().__init__()
        self.older: dict[str, bytes] = {}
        self.library = library_tokenizer(tokenizer)
        # How the tokenizer writes each letter before it merges them.
        self.letters = {ord(c): self._before_merging(c) for c in _WESTERN + ","}
        self.merge = Tokenizer(self.library.model)
        self.merge.pre_tokenizer = WhitespaceSplit()
        self.runs, self.run_ids = pa.array([], pa.large_string()), _NO_LISTS
        # Ends each run of letters, whose own ids never include it.
        [self.comma] = self.library.encode(",", add_special_tokens=False).ids

    def _before_merging(self, letter: str) -> str:
        normal = self.library.normalizer.normalize_str(letter)
        return self.library.pre_tokenizer.pre_tokenize_str(normal)[0][0]

    def encode(self, text: str) -> bytes:
        return array("I", self.library.encode(text, add_special_tokens=False).ids).tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(word) >= 100:
            return self.encode(word)
        if len(self) > CACHE_SIZE:
            self.older = dict(self)
            self.clear()
        ids = self[word] = self.older.get(word) or self.encode(word)
        return ids

    def encode_runs(self, runs: pa.Array) -> _Lists:
        """Ids of runs of Western letters, which may be empty, in one go."""
        text = "".join(run + " , " for run in runs.to_pylist()).translate(self.letters)
        found = self.merge.encode_batch_fast([text], add_special_tokens=False)[0]
        ids = np.frombuffer(array("I", found.ids), np.uint32)
        is_comma = ids == self.comma
        return ids[~is_comma], np.flatnonzero(is_comma) - np.arange(len(runs))

    def find_runs(self, runs: pa.Array) -> _Lists:
        """As ``encode_runs``, for different runs, which are remembered for later batches."""
        if len(self.run_ids[0]) > KNOWN_IDS:
            self.runs, self.run_ids = runs[:0], _NO_LISTS
        rows = pc.index_in(runs, self.runs).fill_null(-1).to_numpy()
        is_new = rows < 0
        rows = np.where(is_new, len(self.runs) + np.cumsum(is_new) - 1, rows)
        new = runs.filter(pa.array(is_new))
        self.runs = pa.concat_arrays([self.runs, new])
        self.run_ids = _join(self.run_ids, self.encode_runs(new))
        return _take(self.run_ids, rows)

    def encode_plain(self, texts: pa.Array) -> _Lists:
        """Ids of plain texts; each different word is encoded once."""
        # No token reaches across white space.
        split = pc.ascii_split_whitespace(texts.cast(pa.large_string()))
        words = split.flatten().dictionary_encode()
        after = pc.utf8_ltrim(words.dictionary, characters=_WESTERN)
        western = pc.equal(pc.ascii_ltrim(after, characters=_SIGNS), "")
        runs = pc.if_else(western, pc.ascii_rtrim(words.dictionary, characters=_SIGNS),
                          "").dictionary_encode()
        others = pc.if_else(western, after, words.dictionary).dictionary_encode()
        ids, ends = self.find_runs(runs.dictionary)
        rest = [self[word] if word else b"" for word in others.dictionary.to_pylist()]
        parts = _join((ids, ends), (np.frombuffer(b"".join(rest), np.uint32),
                                    np.cumsum([len(r) // 4 for r in rest], dtype=np.int64)))
        pairs = np.column_stack([runs.indices, np.add(others.indices, len(ends))])
        ids, ends = _take(parts, pairs.ravel())
        ids, ends = _take((ids, ends[1::2]), words.indices.to_numpy())
        # Every text has a word, though it may be empty.
        return ids, ends[np.cumsum(pc.list_value_length(split)) - 1]


def _join(first: _Lists, second: _Lists) -> _Lists:
    return (np.concatenate([first[0], second[0]]),
            np.concatenate([first[1], len(first[0]) + second[1]]))


def _take(lists: _Lists, rows: np.ndarray) -> _Lists:
    """The lists in ``rows``, one after another."""
    ids, ends = lists
    sizes = np.diff(ends, prepend=0)[rows]
    new_ends = np.cumsum(sizes)
    return ids[np.arange(sizes.sum()) + np.repeat(ends[rows] - new_ends, sizes)], new_ends


@functools.lru_cache(maxsize=1)
def _word_ids(tokenizer: str) -> _WordIds:
    """Lives as long as the Python worker, so later tasks know the words of earlier ones."""
    return _WordIds(tokenizer)


def _writer(folder: str, end_id: int, tokenizer: str):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, words = TaskContext.get().partitionId(), _word_ids(tokenizer)
        end = np.array([end_id], np.uint32).tobytes()
        ids, texts, n_ids, nth = [], [], 0, 0
        for batch in pieces(batches, "text", BATCH_BYTES):
            ids.append(ids_of(batch.column("doc_id")))
            odd = {row: text for row, text in enumerate(batch.column("text").to_pylist())
                   if not PLAIN_TEXT(text)}
            plain = np.array([row not in odd for row in range(batch.num_rows)])
            found, ends = words.encode_plain(pc.if_else(plain, batch.column("text"), ""))
            start = 0
            for row, stop in enumerate(ends.tolist()):
                text = words.encode(odd[row]) if row in odd else found[start:stop].tobytes()
                texts.append(text + end)
                n_ids += len(texts[-1]) // 4
                start = stop
            if n_ids >= FILE_IDS:
                yield _write(folder, part, nth, np.concatenate(ids), texts)
                ids, texts, n_ids, nth = [], [], 0, nth + 1
        if texts:
            yield _write(folder, part, nth, np.concatenate(ids), texts)
    return write


def _write(folder: str, part: int, nth: int, ids: np.ndarray, texts: list[bytes]):
    index = np.concatenate([ids, np.array([len(t) // 4 for t in texts])]).astype("<i8").tobytes()
    tokens = np.frombuffer(b"".join(texts), np.uint32)
    path = f"{folder}/ids-{part:05}-{nth:03}-{uuid.uuid4().hex[:8]}.tids"
    write_file(path, _HEAD.pack(b"TIDS", len(ids), zlib.crc32(index)) + index
               + encode_ids(tokens))
    return pa.record_batch([pa.array([part], pa.int32()), pa.array([nth], pa.int32()),
                            pa.array([path]), pa.array([len(ids)]), pa.array([len(tokens)])],
                           names=["part", "nth", "path", "n_docs", "n_ids"])


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for file in batch.to_pylist():
            with open_file(file["path"]) as opened:
                data = opened.read()
            magic, n_docs, checksum = _HEAD.unpack_from(data)
            index = data[_HEAD.size:_HEAD.size + 16 * n_docs]
            if magic != b"TIDS" or zlib.crc32(index) != checksum:
                raise ValueError(f"{file['path']} is damaged")
            ids, sizes = np.frombuffer(index, "<i8").reshape(2, -1)
            tokens = decode_ids(data[_HEAD.size + len(index):]).astype("<u4").tobytes()
            ends = np.cumsum(sizes)
            sums = [zlib.crc32(tokens[4 * (end - size):4 * end])
                    for end, size in zip(ends.tolist(), sizes.tolist())]
            yield pa.record_batch([ids_array(ids), pa.array(ends - sizes + file["start"]),
                                   pa.array(sizes), pa.array(sums, pa.int64())],
                                  names=["doc_id", "start", "n_tokens", "ids_crc32"])
