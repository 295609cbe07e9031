"""Token counts by looking pre-tokens up in two tiers.

A compact table with the token counts of frequent pre-tokens goes to every task.
Pre-tokens missing there are encoded once by each Python worker and kept in its own
cache.  No pre-token is ever shuffled.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxledger.llm.batches import id_and_text, pieces
from fxledger.llm.vocabularies import PLAIN_TEXT, library_tokenizer, tokenizer_file

#: How byte-level BPE cuts a text before merging; merges never cross these cuts.
PRE_TOKEN = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                          r"|\s+(?!\S)|\s+")

#: Documents looked at for frequent pre-tokens, and characters read of each.  They
#: fill a cache, so the counts do not depend on them.
SAMPLE_DOCS, SAMPLE_CHARS = 2000, 4000
TABLE_SIZE = 50_000
#: Pre-tokens a worker remembers before it starts over.
CACHE_SIZE = 500_000


def count_tokens(docs: DataFrame, tokenizer: str | None = None, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` of every row's whole text.

    ``tokenizer`` is the file of a byte-level BPE tokenizer of the tokenizers library;
    the default is ``byte_bpe_50k.json`` in the folder ``TOKENIZER_DIR``.  Counts equal
    the library's without added special tokens; special strings inside a text count
    as the library's default has them.  A NULL or empty text has no tokens.
    """
    tokenizer = tokenizer or tokenizer_file("byte_bpe_50k.json")
    texts = id_and_text(docs, id_col, text_col)
    table = docs.sparkSession.sparkContext.broadcast(_frequent(texts, tokenizer))
    return texts.mapInArrow(_counter(tokenizer, table),
                            "doc_id long, n_bytes long, n_tokens long")


def _frequent(texts: DataFrame, tokenizer: str) -> tuple[str, bytes]:
    """Frequent pre-tokens, joined by NUL, and their token counts, one byte each."""
    seen: Counter[str] = Counter()
    for row in texts.select(F.substring("text", 1, SAMPLE_CHARS)).take(SAMPLE_DOCS):
        seen.update(PRE_TOKEN.findall(row[0]))
    keys = [w for w, _ in seen.most_common(TABLE_SIZE) if "\0" not in w and len(w) < 200]
    encoded = library_tokenizer(tokenizer).encode_batch(keys, add_special_tokens=False)
    counts = np.array([len(e.ids) for e in encoded], np.int64)
    return ("\0".join(k for k, n in zip(keys, counts) if n < 256),
            counts[counts < 256].astype(np.uint8).tobytes())


class _Lengths(dict):
    """Token counts of pre-tokens; a missing one is encoded and remembered."""

    def __init__(self, tokenizer: str, table: tuple[str, bytes]):
        super().__init__()
        self.encode = library_tokenizer(tokenizer).encode
        self.table = dict(zip(table[0].split("\0"), table[1])) if table[1] else {}
        self.update(self.table)

    def __missing__(self, pre_token: str) -> int:
        if len(self) > CACHE_SIZE:
            self.clear()
            self.update(self.table)
        n = len(self.encode(pre_token, add_special_tokens=False).ids)
        if len(pre_token) < 200:
            self[pre_token] = n
        return n


_caches: dict[str, _Lengths] = {}


def _counter(tokenizer: str, table):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = f"{tokenizer}:{os.path.getsize(tokenizer)}"
        if key not in _caches:  # lives as long as the Python worker
            _caches[key] = _Lengths(tokenizer, table.value)
        lengths = _caches[key]
        length_of = lengths.__getitem__
        specials = regex.compile("|".join(map(regex.escape, _special_strings(tokenizer)))
                                 or r"(?!)")
        for batch in pieces(batches, "text"):
            texts = batch.column("text").to_pylist()
            n_tokens = [
                sum(map(length_of, PRE_TOKEN.findall(t)))
                if PLAIN_TEXT(t) and not specials.search(t)
                else len(lengths.encode(t, add_special_tokens=False).ids)
                for t in texts]
            yield pa.record_batch(
                [batch.column("doc_id"),
                 pa.array([len(t.encode()) for t in texts], pa.int64()),
                 pa.array(n_tokens, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])
    return count


def _special_strings(tokenizer: str) -> list[str]:
    return [t.content for t in library_tokenizer(tokenizer).get_added_tokens_decoder().values()]
