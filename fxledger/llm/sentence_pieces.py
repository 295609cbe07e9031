"""SentencePiece encoding that knows where each piece came from.

The model's compiled character map is applied by longest prefix, as its library does,
and every normalised byte keeps the place of its source.  Piece lengths then lead from
the library's ids to byte spans of the original text.
"""

from __future__ import annotations

import functools
import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

from fxledger.llm.batches import id_and_text, pieces
from fxledger.llm.vocabularies import tokenizer_file

#: What the library puts in place of a space, in UTF-8.
SPACE = "▁".encode()
#: Words whose ids a worker remembers before it starts over.
CACHE_SIZE = 500_000


class Encoded(NamedTuple):
    """Ids of a text, and the half-open span of its UTF-8 bytes behind each."""
    ids: np.ndarray
    begins: np.ndarray
    ends: np.ndarray


def encode_pieces(docs: DataFrame, model: str | None = None, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """``doc_id``, ``ids``, ``begins`` and ``ends`` of every row's whole text.

    ``model`` is a SentencePiece model file; the default is ``piece_bpe_32k.model`` in
    the folder ``TOKENIZER_DIR``.  Ids equal the library's, without begin or end ids.
    ``begins`` and ``ends`` are UTF-8 byte offsets into the text as it was; a piece made
    only by the normaliser has an empty span.  A NULL or empty text has no pieces.
    """
    model = model or tokenizer_file("piece_bpe_32k.model")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.of(model)
        for batch in pieces(batches, "text", 1 << 20):
            rows = [encoder.encode(t) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), *(
                pa.array([getattr(r, field) for r in rows], pa.list_(pa.int32()))
                for field in Encoded._fields)], names=["doc_id", *Encoded._fields])

    return id_and_text(docs, id_col, text_col).mapInArrow(
        encode, "doc_id long, ids array<int>, begins array<int>, ends array<int>")


def encode_and_decode(docs: DataFrame, model: str | None = None, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encode every row's whole text, decode the ids again, and return digests of both.

    Returns ``doc_id``, ``n_tokens``, ``ids_sha256`` (of the decimal ids, joined by
    commas), ``decoded_sha256`` (of the decoded text) and ``n_covered``, the bytes of
    the text inside the span of some piece.  Digests are taken where the ids are made,
    so no ids are sent on.  A NULL or empty text has no tokens.
    """
    model = model or tokenizer_file("piece_bpe_32k.model")

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder.of(model)
        sha256 = hashlib.sha256
        for batch in pieces(batches, "text", 1 << 20):
            rows = []
            for text in batch.column("text").to_pylist():
                found = encoder.encode(text)
                ids = found.ids.tolist()
                rows.append((
                    len(ids), sha256(str(ids)[1:-1].replace(" ", "").encode()).hexdigest(),
                    sha256(encoder.library.decode(ids).encode()).hexdigest(),
                    int((found.ends - found.begins).sum())))
            columns = [list(c) for c in zip(*rows)]
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(columns[0], pa.int64()), pa.array(columns[1]),
                 pa.array(columns[2]), pa.array(columns[3], pa.int64())],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "n_covered"])

    return id_and_text(docs, id_col, text_col).mapInArrow(
        digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string, "
                "n_covered long")


class CharacterMap:
    """Replacements of byte strings, looked up by their longest prefix."""

    def __init__(self, replacements: dict[bytes, bytes]):
        self.replacements = replacements
        self.longest = max(map(len, replacements), default=0)
        starts = b"".join(re.escape(bytes([b])) for b in sorted({k[0] for k in replacements}))
        self.candidates = re.compile(b"[" + starts + b"]" if starts else b"(?!)", re.S).finditer

    @classmethod
    def compiled(cls, blob: bytes) -> CharacterMap:
        """Read the map out of a model: a double-array trie, then its replacements.

        The trie's units hold, from the lowest bit: the label in 8 bits, whether a value
        follows, whether the offset is in steps of 256, and the offset.  A value is the
        place of a replacement, which ends with a zero byte.
        """
        if not blob:
            return cls({})
        size = int.from_bytes(blob[:4], "little")
        units = np.frombuffer(blob, "<u4", size // 4, 4).astype(np.int64)
        strings = blob[4 + size:]
        labels = units & 0x800000FF
        offsets = (units >> 10) << ((units & 512) >> 6)
        found, waiting = {}, [(0, b"")]
        while waiting:
            node, prefix = waiting.pop()
            base = node ^ int(offsets[node])
            if prefix and units[node] & 256:
                start = int(units[base]) & 0x7FFFFFFF
                found[prefix] = strings[start:strings.index(b"\0", start)]
            near = np.arange(1, 256) ^ base
            near = near[near < len(units)]
            for child in near[labels[near] == (near ^ base)].tolist():
                waiting.append((child, prefix + bytes([child ^ base])))
        return cls(found)

    def apply(self, text: bytes) -> tuple[bytes, np.ndarray]:
        """The normalised bytes, and where in ``text`` each begins; one more at the end."""
        out, source, done = [], [], 0
        for match in self.candidates(text):
            start = match.start()
            if start < done:
                continue
            for end in range(min(start + self.longest, len(text)), start, -1):
                new = self.replacements.get(text[start:end])
                if new is not None:
                    out += text[done:start], new
                    source += np.arange(done, start), np.full(len(new), start)
                    done = end
                    break
        return (b"".join([*out, text[done:]]),
                np.concatenate([*source, np.arange(done, len(text) + 1)]))


class PieceEncoder:
    """The library's model with its normaliser's settings at hand."""

    def __init__(self, model: str):
        self.library = sentencepiece.SentencePieceProcessor(model_file=model)
        with open(model, "rb") as file:
            proto = dict(_fields(file.read()))
        rules = dict(_fields(proto.get(3, b"")))  # the model's normaliser
        self.map = CharacterMap.compiled(rules.get(2, b""))
        self.prefix, self.squeeze, self.escape = (rules.get(n, 1) for n in (3, 4, 5))
        names = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        self.sizes = np.array([1 if self.library.is_byte(i) else len(n.encode())
                               for i, n in enumerate(names)], np.int64)
        # With spaces only at the start of pieces, no merge crosses from a word into the
        # space after it, so words can be encoded one by one.
        self.by_word = (self.prefix and self.escape and not self.squeeze
                        and not self.map.replacements
                        and not any("▁" in n.lstrip("▁") for n in names))
        self.words = _WordIds(self.library.encode)

    @classmethod
    @functools.lru_cache(maxsize=2)
    def of(cls, model: str) -> PieceEncoder:
        """The encoder of a model file, built once in each Python worker."""
        return cls(model)

    def encode(self, text: str) -> Encoded:
        """Ids and source spans of one text."""
        words = text.split(" ") if self.by_word else [""]
        # An empty word is a further space next to the one that parts two words.
        ids = (np.array(self.library.encode(text), np.int32) if "" in words
               else np.frombuffer(b"".join(map(self.words.__getitem__, words)), np.int32))
        sizes = self.sizes[ids]
        if (ids == self.library.unk_id()).any():
            sizes = np.array([len(s.encode()) for s in self.library.encode(text, out_type=str)])
        source = self.sources(text.encode())
        edges = source[np.minimum(np.append(0, np.cumsum(sizes)), len(source) - 1)]
        return Encoded(ids, edges[:-1], edges[1:])

    def sources(self, text: bytes) -> np.ndarray:
        """The place in ``text`` of each byte that the library cuts into pieces.

        Spaces that the normaliser drops inside a text count to the piece before them.
        """
        normal, source = text, None
        if self.map.replacements:
            normal, source = self.map.apply(text)
        space = np.frombuffer(normal, np.uint8) == 32
        source = np.arange(len(normal) + 1) if source is None else source
        if self.squeeze:
            end = int(np.flatnonzero(~space).max(initial=-1)) + 1
            keep = ~space[:end]
            keep[1:] |= ~space[:max(end - 1, 0)]
            source, space = np.append(source[:end][keep], source[end]), space[:end][keep]
        if self.escape:  # a space becomes a character of three bytes
            source = np.repeat(source, np.append(1 + 2 * space, 1))
        if self.prefix and len(source) > 1:
            source = np.append(np.repeat(source[:1], len(SPACE) if self.escape else 1), source)
        return source


class _WordIds(dict):
    """Ids of words after a space, as bytes; a missing word is encoded and remembered."""

    def __init__(self, encode):
        super().__init__()
        self.encode = encode

    def __missing__(self, word: str) -> bytes:
        if len(self) > CACHE_SIZE:
            self.clear()
        ids = np.array(self.encode(word), np.int32).tobytes()
        if len(word) < 100:
            self[word] = ids
        return ids


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """The numbered fields of a protocol buffer message."""
    at = 0

    def number() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        field, kind = divmod(number(), 8)
        if kind == 0:
            yield field, number()
        else:
            size = {1: 8, 5: 4}.get(kind) or number()
            yield field, message[at:at + size]
            at += size
