import hashlib
import tempfile

import numpy as np
import pytest
import sentencepiece

from fxledger.llm.sentence_pieces import (
    CharacterMap,
    PieceEncoder,
    encode_and_decode,
    encode_pieces,
)
from fxledger.llm.vocabularies import tokenizer_file
from tests.llm.texts import babble, documents, odd_rows

MODEL = "piece_bpe_32k.model"


def _sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_equals_the_library(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(MODEL))
    rows = odd_rows([babble(i) for i in range(40)])
    want = set()
    for doc_id, text, *_ in rows:
        ids = library.encode(text or "")
        want.add((doc_id, len(ids), _sha(",".join(map(str, ids))), _sha(library.decode(ids)),
                  len((text or "").encode())))
    assert {tuple(r) for r in encode_and_decode(documents(spark, rows)).collect()} == want
    assert encode_and_decode(documents(spark, [])).count() == 0


def test_spans_hold_the_source_of_each_piece(spark):
    rows = odd_rows()
    library = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(MODEL))
    text_of = {r[0]: (r[1] or "").encode() for r in rows}
    for row in encode_pieces(documents(spark, rows)).collect():
        text = text_of[row.doc_id]
        assert [text[a:b] for a, b in zip(row.begins, row.ends)] == [
            bytes([int(p[3:-1], 16)]) if library.is_byte(i) else
            text[a:b] if "▁" in p else p.encode()
            for i, a, b, p in zip(row.ids, row.begins, row.ends, map(library.id_to_piece, row.ids))]


def _compiled_map(replacements):
    """A double-array trie for single- and multi-byte keys, laid out one node a block."""
    strings, places = b"", {}
    for new in replacements.values():
        places[new] = len(strings)
        strings += new + b"\0"
    prefixes = sorted({k[:n] for k in replacements for n in range(len(k) + 1)}, key=len)
    block = {p: 256 * (i + 1) for i, p in enumerate(prefixes)}
    units = np.zeros(256 * (len(prefixes) + 1), np.uint32)
    for prefix in prefixes:
        node = block[prefix[:-1]] ^ prefix[-1] if prefix else 0
        offset = node ^ block[prefix]
        # Offsets of whole blocks are stored in steps of 256, so the low byte goes along.
        units[node] = offset << 10 | (prefix[-1] if prefix else 0)
        if prefix in replacements:
            units[node] |= 256
            units[block[prefix]] = 1 << 31 | places[replacements[prefix]]
    blob = units.astype("<u4").tobytes()
    return len(blob).to_bytes(4, "little") + blob + strings


def _field(number, value):
    def varint(n):
        out = b""
        while n > 127:
            out, n = out + bytes([n & 127 | 128]), n >> 7
        return out + bytes([n])
    if isinstance(value, int):
        return varint(number << 3) + varint(value)
    return varint(number << 3 | 2) + varint(len(value)) + value


REPLACEMENTS = {"ﬁ".encode(): b"fi", "ﬃ".encode(): b"ffi", "é".encode(): "é".encode(),
                b"\t": b" ", b"\n": b" ", b"ab": b"X", b"abc": b"Y", "…".encode(): b"..."}


@pytest.mark.parametrize("squeeze", [0, 1])
def test_character_map_and_its_offsets_equal_the_library(squeeze):
    """The model is given other normaliser settings; later fields win over earlier ones."""
    blob = _compiled_map(REPLACEMENTS)
    assert CharacterMap.compiled(blob).replacements == REPLACEMENTS
    with open(tokenizer_file(MODEL), "rb") as file, \
            tempfile.NamedTemporaryFile(suffix=".model") as changed:
        rules = _field(1, b"made_up") + _field(2, blob) + _field(3, 1) + _field(4, squeeze)
        changed.write(file.read() + _field(3, rules))
        changed.flush()
        encoder = PieceEncoder(changed.name)
        for text in ("plain words", "ﬁne oﬃce café…", "abcab abab ab", "  two  spaces  ", "é",
                     "tab\tand\nline ", "…", "日本 ﬁ"):
            own = encoder.encode(text)
            proto = encoder.library.encode(text, return_type="proto")
            assert own.ids.tolist() == [p.id for p in proto.pieces]
            for begin, end, piece in zip(own.begins.tolist(), own.ends.tolist(), proto.pieces):
                if not encoder.library.is_byte(piece.id):
                    assert (begin, end) == (piece.begin, piece.end)
