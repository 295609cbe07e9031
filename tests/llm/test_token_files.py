import zlib

import numpy as np
import pyarrow as pa
import pytest

from fxledger.llm import token_files
from fxledger.llm.token_files import read_token_files, write_token_files
from fxledger.llm.vocabularies import library_tokenizer, tokenizer_file
from tests.llm.texts import babble, documents, odd_rows


@pytest.mark.parametrize("file_ids", [token_files.FILE_IDS, 300])
def test_files_hold_the_librarys_ids_in_order(spark, scratch, monkeypatch, file_ids):
    monkeypatch.setattr(token_files, "FILE_IDS", file_ids)
    rows = odd_rows([babble(i) for i in range(60)])
    encode = library_tokenizer(tokenizer_file("word_bpe_49k.json")).encode
    want, start = [], 0
    for doc_id, text, *_ in sorted(rows):
        ids = np.array([*encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    files = write_token_files(documents(spark, rows), scratch, end_id=1)
    assert [tuple(r) for r in read_token_files(files).orderBy("doc_id").collect()] == want


def test_no_rows_and_missing_ids(spark, scratch):
    assert read_token_files(write_token_files(documents(spark, []), scratch, 1)).count() == 0
    rows = documents(spark, [(None, "b", None, None, None), (3, "a", None, None, None)])
    got = read_token_files(write_token_files(rows, scratch, 1)).orderBy("start").collect()
    assert [(r.doc_id, r.start) for r in got] == [(3, 0), (None, 2)]


def test_words_have_the_librarys_ids_however_full_the_cache(monkeypatch):
    monkeypatch.setattr(token_files, "CACHE_SIZE", 5)
    file = tokenizer_file("word_bpe_49k.json")
    words, encode = token_files._WordIds(file), library_tokenizer(file).encode
    for word in ("Été, été été,, ÀÿßØ it's IT'S, don't! o'clock x'll a_b _a a_ 12,5 a1 A-b (so) so). "
                 "İ! ſ's 'S ÷a× µm ªº <|endoftext|> a<|endoftext|>. " + "y" * 300 + " été so).").split():
        want = encode(word, add_special_tokens=False).ids
        assert np.frombuffer(words[word], np.uint32).tolist() == want, word


@pytest.mark.parametrize("known", [token_files.KNOWN_IDS, 3])
def test_texts_have_the_librarys_ids_whatever_their_words(monkeypatch, known):
    monkeypatch.setattr(token_files, "KNOWN_IDS", known)
    file = tokenizer_file("word_bpe_49k.json")
    words, encode = token_files._WordIds(file), library_tokenizer(file).encode
    texts = ["", " ", " a  b ", "ÉTÉ, été,, (so). ,a, , ÿ; don't! it's, o'clock", "a1 12,5 _a a_ x.y",
             "Привет, мир 東京 ªµº", "<|endoftext|> a<|endoftext|>.", "y" * 3000 + ",", babble(1)]
    for batch in (texts[:4], texts, texts[::-1]):
        ids, ends = words.encode_plain(pa.array(batch))
        got = [part.tolist() for part in np.split(ids, ends[:-1])]
        assert got == [encode(text, add_special_tokens=False).ids for text in batch]
