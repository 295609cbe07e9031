from fxledger.llm.token_counts import count_tokens
from fxledger.llm.vocabularies import library_tokenizer, tokenizer_file
from tests.llm.texts import babble, documents, odd_rows


def test_equals_the_library(spark):
    rows = odd_rows([babble(i) for i in range(50)])
    encode = library_tokenizer(tokenizer_file("byte_bpe_50k.json")).encode
    want = {(i, len((t or "").encode()), len(encode(t or "", add_special_tokens=False).ids))
            for i, t, *_ in rows}
    assert {tuple(r) for r in count_tokens(documents(spark, rows)).collect()} == want


def test_no_rows(spark):
    assert count_tokens(documents(spark, [])).count() == 0
