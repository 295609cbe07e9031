import random

from fxledger.llm.language import (
    CrossParser,
    LanguageSamples,
    keep_identified,
    learn_languages,
    predict_language,
)
from fxledger.llm import language
from tests.llm.texts import babble, documents, odd_rows


def _phrases(text, sample):
    """Greedy longest matches, by searching the sample."""
    n = i = 0
    while i < len(text):
        length = 1
        while i + length < len(text) and text[i:i + length + 1] in sample:
            length += 1
        i += length
        n += 1
    return n


def test_phrases_are_greedy_longest_matches():
    rng = random.Random(3)
    samples = tuple("".join(rng.choice("abcd ") for _ in range(n)) for n in (40, 300, 900))
    texts = ["".join(rng.choice("abcdx ") for _ in range(rng.randrange(0, 500)))
             for _ in range(60)]
    got, _ = CrossParser(LanguageSamples(("l1", "l2", "l3"), samples)).phrases(texts)
    assert got.tolist() == [[_phrases(t, s) for s in samples] for t in texts]


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    samples = learn_languages(docs.where("doc_id % 4 != 2"))
    got = predict_language(docs, samples).join(docs, "doc_id").where(
        r"doc_id % 4 = 2 AND lang IS NOT NULL AND text RLIKE '\\p{L}'")
    right, total = got.selectExpr("sum(int(lang = lang_pred))", "count(*)").first()
    assert total > 200 and right / total > 0.97


def test_odd_rows(spark):
    rows = odd_rows()
    samples = LanguageSamples(("de", "en"), ("der die das und ist", "the and of to a word is"))
    got = {r.doc_id: r for r in predict_language(documents(spark, rows), samples).collect()}
    assert len(got) == len(rows)
    for doc_id, text, *_ in rows:
        assert (got[doc_id].lang_pred == "und") == (not any(c.isalpha() for c in text or ""))
        assert 0 <= got[doc_id].score <= 1
    kept = keep_identified(documents(spark, rows), samples)
    assert kept.columns == documents(spark, rows).columns
    assert {r.doc_id for r in kept.collect()} == {i for i in got if got[i].lang_pred != "und"}


def test_nothing_to_learn_from(spark):
    docs = documents(spark, [(1, "text", None, None, None)])
    samples = learn_languages(docs)
    assert predict_language(docs, samples).first().lang_pred == language.UNDETERMINED
    assert learn_languages(documents(spark, [])).languages == ()


def test_a_common_header_does_not_stand_for_the_language(spark):
    """Made-up documents: those of one language share a header, others begin with digits."""
    header = "Header of every page in this language, the same for all. " * 4
    rows = [(i, header + babble(i), "aa", None, None) for i in range(300)]
    rows += [(i, "0123456789 " * 20 + babble(i, 9), "bb", None, None) for i in range(300, 310)]
    rows += [(i, babble(1), "cc", None, None) for i in range(400, 900)]
    rows += [(i, babble(i), "cc", None, None) for i in range(900, 950)]
    samples = learn_languages(documents(spark, rows))
    texts = dict(zip(*samples))
    assert sorted(texts) == ["aa", "bb", "cc"]
    words = {word for word in texts["aa"].split() if word.startswith("w")}
    assert len(words) > 200
    assert len(texts["cc"]) == 51 * (language.SAMPLE_CHARS + 1) - 1
