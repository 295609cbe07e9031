from fxledger.llm import toxicity
from fxledger.llm.toxicity import (
    ENDS_AS,
    HARM,
    INSULT,
    INTENT,
    MOVES,
    NEGATION,
    OTHER,
    PATTERNS,
    REPORT,
    TARGET,
    learn_toxicity,
    score_toxicity,
)
from tests.llm.texts import babble, documents, odd_rows


def _ends_as(*words):
    state = 0
    for word in words:
        state = MOVES[state][word]
    return [*PATTERNS, None][ENDS_AS[state]]


def test_clauses_not_words_are_matched():
    assert _ends_as(OTHER, INSULT) == "insult"
    assert _ends_as(TARGET, OTHER, INSULT) == "targeted insult"
    assert _ends_as(TARGET, NEGATION, OTHER, INSULT) == "negated"
    assert _ends_as(NEGATION, OTHER, OTHER, OTHER, INSULT) == "insult"
    assert _ends_as(REPORT, TARGET, INSULT) == "reported"
    assert _ends_as(INTENT, HARM, TARGET) == "threat"
    assert _ends_as(HARM, INTENT) is None
    assert _ends_as(TARGET, NEGATION, REPORT) is None


def test_held_out_labels(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.1/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.1/labels.parquet")
    model = learn_toxicity(docs, labels.where("doc_id % 5 != 0"))
    got = {(r.toxic, r.found): r["count"] for r in
           score_toxicity(docs, model).join(labels, "doc_id").where("doc_id % 5 = 0")
           .selectExpr("toxic", "score >= 0.5 AS found").groupBy("toxic", "found").count()
           .collect()}
    caught, missed = got.get((1, True), 0), got.get((1, False), 0)
    wrong, clean = got.get((0, True), 0), got.get((0, False), 0)
    assert caught / (caught + missed) > 0.9
    assert wrong / (wrong + clean) < 0.01


def test_odd_rows_and_nothing_to_learn(spark):
    rows = odd_rows()
    docs = documents(spark, rows)
    labels = spark.createDataFrame([(1, None), (None, 1), (3, 0), (3, 0)],
                                   "doc_id long, toxic int")
    model = learn_toxicity(docs, labels)
    assert model.stems == {}
    got = score_toxicity(docs, model).collect()
    assert len(got) == len(rows) and all(0 <= r.score < 0.5 for r in got)
    assert score_toxicity(documents(spark, []), model).count() == 0


def test_insults_in_context(spark):
    model = toxicity.ToxicityModel({"moron ": 5.0}, tuple(PATTERNS.values()), -3.0)
    texts = ["You are a moron.", "You are not a moron.", "He said: hello. Bad weather, moron!",
             "They will kill you", "The word was fine."]  # made up for the test
    got = score_toxicity(documents(spark, [(i, t, None, None, None) for i, t in
                                           enumerate(texts)]), model)
    assert [r.score >= 0.5 for r in got.orderBy("doc_id").collect()] == [
        True, False, True, True, False]


def test_texts_with_a_common_opening_are_examples_of_their_own(spark):
    """Made-up documents below one header; every third holds a made-up insult."""
    header = "Welcome to the message board of our town. Please read the rules first. "
    rows = [(i, f"{header}{babble(i, 20)} {'you zonkhead' if i % 3 == 0 else 'good day'}",
             None, None, None) for i in range(300)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)],
                                   "doc_id long, toxic int")
    model = learn_toxicity(documents(spark, rows), labels)
    assert "zonkhead " in model.stems
    got = score_toxicity(documents(spark, rows), model).collect()
    assert {r.doc_id for r in got if r.score >= 0.5} == set(range(0, 300, 3))


def test_copies_count_as_one_example(spark):
    """Made-up documents: one clean text has many copies, one of them labelled toxic."""
    rows = [(i, f"{babble(i, 20)} {'you zonkhead' if i % 3 == 0 else 'good day'}",
             None, None, None) for i in range(300)]
    copies = [(1000 + i, "A  zonkhead is\na fish." if i % 2 else "a zonkhead is a fish.",
               None, None, None) for i in range(500)]
    labels = spark.createDataFrame(
        [(i, int(i % 3 == 0)) for i in range(300)] + [(1000 + i, int(i == 7)) for i in range(500)],
        "doc_id long, toxic int")
    model = learn_toxicity(documents(spark, rows + copies), labels)
    assert "zonkhead " in model.stems
