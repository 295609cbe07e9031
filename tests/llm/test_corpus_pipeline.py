from pyspark.sql.types import StructType

import corpus_pipeline
from tests.llm.texts import babble, documents


def test_each_stage_takes_effect(spark, scratch):
    """Made-up documents: each stage has something to drop, and clean ones stay."""
    passage = babble(77, 12)
    near = babble(5, 300)
    texts = {1: babble(1, 80), 2: babble(2, 80), 3: babble(1, 80).replace(" ", "  "), 4: None,
             5: near, 6: f"{near} end", 7: f"{babble(3, 80)} {passage} {babble(4, 80)}", 8: "12 !"}
    documents(spark, [(i, t, "en", "s", 1) for i, t in texts.items()]).write.parquet(
        f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    docs, left = spark.read.parquet(f"{scratch}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, scratch)
        assert docs.columns == columns
        left.append({r.doc_id for r in docs.collect()})
    assert left == [{1, 2, 3, 5, 6, 7}, {1, 2, 5, 6, 7}, {1, 2, 5, 7}, {1, 2, 5}]
    result = corpus_pipeline.run(spark, scratch)
    assert {r.doc_id for r in result.collect()} == {1, 2, 5}
    assert all(r.ids for r in result.collect())


def test_odd_tables(spark, scratch):
    for rows in ([], [(None, None, None, None, None), (None, "a", None, None, None)] * 2):
        folder = f"{scratch}/{len(rows)}"
        documents(spark, rows).write.parquet(f"{folder}/documents.parquet")
        spark.createDataFrame([(None, None)], "item_id long, text string").write.parquet(
            f"{folder}/benchmark.parquet")
        assert corpus_pipeline.run(spark, folder).count() == len(rows) / 4  # one "a"


def test_filters_decide_by_row(spark, scratch):
    """A delivery loaded twice, documents without id, and columns of any name."""
    passage = babble(77, 12)
    texts = [(3, babble(1, 80)), (2, babble(1, 80)), (None, babble(2, 80)), (None, babble(3, 80)),
             (None, f"{babble(4, 80)} {passage}"), (9, babble(5, 80))]
    names = ["doc_id", "text", "lang", "source", "row", "_dropped", "_kept", "_found", "a.b `c`"]
    rows = [(i, t, "en", "s", *range(5)) for i, t in texts] * 2
    types = ["long", "string", "string", "string", *["long"] * 5]
    schema = StructType()
    for name, kind in zip(names, types):
        schema = schema.add(name, kind)
    spark.createDataFrame(rows, schema).write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(
        f"{scratch}/benchmark.parquet")
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        docs = spark.read.parquet(f"{scratch}/{number}")
        assert docs.columns == names
    assert sorted((r.doc_id or 0, r.text) for r in docs.collect()) == sorted(
        [(2, babble(1, 80)), (0, babble(2, 80)), (0, babble(3, 80)), (9, babble(5, 80))])
