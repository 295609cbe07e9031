from fxledger.llm import jobs
from fxledger.llm.sharding import assign_shards, read_shards, write_shards
from tests.llm.texts import babble, documents, odd_rows


def test_only_large_shards_are_split(spark):
    rows = odd_rows([babble(i, 5 + i % 90) for i in range(400)])
    got = assign_shards(documents(spark, rows), 4000).collect()
    size = {r[0]: len((r[1] or "").encode()) for r in rows}
    assert {r.doc_id: r.n_bytes for r in got} == size and len(got) == len(rows)
    shards = {}
    for r in got:
        assert len(r.shard) == r.depth
        shards.setdefault(r.shard, []).append(r)
    for name, held in shards.items():
        assert {r.shard_bytes for r in held} == {sum(r.n_bytes for r in held)}
        assert held[0].shard_bytes <= 4000 or len(held) == 1
        # No name leads into another, and a shard and its sibling were too large together.
        assert not any(other != name and other.startswith(name) for other in shards)
    least = min(r.depth for r in got)
    for name in shards:
        if len(name) > least:
            both = sum(r.n_bytes for r in got if r.shard.startswith(name[:-1]))
            assert both > 4000


def test_one_shard_repeated_ids_and_no_rows(spark, scratch):
    rows = documents(spark, [(1, "aaaa", None, None, None), (1, "bbbb", None, None, None),
                             (None, None, None, None, None)])
    assert {(r.shard, r.shard_bytes) for r in assign_shards(rows, 100).collect()} == {("", 8)}
    split = {(r.doc_id, r.shard_bytes) for r in assign_shards(rows, 5).collect()}
    assert {size for _, size in split} == {4}  # repeated ids do not hold rows together
    copies = documents(spark, [(1, "aaaa", None, None, None)] * 2)
    assert {r.shard_bytes for r in assign_shards(copies, 5).collect()} == {8}
    assert assign_shards(documents(spark, []), 5).count() == 0


def test_written_shards_hold_all_rows(spark, scratch):
    docs = documents(spark, [(i, babble(i), "en", "s", 1) for i in range(50)])
    shards = assign_shards(docs, 3000)
    write_shards(docs, shards, f"{scratch}/shards")
    back = spark.read.parquet(f"{scratch}/shards")
    assert back.count() == 50
    assert back.select("shard").distinct().count() == shards.select("shard").distinct().count() > 3


def test_read_back_as_assigned(spark, scratch):
    rows = odd_rows([babble(i, 5 + i % 90) for i in range(200)]) + [
        (7, "again", None, None, None), (None, "a", None, None, None), (None, None, None, None, None)]
    for name, some, limit in (("many", rows, 3000), ("one", rows, 1 << 30), ("none", [], 5)):
        docs = documents(spark, some)
        shards = assign_shards(docs, limit)
        written = write_shards(docs, shards, f"{scratch}/{name}")
        assert sorted(map(str, written.drop("shard").collect())) == sorted(map(str, docs.collect()))
        assert sorted(map(str, read_shards(written).collect())) == sorted(map(str, shards.collect()))


def test_a_column_named_shard_is_kept(spark, scratch):
    docs = documents(spark, [(i, babble(i), "en", "s", i) for i in range(50)]).withColumnRenamed(
        "n_chars", "Shard")
    written = write_shards(docs, assign_shards(docs, 3000), f"{scratch}/shards")
    assert {(r.doc_id, r.Shard) for r in written.collect()} == {(i, i) for i in range(50)}
    assert len({r.shard for r in read_shards(written).collect()}) > 3


def test_the_job_writes_the_texts(spark, scratch, monkeypatch):
    documents(spark, [(i, babble(i), "en", "s", 1) for i in range(50)]).write.parquet(
        f"{scratch}/documents.parquet")
    monkeypatch.setattr(jobs, "new_run_dir", lambda spark, label: f"{scratch}/{label}")
    assert jobs.document_shards(spark, scratch).count() == 50
    texts = {r.text for r in spark.read.parquet(f"{scratch}/shards").collect()}
    assert texts == {babble(i) for i in range(50)}
