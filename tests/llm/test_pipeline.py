"""The corpus pipeline from documents to shards, over a small data folder."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ratecraft.llm import decontamination, mixing, sharding, similarity


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_pipeline_gives_gapless_shards_of_clean_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    rows = corpus_pipeline.run(spark, folder).collect()
    known = {r.doc_id: r.text for r in docs.collect()}
    assert len({r.doc_id for r in rows}) > len(known) / 3 and all(known[r.doc_id] == r.text for r in rows)
    slots = defaultdict(list)
    for r in rows:
        slots[r.shard].append(r.slot)
    assert all(sorted(x) == list(range(len(x))) for x in slots.values())


def test_copies_of_a_mix_lie_apart_and_shards_keep_its_weights(spark):
    rows = [(i, f"text {i} " * 5, "small" if i % 10 == 0 else "large", "mine") for i in range(4000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, place string")
    mixed = mixing.mix_corpus(spark, docs, "", repeats=3.0)
    sharded = sharding.shard_corpus(spark, mixed, "", 4).collect()
    assert len(sharded) == mixed.count() and {r.place for r in sharded} == {"mine"}
    share = sum(r.source == "small" for r in sharded) / len(sharded)
    places = defaultdict(list)
    for r in sharded:
        places[r.doc_id].append((r.shard, r.slot))
    copies = [sorted(x) for x in places.values() if len(x) > 1]
    side_by_side = sum(a[0] == b[0] and b[1] - a[1] == 1 for x in copies for a, b in zip(x, x[1:]))
    assert len(copies) >= 400 and side_by_side < 10
    for shard in range(4):
        sources = Counter(r.source for r in sharded if r.shard == shard)
        assert abs(sources["small"] / sources.total() - share) < 0.06


def test_stages_keep_columns_of_any_name_and_take_empty_tables(spark, folder):
    item = spark.read.parquet(f"{folder}/benchmark.parquet").filter(F.length("text") > 100).first().text
    rows = [(1, f"before {item} after", "a", "x", "y"), (2, "clean words", "a", "x", "y"), (3, None, None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, row string, contamination string")
    left = decontamination.drop_contaminated(spark, docs, folder)
    assert left.columns == docs.columns and sorted(map(tuple, left.collect())) == rows[1:]
    assert sorted(map(tuple, similarity.drop_similar(spark, docs, folder).collect())) == rows
    for stage in (decontamination.drop_contaminated, similarity.drop_similar, mixing.mix_corpus, sharding.shard_corpus):
        assert stage(spark, docs.limit(0), folder).count() == 0
