"""Prepares a text corpus for training: from raw documents to evenly sized shards.

Each stage takes (spark, docs, folder) and returns the documents it leaves; ``folder`` holds the tables
that some stages consult. A stage's result is written before the next one reads it, so a lost executor
never repeats earlier stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratecraft.llm import decontamination, mixing, quality, sharding, similarity
from ratecraft.session import materialize
from ratecraft.sources.tables import read_table

STAGES = [
    ("drop junk", quality.drop_junk),
    ("drop near duplicates", similarity.drop_similar),
    ("drop benchmark leaks", decontamination.drop_contaminated),
    ("mix sources", mixing.mix_corpus),
    ("shard", sharding.shard_corpus),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages in order over the documents; the result has each document's shard and slot."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
