"""Ranked search against scoring every document, on made-up texts."""

import math
import random
import re
from collections import Counter

import pytest

from ratecraft.llm import search


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def by_hand(docs, queries, top):
    counts = [(key, Counter(words(text))) for key, text in docs]
    n, total = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    held = Counter(word for _, c in counts for word in c)
    found = []
    for query, text in set(queries):
        scores = []
        for key, c in counts:
            length = 75 + 25 * sum(c.values()) * n // total if total else 0
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * length))
                for w in words(text) if w in c
            )
            if score > 0:
                scores.append((-score, key is None, key))
        found += [(query, i + 1, key, -s) for i, (s, _, key) in enumerate(sorted(scores)[:top])]
    return sorted(found, key=str)


@pytest.fixture(scope="module")
def docs():
    """Made-up documents of all lengths, with copies (ties), repeated words, empty texts and a missing id."""
    rng = random.Random(8)
    common = [f"w{int(rng.paretovariate(0.7))}" for _ in range(5000)]
    texts = [" ".join(rng.choices(common, k=int(rng.paretovariate(0.6)) % 3000 + 1)) for _ in range(400)]
    rows = list(enumerate(texts + texts[:60] + ["", "  ", "?!", "Éa éA w1 W1", "w1 " * 5000]))
    return [*rows, (None, "w2 w3"), (900, None)]


@pytest.mark.parametrize("block_bytes", [4 << 20, 300])
def test_best_documents_equal_those_of_scoring_all(spark, docs, block_bytes):
    rng = random.Random(9)
    queries = [(f"q{i}", " ".join(rng.choice(docs[rng.randrange(400)][1].split()) for _ in range(rng.randrange(1, 40)))) for i in range(25)]
    queries += [("copy", docs[7][1]), ("copy", docs[7][1]), ("none", "unheard of"), ("empty", ""), ("null", None), (None, "W1, w1; éa")]
    found = search.search(
        spark.createDataFrame([(k, t, "mine") for k, t in docs], "doc_id long, text string, score string").repartition(5),
        spark.createDataFrame([(q, t, 1) for q, t in queries], "item_id string, text string, rank int"),
        block_bytes=block_bytes,
    )
    assert sorted(map(tuple, found.collect()), key=str) == by_hand(docs, queries, 20)


def test_nothing_to_search(spark, docs):
    some = spark.createDataFrame(docs[:9], "doc_id long, text string")
    asked = spark.createDataFrame([("a", "w1")], "item_id string, text string")
    assert search.search(some.limit(0), asked).count() == 0
    assert search.search(some, asked.limit(0)).count() == 0
