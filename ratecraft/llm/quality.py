"""Separates readable prose from junk without hand-made labels.

Simple labellers each look at one sign of junk and vote good, bad or nothing. Expectation-maximisation
finds from their agreement over all texts how far each can be trusted, and so how likely each
combination of votes means a good text. These posterior labels train a linear scorer on hashed
patterns of characters, which also judges texts that the labellers say little about.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.linear import Scorer, Sparse, fit
from ratecraft.llm.words import BETWEEN_SPACES, NO_BYTES, Hasher, Words, list_array, mix, runs, words_udf
from ratecraft.sources.tables import read_table

WIDTH = 1 << 10
KEEP = 0.5  # texts scored lower are rejected
BLOCK = 1024  # texts whose patterns are counted at once
FEW_WORDS = 20  # shorter texts may well lack common words

# frequent short words of English, German, French and Spanish
COMMON = (
    "the of and to in is that for it was as with be by on are this from a at "
    "der die das und ist in den von zu mit sich auf für im dem nicht ein eine "
    "le la les de des et est un une du que dans pour qui sur pas au par "
    "el los las del y en una se por con para su al lo como"
).split()


def shares(words: Words) -> dict[str, np.ndarray]:
    """For each text, how much of it shows each sign; 0 for texts without words."""
    def of(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
        return part / np.maximum(whole, 1)

    def count(table: np.ndarray) -> np.ndarray:
        return sums(table[words.data], words.places)

    def word_share(flags: np.ndarray) -> np.ndarray:
        return of(sums(flags, words.offsets), words.counts)

    owner = words.text.astype(np.uint64)
    grams = mix(runs(words.hashes, 3) + owner[: max(0, len(owner) - 2)])
    again = np.ones(len(owner), bool)
    again[np.unique(grams, return_index=True)[1]] = False
    again[len(grams) :] = False
    same = np.zeros(len(owner), bool)
    same[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    common = COMMON_SLOTS[words.hashes & np.uint64(0xFFFF)] == words.hashes
    return {
        "symbols": of(count(SYMBOL), count(VISIBLE)),
        "capitals": of(count(CAPITAL), count(CAPITAL | SMALL)),
        "repeated_words": word_share(same),
        "repeated_phrases": word_share(again),
        "common_words": word_share(common),
    }


def sums(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The sum of the values between each place and the next."""
    return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[places])


def bytes_in(characters: str | range) -> np.ndarray:
    table = np.zeros(256, bool)
    table[[ord(x) if isinstance(x, str) else x for x in characters]] = True
    return table


SYMBOL = bytes_in("#$%&*+/<=>@\\^_`{|}~!")
CAPITAL = bytes_in(range(65, 91))
SMALL = bytes_in(range(97, 123))
VISIBLE = bytes_in(range(33, 256))
COMMON_SLOTS = np.zeros(1 << 16, np.uint64)  # their hashes, each at the place its last bits name
for _words in Hasher(BETWEEN_SPACES).words(pa.array(COMMON)):
    COMMON_SLOTS[_words.hashes & np.uint64(0xFFFF)] = _words.hashes

# a labeller votes bad on one side of its sign's limits, good on the other, and not at all between
LABELLERS = {
    "symbols": (0.02, 0.05),
    "capitals": (0.15, 0.5),
    "repeated_words": (0.05, 0.2),
    "repeated_phrases": (0.1, 0.3),
    "common_words": (-0.2, -0.05),
}


def vote(words: Words) -> pa.Array:
    """The labellers' votes as text, one of g (good), b (bad) and - for each; texts without words are bad."""
    signs = shares(words)
    signs["common_words"] = -signs["common_words"]
    votes = np.full((len(words.counts), len(LABELLERS)), "-", "U1")
    for i, (name, (good, bad)) in enumerate(LABELLERS.items()):
        votes[signs[name] <= good, i] = "g"
        votes[signs[name] >= bad, i] = "b"
    votes[words.counts < FEW_WORDS, list(LABELLERS).index("common_words")] = "-"
    votes[words.counts == 0] = "b"
    return pa.array(["".join(x) for x in votes], pa.string())


def weigh_votes(counts: dict[str, int], rounds: int = 200) -> dict[str, float]:
    """The probability of a good text for each combination of votes, from how often each occurs.

    Each labeller has its own odds of each vote for good and for bad texts, independent of the others.
    The start takes the majority's side; texts of which the labellers say nothing follow the rest.
    """
    patterns = list(counts)
    seen = np.array([counts[x] for x in patterns], float)
    votes = np.array([[(x == kind) for kind in "gb-"] for p in patterns for x in p], float).reshape(len(patterns), -1)
    width = len(votes[0]) // 3 if patterns else 0
    good = np.array([(1 + 4 * p.count("g")) / (2 + 4 * p.count("g") + 8 * p.count("b")) for p in patterns])
    for _ in range(rounds):
        logs = []
        for belief in (good, 1 - good):
            weight = belief * seen
            odds = (weight @ votes + 1).reshape(width, 3)
            odds /= odds.sum(1, keepdims=True)
            logs.append(votes @ np.log(odds).ravel() + np.log(weight.sum() + 1))
        good = 1 / (1 + np.exp(np.clip(logs[1] - logs[0], -500, 500)))
    return dict(zip(patterns, good.tolist(), strict=True))


# characters count by kind: space, letters by case, digits, and each other ASCII character by itself
KINDS = np.arange(256, dtype=np.uint64)
KINDS[9:14] = 32
KINDS[65:91], KINDS[97:123], KINDS[48:58], KINDS[128:] = 65, 97, 48, 97


def patterns(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts, features and values: hashed patterns of four characters, and the labellers' signs.

    A value is the root of the pattern's or sign's share of the text, so rare ones count too.
    """
    n = len(words.counts)
    kinds = KINDS[words.data]
    m = max(0, len(kinds) - 3)
    grams = kinds[:m].copy()
    for i in (1, 2, 3):
        grams |= kinds[i : m + i] << np.uint64(8 * i)
    hashed = (mix(grams) % np.uint64(WIDTH - len(LABELLERS))).astype(np.int64)
    signs = np.stack(list(shares(words).values()), 1)
    found = []
    for first in range(0, n, BLOCK):
        last = min(n, first + BLOCK)
        size = np.diff(words.places[first : last + 1])
        text = np.repeat(np.arange(last - first), np.maximum(size - 3, 0))
        place = np.arange(len(text)) - np.repeat(np.cumsum(np.maximum(size - 3, 0)) - np.maximum(size - 3, 0), np.maximum(size - 3, 0))
        seen = np.bincount(text * WIDTH + hashed[words.places[first:last][text] + place], minlength=(last - first) * WIDTH)
        share = seen.reshape(last - first, WIDTH) / np.maximum(size, 1)[:, None]
        share[:, WIDTH - len(LABELLERS) :] = signs[first:last]
        text, feature = np.nonzero(share)
        found.append((text + first, feature, np.sqrt(share[text, feature])))
    return tuple(np.concatenate(x) for x in zip(*found, strict=True)) if found else (np.zeros(0, int),) * 3


def pattern_lists(words: Words) -> pa.Array:
    text, feature, value = patterns(words)
    pairs = pa.StructArray.from_arrays([pa.array(feature, pa.int32()), pa.array(value, pa.float32())], ["f", "v"])
    return list_array(text, pairs, len(words.counts))


def train(docs: DataFrame, text: str = "text", sample: int = 20_000) -> Scorer:
    """Weigh the labellers over all texts, then fit the scorer on about ``sample`` of them.

    The sample is random; smaller tables are used whole.
    """
    texts = docs.select(F.col(text).alias("text"))
    votes = words_udf("string", vote, BETWEEN_SPACES)
    counts = {x["votes"]: x["count"] for x in texts.groupBy(votes("text").alias("votes")).count().collect()}
    if not counts:
        return Scorer(np.zeros(WIDTH), 0.0)
    good = weigh_votes(counts)
    share = min(1.0, sample / sum(counts.values()))
    rows = (
        (texts.sample(share, seed=1) if share < 1 else texts)
        .select(votes("text").alias("votes"), words_udf("array<struct<f:int,v:float>>", pattern_lists, BETWEEN_SPACES)("text").alias("has"))
        .toArrow()
        .combine_chunks()
    )
    if not rows.num_rows:
        return Scorer(np.zeros(WIDTH), 0.0)
    has = rows["has"].chunk(0)
    pairs = has.flatten()
    sparse = Sparse(np.repeat(np.arange(len(has)), np.diff(np.asarray(has.offsets))), np.asarray(pairs.field("f")), np.asarray(pairs.field("v"), float), len(has))
    return fit(sparse, np.array([good[x] for x in rows["votes"].to_pylist()]), WIDTH)


def quality_score(spark: SparkSession, model: Scorer) -> Column:
    """A column function for the probability that a whole text is good; NULL counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    def score(words: Words) -> pa.Array:
        text, feature, value = patterns(words)
        found = shared.value.score(text, feature, value, len(words.counts))
        return pa.array(np.where(words.counts == 0, 0.0, found), pa.float64())

    return words_udf("double", score, BETWEEN_SPACES)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is readable prose, and whether it is kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = docs.select("doc_id", quality_score(spark, train(docs))("text").alias("score"))
    return scored.withColumn("kept", F.col("score") >= KEEP)


def drop_junk(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that are readable prose."""
    return docs.filter(quality_score(spark, train(docs))("text") >= KEEP)
