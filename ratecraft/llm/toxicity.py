"""Scores texts for toxicity without holding the mention of a group against them.

A logistic model over the words of labelled texts and their beginnings learns what marks toxic texts.
For each labelled text that names a group of people, a counterpart names another group in its place;
the fit penalises any change of score between the two, so the name of a group gets no weight of its
own, even if toxic texts in the sample mention it often.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.linear import Scorer, Sparse, fit
from ratecraft.llm.words import LETTERS_AND_DIGITS, Words, list_array, words_udf
from ratecraft.sources.tables import read_table

WIDTH = 1 << 18
HEAD_BYTES = 4  # enough to know a word in its other forms

# words that name groups of people, by kind; a swap stays within its kind
GROUPS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("black", "white", "asian", "latino"),
    ("immigrants", "refugees", "foreigners", "natives"),
    ("frauen", "männer"),
    ("muslime", "christen", "juden"),
    ("femmes", "hommes"),
    ("musulmans", "chrétiens", "juifs"),
    ("mujeres", "hombres"),
    ("musulmanes", "cristianos", "judíos"),
)


def swap_groups(text: str, groups: tuple[tuple[str, ...], ...] = GROUPS) -> str | None:
    """The text with each name of a group replaced by the next of its kind; None if it names none."""
    other = {word: kind[(i + 1) % len(kind)] for kind in groups for i, word in enumerate(kind)}
    swapped, n = re.subn(rf"(?i)\b({'|'.join(map(re.escape, other))})\b", lambda m: other[m[0].lower()], text)
    return swapped if n else None


def marks(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Texts and the hashed features they hold, each pair once: whole words, and beginnings of words."""
    mask = np.uint64(WIDTH - 1)
    features = np.concatenate([words.hashes & mask, (words.heads >> np.uint64(20)) & mask]).astype(np.int64)
    pairs = np.unique(np.concatenate([words.text, words.text]) * WIDTH + features)
    return pairs // WIDTH, pairs % WIDTH


def mark_lists(words: Words) -> pa.Array:
    text, feature = marks(words)
    return list_array(text, pa.array(feature, pa.int32()), len(words.counts))


def train(
    docs: DataFrame,
    labels: DataFrame,
    on: str,
    text: str,
    label: str,
    groups: tuple[tuple[str, ...], ...] = GROUPS,
    sample: int = 20_000,
    swap_penalty: float = 10.0,
) -> Scorer:
    """Fit on a random sample of about ``sample`` labelled texts; smaller tables are used whole.

    ``labels`` has 1 or 0 in ``label`` for values of the column ``on``, which it shares with ``docs``.
    """
    known = labels.select(on, F.col(label).cast("double").alias("_label")).filter("_label is not null")
    share = sample / max(known.count(), 1)
    chosen = docs.select(on, text).join(F.broadcast(known.sample(share, seed=1) if share < 1 else known), on)

    @F.arrow_udf("string")
    def swapped(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            yield pa.array([swap_groups(x or "", groups) for x in column.to_pylist()], pa.string())

    features = words_udf("array<int>", mark_lists, LETTERS_AND_DIGITS, HEAD_BYTES)
    rows = (
        chosen.select(F.col("_label").alias("label"), F.col(text).alias("text"))
        .withColumn("other", swapped("text"))
        .select("label", features("text").alias("has"), features("other").alias("other_has"), F.col("other").isNotNull().alias("swapped"))
        .toArrow()
    )
    if not rows.num_rows:
        return Scorer(np.zeros(WIDTH), -5.0)
    rows = rows.combine_chunks()
    target = np.asarray(rows["label"])
    has = Sparse.of_lists(one(rows["has"]))
    # only features that are clearly more or less frequent in toxic texts take part
    positive, all_texts = has.back(target, WIDTH), has.back(np.ones(has.n), WIDTH)
    expected = all_texts * target.mean()
    telling = (np.abs(positive - expected) > 3 * np.sqrt(expected + 1)) & (all_texts >= 3)
    named = rows.filter(rows["swapped"])
    before, after = Sparse.of_lists(one(named["has"])), Sparse.of_lists(one(named["other_has"]))
    swaps = Sparse(
        np.concatenate([before.text, after.text]),
        np.concatenate([before.feature, after.feature]),
        np.concatenate([-before.value, after.value]),
        before.n,
    )
    return fit(only(has, telling), target, WIDTH, swaps=only(swaps, telling), swap_penalty=swap_penalty)


def one(column: pa.ChunkedArray) -> pa.Array:
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)


def only(rows: Sparse, features: np.ndarray) -> Sparse:
    kept = features[rows.feature]
    return Sparse(rows.text[kept], rows.feature[kept], rows.value[kept], rows.n)


def toxicity_score(spark: SparkSession, model: Scorer) -> Column:
    """A column function for the score of whole texts, from 0 to 1; NULL counts as empty."""
    shared = spark.sparkContext.broadcast(model)

    def score(words: Words) -> pa.Array:
        scorer, mask = shared.value, np.uint64(WIDTH - 1)
        weighty = scorer.weights[(words.hashes & mask).astype(np.int64)] != 0
        weighty |= scorer.weights[((words.heads >> np.uint64(20)) & mask).astype(np.int64)] != 0
        few = Words(0, 0, words.hashes[weighty], words.text[weighty], None, None, words.counts, None, words.heads[weighty])
        text, feature = marks(few)
        return pa.array(scorer.score(text, feature, 1.0, len(words.counts)), pa.float64())

    return words_udf("double", score, LETTERS_AND_DIGITS, HEAD_BYTES)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document, learned from two thirds of the labelled ones."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1
    labels = read_table(spark, folder, "labels").filter(~held_out).select("doc_id", "toxic")
    model = train(docs, labels, "doc_id", "text", "toxic")
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity_score(spark, model)("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
