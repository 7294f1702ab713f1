"""Finds benchmark text inside documents by winnowing.

Both sides are cut into words and hashed in grams of five words. Of each six neighbouring grams,
the ones inside a window of ten words, the smallest hash is kept as a fingerprint (the rightmost
on ties). Equal windows keep the same fingerprint, so joining the fingerprints of documents and
benchmark finds every shared window; each match is then extended word by word to its exact span.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.words import LETTERS_AND_DIGITS, Hasher, Words, runs, spare_name, words_udf
from ratecraft.session import materialize
from ratecraft.sources.tables import read_table

GRAM = 5
FOUND = "n_words long, spans array<struct<begin:int,end:int>>, items array<string>"


def fingerprints(words: Words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and hashes of the grams kept from the windows of each text."""
    grams = runs(words.hashes, GRAM)
    width = window - GRAM + 1
    n = max(0, len(grams) - width + 1)
    best, place = grams[:n].copy(), np.arange(n)
    for i in range(1, width):
        other = grams[i : i + n]
        lower = other <= best
        best[lower] = other[lower]
        place[lower] = np.flatnonzero(lower) + i
    whole = words.text[:n] == words.text[window - 1 : window - 1 + n]  # the window lies in one text
    place = np.unique(place[whole])
    return place, grams[place]


class Benchmark:
    """Fingerprints of benchmark items, sorted for joining, and the items' words for extending."""

    def __init__(self, ids: list[str | None], texts: list[str | None], window: int) -> None:
        self.window = window
        self.ids = ids
        parts = list(Hasher(LETTERS_AND_DIGITS).words(pa.array(texts, pa.string())))
        item = np.concatenate([part.text + part.first for part in parts] or [np.zeros(0, int)])
        hashes = np.concatenate([part.hashes for part in parts] or [np.zeros(0, np.uint64)])
        offsets = np.searchsorted(item, np.arange(len(texts) + 1))
        words = Words(0, len(texts), hashes, item, item, item, np.diff(offsets), offsets)
        self.words = words
        self.place, self.grams = fingerprints(words, window)
        order = np.argsort(self.grams, kind="stable")
        self.place, self.grams = self.place[order], self.grams[order]
        self.short = {}  # an item shorter than the window is looked for as a whole
        for length in np.unique(words.counts[(words.counts > 0) & (words.counts < window)]):
            which = np.flatnonzero(words.counts == length)
            whole = runs(hashes, int(length))[offsets[which]]
            order = np.argsort(whole, kind="stable")
            self.short[int(length)] = whole[order], which[order]

    def matches(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """First and last (exclusive) word of each match, and its item; matches may overlap."""
        found = [self.long_matches(words)]
        for length, (whole, which) in self.short.items():
            grams = runs(words.hashes, length)
            inside = words.text[: len(grams)] == words.text[length - 1 :]
            left, right = joined(whole, grams, np.flatnonzero(inside))
            found.append((left, left + length, which[right]))
        return tuple(np.concatenate(part) for part in zip(*found, strict=True))

    def long_matches(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        place, grams = fingerprints(words, self.window)
        left, right = joined(self.grams, grams, np.arange(len(grams)))
        here, there = place[left], self.place[right]
        text, item = words.text[here], self.words.text[there]
        begin, end = here.copy(), here + GRAM
        # every shared window holds one of the joined grams, so it reaches at most this far from it
        for step, edge in ((-1, begin), (1, end)):
            going = np.ones(len(here), bool)
            for i in range(self.window - GRAM):
                a = here - 1 - i if step < 0 else here + GRAM + i
                b = there - 1 - i if step < 0 else there + GRAM + i
                going &= (a >= words.offsets[text]) & (a < words.offsets[text + 1])
                going &= (b >= self.words.offsets[item]) & (b < self.words.offsets[item + 1])
                going[going] = words.hashes[a[going]] == self.words.hashes[b[going]]
                edge[going] += step
        long = end - begin >= self.window
        for i in range(GRAM):  # equal grams could still hold different words
            long &= words.hashes[here + i] == self.words.hashes[there + i]
        return begin[long], end[long], item[long]


def joined(keys: np.ndarray, values: np.ndarray, places: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join values[places] with the sorted keys: all pairs of a place and a key's place."""
    wanted = values[places]
    low, high = np.searchsorted(keys, wanted, "left"), np.searchsorted(keys, wanted, "right")
    count = high - low
    left = np.repeat(places, count)
    right = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
    return left, right


def found_in(words: Words, benchmark: Benchmark) -> pa.StructArray:
    begin, end, item = benchmark.matches(words)
    n = len(words.counts)
    text = words.text[begin]
    edges = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(edges, begin, 1)
    np.add.at(edges, end, -1)
    hit = np.cumsum(edges[:-1]) > 0
    first = np.flatnonzero(hit & ~np.concatenate([[False], hit[:-1] & (words.text[1:] == words.text[:-1])])[: len(hit)])
    last = np.flatnonzero(hit & ~np.concatenate([hit[1:] & (words.text[1:] == words.text[:-1]), [False]])[: len(hit)]) + 1
    span_text = words.text[first]
    spans = pa.StructArray.from_arrays(
        [pa.array(x - words.offsets[span_text], pa.int32()) for x in (first, last)], ["begin", "end"]
    )
    pairs = np.unique(np.stack([text, item]), axis=1)
    ids = pa.array([benchmark.ids[i] for i in pairs[1]], pa.string())
    lists = [
        pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(n + 1)), pa.int32()), values)
        for of, values in ((span_text, spans), (pairs[0], ids))
    ]
    return pa.StructArray.from_arrays([pa.array(words.counts, pa.int64()), *lists], ["n_words", "spans", "items"])


def covered(spans: F.Column) -> F.Column:
    """How many words lie in at least one of the spans."""
    start = F.struct(F.lit(0).alias("upto"), F.lit(0).cast("long").alias("words"))

    def add(so_far: F.Column, span: F.Column) -> F.Column:
        new = F.greatest(F.lit(0), span["end"] - F.greatest(span["begin"], so_far["upto"]))
        return F.struct(
            F.greatest(so_far["upto"], span["end"]).alias("upto"), (so_far["words"] + new).alias("words")
        )

    return F.aggregate(F.sort_array(spans), start, add, lambda x: x["words"])


def mark_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    window: int = 10,
    into: str = "contamination",
    block_bytes: int = 32 << 20,
) -> DataFrame:
    """The documents with a struct column ``into``: n_words, spans, items, n_hit.

    A window is ``window`` consecutive words of an item; an item of fewer words is one window, and an
    item without words has none. ``spans`` are the word ranges of a document that lie in any
    occurrence of a window, ``n_hit`` the words in them, ``items`` the ids of the items found, as
    sorted strings. Words are runs of letters, digits and non-ASCII characters; A-Z counts as a-z.

    The benchmark reaches the tasks in blocks of about ``block_bytes`` of text; the documents are
    read once for each block, and never shuffled. NULL texts have no words. Items without an id
    mark words but are not listed. Rows are judged one by one, so repeated rows all stay. A column
    named ``into`` is replaced.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    marked = docs
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("text", "id"), F.lit(blocks)) == block).collect()
        index = spark.sparkContext.broadcast(Benchmark([x.id for x in part], [x.text for x in part], window))

        look = words_udf(FOUND, lambda words, index=index: found_in(words, index.value), LETTERS_AND_DIGITS)
        new = look(F.col(text))
        if block:
            before = marked.withColumn("_found_now", new)
            new = F.struct(
                F.col("_found_now.n_words").alias("n_words"),
                F.concat(F.col(into)["spans"], F.col("_found_now.spans")).alias("spans"),
                F.concat(F.col(into)["items"], F.col("_found_now.items")).alias("items"),
            )
            marked = before.withColumn(into, new).drop("_found_now")
        else:
            marked = marked.withColumn(into, new)
        if blocks > 1:
            marked = materialize(marked, "contamination")
    found = F.col(into)
    return marked.withColumn(
        into,
        F.struct(
            found["n_words"].alias("n_words"),
            found["spans"].alias("spans"),
            F.array_sort(F.array_distinct(F.filter(found["items"], lambda x: x.isNotNull()))).alias("items"),
            covered(found["spans"]).alias("n_hit"),
        ),
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, how many of its words repeat ten-word windows of which benchmark items."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    found = F.col("contamination")
    return mark_contaminated(docs, read_table(spark, folder, "benchmark")).select(
        "doc_id",
        found["n_words"].alias("n_words"),
        found["n_hit"].alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ",").cast("binary"), 256).alias("items_sha256"),
        (found["n_hit"] > 0).alias("contaminated"),
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that share no window with the benchmark."""
    into = spare_name(docs.columns, "contamination")
    marked = mark_contaminated(docs, read_table(spark, folder, "benchmark"), into=into)
    return marked.filter(F.col(into)["n_hit"] == 0).select(*docs.columns)
