"""Ranks documents for texts by the words that they share, through bit-sliced signatures.

A document's signature is a row of bits in which each of its words sets a few, so words that it holds are
always found and others rarely. The rows of many documents are kept as columns, one bitmap for each bit
position: the documents that may hold a word are the AND of its few bitmaps. Adding up the weights of a
query's words over them gives each document a score that it cannot exceed. Only documents whose bound
reaches the best scores found so far are scored exactly.

A word that occurs often counts for more, so signatures also hold whether it occurs at least 2, 4 or 8 times.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratecraft.llm.words import LETTERS_AND_DIGITS, Hasher, Words, mix
from ratecraft.sources.tables import read_table

TIMES = (1, 2, 4, 8)  # occurrences that signatures tell apart
SLICES = 3  # bits that a word sets
ROOM = 8  # bits of a signature for each word of the longest document beside it
TOGETHER = 1024  # documents whose signatures lie side by side
CELLS = 1 << 25  # bits of all signatures side by side, unless one document needs more
SCALE = 1_000_000_000


@dataclass
class Queries:
    """Texts to find documents for: the distinct words of each, as places in ``vocabulary``, and their weights."""

    ids: list
    vocabulary: np.ndarray  # sorted word hashes
    terms: list[np.ndarray]
    repeats: list[np.ndarray]

    @classmethod
    def of(cls, ids: list, texts: list[str | None]) -> Queries:
        hashes: list[np.ndarray] = []
        for words in Hasher(LETTERS_AND_DIGITS).words(pa.array(texts, pa.string())):
            hashes += np.split(words.hashes, words.offsets[1:-1])
        vocabulary = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]))
        counted = [np.unique(x, return_counts=True) for x in hashes]
        return cls(ids, vocabulary, [np.searchsorted(vocabulary, x) for x, _ in counted], [n for _, n in counted])


@dataclass
class Corpus:
    """What scores depend on: the documents with words, all words, and the weight of each word queried."""

    documents: int
    words: int
    weights: np.ndarray

    def lengths(self, counts: np.ndarray) -> np.ndarray:
        """The length of documents with so many words, in hundredths of the usual length, a quarter of it counted."""
        return np.array([75 + 25 * n * self.documents // self.words for n in counts.tolist()], np.int64)


def share(times: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """What a word that occurs so often adds to a score, as part of SCALE / 1000 for each unit of its weight."""
    return SCALE * times // (1000 * times + 12 * lengths)


def word_counts(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct words of each text in order, how often each occurs, and where each text's begin."""
    hashes = words.hashes.copy()
    for a, b in zip(words.offsets[:-1].tolist(), words.offsets[1:].tolist(), strict=True):
        hashes[a:b].sort()
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (words.text[1:] != words.text[:-1])
    first = np.flatnonzero(new)
    return hashes[first], np.diff(first, append=len(hashes)), np.searchsorted(first, words.offsets)


def bit_places(hashes: np.ndarray, level: int, width: int) -> np.ndarray:
    """The bits that words set in signatures of this width, a row for each; ``level`` is a place in TIMES."""
    mixed = mix(hashes + np.uint64(level + 1))
    return np.stack([(mixed >> np.uint64(21 * i)) & np.uint64(width - 1) for i in range(SLICES)]).astype(np.int64)


class Signatures:
    """The words of some documents, and their signatures as one bitmap for each bit position."""

    def __init__(self, hashes: np.ndarray, times: np.ndarray, begin: np.ndarray, end: np.ndarray) -> None:
        self.hashes, self.times, self.begin, self.end = hashes, times, begin, end
        size = end - begin
        self.width = 1 << max(6, int(ROOM * size.max()).bit_length())
        row = np.repeat(np.arange(len(size)), size)
        at = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size) + np.repeat(begin, size)
        bits = np.zeros((self.width, len(size)), bool)
        for level, least in enumerate(TIMES):
            often = times[at] >= least
            bits[bit_places(hashes[at[often]], level, self.width), row[often]] = True
        self.slices = np.packbits(bits, axis=1)

    def holders(self, words: np.ndarray, level: int) -> np.ndarray:
        """A row for each word: 1 for each document that may hold it as often as the level says."""
        slices = self.slices[bit_places(words, level, self.width)]
        return np.unpackbits(np.bitwise_and.reduce(slices), axis=1, count=len(self.begin))

    def occurrences(self, rows: np.ndarray, words: np.ndarray) -> np.ndarray:
        """How often each word truly occurs in each of these documents, by binary search in their words."""
        low, high = (np.repeat(x[rows][:, None], len(words), 1) for x in (self.begin, self.end))
        end = high.copy()
        while (open_ := low < high).any():
            middle = (low + high) // 2
            less = open_ & (self.hashes[np.minimum(middle, len(self.hashes) - 1)] < words)
            low, high = np.where(less, middle + 1, low), np.where(open_ & ~less, middle, high)
        at = np.minimum(low, len(self.hashes) - 1)
        return np.where((low < end) & (self.hashes[at] == words), self.times[at], 0)


class Ranking:
    """The ``top`` best documents found so far for each query; equal scores go by ascending key, NULL last."""

    def __init__(self, queries: Queries, corpus: Corpus, top: int) -> None:
        self.queries, self.corpus, self.top = queries, corpus, top
        self.best: list[list[tuple]] = [[] for _ in queries.ids]  # as (-score, key is NULL, key)

    def add(self, signatures: Signatures, keys: list, counts: np.ndarray) -> None:
        """Take in documents with these keys and numbers of words."""
        lengths = self.corpus.lengths(counts)
        most = [share(least, lengths) for least in np.array(TIMES[1:]) - 1] + [np.full(len(lengths), SCALE // 1000)]
        holders = [signatures.holders(self.queries.vocabulary, level).astype(np.float64) for level in range(len(TIMES))]
        for query, (terms, repeats) in enumerate(zip(self.queries.terms, self.queries.repeats, strict=True)):
            weights = self.corpus.weights[terms] * repeats
            bound, before = np.zeros(len(lengths), np.int64), 0
            for held, limit in zip(holders, most, strict=True):  # whole numbers below 2**53 add up exactly
                bound += (weights.astype(np.float64) @ held[terms]).astype(np.int64) * (limit - before)
                before = limit
            order = np.argsort(-bound, kind="stable")
            order = order[bound[order] > 0]
            for some in (order[: self.top], order[self.top :]):
                full = len(self.best[query]) == self.top
                some = some[bound[some] >= (-self.best[query][-1][0] if full else 1)]
                if len(some):
                    times = signatures.occurrences(some, self.queries.vocabulary[terms])
                    scores = (weights * share(times, lengths[some][:, None])).sum(axis=1).tolist()
                    found = [(-s, keys[i] is None, keys[i]) for s, i in zip(scores, some.tolist(), strict=True) if s > 0]
                    self.best[query] = heapq.nsmallest(self.top, self.best[query] + found)

    def add_texts(self, words: Words, keys: list) -> None:
        hashes, times, places = word_counts(words)
        size = np.diff(places)
        order = np.argsort(size, kind="stable")  # documents of like size share a width
        order = order[size[order] > 0]
        while len(order):
            fits = np.arange(1, len(order) + 1) * size[order] * 2 * ROOM <= CELLS
            n = max(1, min(TOGETHER, int(fits.sum())))
            some, order = order[:n], order[n:]
            self.add(Signatures(hashes, times, places[some], places[some + 1]), [keys[i] for i in some.tolist()], words.counts[some])


def corpus_of(docs: DataFrame, text: str, queries: Queries) -> Corpus:
    """Counts documents and words, and how many documents hold each word of the queries."""
    vocabulary = docs.sparkSession.sparkContext.broadcast(queries.vocabulary)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, hasher = vocabulary.value, Hasher(LETTERS_AND_DIGITS)
        held, documents, total = np.zeros(len(known), np.int64), 0, 0
        for batch in batches:
            for words in hasher.words(batch.column(0)):
                documents, total = documents + int((words.counts > 0).sum()), total + len(words.hashes)
                if len(known):
                    at = np.minimum(np.searchsorted(known, words.hashes), len(known) - 1)
                    found = known[at] == words.hashes
                    pairs = np.unique(words.text[found] * len(known) + at[found])
                    held += np.bincount(pairs % len(known), minlength=len(known))
        terms = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array([-2, -1, *terms.tolist()]), pa.array([documents, total, *held[terms].tolist()])], ["term", "n"]
        )

    sums = dict(docs.select(text).mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n")).collect())
    documents = sums.get(-2, 0)
    weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * sums.get(i, 0) + 1))) for i in range(len(queries.vocabulary))]
    return Corpus(documents, sums.get(-1, 0), np.array(weights, np.int64))


def search(
    docs: DataFrame,
    queries: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    query_id: str = "item_id",
    query_text: str = "text",
    top: int = 20,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """The ``top`` best documents for each query: its id, rank from 1, the document's key, and the score.

    Words are runs of letters, digits and non-ASCII characters; A-Z counts as a-z. A query's word, each
    repeat included, adds its weight, which is higher for rare words, times a share that grows with its
    occurrences in the document and falls with the document's length. Documents that share no word with a
    query are not listed, so a query may have fewer than ``top``, or none. Equal scores go by ascending key.

    All documents are ranked, in their own tasks, which pass on ``top`` rows for each query; texts are never
    shuffled. Queries reach the tasks in blocks of about ``block_bytes`` of text, and the documents are read
    twice for each. NULL texts have no words. Queries equal in id and text count once; repeated documents
    are ranked each by itself. Words are told apart by 64-bit hashes.
    """
    asked = queries.select(F.col(query_id).alias("id"), F.col(query_text).alias("text")).distinct()
    size = asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = size // block_bytes + 1
    kinds = f"query int, id {asked.schema['id'].dataType.simpleString()}, key {docs.schema[key].dataType.simpleString()}, score long"
    ranked = []
    for block in range(blocks):
        part = asked.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).collect()
        wanted = Queries.of([x.id for x in part], [x.text for x in part])
        shared = docs.sparkSession.sparkContext.broadcast((wanted, corpus_of(docs, text, wanted)))

        def rank(batches: Iterable[pa.RecordBatch], shared=shared, block=block) -> Iterator[pa.RecordBatch]:
            wanted, corpus = shared.value
            ranking, hasher = Ranking(wanted, corpus, top), Hasher(LETTERS_AND_DIGITS)
            for batch in batches:
                keys = batch.column(0)
                for words in hasher.words(batch.column(1)):
                    ranking.add_texts(words, keys.slice(words.first, words.last - words.first).to_pylist())
            rows = [(i, wanted.ids[i], k, -s) for i, best in enumerate(ranking.best) for s, _, k in best]
            query, ids, found, scores = zip(*rows, strict=True) if rows else ((), (), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array([i * blocks + block for i in query], pa.int32()), pa.array(ids, id_type), pa.array(found, keys_type), pa.array(scores, pa.int64())],
                ["query", "id", "key", "score"],
            )

        id_type, keys_type = (x.toArrow().schema.field(0).type for x in (asked.select("id").limit(0), docs.select(key).limit(0)))
        ranked.append(docs.select(key, text).mapInArrow(rank, kinds))
    found = ranked[0]
    for more in ranked[1:]:
        found = found.union(more)
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("key"))
    return found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= top).select(
        F.col("id").alias(query_id), "rank", F.col("key").alias(key), "score"
    )


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that share most with each benchmark item."""
    return search(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
