"""Removes passages that repeat text of other documents, by content-defined chunking.

A gear hash rolls over the bytes of a text; where it hits a pattern at the start of a word, a chunk
begins. The cuts depend on the last bytes alone, so equal passages fall into equal chunks wherever
they stand, and inserted text shifts nothing after the next cut. Neighbouring chunks are joined to runs
just long enough to tell a passage from a common phrase, and matched by the digest of the whole run. The
document with the smallest id keeps a run; in all others, it goes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.llm.words import BASE, BETWEEN_SPACES, Hasher, WordRule, Words, list_array, mix, powers, words_udf
from ratecraft.sources.tables import read_table

RULE = WordRule(BETWEEN_SPACES.kept, fold=False)
GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) >> np.uint64(48)).astype(np.uint16)
REACH = 16  # bytes that a cut depends on: the gear hash has as many bits
WORDS_PER_CHUNK = 6  # on average
LONGEST = 24  # words without a cut, as in one word said over and over, after which a chunk ends all the same
SHORTEST = 16  # words that a run of chunks has at least; a repeat of 50 words holds one almost surely


def chunk_starts(words: Words) -> np.ndarray:
    """The words that begin a chunk: the first of each text, those before which the gear hash hits, and each LONGEST on."""
    gear = GEAR[words.data]
    place = np.arange(len(gear)) - np.repeat(words.places[:-1], np.diff(words.places))
    step = 1
    while step < REACH:  # adds the hash of the step bytes before, shifted, as rolling byte by byte would
        before = np.zeros_like(gear)
        before[step:] = gear[:-step] << np.uint16(step)
        gear = gear + np.where(place >= step, before, 0).astype(np.uint16)
        step *= 2
    at = words.begin + words.places[words.text]
    hit = (gear[np.maximum(at - 1, 0)].astype(np.int64) * WORDS_PER_CHUNK) >> REACH == 0
    hit[words.offsets[:-1][words.counts > 0]] = True
    word = np.arange(len(hit))
    return np.flatnonzero((word - np.maximum.accumulate(np.where(hit, word, 0))) % LONGEST == 0)


def chunk_runs(words: Words) -> pa.Array:
    """The runs of chunks of each text: their first word, the one after their last, and their digest.

    From each chunk on, and up to each chunk, the shortest run of SHORTEST words or more. A text with fewer
    words is one run. By 64 bits, about 3 pairs among 10^10 different runs look alike.
    """
    start, n = chunk_starts(words), len(words.hashes)
    edges = np.append(start, n)
    head, tail = (words.offsets[words.text[start] + i] for i in (0, 1))  # where the text of each chunk begins and ends
    fits = start + SHORTEST <= tail
    onward = start[fits], edges[np.searchsorted(edges, start[fits] + SHORTEST)]
    stop = edges[1:]
    fits = stop - SHORTEST >= head
    back = edges[np.searchsorted(edges, stop[fits] - SHORTEST, "right") - 1], stop[fits]
    few = (words.counts > 0) & (words.counts < SHORTEST)
    whole = words.offsets[:-1][few], words.offsets[1:][few]
    begin, end = (np.concatenate(x).astype(np.int64) for x in zip(onward, back, whole, strict=True))
    begin, end = np.divmod(np.unique(begin * (n + 1) + end), n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(words.hashes * powers(n, BASE), out=sums[1:])
    digest = mix((sums[end] - sums[begin]) * powers(n + 1, pow(BASE, -1, 1 << 64))[begin])
    text = words.text[begin]
    places = [pa.array((x - words.offsets[text]).astype(np.int32)) for x in (begin, end)]
    found = pa.StructArray.from_arrays([*places, pa.array(digest.view(np.int64))], ["begin", "end", "digest"])
    return list_array(text, found, len(words.counts))


def without(text: str, words: Words, begin: np.ndarray, end: np.ndarray) -> tuple[str, int]:
    """The text less the runs of words from begin to end (exclusive), and how many words went."""
    depth = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(depth, begin, 1)
    np.add.at(depth, end, -1)
    gone = np.cumsum(depth)[:-1] > 0
    edge = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
    parts, at, raw = [], 0, text.encode()
    for first, last in edge.reshape(-1, 2):
        parts.append(raw[at : words.begin[first]])
        at = words.begin[last] if last < len(gone) else len(raw)
    return b"".join([*parts, raw[at:]]).decode(), int(gone.sum())


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text", into: str = "repeats") -> DataFrame:
    """The rows with a struct column ``into``: the ``text`` left and ``n_removed``, the words removed.

    Words lie between white space, and case counts. Passages of SHORTEST words or more that a document
    with a smaller key has too are removed; a copy of a whole document becomes empty. Short phrases
    from several documents stay, however they line up, and so do passages that repeat only within one
    document. All rows stay: those equal in key and text are one document
    here. NULL keys come first and count as one. NULL texts stay NULL. A column named ``into`` is replaced.
    """
    kept = [c for c in docs.columns if c != into]
    row_key = F.xxhash64(key, text)
    found = words_udf("array<struct<begin:int,end:int,digest:long>>", chunk_runs, RULE)(text)
    runs = docs.select(F.col(key).alias("key"), row_key.alias("row_key"), F.inline(found))
    holders = runs.groupBy("digest").agg(F.min("key").alias("first"), F.max("key").alias("last"), F.max(F.isnull("key")).alias("nobody"))
    shared = holders.filter(F.when(F.col("nobody"), F.col("last").isNotNull()).otherwise(F.col("first") != F.col("last")))
    repeated = (
        runs.join(shared.select("digest", F.when(~F.col("nobody"), F.col("first")).alias("keeper")), "digest")
        .filter(~F.col("key").eqNullSafe(F.col("keeper")))
        .groupBy("row_key")
        .agg(F.collect_set(F.struct("begin", "end")).alias("runs"))  # at most the runs of one text
    )

    @F.arrow_udf("text string, n_removed int")
    def cut(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        hasher = Hasher(RULE)
        for texts, lists in columns:
            found = []
            for value, runs in zip(texts, lists, strict=True):
                if runs.is_valid and value.is_valid:
                    (words,) = hasher.words(pa.array([value.as_py()], pa.string()))
                    left, removed = without(value.as_py(), words, *(np.asarray(runs.values.field(x)) for x in ("begin", "end")))
                else:
                    left, removed = value.as_py(), 0
                found.append({"text": left, "n_removed": removed})
            yield pa.array(found, pa.struct([("text", pa.string()), ("n_removed", pa.int32())]))

    return (
        docs.select(F.struct(*kept).alias("row"), row_key.alias("row_key"))
        .join(repeated, "row_key", "left")
        .select("row.*", cut(F.col(f"row.{text}"), "runs").alias(into))
    )


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the passages that a document with a smaller id holds."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "repeats.text", "repeats.n_removed", (F.col("repeats.n_removed") > 0).alias("repeated"))
