"""Scores texts with an n-gram language model, a weighted automaton with failure arcs.

Its states are all contexts of up to two words in the training texts. A state has an arc for each word
that follows it there, and a failure arc, weighted with the mass left for all other words, to the state
of the context without its first word. The last state knows only how frequent words are. All weights
follow from how often n-grams occur, so the automaton is kept as their counts, and every n-gram counts,
however rare.

No machine holds all counts. Texts are dealt into blocks and n-grams, by their hash, into ranges. A
block sends each range its distinct n-grams once, with their number in its training texts; the range
adds up what all blocks send and returns the sums. So a frequent n-gram moves no more often than there
are blocks. From the sums, a block weights the arcs that its texts can take, and walks them word by word.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratecraft.llm.words import BASE, BETWEEN_SPACES, Hasher, Words, mix
from ratecraft.sources.tables import read_table

ORDER = 3
# how many occurrences of a context its shorter one is worth, by the context's length
PRIOR = {1: 2000.0, 2: 20.0}
END = np.uint64(0x5E17)  # stands for the end of a text
TALLY = 1 << 22  # keys counted at a time before they are shuffled
BLOCK_BYTES = 8 << 20  # text in a block; there are as many ranges as blocks
SPARE_BITS = 14  # of a key, beyond those that number all bytes of text: fewer than one in 2**14 n-grams meets another
STEP = 1 << 16  # tokens walked at a time
FOUND = "n_tokens long, n_known long, train_tokens long, base_score double, score double"


def with_ends(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of some texts, an end after each text's words, and each token's text."""
    n = len(words.counts)
    tokens = np.full(len(words.hashes) + n, END)
    tokens[np.arange(len(words.hashes)) + words.text] = words.hashes
    return tokens, np.repeat(np.arange(n), words.counts + 1)


def tally(texts: DataFrame, keys: Callable[[Words], np.ndarray]) -> DataFrame:
    """How often each key occurs in all texts; counts are summed in each task before they move."""

    def summed(parts: list[np.ndarray]) -> pa.RecordBatch:
        key, count = np.unique(np.concatenate(parts), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(count)], ["key", "count"])

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, parts, held = Hasher(BETWEEN_SPACES), [], 0
        for batch in batches:
            for words in hasher.words(batch.column(0)):
                parts.append(keys(words))
                held += len(parts[-1])
                if held >= TALLY:
                    yield summed(parts)
                    parts, held = [], 0
        if parts:
            yield summed(parts)

    return texts.mapInArrow(count, "key long, count long").groupBy("key").agg(F.sum("count").alias("count"))


def grams(texts: pa.ChunkedArray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Each token's text, and the keys of the n-grams that end there, a row for each length; 0 for none.

    Keys of single tokens are odd and whole; those of longer n-grams are even and have ``bits`` bits that tell.
    """
    hasher, owners, keys = Hasher(BETWEEN_SPACES), [], []
    kept = np.uint64((1 << 64) - (1 << (64 - bits)))
    for words in hasher.words(pa.concat_arrays(texts.cast(pa.large_string()).chunks)):
        tokens, text = with_ends(words)
        found, total, factor = np.zeros((ORDER, len(tokens)), np.uint64), np.zeros(len(tokens), np.uint64), 1
        for i in range(ORDER):
            factor = factor * BASE % (1 << 64)
            total[i:] += tokens[: len(tokens) - i] * np.uint64(factor)
            key = mix(total[i:])
            key = (key & kept) | np.uint64(2) if i else key | np.uint64(1)
            found[i, i:] = np.where(text[i:] == text[: len(text) - i], key, 0)
        owners.append(text + words.first)
        keys.append(found)
    return np.concatenate(owners), np.concatenate(keys, axis=1)


def pack(values: np.ndarray) -> bytes:
    """64-bit values as bytes, the lowest byte of each first, then the next: small values take little room."""
    return pa.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 8 * n, "zstd"), np.uint8).reshape(8, n)
    return np.ascontiguousarray(planes.T).view(np.uint64).ravel()


def arcs(counts: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """The log10-weights of the arcs that each token can take, from the states of 0, 1, ... words before it.

    First those of the token's own arcs, then those of the failure arcs to the next shorter state.
    """
    chance, failure = np.empty(counts.shape), np.zeros(counts.shape)
    chance[0] = (counts[0] + 0.5) / scale
    for i, prior in PRIOR.items():
        context = np.append(0, counts[i - 1, :-1])
        chance[i] = (counts[i] + prior * chance[i - 1]) / (context + prior)
        failure[i] = np.log10(prior / (context + prior))
    return np.log10(chance), failure


def walk(counts: np.ndarray, own: np.ndarray, failure: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The log10-probability of each token, on one way through the automaton from left to right.

    The state is known by how many words before the token it remembers. Where it has no arc for the
    token, the failure arc leads on. After the ``last`` token of a text, the next one starts without any.
    """
    found, state, has_arc = np.empty(len(last)), 0, counts > 0
    has_arc[0] = True  # without context, every token has one
    for first in range(0, len(last), STEP):
        part = slice(first, first + STEP)
        weights = []
        for arc, own_weight, failure_weight, ends in zip(*(x[..., part].T.tolist() for x in (has_arc, own, failure, last)), strict=True):
            weight = 0.0
            while not arc[state]:
                weight += failure_weight[state]
                state -= 1
            weights.append(weight + own_weight[state])
            state = 0 if ends else min(state + 1, ORDER - 1)
        found[part] = weights
    return found


def score_texts(docs: DataFrame, text: str, training: Column, into: str = "lm") -> DataFrame:
    """The rows with a struct column ``into``: n_tokens, n_known, train_tokens, base_score and score.

    The model is that of the rows for which ``training`` holds; all rows are scored. Scores are sums of
    log10-probabilities over all words and the end of a text: by the frequency of each token alone
    (base_score) and by the automaton (score). A training text's own n-grams count in its score.
    n_known counts tokens seen in training, train_tokens all tokens there. NULL counts as an empty text.
    Repeated rows stay. A column named ``into`` is replaced.
    """
    kept = [c for c in docs.columns if c != into]
    fields = StructType([docs.schema[c] for c in kept])
    plain = [f.name for f in fields if isinstance(f.dataType.jsonValue(), str)]
    learned = F.coalesce(training, F.lit(False))
    spare = "_" * (1 + max(map(len, docs.columns)))  # longer than any column's name, so none clashes
    block, training_mark = f"{spare}block", f"{spare}training"
    vocabulary = tally(docs.filter(learned).select(text), lambda words: with_ends(words)[0])
    total, distinct = vocabulary.agg(F.coalesce(F.sum("count"), F.lit(0)), F.count("*")).first()
    scale = total + 0.5 * (distinct + 1)
    size = docs.agg(F.sum(F.octet_length(text) + F.lit(1))).first()[0] or 0
    n = size // BLOCK_BYTES + 1
    bits = min(62, size.bit_length() + SPARE_BITS)
    dealt = docs.select(*kept, learned.alias(training_mark), F.pmod(F.xxhash64(*plain), F.lit(n)).alias(block))

    def ask(table: pa.Table) -> pa.Table:
        owner, keys = grams(table[text], bits)
        learned = np.asarray(table[training_mark])[owner] & (keys != 0)
        key, at = np.unique(keys.ravel(), return_inverse=True)
        count = np.bincount(at, learned.ravel(), len(key)).astype(np.uint64)
        part = ((key >> np.uint64(32)) * np.uint64(n) >> np.uint64(32)).astype(np.int64)
        edges = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(key))
        spans = list(zip(edges[:-1], edges[1:], strict=True))
        return pa.table({
            "block": pa.array([table[block][0].as_py()] * len(spans), pa.int64()),
            "part": part[edges[:-1]],
            "n": np.diff(edges),
            "keys": pa.array([pack(np.diff(key[a:b], prepend=np.uint64(0))) for a, b in spans], pa.binary()),
            "counts": pa.array([pack(count[a:b]) for a, b in spans], pa.binary()),
        })

    def add_up(table: pa.Table) -> pa.Table:
        sizes = table["n"].to_pylist()
        keys = np.concatenate([np.cumsum(unpack(k.as_py(), m), dtype=np.uint64) for k, m in zip(table["keys"], sizes, strict=True)])
        counts = np.concatenate([unpack(c.as_py(), m) for c, m in zip(table["counts"], sizes, strict=True)])
        at = np.unique(keys, return_inverse=True)[1]
        sums = np.bincount(at, counts).astype(np.uint64)[at]
        packed = [pack(x) for x in np.split(sums, np.cumsum(sizes)[:-1])]
        return table.select(["block", "part", "n"]).append_column("sums", pa.array(packed, pa.binary()))

    def score(table: pa.Table, sums: pa.Table) -> pa.Table:
        owner, keys = grams(table[text], bits)
        at = np.unique(keys.ravel(), return_inverse=True)[1]
        sums = sums.sort_by("part")
        counts = np.concatenate([unpack(s.as_py(), m) for s, m in zip(sums["sums"], sums["n"].to_pylist(), strict=True)])
        counts = counts[at].reshape(keys.shape).astype(np.float64)
        own, failure = arcs(counts, scale)
        weight = walk(counts, own, failure, np.diff(owner, append=-1) != 0)
        rows = table.num_rows
        found = {
            "n_tokens": np.bincount(owner, minlength=rows),
            "n_known": np.bincount(owner[counts[0] > 0], minlength=rows),
            "train_tokens": np.full(rows, total),
            "base_score": np.bincount(owner, own[0], rows),
            "score": np.bincount(owner, weight, rows),
        }
        return table.select(kept).append_column(into, pa.StructArray.from_arrays([pa.array(x) for x in found.values()], list(found)))

    asked = dealt.groupBy(block).applyInArrow(ask, "block long, part long, n long, keys binary, counts binary")
    sums = asked.groupBy("part").applyInArrow(add_up, "block long, part long, n long, sums binary")
    return dealt.groupBy(block).cogroup(sums.groupBy("block")).applyInArrow(score, fields.add(into, StructType.fromDDL(FOUND)))


def document_log_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The log-probability of each document under a model of four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    docs = read_table(spark, folder, "documents").select("doc_id", held_out.alias("held_out"), "text")
    return score_texts(docs, "text", ~F.col("held_out")).select(
        "doc_id", "held_out", "lm.n_tokens", "lm.n_known", "lm.train_tokens", "lm.base_score", "lm.score"
    )
