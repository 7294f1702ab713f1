"""Word hashes of whole texts, computed over the bytes of an Arrow text column at once.

A word is a longest run of bytes that a WordRule keeps. Every rule here separates words by ASCII
bytes only, so byte runs are the same words that a character pattern finds in UTF-8 text. A word's
hash depends on its folded bytes alone: equal words have equal 64-bit hashes in every task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

SLICE_BYTES = 1 << 20  # text handled at a time; a longer text is one slice, hashed in pieces of this size
NO_BYTES = np.zeros(0, np.uint8)
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits (the finaliser of the splitmix64 generator)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def spare_name(columns: list[str], name: str) -> str:
    """The name, with as many underscores before it as make it differ from all columns."""
    while name.lower() in {c.lower() for c in columns}:
        name = f"_{name}"
    return name


@dataclass(frozen=True)
class WordRule:
    """Which bytes belong to words, and whether A-Z counts as a-z."""

    kept: bytes
    fold: bool = True

    def tables(self) -> tuple[np.ndarray, np.ndarray]:
        """A flag for each byte value that words hold, and a random 64-bit value for each."""
        kept = np.zeros(256, bool)
        kept[list(self.kept)] = True
        values = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))
        if self.fold:
            values[65:91] = values[97:123]
        return kept, values


BETWEEN_SPACES = WordRule(bytes(b for b in range(256) if b != 0x20 and not 0x09 <= b <= 0x0D))
LETTERS_AND_DIGITS = WordRule(bytes([*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]))


@dataclass
class Words:
    """The words of the texts first to last (exclusive) of a column, in order.

    text[i] numbers the text of word i, from 0; begin[i] and end[i] are its bytes within that text;
    counts holds the words of each text and offsets where each text's words begin.
    """

    first: int
    last: int
    hashes: np.ndarray
    text: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    counts: np.ndarray
    offsets: np.ndarray
    heads: np.ndarray | None = None  # hashes of the words' first bytes, if asked for
    data: np.ndarray | None = None  # the texts' bytes, one after another
    places: np.ndarray | None = None  # where each text begins in data, and where the last ends


def powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class Hasher:
    """Splits texts into hashed words by a rule; keeps its tables between calls.

    With ``head``, it also hashes the first ``head`` bytes of each word.
    """

    def __init__(self, rule: WordRule, head: int = 0) -> None:
        self.head = head
        self.kept, self.values = rule.tables()
        self.up = powers(SLICE_BYTES, BASE)
        self.down = powers(SLICE_BYTES, pow(BASE, -1, 1 << 64))

    def words(self, column: pa.Array) -> Iterator[Words]:
        """The words of every text of the column, whole texts at a time; NULL counts as empty."""
        column = column.fill_null("").cast(pa.large_string())
        _, places, data = column.buffers()
        places = np.frombuffer(places, np.int64)[column.offset : column.offset + len(column) + 1]
        data = np.frombuffer(data or b"", np.uint8)
        first = 0
        while first < len(column):
            last = max(first + 1, int(np.searchsorted(places, places[first] + SLICE_BYTES, "right")) - 1)
            yield self.of(data[places[first] : places[last]], places[first : last + 1] - places[first], first, last)
            first = last

    def of(self, data: np.ndarray, places: np.ndarray, first: int, last: int) -> Words:
        inside = self.kept[data]
        edge = np.zeros(len(data) + 1, bool)  # a text begins or ends here
        edge[places] = True
        before = np.concatenate([[False], inside])
        after = np.concatenate([inside, [False]])
        begin = np.flatnonzero(after & (~before | edge))
        end = np.flatnonzero(before & (~after | edge))
        hashes = np.empty((2 if self.head else 1, len(begin)), np.uint64)
        done = 0
        while done < len(begin):  # pieces end between words; only a longer word makes a longer piece
            upto = max(done + 1, int(np.searchsorted(end, begin[done] + SLICE_BYTES, "right")))
            hashes[:, done:upto] = self.piece(data, begin[done:upto], end[done:upto])
            done = upto
        offsets = np.searchsorted(begin, places)
        counts = np.diff(offsets)
        text = np.repeat(np.arange(last - first), counts)
        heads = hashes[1] if self.head else None
        begin, end = begin - places[text], end - places[text]
        return Words(first, last, hashes[0], text, begin, end, counts, offsets, heads, data, places)

    def piece(self, data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        start, n = begin[0], end[-1] - begin[0]
        up, down = (self.up, self.down) if n <= SLICE_BYTES else (powers(n, BASE), powers(n, pow(BASE, -1, 1 << 64)))
        sums = np.zeros(n + 1, np.uint64)
        np.cumsum(self.values[data[start : end[-1]]] * up[:n], out=sums[1:])
        ends = [end, np.minimum(end, begin + self.head)] if self.head else [end]
        return np.stack([
            mix((sums[upto - start] - sums[begin - start]) * down[begin - start] + (upto - begin).astype(np.uint64))
            for upto in ends
        ])


def runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """The hash of each n consecutive words; len(hashes) - n + 1 of them, or none."""
    m = max(0, len(hashes) - n + 1)
    out = np.zeros(m, np.uint64)
    for i in range(n):
        out = (out + hashes[i : i + m]) * np.uint64(BASE)
    return mix(out)


def words_udf(result: str, of: Callable[[Words], pa.Array], rule: WordRule, head: int = 0) -> Callable[[Column], Column]:
    """A column function that gives each whole text what ``of`` makes of its words.

    ``of`` takes the words of some texts and returns an Arrow array with one value for each text.
    """

    @F.arrow_udf(result)
    def apply(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        hasher = Hasher(rule, head)
        for column in columns:
            parts = [of(words) for words in hasher.words(column)]
            yield pa.concat_arrays(parts) if parts else of(hasher.of(NO_BYTES, np.zeros(1, np.int64), 0, 0))

    return apply


def list_array(owner: np.ndarray, values: pa.Array, n: int) -> pa.Array:
    """Lists for n rows from values and the row that owns each, in order of the rows."""
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), values)
