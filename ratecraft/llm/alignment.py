"""Aligns the tokens that two vocabularies make of the same text.

Where a token of both ends at the same byte, a group of tokens that cover the same bytes ends. To find these
places, the ends of both sides are merged. The merge path is cut where it crosses evenly spaced diagonals,
each crossing found by binary search, so every piece has equal work and needs no other piece. The places
found in all pieces together are the group borders; a group that crosses pieces is closed by the next one.

How often a pair of ids is linked in the corpus is counted once for each document, and looked up again in
tables of bounded size.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from ratecraft.llm.subwords import LONG, SPACES, byte_letters, remember, slices, tokenizer_file
from ratecraft.session import materialize
from ratecraft.sources.tables import read_table

# a text is cut wherever a space follows something other than white space
OTHER_SPACES = SPACES.replace(" ", "")
STRETCH = re.compile(f"[{SPACES}]*[^{SPACES}]+(?:[{OTHER_SPACES}][{SPACES}]*[^{SPACES}]*)*|[{SPACES}]+")
# how byte-level vocabularies split text into words
WORD_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE = 1 << 16  # token ends merged at a time
PART = 1 << 22  # pairs whose counts reach the tasks at once, 16 bytes each
SIGNS = ",|;"  # between tokens, after a group's last of A, after its last of B
ALIGNED = "n_a:long, n_b:long, n_groups:long, n_links:long, groups:string, pairs:array<long>, times:array<long>"


class Vocabularies(dict):
    """Two tokenizers; as a dictionary, maps stretches of text to their ids under both and whether bytes match.

    A is a byte-level vocabulary, B one of pieces. No token of theirs has a space after other characters,
    so a text's tokens are those of its stretches.
    """

    def __init__(self, a: bytes, b: bytes) -> None:
        spec = json.loads(a)
        if spec["model"]["type"] != "BPE" or spec["normalizer"] or not spec["pre_tokenizer"].get("use_regex"):
            raise ValueError("A is not a byte-level vocabulary")
        as_bytes = {letter: i for i, letter in enumerate(byte_letters())}
        special = {token["id"] for token in spec["added_tokens"]}  # their names in a text are plain text
        ranks = {bytes(map(as_bytes.get, t)): i for t, i in spec["model"]["vocab"].items() if i not in special}
        self.a = tiktoken.Encoding("a", pat_str=WORD_PATTERN, mergeable_ranks=ranks, special_tokens={})
        model = sentencepiece_model_pb2.ModelProto.FromString(b)
        model.normalizer_spec.add_dummy_prefix = False  # the space before a text is in its first stretch
        self.b = SentencePieceProcessor(model_proto=model.SerializeToString())
        self.sizes = max(ranks.values()) + 1, self.b.get_piece_size()
        self.bytes_a = [b""] * self.sizes[0]
        for token, i in ranks.items():
            self.bytes_a[i] = token
        self.bytes_b = [
            bytes([int(p[3:5], 16)]) if self.b.is_byte(i) else p.replace("▁", " ").encode()
            for i, p in enumerate(map(self.b.id_to_piece, range(self.sizes[1])))
        ]
        self.lengths = tuple(np.array([len(x) for x in table]) for table in (self.bytes_a, self.bytes_b))
        late_space = re.compile(f"[^{SPACES}] ")
        if any(late_space.search(x.decode("utf-8", "ignore")) for x in self.bytes_a + self.bytes_b):
            raise ValueError("a token has a space after other characters")
        self.written = [f"{i}{sign}" for sign in SIGNS for i in range(max(self.sizes))]

    def __missing__(self, stretch: str) -> tuple[bytes, bytes, bool]:
        a, b = self.a.encode_ordinary(stretch), self.b.encode(stretch)
        raw = stretch.encode()
        whole = b"".join([self.bytes_a[i] for i in a]) == raw == b"".join([self.bytes_b[i] for i in b])
        found = array("i", a).tobytes(), array("i", b).tobytes(), whole
        if len(stretch) < LONG:
            remember(self, stretch, found)
        return found

    def tokens(self, text: str) -> tuple[bytes, bytes]:
        """The ids of both, four bytes each, for a space and the text; none where a side's bytes are not the text's."""
        a, b, whole = zip(*map(self.__getitem__, STRETCH.findall(" " + text)), strict=True)
        return (b"".join(a), b"".join(b)) if text and all(whole) else (b"", b"")


@lru_cache(maxsize=1)
def vocabularies(a: bytes, b: bytes) -> Vocabularies:
    """Two tokenizer files, ready for use; a process reads them once."""
    return Vocabularies(a, b)


def crossings(a: np.ndarray, b: np.ndarray, piece: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the merge path of two ascending arrays crosses every ``piece``-th diagonal, as places in a and b.

    An equal pair stays on one side of a crossing.
    """
    diagonal = np.append(np.arange(0, len(a) + len(b), piece), len(a) + len(b))
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        ahead = np.zeros(len(middle), bool)  # a's value comes before that of b on the diagonal
        ahead[open_] = a[middle[open_]] <= b[diagonal[open_] - middle[open_] - 1]
        low, high = np.where(open_ & ahead, middle + 1, low), np.where(open_ & ~ahead, middle, high)
    other = diagonal - low
    split = (low > 0) & (other < len(b))
    split[split] = a[low[split] - 1] == b[other[split]]
    return low, other + split


def borders(a: np.ndarray, b: np.ndarray, piece: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """The places in both arrays (each strictly ascending) of the values that they share."""
    from_a, from_b = crossings(a, b, piece)
    found = []
    for i in range(len(from_a) - 1):
        left, right = a[from_a[i] : from_a[i + 1]], b[from_b[i] : from_b[i + 1]]
        at = np.searchsorted(right, left)
        same = np.flatnonzero(at < len(right))
        same = same[right[at[same]] == left[same]]
        found.append((from_a[i] + same, from_b[i] + at[same]))
    nothing = np.zeros(0, int)
    return tuple(np.concatenate(x) for x in zip((nothing, nothing), *found, strict=True))


def counted(keys: np.ndarray, times: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and how often each occurs, or the sum of its ``times``."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    ends = np.append(first[1:], len(keys))
    if times is None or not len(keys):
        return keys[first], ends - first
    return keys[first], np.add.reduceat(times[order], first)


def align(texts: list[str], both: Vocabularies) -> pa.StructArray:
    found = [both.tokens(text) for text in texts]
    a, b = (np.frombuffer(b"".join(side), np.int32).astype(np.int64) for side in zip((b"", b""), *found, strict=True))
    a_places, b_places = (np.cumsum([0, *(len(x[side]) // 4 for x in found)]) for side in (0, 1))
    last_a, last_b = borders(np.cumsum(both.lengths[0][a]), np.cumsum(both.lengths[1][b]))
    groups = np.arange(len(last_a))
    a_size, b_size = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    group_places = np.searchsorted(last_a, a_places)  # texts end where groups end
    a_group, b_group = np.repeat(groups, a_size), np.repeat(groups, b_size)
    text = np.repeat(np.arange(len(texts)), np.diff(group_places))  # of each group

    links = np.append(0, np.cumsum(a_size * b_size))[group_places]

    codes = np.empty(len(a) + len(b), np.int64)  # all tokens in the order in which groups are written
    at_a, at_b = np.arange(len(a)), np.arange(len(b))
    codes[at_a + (last_b - b_size + 1)[a_group]] = a + max(both.sizes) * (at_a == last_a[a_group])
    codes[at_b + (last_a + 1)[b_group]] = b + 2 * max(both.sizes) * (at_b == last_b[b_group])
    written = list(map(both.written.__getitem__, codes.tolist()))
    edges = (a_places + b_places).tolist()
    lines = ["".join(written[x:y])[:-1] for x, y in zip(edges[:-1], edges[1:], strict=True)]

    # every id of a group once on each side, with its number, so that long runs of one token stay small
    n_a, n_b = both.sizes
    a_key, a_times = counted(a_group * n_a + a)
    b_key, b_times = counted(b_group * n_b + b)
    partners = np.bincount(b_key // n_b, minlength=len(groups))
    begin = np.cumsum(partners) - partners
    own = partners[a_key // n_a]
    left = np.repeat(np.arange(len(a_key)), own)
    right = np.arange(len(left)) - np.repeat(np.cumsum(own) - own, own) + np.repeat(begin[a_key // n_a], own)
    pair = (text[a_key[left] // n_a] * n_a + a_key[left] % n_a) * n_b + b_key[right] % n_b
    pair, times = counted(pair, a_times[left] * b_times[right])
    offsets = pa.array(np.searchsorted(pair, np.arange(len(texts) + 1) * (n_a * n_b)), pa.int32())
    return pa.StructArray.from_arrays(
        [
            *(pa.array(np.diff(x)) for x in (a_places, b_places, group_places, links)),
            pa.array(lines, pa.string()),
            pa.ListArray.from_arrays(offsets, pa.array(pair % (n_a * n_b))),
            pa.ListArray.from_arrays(offsets, pa.array(times)),
        ],
        ["n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"],
    )


def align_texts(docs: DataFrame, text: str, a: bytes, b: bytes, into: str = "alignment") -> DataFrame:
    """The rows with a struct column ``into``: how the tokens of each whole text under tokenizer files A and B align.

    It holds the numbers of tokens (n_a, n_b), of groups, and of links, the pairs of tokens in a group;
    ``groups`` lists the ids, as in ``a1,a2|b1;a3|b2,b3``; ``pairs`` holds each linked pair of ids once, as
    id of A * size of B + id of B, and ``times`` how often it is linked. A space comes before a text. NULL and
    empty texts have no tokens, nor have those that a vocabulary cannot give back byte by byte. Repeated rows
    stay. A column named ``into`` is replaced.
    """
    docs = docs.select(*[c for c in docs.columns if c != into])
    shared = docs.sparkSession.sparkContext.broadcast((a, b))  # as large as the vocabularies

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = vocabularies(*shared.value)
        for part, texts in slices(batches, text):
            yield part.append_column(into, align(texts, both))

    return docs.mapInArrow(apply, StructType([*docs.schema, *StructType.fromDDL(f"`{into}` struct<{ALIGNED}>")]))


def link_counts(rows: DataFrame, b_size: int) -> DataFrame:
    """For each linked pair of ids, how many rows link it, and whether no pair with its id of A has more."""
    counts = rows.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("rows"))
    counts = materialize(counts.withColumn("a", F.expr(f"pair div {b_size}")), "link-counts")
    most = counts.groupBy("a").agg(F.max("rows").alias("most"))  # at most one row for each id of A
    return counts.join(F.broadcast(most), "a").select("pair", "rows", (F.col("rows") == F.col("most")).alias("best"))


def sums_over(counts: Broadcast) -> Callable[..., Column]:
    """Sums up, for pairs and how often each is linked, what sorted pairs, their rows and best flags hold."""

    @F.arrow_udf("n_best long, count_sum long")
    def rate(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        known, held_by, best = counts.value
        for pairs, times in columns:
            owner = np.repeat(np.arange(len(pairs)), np.diff(pairs.offsets))
            pair, n = pairs.flatten().to_numpy(), times.flatten().to_numpy()
            at = np.searchsorted(known, pair)
            here = np.flatnonzero(at < len(known))
            here = here[known[at[here]] == pair[here]]
            at, n, owner = at[here], n[here], owner[here]
            sums = np.zeros((2, len(pairs)), np.int64)
            np.add.at(sums[0], owner, n * best[at])
            np.add.at(sums[1], owner, n * held_by[at])
            yield pa.StructArray.from_arrays(list(map(pa.array, sums)), ["n_best", "count_sum"])

    return rate


def rate_links(rows: DataFrame, b_size: int) -> DataFrame:
    """For each ``row`` with links, n_best of them being their id of A's most frequent, and the sum of their counts.

    ``rows`` is a stored table with columns row, pairs and times. Counts reach the tasks in parts of about PART
    pairs, and the rows are read once for each part; they are never shuffled.
    """
    counts = materialize(link_counts(rows, b_size), "rated-links")
    parts = counts.count() // PART + 1
    rated = []
    for part in range(parts):
        table = counts.filter(F.pmod(F.xxhash64("pair"), F.lit(parts)) == part).toArrow()
        pairs, held_by, best = (table[c].to_numpy() for c in ("pair", "rows", "best"))
        order = np.argsort(pairs)
        shared = rows.sparkSession.sparkContext.broadcast((pairs[order], held_by[order], best[order]))

        rated.append(rows.select("row", sums_over(shared)("pairs", "times").alias("links")))
    together = rated[0]
    for more in rated[1:]:
        together = together.union(more)
    return together.groupBy("row").agg(F.sum("links.n_best").alias("n_best"), F.sum("links.count_sum").alias("count_sum"))


def document_alignment(spark: SparkSession, folder: str, a: str = "byte_bpe_50k.json", b: str = "piece_bpe_32k.model") -> DataFrame:
    """How each document's tokens under two vocabularies align, and how usual its links are in the corpus."""
    files = tokenizer_file(a), tokenizer_file(b)
    docs = align_texts(read_table(spark, folder, "documents").select("doc_id", "text"), "text", *files, into="found")
    digest = F.when(F.col("found.n_a") > 0, F.sha2(F.col("found.groups").cast("binary"), 256)).otherwise("")
    columns = [F.col(f"found.{c}") for c in ("n_a", "n_b", "n_groups", "n_links", "pairs", "times")]
    rows = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", *columns, digest.alias("groups_sha256"))
    rows = materialize(rows, "aligned-documents")
    rated = rate_links(rows.select("row", "pairs", "times"), vocabularies(*files).sizes[1])
    return rows.join(rated, "row").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )
