"""Encodes texts to the token ids of a byte-pair vocabulary, and decodes them.

Merging pairs step by step is never done. The encoding of a prefix ends in one token only, and without that
token it is the encoding of a shorter prefix. So an automaton reads a word once and reports the tokens that
end at each place, the suffixes of the prefix so far. Of these the one fits that merging would leave beside
the last token before it. Each place keeps its last token, and from the end of the word they lead back to all.
"""

from __future__ import annotations

import json
import math
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain, islice
from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from ratecraft.llm.words import SLICE_BYTES
from ratecraft.sources.tables import read_table

SPACES = " \t-\r\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"  # what Unicode calls white space
CHUNK = re.compile(f"[^{SPACES}]+")
END = " "  # ends a word inside the automaton; no word holds one
KEPT = 1 << 18  # encoded chunks, words and judged pairs that a process remembers
SETTLED = "\u0370"  # Latin letters and their accents are the same in every version of Unicode
LONG = 100  # characters of words that it does not remember
NEVER = math.inf


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A tokenizer's file from ``folder``, or else from the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def byte_letters() -> str:
    """The letters that stand for the bytes 0 to 255 in byte-level vocabularies: itself where it can be seen, else one above."""
    seen = {*range(33, 127), *range(161, 173), *range(174, 256)}
    above = iter(range(256, 512))
    return "".join(chr(i if i in seen else next(above)) for i in range(256))


class Endings:
    """An automaton over tokens that tells, at each place of a word, the longest token that ends there.

    ``shorter`` leads from a token to the next shorter one that it ends in.
    """

    def __init__(self, tokens: dict[str, int]) -> None:
        self.steps: list[dict[str, int]] = [{}]
        self.longest: list[int | None] = [None]
        for token, number in tokens.items():
            state = 0
            for letter in token:
                state = self.steps[state].setdefault(letter, len(self.steps))
                if state == len(self.steps):
                    self.steps.append({})
                    self.longest.append(None)
            self.longest[state] = number
        self.back = [0] * len(self.steps)  # to the longest end of what was read that begins a token
        self.shorter: dict[int, int | None] = {}
        level = [0]
        while level:
            for state in level:
                for letter, after in self.steps[state].items():
                    back = self.back[state]
                    while back and letter not in self.steps[back]:
                        back = self.back[back]
                    self.back[after] = back = self.steps[back].get(letter, 0) if state else 0
                    if self.longest[after] is None:
                        self.longest[after] = self.longest[back]
                    else:
                        self.shorter[self.longest[after]] = self.longest[back]
            level = [after for state in level for after in self.steps[state].values()]

    def read(self, word: str) -> list[int | None]:
        """For each prefix of the word, the longest token that ends it; the first is that of the empty prefix."""
        steps, back, longest, state, found = self.steps, self.back, self.longest, 0, [None]
        for letter in word:
            after = steps[state].get(letter)
            while after is None and state:
                state = back[state]
                after = steps[state].get(letter)
            state = after or 0
            found.append(longest[state])
        return found


class Encoder(dict):
    """Encodes by one tokenizer file; as a dictionary, maps chunks between white space to their ids.

    The file's own rules normalise a chunk and split it into words. The vocabulary must be one of byte pairs
    with marked word ends, in lower case and without a decoder; white space separates words and is dropped.
    """

    def __init__(self, source: bytes) -> None:
        spec = json.loads(source)
        model, suffix = spec["model"], spec["model"].get("end_of_word_suffix")
        rules = (spec["normalizer"] or {}).get("normalizers", []) + (spec["pre_tokenizer"] or {}).get("pretokenizers", [])
        steps = [rule["type"] for rule in rules]
        plain = suffix and not (model.get("dropout") or spec["decoder"] or spec["post_processor"])
        if model["type"] != "BPE" or not plain or steps != ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"]:
            raise ValueError("not a lower-case byte-pair vocabulary with word ends")
        library = Tokenizer.from_str(source.decode())
        self.normalize, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.find_words = regex.compile(rules[3]["pattern"]["Regex"]).findall
        self.letters = dict(enumerate(byte_letters()))
        self.special = {token["content"]: token["id"] for token in spec["added_tokens"]}
        longest_first = sorted(self.special, key=len, reverse=True)
        self.cut = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if longest_first else None

        ids = model["vocab"]
        self.rank: dict[tuple[int, int], int] = {}
        self.halves: dict[int, tuple[int, int, int]] = {}  # left and right half of a token, and the rank of their merge
        for rank, merge in enumerate(model["merges"]):
            left, right = merge if isinstance(merge, list) else merge.split(" ")
            pair = ids[left], ids[right]
            self.rank[pair] = rank
            self.halves.setdefault(ids[left + right], (*pair, rank))
        tokens = {}
        for token, number in ids.items():
            left, right, rank = self.halves.get(number, (None, None, 0))
            if left is None or self.stay_apart(left, right, rank):  # else merging its text never gives this token
                tokens[token[: -len(suffix)] + END if token.endswith(suffix) else token] = number
        self.size = {number: len(token) for token, number in tokens.items()}
        self.endings = Endings(tokens)
        self.judged: dict[tuple[int, int], bool] = {}
        self.words: dict[str, list[int]] = {}

    def stay_apart(self, left: int, right: int, before: float = NEVER) -> bool:
        """Whether no merge of a rank below ``before`` joins the end of one token to the start of the next.

        Merges happen by rank, from left to right where equal. A token's last part lives until the merge that
        takes it up, and so does the next one's first part; a pair of them merges if its rank comes sooner.
        """
        ending, taken = left, before
        while True:
            starting, taken_too = right, before
            while True:
                rank = self.rank.get((ending, starting), NEVER)
                if rank < taken and rank <= taken_too and rank < before:
                    return False
                if starting not in self.halves:
                    break
                starting, _, taken_too = self.halves[starting]
            if ending not in self.halves:
                return True
            _, ending, taken = self.halves[ending]

    def word(self, word: str) -> list[int]:
        """The tokens of one word.

        Each prefix tries the tokens that end it, longest first, against the last token of what is before them.
        Only prefixes that the whole word comes to ask for are looked at.
        """
        judged, size = self.judged, self.size
        tried = self.endings.read(word + END)
        last: list[int | None] = [None] * len(tried)
        asked = [len(tried) - 1]
        while asked:
            upto = asked[-1]
            token = tried[upto]
            if token is None:
                raise ValueError(f"the vocabulary lacks a part of {word[:50]!r}")
            before = upto - size[token]
            if before:
                if last[before] is None:
                    asked.append(before)
                    continue
                pair = last[before], token
                fits = judged.get(pair)
                if fits is None:
                    fits = judged[pair] = self.stay_apart(*pair)
                if not fits:
                    tried[upto] = self.endings.shorter[token]
                    continue
            last[upto] = token
            asked.pop()
        found, at = [], len(tried) - 1
        while at:
            found.append(last[at])
            at -= size[last[at]]
        if len(judged) > KEPT:
            judged.clear()
        return found[::-1]

    def __missing__(self, chunk: str) -> list[int]:
        if chunk.isascii() and chunk.isprintable():  # as the file's rules do it, only faster
            words = self.find_words(chunk.lower())
        elif max(chunk) < SETTLED:
            words = self.find_words(normalize("NFC", chunk).lower())
            words = [word.encode().decode("latin-1").translate(self.letters) for word in words]
        else:
            words = [word for word, _ in self.split(self.normalize(chunk))]
        ids: list[int] = []
        for word in words:
            known = self.words.get(word)
            if known is None:
                known = self.word(word)
                if len(word) < LONG:
                    remember(self.words, word, known)
            ids += known
        if len(chunk) < LONG:
            remember(self, chunk, known if len(words) == 1 else ids)
        return ids

    def encode(self, text: str) -> array:
        """The token ids of a text. The names of special tokens inside it count as these tokens."""
        ids = array("i")
        for part in self.cut.split(text) if self.cut else [text]:
            if part in self.special:
                ids.append(self.special[part])
            else:
                ids.extend(chain.from_iterable(map(self.__getitem__, CHUNK.findall(part))))
        return ids


def remember(known: dict, key: str, value: list[int]) -> None:
    """Keep a value; once there are KEPT, the older half goes."""
    if len(known) >= KEPT:
        for old in list(islice(known, KEPT // 2)):
            del known[old]
    known[key] = value


@lru_cache(maxsize=2)
def encoder(source: bytes) -> Encoder:
    """The encoder of a tokenizer file; a process builds its tables once, not for each task."""
    return Encoder(source)


@lru_cache(maxsize=2)
def token_texts(source: bytes) -> dict[int, str]:
    """What a tokenizer file writes for each id."""
    spec = json.loads(source)
    return {i: token for token, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}


def decode(ids: Iterable[int], texts: dict[int, str]) -> str:
    """The tokens of an id list as the tokenizer file writes them, one space between; unknown ids are left out."""
    return " ".join(filter(None, map(texts.get, ids)))


def slices(batches: Iterable[pa.RecordBatch], text: str) -> Iterator[tuple[pa.RecordBatch, list[str]]]:
    """The rows of the batches with at most SLICE_BYTES of text at a time, or one longer text; NULL counts as empty."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[text]), 0).to_numpy(zero_copy_only=False))
        begin = 0
        while begin < len(batch):
            before = ends[begin - 1] if begin else 0
            end = max(begin + 1, int(np.searchsorted(ends, before + SLICE_BYTES, "right")))
            part = batch.slice(begin, end - begin)
            yield part, [value or "" for value in part[text].to_pylist()]
            begin = end


def add_tokens(docs: DataFrame, text: str, source: bytes, into: str = "tokens") -> DataFrame:
    """The rows with a struct column ``into``: the token ``ids`` of each whole text, and what they are ``decoded`` to.

    ``source`` is the content of the tokenizer file. NULL, empty and white texts have no ids. Texts may have any
    length: time grows in step with it. Repeated rows stay. A column named ``into`` is replaced.
    """
    docs = docs.select(*[c for c in docs.columns if c != into])
    shared = docs.sparkSession.sparkContext.broadcast(source)  # as large as the vocabulary

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, known = encoder(shared.value).encode, token_texts(shared.value)
        for part, texts in slices(batches, text):
            found = [encode(value) for value in texts]
            places = np.cumsum([0, *map(len, found)])
            ids = pa.ListArray.from_arrays(pa.array(places, pa.int32()), pa.array(np.concatenate(found).astype(np.int32)))
            back = pa.array([decode(x, known) for x in found], pa.string())
            yield part.append_column(into, pa.StructArray.from_arrays([ids, back], ["ids", "decoded"]))

    return docs.mapInArrow(add, StructType([*docs.schema, *StructType.fromDDL(f"`{into}` struct<ids:array<int>,decoded:string>")]))


def document_tokens(spark: SparkSession, folder: str, vocabulary: str = "word_bpe_49k.json") -> DataFrame:
    """How many tokens each document has, and digests of its ids and of the text they decode to."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return add_tokens(docs, "text", tokenizer_file(vocabulary)).select(
        "doc_id",
        F.size("tokens.ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens.ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("tokens.decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
