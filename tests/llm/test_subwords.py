"""Byte-pair tokens and their alignment against the tokenizer libraries, on made-up and odd texts."""

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ratecraft.llm import alignment, subwords

WORDS = "word_bpe_49k.json"
SIDES = "byte_bpe_50k.json", "piece_bpe_32k.model"


def path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: nothing, white space, control and composed characters, special names, repeats, long words."""
    rng = random.Random(3)
    ranges = [(32, 127), (97, 123), (1, 128), (32, 33), (9, 14), (0xC0, 0x250), (0x300, 0x360), (0x370, 0xD000), (0x1F300, 0x1F700)]
    noise = ["".join(chr(rng.randrange(*rng.choice(ranges))) for _ in range(rng.randrange(80))) for _ in range(400)]
    prose = [" ".join(rng.choice(["the", "Winter's", "river", "runs,", "unbelievably", "LOW.", "naïve", "42", "don't"]) for _ in range(50)) for _ in range(20)]
    odd = [None, "", "   ", "\n \n", "a<|endoftext|>b <|startoftext|> </s> <s>", "ΟΔΟΣ İ \x1c\x00", "x▁y", "a" * 3000, "ab" * 20_000, "aaa " * 500]
    return noise + prose * 2 + odd


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "mine") for i, t in enumerate(texts)], "doc_id long, text string, ids string")


def test_tokens_and_round_trip_equal_the_library(docs, texts):
    source, library = subwords.tokenizer_file(WORDS), Tokenizer.from_file(path(WORDS))
    rows = subwords.add_tokens(docs, "text", source, into="ids").withColumnRenamed("ids", "found")
    got = {r.doc_id: (r.found.ids, r.found.decoded) for r in rows.collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_special_tokens=False).ids
        assert got[i] == (ids, library.decode(ids, skip_special_tokens=False)), text
    assert rows.limit(0).count() == 0


def test_document_tokens_are_digested(spark, tmp_path):
    spark.createDataFrame([(1, "Hello there"), (2, None)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    ids = Tokenizer.from_file(path(WORDS)).encode("Hello there", add_special_tokens=False).ids
    got = {r.doc_id: r for r in subwords.document_tokens(spark, str(tmp_path)).collect()}
    assert (got[1].n_tokens, got[1].ids_sha256) == (len(ids), sha256(" ".join(map(str, ids)).encode()).hexdigest())
    assert (got[2].n_tokens, got[2].ids_sha256, got[2].decoded_sha256) == (0, sha256(b"").hexdigest(), sha256(b"").hexdigest())


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError):
        subwords.Encoder(subwords.tokenizer_file(SIDES[0]))


@pytest.mark.parametrize("piece", [1, 2, 3, 7, 100])
def test_pieces_of_the_merge_path_find_all_shared_values(piece):
    rng = random.Random(piece)
    for _ in range(100):
        a, b = (np.unique(rng.choices(range(60), k=rng.randrange(40))).astype(int) for _ in range(2))
        at_a, at_b = alignment.borders(a, b, piece)
        assert a[at_a].tolist() == b[at_b].tolist() == np.intersect1d(a, b).tolist()


def aligned_by_hand(text, a_side, b_side):
    """The groups of a text as pairs of id lists, by walking along the bytes; none where bytes differ."""
    raw, both = (" " + text).encode(), alignment.vocabularies(*map(subwords.tokenizer_file, SIDES))
    a, b = a_side.encode(" " + text, add_special_tokens=False).ids, b_side.encode(text)
    sides = [[both.bytes_a[i] for i in a], [both.bytes_b[i] for i in b]]
    if not text or any(b"".join(x) != raw for x in sides):
        return []
    groups, at_a, at_b, i, j = [([], [])], 0, 0, 0, 0
    while i < len(a) or j < len(b):
        if at_a == at_b and groups[-1][0]:
            groups.append(([], []))
        if at_a <= at_b:
            groups[-1][0].append(a[i])
            at_a, i = at_a + len(sides[0][i]), i + 1
        else:
            groups[-1][1].append(b[j])
            at_b, j = at_b + len(sides[1][j]), j + 1
    return groups


def test_alignment_equals_a_walk_along_the_bytes(spark, docs, texts, tmp_path, monkeypatch):
    monkeypatch.setattr(alignment, "PART", 500)  # several parts of counts
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    a_side, b_side = Tokenizer.from_file(path(SIDES[0])), SentencePieceProcessor(model_file=path(SIDES[1]))
    a_side.encode_special_tokens = True
    groups = [aligned_by_hand(t or "", a_side, b_side) for t in texts]
    links = [Counter((x, y) for a, b in g for x in a for y in b) for g in groups]
    held_by = Counter(pair for link in links for pair in link)
    most = {}
    for (x, _), n in held_by.items():
        most[x] = max(most.get(x, 0), n)
    got = {r.doc_id: r for r in alignment.document_alignment(spark, str(tmp_path)).collect()}
    assert len(got) == len(texts)
    for i, (group, link) in enumerate(zip(groups, links, strict=True)):
        written = ";".join("|".join(",".join(map(str, side)) for side in g) for g in group)
        assert got[i].asDict() == {
            "doc_id": i,
            "n_a": sum(len(a) for a, _ in group),
            "n_b": sum(len(b) for _, b in group),
            "n_groups": len(group),
            "n_links": sum(link.values()),
            "n_best": sum(n for p, n in link.items() if held_by[p] == most[p[0]]),
            "count_sum": sum(n * held_by[p] for p, n in link.items()),
            "groups_sha256": sha256(written.encode()).hexdigest() if written else "",
        }


def test_alignment_of_an_empty_table(spark, docs, tmp_path):
    docs.filter(F.lit(False)).write.parquet(f"{tmp_path}/documents.parquet")
    assert alignment.document_alignment(spark, str(tmp_path)).count() == 0
