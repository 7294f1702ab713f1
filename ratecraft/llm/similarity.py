"""Joins documents whose sets of word runs are similar, along chosen paths.

A document is the set of its runs of five words. From the root, each set goes down one or two branches
that a random choice of shared tokens names, so that two similar sets are expected to stay together at
every level, while others part. Groups that are small enough are compared in full; larger ones split
again. Repeating this from several roots brings the share of pairs found as close to all as wanted.

The tokens that name branches are a sample of each set: the smallest of its values under each of WIDTH
hash functions. Two sets agree in one with the probability of their Jaccard similarity.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators.components import components
from ratecraft.llm.words import BASE, LETTERS_AND_DIGITS, Hasher, Words, list_array, mix, runs, spare_name, words_udf
from ratecraft.session import materialize
from ratecraft.sources.tables import read_table

RUN = 5
WIDTH = 64
ROOTS = 12  # a pair at the limit of 0.8 is missed by one in six roots, so by all with 1e-9
SMALL = 2048  # sets compared in full
FACTORS = mix(np.arange(1, WIDTH + 1, dtype=np.uint64) * np.uint64(BASE)) | np.uint64(1)


def shingles(words: Words, run: int) -> tuple[np.ndarray, np.ndarray]:
    """The text and hash of each run of words; a text with fewer words has one run of all of them."""
    grams = runs(words.hashes, run)
    whole = words.text[: len(grams)] == words.text[run - 1 :] if len(grams) else np.zeros(0, bool)
    owners, values = [words.text[: len(grams)][whole]], [grams[whole]]
    for few in range(1, run):
        texts = np.flatnonzero(words.counts == few)
        if len(texts):
            owners.append(texts)
            values.append(runs(words.hashes, few)[words.offsets[texts]])
    owner, value = np.concatenate(owners), np.concatenate(values)
    order = np.lexsort((value, owner))
    owner, value = owner[order], value[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (value[1:] != value[:-1])
    return owner[new], value[new]


def samples(words: Words) -> pa.Array:
    """A key of each text's set, equal for equal sets, and its sampled tokens; NULL without words."""
    owner, value = shingles(words, RUN)
    n = len(words.counts)
    filled = np.flatnonzero(words.counts > 0)
    start = np.searchsorted(owner, filled)
    keys = np.zeros(n, np.int64)
    tokens = np.zeros((len(filled), WIDTH), np.int32)
    if len(filled):
        keys[filled] = np.add.reduceat(mix(value), start).view(np.int64)
        for i, factor in enumerate(FACTORS):
            tokens[:, i] = np.minimum.reduceat((value * factor) >> np.uint64(32), start).astype(np.uint32).view(np.int32)
    lists = list_array(np.repeat(filled, WIDTH), pa.array(tokens.ravel()), n)
    found = pa.StructArray.from_arrays([pa.array(keys), lists], ["set", "tokens"])
    return pa.array([None] * n, found.type) if not len(filled) else pa.compute.if_else(pa.array(words.counts > 0), found, pa.scalar(None, found.type))


def branches(path: Column, tokens: str, similarity: float) -> Column:
    """The paths below ``path`` that a set takes: one, or two often enough to make 1 / similarity on average."""

    def below(choice: int) -> Column:
        place = F.pmod(F.xxhash64(path, F.lit(choice)), F.lit(WIDTH)).cast("int")
        return F.xxhash64(path, place, F.get(tokens, place))

    second = F.pmod(F.xxhash64(path, F.lit(-1)), F.lit(10_000)) < int(10_000 * (1 / similarity - 1))
    return F.when(second, F.array(below(0), below(1))).otherwise(F.array(below(0)))


def gather(sets: DataFrame, similarity: float, roots: int) -> DataFrame:
    """Small groups (``path``) of sets to compare: every similar pair is in one of them, with high probability."""
    start = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(roots - 1)), lambda root: branches(root, "tokens", similarity)))
    level = sets.select("set", F.explode(start).alias("path"))
    groups, left = [], None
    while True:
        size = level.groupBy("path").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("set")).alias("content"))
        members = materialize(level.join(size.filter("n > 1"), "path"), "paths")
        groups.append(members.filter(F.col("n") <= SMALL))
        large = members.filter(F.col("n") > SMALL)
        before, left = left, large.count()
        if not left:
            break
        if before is None or left < before:
            level = large.join(sets.select("set", "tokens"), "set").select("set", F.explode(branches(F.col("path"), "tokens", similarity)).alias("path")).distinct()
        else:  # splitting no longer parts these sets, so alike are they: compare every two blocks of them
            blocks = F.ceil(F.col("n") * 2 / SMALL)
            own = F.pmod(F.xxhash64("set", "path"), blocks)
            pairs = large.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
            cell = F.xxhash64("path", F.least("own", "other"), F.greatest("own", "other"))
            groups.append(pairs.select(cell.alias("path"), "set", "n", cell.alias("content")))
            break
    found = groups[0]
    for more in groups[1:]:
        found = found.unionByName(more)
    # different roots often gather the very same sets: once is enough
    once = found.groupBy("n", "content").agg(F.min("path").alias("path")).select("path")
    return materialize(found.select("path", "set").join(once, "path").distinct(), "groups")


def compare(table: pa.Table, similarity: float) -> pa.Table:
    """Links among the sets of one group: for each its linked documents and texts, and a set it hangs on.

    A pair that meets in several groups counts in the one with the smallest path.
    """
    n, path = table.num_rows, table["path"][0].as_py()
    owners, values = [], []
    for words in Hasher(LETTERS_AND_DIGITS).words(table["text"].combine_chunks()):
        owner, value = shingles(words, RUN)
        owners.append(owner + words.first)
        values.append(value)
    owner, value = np.concatenate(owners), np.concatenate(values)
    size = np.bincount(owner, minlength=n)
    token, count = np.unique(value, return_inverse=True, return_counts=True)[1:]
    common = count > 1
    column = np.cumsum(common) - 1
    in_common = common[token]
    row, column = owner[in_common], column[token[in_common]]
    both = np.zeros((n, n), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for first in range(0, int(common.sum()), 1 << 13):
        part = slice(*np.searchsorted(column, [first, first + (1 << 13)]))
        held = np.zeros((n, 1 << 13), np.float32)
        held[row[part], column[part] - first] = 1
        both += held @ held.T
    linked = both >= similarity * (size[:, None] + size[None, :] - both) - 1e-6
    np.fill_diagonal(linked, False)
    earlier: dict[int, list[int]] = {}
    for i, paths in enumerate(table["paths"].to_pylist()):
        for other in paths:
            if other < path:
                earlier.setdefault(other, []).append(i)
    for members in earlier.values():
        if len(members) > 1:
            linked[np.ix_(members, members)] = False
    root = np.arange(n)
    while True:  # the smallest row that each reaches over links
        lower = np.minimum(root, np.where(linked, root[None, :], n).min(1))
        lower = lower[lower]
        if (lower == root).all():
            break
        root = lower
    sets = np.asarray(table["set"])
    return pa.table({
        "set": sets,
        "root": sets[root],
        "documents": linked @ np.asarray(table["copies"]),
        "texts": linked.sum(1),
    })


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = 0.8, roots: int = ROOTS) -> DataFrame:
    """For each row its ``key``, ``class_id``, ``n_links`` and ``n_texts``.

    Documents are linked if the Jaccard similarity of their sets of five-word runs reaches the limit; the
    check is exact. A class is all that links connect, named by its smallest key. ``n_links`` counts the
    other documents a document is linked to, copies included, ``n_texts`` the different sets among them.

    Words are runs of letters, digits and non-ASCII characters; A-Z counts as a-z. A text of fewer words
    is one run. Texts without words are linked only to equal texts, NULL to NULL. Repeated rows count as
    copies. A class whose keys are all NULL has none.
    """
    found = words_udf("struct<set:long,tokens:array<int>>", samples, LETTERS_AND_DIGITS)(text)
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_key"), found.alias("f")).select(
        "key", "text_key", F.coalesce("f.set", "text_key").alias("set"), "f.tokens"
    )
    rows = materialize(rows, "sets")
    sets = rows.groupBy("set").agg(
        F.count("*").alias("copies"), F.min("key").alias("first_key"), F.min("text_key").alias("text_key"), F.any_value("tokens").alias("tokens")
    )
    sets = materialize(sets, "distinct-sets")
    groups = gather(sets.filter("tokens is not null"), similarity, roots)
    paths = groups.groupBy("set").agg(F.collect_list("path").alias("paths"))
    wanted = sets.select("set", "text_key", "copies").join(paths, "set")
    texts = docs.select(F.xxhash64(text).alias("text_key"), F.col(text).alias("text"))
    members = (
        texts.join(wanted, "text_key")
        .groupBy("set")  # copies of a text meet here only if they are candidates; one stays from each task
        .agg(F.any_value("text").alias("text"), F.any_value("copies").alias("copies"), F.any_value("paths").alias("paths"))
        .withColumn("path", F.explode("paths"))
    )
    links = materialize(
        members.groupBy("path").applyInArrow(
            lambda table: compare(table, similarity), "set long, root long, documents long, texts long"
        ),
        "links",
    )
    joined = components(links.filter("set != root").select(F.col("set").alias("a"), F.col("root").alias("b")))
    counted = links.groupBy("set").agg(F.sum("documents").alias("documents"), F.sum("texts").alias("texts"))
    classes = sets.join(joined, sets.set == joined.node, "left").select("set", "copies", "first_key", F.coalesce("component", "set").alias("class"))
    names = classes.groupBy("class").agg(F.min("first_key").alias("class_id"))
    named = classes.join(names, "class").join(counted, "set", "left").select(
        "set",
        "class_id",
        (F.coalesce("documents", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("texts", F.lit(0)).alias("n_texts"),
    )
    return rows.select(F.col("key").alias(key), "set").join(named, "set").drop("set")


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of similar documents that each document belongs to, and its number of links."""
    return similar_documents(read_table(spark, folder, "documents"))


def drop_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each class of similar ones: that with the smallest id.

    Rows equal in id and text are one document, of which one row stays. An id that different texts share
    names several documents, each judged by its own class.
    """
    row = spare_name(docs.columns, "row")
    marked = docs.withColumn(row, F.struct("doc_id", F.xxhash64("text").alias("text_key")))
    kept = similar_documents(marked, row).filter(F.col(row) == F.col("class_id")).select(row).distinct()
    return marked.join(kept, row, "left_semi").dropDuplicates([row]).select(*docs.columns)
