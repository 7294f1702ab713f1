"""Finds combinations of traits in which an outcome is much more frequent than overall.

Combinations grow by one trait at a time. One that holds too few rows, or too few rows with the outcome, has no
larger one that qualifies, so only those that hold enough are extended. Each step counts all its candidates in
one pass: a trait is a bitmap over the rows at hand, and a combination the AND of its traits' bitmaps.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

Trait = tuple[str, str | None]
ROWS = 1 << 16  # rows whose bitmaps are compared at a time


def bitmaps(batch: pa.RecordBatch, traits: Sequence[Trait]) -> np.ndarray:
    """One row of bits for each trait: which rows of the batch have it."""
    places: dict[str, list[int]] = {}
    for i, (dimension, _) in enumerate(traits):
        places.setdefault(dimension, []).append(i)
    bits = np.zeros((len(traits), -(-len(batch) // 64) * 8), np.uint8)
    for dimension, of in places.items():
        found = pc.index_in(batch[dimension], pa.array([traits[i][1] for i in of], pa.string()))
        found = pc.fill_null(found, -1).to_numpy(zero_copy_only=False)
        for k, i in enumerate(of):
            packed = np.packbits(found == k)
            bits[i, : len(packed)] = packed
    return bits.view(np.uint64)


def count_together(rows: DataFrame, label: str, traits: Sequence[Trait], wanted: np.ndarray) -> np.ndarray:
    """For each combination (a row of places in ``traits``), its rows and those with label 1."""
    shared = rows.sparkSession.sparkContext.broadcast((list(traits), wanted))  # bounded: see frequent_risks

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        traits, wanted = shared.value
        held = np.zeros((len(wanted), 2), np.int64)
        for batch in batches:
            for begin in range(0, len(batch), ROWS):
                part = batch.slice(begin, ROWS)
                bits = bitmaps(part, traits)
                ones = np.zeros(bits.shape[1] * 8, np.uint8)
                packed = np.packbits(pc.fill_null(pc.equal(part[label], 1), False).to_numpy(zero_copy_only=False))
                ones[: len(packed)] = packed
                ones = ones.view(np.uint64)
                for a in range(0, len(wanted), 1024):
                    both = np.bitwise_and.reduce(bits[wanted[a : a + 1024].T])
                    held[a : a + 1024, 0] += np.bitwise_count(both).sum(axis=1, dtype=np.int64)
                    held[a : a + 1024, 1] += np.bitwise_count(both & ones).sum(axis=1, dtype=np.int64)
        some = np.flatnonzero(held[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (some, held[some, 0], held[some, 1])], ["i", "n", "ones"])

    sums = rows.mapInArrow(count, "i bigint, n bigint, ones bigint").groupBy("i").agg(F.sum("n").alias("n"), F.sum("ones").alias("ones"))
    table = sums.toArrow()
    counts = np.zeros((len(wanted), 2), np.int64)
    for k, name in enumerate(("n", "ones")):
        counts[table["i"].to_numpy(), k] = table[name].to_numpy()
    return counts


def extend(kept: list[tuple[int, ...]], traits: Sequence[Trait]) -> list[tuple[int, ...]]:
    """Combinations of one trait more, on different dimensions, all of whose parts are kept."""
    known, ends = set(kept), {}
    for combination in kept:
        ends.setdefault(combination[:-1], []).append(combination[-1])
    return [
        (*start, a, b)
        for start, last in ends.items()
        for a, b in combinations(sorted(last), 2)
        if traits[a][0] != traits[b][0] and all(x in known for x in combinations((*start, a, b), len(start) + 1))
    ]


def frequent_risks(rows: DataFrame, dimensions: Sequence[str], label: str, most: int = 4, percent: int = 1, times: int = 2) -> DataFrame:
    """Combinations of two to ``most`` traits whose rate of label 1 is ``times`` the overall one or more.

    A trait is a value of a dimension, as text; NULL is a value. ``rows`` is a stored table; its rows with labels
    other than 0 and 1 don't count. A combination must hold ``percent`` % of the rows, and have a higher rate
    than what is left without any one of its traits. Each row lies in at most C(d, k) combinations of k traits, so
    with 19 dimensions no more than 387,600 combinations of four can hold 1 %, whatever the number of rows.
    """
    spark = rows.sparkSession
    dims = sorted(dimensions)
    rows = rows.select(*[F.col(d).cast("string").alias(d) for d in dims], F.col(label).alias(label)).where(F.col(label).isin(0, 1))
    singles = rows.unpivot([label], dims, "dimension", "value").groupBy("dimension", "value")
    total, all_ones = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum(label), F.lit(0))).first()
    n, ones = F.count(F.lit(1)), F.sum(label)
    # a qualifying combination also holds this share of all rows with label 1, and so do all its parts
    enough = (n * 100 >= percent * total) & (ones * 100 >= times * percent * all_ones)
    frequent = singles.agg(n.alias("n"), ones.alias("ones"), enough.alias("enough")).where("enough").collect()
    frequent.sort(key=lambda r: (r["dimension"], r["value"] is not None, r["value"] or ""))
    traits = [(r["dimension"], r["value"]) for r in frequent]
    counts = {(i,): (r["n"], r["ones"]) for i, r in enumerate(frequent)}
    kept, found = list(counts), []
    for size in range(2, most + 1):
        wanted = extend(kept, traits) if all_ones else []
        if not wanted:
            break
        kept = []
        for combination, (n, ones) in zip(wanted, count_together(rows, label, traits, np.array(wanted)).tolist(), strict=True):
            if n * 100 < percent * total or ones * 100 < times * percent * all_ones:
                continue
            kept.append(combination)
            counts[combination] = n, ones
            parts = [counts[x] for x in combinations(combination, size - 1)]
            if ones * total >= times * all_ones * n and all(ones * m > o * n for m, o in parts):
                named = [x for i in combination for x in traits[i]] + [None] * (2 * (most - size))
                found.append((*named, n, ones, (ones / n) / (all_ones / total)))
    columns = ", ".join(f"dimension_{i} string, value_{i} string" for i in range(1, most + 1))
    return spark.createDataFrame(found, f"{columns}, row_count bigint, default_count bigint, lift double")
