"""Bands of a number along which the rate of an outcome only rises or only falls.

Neighbouring values whose rates run the wrong way can never lie in different bands of the best cut, so they are
pooled. Pooling may happen in any order, which lets every task pool its own range of values first; what is left
are few blocks, and the best cut into a given number of bands runs along their edges.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POOLED = "source_column string, falling boolean, lower double, upper double, n bigint, ones bigint"


@dataclass
class Block:
    """Neighbouring values: the smallest, the largest, their rows, and those with outcome 1."""

    lower: float
    upper: float
    n: int
    ones: int


def pool(blocks: Iterable[Block], falling: bool) -> list[Block]:
    """Pools neighbours until rates strictly rise (or fall) from each block to the next."""
    done: list[Block] = []
    for block in blocks:
        while done:
            last = done[-1]
            step = block.ones * last.n - last.ones * block.n  # above 0 where the rate rises
            if (step < 0) if falling else (step > 0):
                break
            done.pop()
            block = Block(last.lower, block.upper, last.n + block.n, last.ones + block.ones)
        done.append(block)
    return done


def best_cut(blocks: list[Block], most: int) -> tuple[Fraction, list[Block]]:
    """The blocks joined to at most ``most`` bands with the least squared error, and what the bands explain.

    The error is all rows with outcome 1 less the sum of ones^2 / n over the bands. Equal cuts go to fewer bands,
    then to the lowest first upper edge that differs. Near ties are settled in exact fractions.
    """
    n, ones = (np.concatenate([[0], np.cumsum([getattr(b, x) for b in blocks], dtype=np.int64)]) for x in ("n", "ones"))
    size = len(blocks)

    def exact(i: int, j: int) -> Fraction:
        return Fraction(int(ones[j] - ones[i]) ** 2, int(n[j] - n[i]))

    value = [exact(i, size) for i in range(size)] + [None]  # of the blocks from i on, as one band
    onward = [[size] * size]  # where the first band ends, by number of bands and first block
    found = (value[0], 1)
    for bands in range(2, min(most, size) + 1):
        rough = np.array([float(v) if v is not None else -np.inf for v in value])
        now: list[Fraction | None] = [None] * (size + 1)
        onward.append([size] * size)
        for i in range(size - bands + 1):
            j = np.arange(i + 1, size - bands + 2)
            sums = (ones[j] - ones[i]).astype(float) ** 2 / (n[j] - n[i]) + rough[j]
            near = j[sums >= sums.max() - 1e-9 * max(1.0, abs(sums.max()))]
            now[i], at = max((exact(i, k) + value[k], -k) for k in near.tolist())
            onward[-1][i] = -at
        value = now
        if value[0] > found[0]:
            found = value[0], bands
    bands, i = [], 0
    for left in range(found[1], 0, -1):
        j = onward[left - 1][i]
        bands.append(Block(blocks[i].lower, blocks[j - 1].upper, int(n[j] - n[i]), int(ones[j] - ones[i])))
        i = j
    return found[0], bands


def monotone_bands(values: DataFrame, most: dict[str, int]) -> dict[str, list[Block]]:
    """The best bands of each column, from rows (source_column, value, label) with labels 0 and 1.

    ``most`` says how many bands a column gets at most. NULL and NaN values are left out; a column without values
    has no bands. Values are counted, then pooled by ranges in the tasks; the driver gets the pooled blocks.
    """
    value = F.col("value").cast("double") + F.lit(0.0)  # -0.0 is 0.0
    counts = (
        values.where(F.col("value").isNotNull() & ~F.isnan(F.col("value").cast("double")) & F.col("label").isin(0, 1))
        .groupBy("source_column", value.alias("value"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("label").cast("bigint").alias("ones"))
    )

    def pool_ranges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Batches come in order, so a column's blocks so far are pooled with each new batch."""
        held: dict[tuple[str, bool], list[Block]] = {}
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("source_column", "value", "n", "ones")), strict=True)
            new: dict[str, list[Block]] = {}
            for column, value, n, ones in rows:
                new.setdefault(column, []).append(Block(value, value, n, ones))
            for column, blocks in new.items():
                for falling in (False, True):
                    held[column, falling] = pool(held.get((column, falling), []) + blocks, falling)
        rows = [(*key, b.lower, b.upper, b.n, b.ones) for key, blocks in held.items() for b in blocks]
        types = [pa.string(), pa.bool_(), pa.float64(), pa.float64(), pa.int64(), pa.int64()]
        columns = zip(*rows, strict=True) if rows else [()] * len(types)
        names = ["source_column", "falling", "lower", "upper", "n", "ones"]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    ranged = counts.repartitionByRange("source_column", "value").sortWithinPartitions("source_column", "value")
    blocks: dict[tuple[str, bool], list[Block]] = {}
    for row in ranged.mapInArrow(pool_ranges, POOLED).collect():
        blocks.setdefault((row["source_column"], row["falling"]), []).append(Block(row["lower"], row["upper"], row["n"], row["ones"]))
    found: dict[str, list[Block]] = {}
    for column, bands in most.items():
        cuts = []
        for falling in (False, True):
            pooled = pool(sorted(blocks.get((column, falling), []), key=lambda b: b.lower), falling)
            if pooled:
                cuts.append(best_cut(pooled, bands))
        found[column] = min(cuts, key=lambda c: (-c[0], len(c[1]), [b.upper for b in c[1]]))[1] if cuts else []
    return found


def as_rules(bands: dict[str, list[Block]], names: dict[str, str], apart: dict[str, tuple[float, str]]) -> list[tuple]:
    """The bands as rows of a band-rules table, so that they can take the place of rules set by hand.

    ``names`` gives each column's band its name, ``apart`` a value with a label of its own, as for applicants without
    a job. A band reaches from just above the one before it up to its largest value; the first has no lower bound
    and the last no upper one. Missing values get the last rule, ``Unknown``.
    """
    rows: list[tuple] = []
    for column, blocks in bands.items():
        rules = [(apart[column][0], True, apart[column][0], True, apart[column][1], False)] if column in apart else []
        for i, b in enumerate(blocks):
            lower = blocks[i - 1].upper if i else None
            upper = b.upper if i < len(blocks) - 1 else None
            edges = lower, None if lower is None else False, upper, None if upper is None else True
            rules.append((*edges, f"{i + 1}: {b.lower:.12g} to {b.upper:.12g}", False))
        rules.append((None, None, None, None, "Unknown", True))
        for order, rule in enumerate(rules, 1):
            rows.append((len(rows) + 1, names[column], column, order, *rule))
    return rows


RULES = (
    "rule_id int, band_name string, source_column string, rule_order int, lower double, lower_closed boolean, "
    "upper double, upper_closed boolean, label string, is_fallback boolean"
)
