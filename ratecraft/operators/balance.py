"""Weights that make one group of rows resemble another, for a comparison of like with like.

Every row of the group weighted gets exp(a sum over its features), which makes the group's weighted means equal
those of the other group while it stays as close to equal weights as possible. The factors are found by Newton
steps; each step is one pass that adds up the weighted moments of the features in the tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

RARE = 0.002  # a value with less of either group is not balanced for itself
CLOSE = 1e-4  # of a standard deviation, or of a share
STEPS = 60


@dataclass
class Features:
    """Turns rows into features: numbers, centred and scaled, and one flag for each frequent value of a category."""

    numbers: list[str]
    values: list[tuple[str, list[str | None]]]
    centre: np.ndarray
    scale: np.ndarray
    factors: np.ndarray

    def of(self, batch: pa.RecordBatch) -> np.ndarray:
        columns = [pc.cast(batch[c], pa.float64()).to_numpy(zero_copy_only=False) for c in self.numbers]
        for column, values in self.values:
            found = pc.index_in(batch[column], pa.array(values, pa.string())).fill_null(-1).to_numpy(zero_copy_only=False)
            columns += [found == i for i in range(len(values))]
        table = np.column_stack(columns).astype(float) if columns else np.zeros((len(batch), 0))
        return (np.nan_to_num(table, posinf=0, neginf=0) - self.centre) / self.scale

    def weights(self, table: np.ndarray) -> np.ndarray:
        return np.exp(np.clip(table @ self.factors, -300, 300))


def moments(rows: DataFrame, features: Features) -> np.ndarray:
    """The weighted sums of all products of two features, the constant 1 being the first feature."""
    shared = rows.sparkSession.sparkContext.broadcast(features)

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = shared.value
        size = len(features.factors) + 1
        sums = np.zeros((size, size))
        for batch in batches:
            table = features.of(batch)
            with_one = np.column_stack([np.ones(len(table)), table])
            sums += with_one.T @ (with_one * features.weights(table)[:, None])
        yield pa.RecordBatch.from_arrays([pa.array(range(size * size)), pa.array(sums.ravel())], ["i", "sum"])

    size = len(features.factors) + 1
    total = np.zeros(size * size)
    for i, value in rows.mapInArrow(add_up, "i bigint, sum double").groupBy("i").agg(F.sum("sum")).collect():
        total[i] = value
    return total.reshape(size, size)


def balance(df: DataFrame, is_target: Column, categorical: Sequence[str], numeric: Sequence[str], into: str) -> DataFrame:
    """The rows with a weight in ``into``: 1 where ``is_target`` holds; elsewhere what makes the others resemble these.

    The others' weighted means of the numbers, and shares of the values of the categories, then equal those of the
    target rows, as far as the others have such rows. Their weights average 1. If either group is empty, all weights
    are 1. ``df`` is a stored table, read once a step. NULL is a value of a category and counts as 0 in a number.
    """
    target, others = df.where(is_target), df.where(~is_target)
    flagged = df.select(is_target.alias("_target"), *categorical)
    counts = flagged.unpivot(["_target"], list(categorical), "column", "value").groupBy("column", "value")
    sizes = {r[0]: r[1] for r in flagged.groupBy("_target").count().collect()}
    if len(sizes) < 2:
        return df.withColumn(into, F.lit(1.0))
    held = [F.count_if(F.col("_target") == t) / F.lit(sizes[t]) for t in (True, False)]
    frequent = counts.agg(F.least(*held).alias("share")).where(F.col("share") >= RARE).collect()
    values = [(c, sorted((r["value"] for r in frequent if r["column"] == c), key=lambda v: (v is None, v or ""))) for c in categorical]
    n = len(numeric) + sum(len(v) for _, v in values)
    features = Features(list(numeric), values, np.zeros(n), np.ones(n), np.zeros(n))

    sums = moments(target, features)
    mean = sums[0, 1:] / sums[0, 0]
    spread = np.sqrt(np.maximum(np.diag(sums)[1:] / sums[0, 0] - mean**2, 0))
    spread[len(numeric) :] = 1
    features = replace(features, centre=mean, scale=np.where(spread > 0, spread, 1))
    sums, step, best = moments(others, features), np.zeros(n), np.inf
    for _ in range(STEPS):
        if sums[0, 0] > best and np.abs(step).max() > 1e-9:  # too far: the sum of weights must fall
            step = step / 2
        else:
            best, at = sums[0, 0], features.factors
            gap = sums[0, 1:] / best
            if np.abs(gap).max(initial=0) < CLOSE:
                break
            curve = sums[1:, 1:] / best - np.outer(gap, gap)
            step = -np.linalg.solve(curve + 1e-6 * np.eye(n), gap)
        features = replace(features, factors=at + step)
        sums = moments(others, features)
    features = replace(features, factors=at)
    shared, average = df.sparkSession.sparkContext.broadcast(features), best / sizes[False]

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(into, pa.array(shared.value.weights(shared.value.of(batch)) / average))

    schema = StructType([*others.schema, StructField(into, DoubleType())])
    return target.withColumn(into, F.lit(1.0)).unionByName(others.mapInArrow(weigh, schema))
