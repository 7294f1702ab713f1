"""Confidence intervals of outcome rates, by drawing applicants anew.

A draw takes as many applicants as there are, with replacement, and each brings all its rows. What an applicant
adds to a group's rate depends only on how many rows it has there and how many of them have the outcome. So
applicants are counted by these two numbers, and a draw picks how often each kind comes up: its cost depends
on the kinds, not on the applicants.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.columns import percentage
from ratecraft.session import materialize

DRAWS = 4000  # the bounds then lie within about 2 % of the interval's width
AT_ONCE = 1 << 21  # numbers drawn at a time


def drawn_bounds(n: np.ndarray, ones: np.ndarray, applicants: np.ndarray, total: int, seed: int, level: float) -> list[float]:
    """Percentages that bound a group's rate in a share ``level`` of the draws that hold the group.

    ``applicants`` of all ``total`` have ``n`` rows in the group each, ``ones`` of them with the outcome.
    """
    rng = np.random.default_rng(seed)
    chances = np.append(applicants, total - applicants.sum()) / total
    rates = []
    for begin in range(0, DRAWS, step := max(1, AT_ONCE // len(chances))):
        picked = rng.multinomial(total, chances, min(step, DRAWS - begin))[:, :-1]
        rows = picked @ n
        rates.append((picked @ ones)[rows > 0] / rows[rows > 0])
    rates = np.concatenate(rates)
    if not len(rates):  # a group so rare that no draw held it has its own rate
        rates = np.array([ones @ applicants / (n @ applicants)])
    return (100 * np.quantile(rates, [(1 - level) / 2, (1 + level) / 2])).clip(0, 100).tolist()


def rate_intervals(df: DataFrame, dimensions: Sequence[str], label: str, applicant: str, level: float = 0.95) -> DataFrame:
    """For each dimension and value (as text) its rows, their rate of label 1 in percent, and the interval's bounds.

    The rate is rounded, the bounds are not. Rows with the same ``applicant`` belong together; one without is its
    own. Only applicants with several rows are followed from group to group; their rows in a group are added up
    before they move, so one with very many costs no more. All other rows are counted where they stand.
    ``df`` is a stored table. Results are the same in each run.
    """
    held = df.where(F.col(applicant).isNotNull()).groupBy(F.col(applicant).alias("who")).agg(F.count(F.lit(1)).alias("held"))
    several = materialize(held.where("held > 1"), "repeated-applicants")
    total = df.count() - several.agg(F.coalesce(F.sum(F.col("held") - 1), F.lit(0))).first()[0]
    rows = df.select(*[F.col(d).cast("string").alias(d) for d in dimensions], (F.col(label) == 1).alias("one"), F.col(applicant).alias("who"))
    # first, each row counts as an applicant of its own
    alone = (
        rows.unpivot(["one"], list(dimensions), "dimension", "value")
        .groupBy("dimension", "value", F.coalesce(F.col("one").cast("bigint"), F.lit(0)).alias("ones"))
        .agg(F.count(F.lit(1)).alias("applicants"))
        .select("dimension", "value", F.lit(1).cast("bigint").alias("n"), "ones", "applicants")
    )
    # then, those of applicants with several rows are taken out again, and the applicants put in
    together = (
        rows.join(several, "who", "left_semi")
        .unpivot(["who", "one"], list(dimensions), "dimension", "value")
        .groupBy("dimension", "value", "who")
        .agg(F.count(F.lit(1)).alias("n"), F.count_if("one").alias("ones"))
        .groupBy("dimension", "value", "n", "ones")
        .agg(F.count(F.lit(1)).alias("applicants"))
    )
    changes = [("n", "ones", "applicants"), ("1L", "0L", "(ones - n) * applicants"), ("1L", "1L", "-ones * applicants")]
    changed = F.array(*[F.struct(*[F.expr(e).alias(c) for e, c in zip(change, ("n", "ones", "applicants"))]) for change in changes])
    kinds = (
        alone.union(together.select("dimension", "value", F.inline(changed)))
        .groupBy("dimension", "value", "n", "ones")
        .agg(F.sum("applicants").alias("applicants"))
        .where("applicants > 0")
    )

    def draw(group: pa.Table) -> pa.Table:
        dimension, value = group["dimension"][0].as_py(), group["value"][0].as_py()
        order = np.lexsort([group["ones"].to_numpy(), group["n"].to_numpy()])
        n, ones, applicants = (group[c].to_numpy()[order] for c in ("n", "ones", "applicants"))
        lower, upper = drawn_bounds(n, ones, applicants, total, zlib.crc32(repr((dimension, value)).encode()), level)
        return pa.table({
            "dimension": pa.array([dimension], pa.string()), "value": pa.array([value], pa.string()),
            "total_count": [int(n @ applicants)], "ones": [int(ones @ applicants)],
            "lower_percentage": [lower], "upper_percentage": [upper],
        })

    drawn = kinds.groupBy("dimension", "value").applyInArrow(
        draw, "dimension string, value string, total_count bigint, ones bigint, lower_percentage double, upper_percentage double"
    )
    return drawn.select(
        "dimension", "value", "total_count", percentage("ones", "total_count").alias("target_1_percentage"),
        "lower_percentage", "upper_percentage",
    )
