"""A scorecard: whole points for each value or range of each feature, whose sum ranks rows by the risk of label 1.

Numbers are cut at their deciles; frequent categories stand for themselves and all others share a group. A group's
evidence is the log of how much more label 0 it holds than all rows do, drawn towards none where rows are few. A
logistic regression weighs the features' evidence against each other, so that related features don't count twice.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RANGES = 10
FREQUENT = 0.01  # share of rows from which a category has points of its own
PRIOR_ROWS = 50  # what a group's own evidence is weighed against, in rows like all others
POINTS_TO_DOUBLE = 50  # so many points more stand for twice the odds of label 0


@dataclass(frozen=True)
class Group:
    """Values of a feature: one category (NULL: all that no other group names), or lower <= number < upper."""

    feature: str
    value: str | None = None
    lower: float | None = None
    upper: float | None = None
    evidence: float = 0.0
    points: int = 0


def amount(groups: Sequence[Group], field: str) -> Column:
    """What ``field`` says for a row's value of the feature that the groups belong to; 0 for NULL."""
    column = F.col(groups[0].feature)
    found = F.when(column.isNull(), F.lit(0))
    rest = F.lit(0)
    for group in groups:
        if group.value is not None:
            found = found.when(column == group.value, F.lit(getattr(group, field)))
        elif group.upper is not None:  # ranges come in order
            found = found.when(column < group.upper, F.lit(getattr(group, field)))
        else:
            rest = F.lit(getattr(group, field))
    return found.otherwise(rest)


def group_values(train: DataFrame, categorical: Sequence[str], numeric: Sequence[str]) -> list[list[Group]]:
    """The groups of each feature, those of numbers in ascending order."""
    size = train.count()
    counts = train.unpivot([], list(categorical), "feature", "value").where(F.col("value").isNotNull())
    frequent = counts.groupBy("feature", "value").count().where(F.col("count") >= FREQUENT * size).collect()  # at most 100 a feature
    found = [[Group(c, v) for v in sorted(r["value"] for r in frequent if r["feature"] == c)] + [Group(c)] for c in categorical]
    shares = [i / RANGES for i in range(1, RANGES)]
    cuts = train.agg(*[F.percentile_approx(F.nanvl(F.col(c).cast("double"), F.lit(None)), shares, 10_000).alias(c) for c in numeric]).first()
    for c in numeric:
        edges = [None, *sorted(set(cuts[c] or [])), None]
        found.append([Group(c, lower=a, upper=b) for a, b in zip(edges[:-1], edges[1:], strict=True)])
    return found


def fit_scorecard(train: DataFrame, categorical: Sequence[str], numeric: Sequence[str], label: str) -> list[list[Group]]:
    """The groups of each feature with their points, learned from a stored table with labels 0 and 1.

    Without rows of both labels, all points are 0.
    """
    features = group_values(train, categorical, numeric)
    numbered = [[replace(g, points=i) for i, g in enumerate(groups)] for groups in features]
    places = train.select(label, *[amount(groups, "points").alias(str(i)) for i, groups in enumerate(numbered)])
    counts = places.unpivot([label], [str(i) for i in range(len(features))], "feature", "place").groupBy("feature", "place")
    held = {(int(r[0]), r[1]): (r[2], r[3]) for r in counts.agg(F.count_if(F.col(label) == 0), F.count_if(F.col(label) == 1)).collect()}
    zeros, ones = (sum(held.get((0, k), (0, 0))[i] for k in range(len(features[0]))) for i in (0, 1))
    if not zeros or not ones:
        return features

    def evidence(at: tuple[int, int]) -> float:
        n0, n1 = held.get(at, (0, 0))
        prior = PRIOR_ROWS / (zeros + ones)
        return math.log((n0 + prior * zeros) / (n1 + prior * ones)) - math.log(zeros / ones)

    features = [[replace(g, evidence=evidence((i, k))) for k, g in enumerate(groups)] for i, groups in enumerate(features)]
    names = [f"_evidence_{i}" for i in range(len(features))]
    table = train.select((1 - F.col(label)).cast("double").alias("_good"), *[amount(g, "evidence").cast("double").alias(n) for g, n in zip(features, names)])
    ready = VectorAssembler(inputCols=names, outputCol="_features").transform(table)
    weights = LogisticRegression(featuresCol="_features", labelCol="_good", regParam=0.001, maxIter=50).fit(ready).coefficients
    scale = POINTS_TO_DOUBLE / math.log(2)
    return [[replace(g, points=round(scale * w * g.evidence)) for g in groups] for w, groups in zip(weights.tolist(), features, strict=True)]


def score(features: Sequence[Sequence[Group]]) -> Column:
    """The sum of a row's points; more means less risk."""
    total = F.lit(0)
    for groups in features:
        total = total + amount(groups, "points")
    return total.cast("int")
