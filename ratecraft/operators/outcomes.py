"""Outcome breakdowns: per-segment class counts and rates, ranges and chart tables.

A breakdown counts rows with label 0 and 1 and all rows per group, then turns
the counts into rounded percentages of the group total. Every aggregate here
is a partial-then-final hash aggregate, so each map task ships at most one row
per group and hot groups cost nothing extra.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratecraft.functions.columns import col_of, nan_to_null, percentage

MEASURES = ["target_0_count", "target_1_count", "total_count", "target_0_percentage", "target_1_percentage"]


def outcome_counts(label: str | Column) -> list[Column]:
    """Rows with label 0, rows with label 1, and all rows (NULL or other labels included)."""
    y = col_of(label)
    return [
        F.count_if(y == 0).alias("target_0_count"),
        F.count_if(y == 1).alias("target_1_count"),
        F.count(F.lit(1)).alias("total_count"),
    ]


def with_rates(df: DataFrame) -> DataFrame:
    """Add target_0_percentage and target_1_percentage of total_count, 2 decimals."""
    return df.withColumn(
        "target_0_percentage", percentage("target_0_count", "total_count")
    ).withColumn("target_1_percentage", percentage("target_1_count", "total_count"))


def breakdown(
    df: DataFrame,
    by: str | Column | Sequence[str | Column],
    label: str,
    ordered: bool = False,
) -> DataFrame:
    """Class counts and rates per group of ``by`` (a column, an expression or several).

    Groups without rows do not appear; a NULL key is a group. ``ordered`` sorts by the keys.
    """
    keys = list(by) if isinstance(by, (list, tuple)) else [by]
    keys = [col_of(k) for k in keys]
    out = with_rates(df.groupBy(*keys).agg(*outcome_counts(label)))
    if ordered:
        out = out.orderBy(*[F.col(c) for c in out.columns[: len(keys)]])
    return out


def report(df: DataFrame, dimensions: Sequence[str], label: str) -> DataFrame:
    """All breakdowns in one table: dimension, value (as text) and the five measures.

    The dimension columns are unpivoted to (dimension, value) pairs (an Expand that
    stays in generated code) and grouped once, so the input is read once for all
    dimensions. Integer values become plain decimal text; a NULL value stays NULL.
    """
    dims = list(dimensions)
    label_alias = "_label"
    long = df.select(
        *[F.col(d).cast("string").alias(d) for d in dims], F.col(label).alias(label_alias)
    ).unpivot([label_alias], dims, "dimension", "value")
    return with_rates(long.groupBy("dimension", "value").agg(*outcome_counts(label_alias)))


def ranges(df: DataFrame, named: Sequence[tuple[str, str]]) -> DataFrame:
    """One row with min_<name> and max_<name> for each (column, name), typed like the column.

    NULL and NaN are skipped; a column with nothing but NaN has that as its range, an empty
    one NULL.
    """
    types, aggs = dict(df.dtypes), []
    for column, name in named:
        for of, label in ((F.min, "min"), (F.max, "max")):
            value = F.coalesce(of(nan_to_null(column)), of(column)) if types[column] == "double" else of(column)
            aggs.append(value.alias(f"{label}_{name}"))
    return df.agg(*aggs)


def outcome_series(
    df: DataFrame, by: str, label: str, names: tuple[str, str] = ("No Default", "Default")
) -> DataFrame:
    """Per group, two rows: series names[0] counting label 0 and names[1] counting label 1."""
    counts = df.groupBy(by).agg(
        F.count_if(F.col(label) == 0).alias("_n0"), F.count_if(F.col(label) == 1).alias("_n1")
    )
    return counts.select(
        by,
        F.inline(
            F.array(
                F.struct(F.lit(names[0]).alias("series"), F.col("_n0").alias("row_count")),
                F.struct(F.lit(names[1]).alias("series"), F.col("_n1").alias("row_count")),
            )
        ),
    )


def stacked_segments(df: DataFrame, by: str, label: str) -> DataFrame:
    """Breakdown plus the vertical centres of the two stacked count segments."""
    return breakdown(df, by, label).withColumn(
        "mid_0", F.col("target_0_count") / F.lit(2)
    ).withColumn("mid_1", F.col("target_0_count") + F.col("target_1_count") / F.lit(2))


def outcome_share(
    df: DataFrame,
    by: str,
    label: str,
    names: Sequence[tuple[str, str]],
    name_col: str = "car_label",
    digits: int = 1,
) -> DataFrame:
    """Share of all label-1 rows held by each listed value of ``by``.

    ``names`` maps values to display labels, e.g. [("Y", "With Car"), ("N", "Without Car")].
    Other values are left out; a listed value without rows appears with 0. The share
    is NULL when no listed value has a label-1 row.
    """
    spark = df.sparkSession
    listed = spark.createDataFrame([(v, n, i) for i, (v, n) in enumerate(names)], f"_v string, {name_col} string, _pos int")
    counts = (
        df.where(F.col(by).isin([v for v, _ in names]))
        .groupBy(F.col(by).alias("_v"))
        .agg(F.count_if(F.col(label) == 1).alias("defaults"))
    )
    joined = listed.join(F.broadcast(counts), "_v", "left").select(
        name_col, F.coalesce("defaults", F.lit(0)).cast("bigint").alias("defaults"), "_pos"
    )
    total = F.sum("defaults").over(Window.partitionBy(F.lit(0)))
    return joined.select(
        name_col,
        "defaults",
        F.round(F.try_divide(F.col("defaults") * F.lit(100.0), total), digits).alias("share_percentage"),
        "_pos",
    ).orderBy("_pos").drop("_pos")


def normalized_stack(df: DataFrame, by: str, label: str) -> DataFrame:
    """Per group: class counts and each class's unrounded share of the labelled rows."""
    counts = df.groupBy(by).agg(
        F.count_if(F.col(label) == 0).alias("target_0_count"),
        F.count_if(F.col(label) == 1).alias("target_1_count"),
    )
    labelled = F.col("target_0_count") + F.col("target_1_count")
    return counts.select(
        by,
        "target_0_count",
        "target_1_count",
        F.try_divide(F.col("target_0_count") * F.lit(100.0), labelled).alias("pct_no_default"),
        F.try_divide(F.col("target_1_count") * F.lit(100.0), labelled).alias("pct_default"),
    ).orderBy(by)


def with_dimension_totals(rows: DataFrame, **totals: Column) -> DataFrame:
    """The rows with aggregates over their whole dimension.

    The aggregates are summed up in the tasks and come back as one row for each dimension, so a dimension with
    very many values never meets in one task. Spark computes ``rows`` once for both.
    """
    sums = rows.groupBy(F.col("dimension").alias("_of")).agg(*[c.alias(name) for name, c in totals.items()])
    return rows.join(F.broadcast(sums), F.col("dimension") == F.col("_of")).drop("_of")


def information_value(report_rows: DataFrame) -> DataFrame:
    """Weight of evidence per segment and information value per dimension.

    From report rows (dimension, value, target_0_count, target_1_count, ...): each
    value's share of the dimension's label-0 rows and of its label-1 rows, 0.5 added to
    both of its counts so that segments with one outcome count too,
    woe = ln(share_0 / share_1), iv_part =
    (share_0 - share_1) * woe, and information_value, the sum of iv_part over the
    dimension.
    """
    count_0, count_1 = F.col("target_0_count") + 0.5, F.col("target_1_count") + 0.5
    with_shares = with_dimension_totals(report_rows, _all_0=F.sum(count_0), _all_1=F.sum(count_1)).select(
        "dimension", "value", "target_0_count", "target_1_count",
        (count_0 / F.col("_all_0")).alias("_s0"), (count_1 / F.col("_all_1")).alias("_s1"),
    )
    woe = F.log(F.col("_s0") / F.col("_s1"))
    parts = with_shares.withColumn("woe", woe).withColumn("iv_part", (F.col("_s0") - F.col("_s1")) * F.col("woe"))
    return with_dimension_totals(parts, information_value=F.sum("iv_part")).select(
        "dimension", "value", "target_0_count", "target_1_count", "woe", "iv_part", "information_value"
    )


def rate_lift(report_rows: DataFrame) -> DataFrame:
    """Each segment's label-1 rate and its lift over the rate of its whole dimension.

    From report rows: default_rate = target_1_count / total_count and lift =
    default_rate / (label-1 rows / all rows of the dimension), NULL when that overall
    rate is 0. Unrounded doubles.
    """
    rate = F.try_divide(F.col("target_1_count"), F.col("total_count"))
    overall = F.try_divide(F.col("_ones"), F.col("_all"))
    return with_dimension_totals(report_rows, _ones=F.sum("target_1_count"), _all=F.sum("total_count")).select(
        "dimension",
        "value",
        "total_count",
        rate.alias("default_rate"),
        F.when(overall > 0, rate / overall).alias("lift"),
    )


def chi_square_tail(x: float | None, degrees: int | None) -> float | None:
    """Chance that a chi-square variable with whole ``degrees`` exceeds ``x``; NULL without degrees.

    The tail with two degrees more exceeds the tail by one positive term, starting from the
    closed forms for one and two degrees.
    """
    if x is None or not degrees:
        return None
    half = max(x, 0.0) / 2
    if half == 0:
        return 1.0
    shape, tail = (0.5, math.erfc(math.sqrt(half))) if degrees % 2 else (1.0, math.exp(-half))
    while shape < degrees / 2:
        tail += math.exp(shape * math.log(half) - half - math.lgamma(shape + 1))
        shape += 1
    return min(tail, 1.0)


def dependence(report_rows: DataFrame) -> DataFrame:
    """Pearson's chi-square test, per dimension, of whether the label depends on the value.

    From report rows; only rows labelled 0 or 1 count, and only values and classes that have
    some. Few expected rows in a cell (``smallest_expected`` below about 5) make the test
    unreliable. A dimension with one value or one class has no degrees of freedom, and then
    chi_square, p_value and cramers_v are NULL. The tail is computed for one row a dimension.
    """
    n0, n1 = F.col("target_0_count"), F.col("target_1_count")
    rows = report_rows.where(n0 + n1 > 0).select("dimension", n1.alias("ones"), (n0 + n1).alias("size"))
    rows = with_dimension_totals(rows, all_ones=F.sum("ones"), n=F.sum("size"))
    expected_1 = F.col("size") * F.col("all_ones") / F.col("n")
    expected_0 = F.col("size") * (F.col("n") - F.col("all_ones")) / F.col("n")
    gap = F.col("ones") - expected_1  # the other class is off by as much
    present = [F.when(e > 0, e) for e in (expected_0, expected_1)]
    tests = rows.groupBy("dimension").agg(
        F.max("n").alias("tested_rows"),
        F.count(F.lit(1)).alias("value_count"),
        F.min(F.least(*present)).alias("smallest_expected"),
        F.sum(gap * gap * (F.try_divide(F.lit(1.0), expected_0) + F.try_divide(F.lit(1.0), expected_1))).alias("x"),
        F.max(F.col("all_ones").between(1, F.col("n") - 1).cast("bigint")).alias("more_classes"),
    )
    degrees = (F.col("value_count") - 1) * F.col("more_classes")
    tail = F.udf(lambda x, n: chi_square_tail(x, n), "double")
    return tests.select(
        "dimension", "tested_rows", "value_count", "smallest_expected",
        F.when(degrees > 0, F.col("x")).alias("chi_square"),
        degrees.alias("degrees_of_freedom"),
        F.round(tail("x", degrees), 6).alias("p_value"),
        F.when(degrees > 0, F.sqrt(F.col("x") / F.col("tested_rows"))).alias("cramers_v"),
    )
