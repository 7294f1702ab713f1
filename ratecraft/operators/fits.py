"""Per-column statistics used to fill gaps: value counts, modes and medians.

Every statistic is computed for many columns in one pass by first turning the
columns into long form (``column_name``, ``value``) with ``unpivot``. All
aggregates are mergeable, so each map task sends a bounded partial result and
no single task ever receives every distinct value of a column.

Exact lower medians narrow each column's candidates to one value (see
:func:`lower_medians`); approximate medians use Spark's quantile sketch.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ratecraft.functions.columns import nan_to_null

# Buckets of the exact median: per factor of e in its first cut, equally wide in each later one.
STEPS_PER_E = 16
BUCKETS = 4096
# Default relative rank error of a fitted median: Spark's sketch at 1%; pass 0 for the
# exact lower median.
RELATIVE_ERROR = 0.01


def _names_frame(spark: SparkSession, names: Sequence[str]) -> DataFrame:
    """A small frame listing column names with their position (from the spec, not the data)."""
    return spark.createDataFrame(
        [(n, i) for i, n in enumerate(names)],
        T.StructType([T.StructField("column_name", T.StringType(), False),
                      T.StructField("_pos", T.IntegerType(), False)]),
    )


def text_long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Long form (column_name, value) of ``cols`` as text, NULLs kept."""
    cols = list(cols)
    return df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], cols, "column_name", "value"
    )


def numeric_long(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Long form (column_name, v) of numeric ``cols`` as doubles, without NULL or NaN.

    Integers convert to double exactly. A weight column ``w`` of 1 is added so that
    the median operator also accepts pre-aggregated (value, count) input.
    """
    cols = list(cols)
    types = dict(df.dtypes)
    exprs = [
        (nan_to_null(c) if types[c] in ("double", "float") else F.col(c).cast("double")).alias(c)
        for c in cols
    ]
    return (
        df.select(*exprs)
        .unpivot([], cols, "column_name", "v")
        .where(F.col("v").isNotNull())
        .withColumn("w", F.lit(1).cast("bigint"))
    )


def value_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows per (column_name, value), NULL being one value. Text is compared exactly."""
    return text_long(df, cols).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("row_count")
    )


def top_values(df: DataFrame, cols: Sequence[str], k: int = 3) -> DataFrame:
    """The ``k`` most frequent values per column, NULL counted as a value.

    Ties go to the smaller value by code point, NULL last. The rank filter lets
    Spark limit each group to ``k`` rows before the shuffle on column_name.
    """
    counts = value_counts(df, cols)
    w = Window.partitionBy("column_name").orderBy(
        F.col("row_count").desc(), F.col("value").asc_nulls_last()
    )
    return (
        counts.withColumn("value_rank", F.row_number().over(w))
        .where(F.col("value_rank") <= k)
        .select("column_name", F.col("value_rank").cast("int"), "value", "row_count")
    )


def modes(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Most frequent non-NULL value of each column; ties to the smallest by code point.

    One row per column in ``cols``: column_name, mode_value (NULL when the column has
    no value) and mode_count (0 then). The winner is min(struct(-count, value)), a
    mergeable aggregate.
    """
    counts = (
        text_long(df, cols)
        .where(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    best = counts.groupBy("column_name").agg(
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("value"))).alias("best")
    )
    names = _names_frame(df.sparkSession, cols)
    return (
        names.join(F.broadcast(best), "column_name", "left")
        .select(
            "column_name",
            F.col("best.value").alias("mode_value"),
            F.coalesce(-F.col("best.neg_n"), F.lit(0)).cast("bigint").alias("mode_count"),
            "_pos",
        )
        .orderBy("_pos")
        .drop("_pos")
    )


def _magnitude(v: Column) -> Column:
    """Sign and order of magnitude of ``v``: a whole number that never falls as v rises.

    Zero and each infinity have a number of their own. The smallest double is above e^-745.
    """
    size = F.floor((F.least(F.log(F.abs(v)), F.lit(1000.0)) + 745) * STEPS_PER_E)
    return F.coalesce(F.signum(v) * size, F.lit(0.0))


def _holding_rank(buckets: DataFrame) -> DataFrame:
    """Per column, the range of the bucket ``b`` that holds rank ``k``, and the rank within it."""
    upto = F.sum("cnt").over(Window.partitionBy("column_name").orderBy("b"))
    return (
        buckets.withColumn("before", upto - F.col("cnt"))
        .where((F.col("before") < F.col("k")) & (F.col("k") <= F.col("before") + F.col("cnt")))
        .withColumn("k", F.col("k") - F.col("before"))
        .drop("b", "cnt", "before")
    )


_BUCKET = (F.sum, "w", "cnt"), (F.min, "v", "lo"), (F.max, "v", "hi")


def median_magnitudes(long: DataFrame) -> DataFrame:
    """The first cut of :func:`lower_medians`: per column its count n and the candidates of its median.

    They are the values from lo to hi, and the median is the k-th of them. A factor of
    e^(1/STEPS_PER_E) at most lies between lo and hi, however far off other values are.
    """
    buckets = long.groupBy("column_name", _magnitude(F.col("v")).alias("b")).agg(
        *[of(c).alias(name) for of, c, name in _BUCKET]
    )
    n = F.sum("cnt").over(Window.partitionBy("column_name"))
    return _holding_rank(buckets.withColumn("n", n).withColumn("k", F.ceil(F.col("n") / 2)))


def narrow(long: DataFrame, candidates: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Cut each column's candidates (column_name, k, lo, hi) to one of ``buckets`` equal parts of their range."""
    part = F.floor((F.col("v") - F.col("lo")) / (F.col("hi") - F.col("lo")) * buckets)
    return _holding_rank(
        long.join(F.broadcast(candidates), "column_name")
        .where(F.col("v").between(F.col("lo"), F.col("hi")))
        .groupBy("column_name", "k", F.least(part, F.lit(buckets - 1)).alias("b"))
        .agg(*[of(c).alias(name) for of, c, name in _BUCKET])
    )


def lower_medians(long: DataFrame, buckets: int = BUCKETS, first: list | None = None) -> DataFrame:
    """Exact lower median per column of long-form (column_name, v, w) input.

    Of a column's n values (w copies of each v) sorted ascending, the one at position
    ceil(n/2). Returns a small frame: column_name, median_value, value_count (n).

    The first job counts values by order of magnitude and keeps those of the median's
    (``first``: rows of :func:`median_magnitudes` already collected). Each further job
    counts the candidates in equal parts of their range and keeps one part, until a
    single value is left. Doubles of one magnitude have 52 bits to tell them apart and a
    job settles 12, so at most five follow; amounts and day counts take one or two. Each
    job is a mergeable aggregate that returns one row per column.
    """
    spark = long.sparkSession
    cuts = median_magnitudes(long).collect() if first is None else first
    counts = {r["column_name"]: r["n"] for r in cuts}
    found = {}
    while cuts:
        found.update({r["column_name"]: r["lo"] for r in cuts if r["lo"] == r["hi"]})
        open_cuts = [(r["column_name"], r["k"], r["lo"], r["hi"]) for r in cuts if r["lo"] != r["hi"]]
        if not open_cuts:
            break
        candidates = spark.createDataFrame(open_cuts, "column_name string, k bigint, lo double, hi double")
        cuts = narrow(long, candidates, buckets).collect()
    return spark.createDataFrame(
        [(c, found[c], n) for c, n in counts.items()],
        "column_name string, median_value double, value_count bigint",
    )


def approx_medians(long: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Approximate median per column of long-form (column_name, v) input.

    Spark's quantile sketch: the result is a value whose rank is within
    relative_error * n of the median's. Returns column_name, median_value, value_count.
    """
    accuracy = max(1, int(round(1.0 / relative_error))) if relative_error > 0 else 2_147_483_647
    return long.groupBy("column_name").agg(
        F.percentile_approx("v", 0.5, accuracy).alias("median_value"),
        F.count(F.lit(1)).alias("value_count"),
    )


def medians(
    df: DataFrame, cols: Sequence[str], relative_error: float = RELATIVE_ERROR
) -> DataFrame:
    """Median of each numeric column, NULL and NaN skipped; one row per column in order.

    relative_error 0 gives the exact lower median; a positive value uses the sketch.
    Columns without values get median_value NULL and value_count 0.
    """
    long = numeric_long(df, cols)
    fitted = lower_medians(long) if relative_error == 0 else approx_medians(long, relative_error)
    names = _names_frame(df.sparkSession, cols)
    return (
        names.join(F.broadcast(fitted), "column_name", "left")
        .select(
            "column_name",
            F.col("median_value").cast("double"),
            F.coalesce(F.col("value_count"), F.lit(0)).cast("bigint").alias("value_count"),
            "_pos",
        )
        .orderBy("_pos")
        .drop("_pos")
    )
