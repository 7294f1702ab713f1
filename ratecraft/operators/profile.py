"""Profiling and data-quality operators.

Each profile is one aggregate over the table whatever the number of columns:
the per-column measures are computed side by side in a single global
aggregate (partial per task, one small final merge) and then turned into one
row per column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = ("tinyint", "smallint", "int", "bigint", "float", "double")


def schema_profile(df: DataFrame) -> DataFrame:
    """One row per column: position (1-based), column_name, data_type, non_null_count.

    NaN counts as a value. Types use Spark's simple names (int, double, string).
    """
    cols = df.columns
    counts = df.agg(*[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(cols)])
    entries = [
        F.struct(
            F.lit(i + 1).alias("position"),
            F.lit(c).alias("column_name"),
            F.lit(df.schema[c].dataType.simpleString()).alias("data_type"),
            F.col(f"n{i}").alias("non_null_count"),
        )
        for i, c in enumerate(cols)
    ]
    return counts.select(F.inline(F.array(*entries)))


def summarize(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Count, mean, sample stddev, min and max of each column, one typed row per column.

    value_count counts non-NULL values. Numbers get mean, stddev (NULL below two
    values) and min_number/max_number as doubles, NaN ranking above every number and
    turning mean and stddev into NaN. Text gets min_text/max_text by code point.
    """
    cols = list(cols) if cols is not None else df.columns
    types = dict(df.dtypes)
    aggs = []
    entries = []
    for i, c in enumerate(cols):
        numeric = types[c] in NUMERIC_TYPES
        x = F.col(c).cast("double") if numeric else F.col(c)
        aggs.append(F.count(F.col(c)).alias(f"n{i}"))
        if numeric:
            aggs += [
                F.avg(x).alias(f"mean{i}"),
                F.stddev_samp(x).alias(f"sd{i}"),
                F.min(x).alias(f"lo{i}"),
                F.max(x).alias(f"hi{i}"),
            ]
            mean, sd, lo, hi = (F.col(f"{p}{i}") for p in ("mean", "sd", "lo", "hi"))
            lo_t = hi_t = F.lit(None).cast("string")
        else:
            aggs += [F.min(x).alias(f"lo{i}"), F.max(x).alias(f"hi{i}")]
            mean = sd = lo = hi = F.lit(None).cast("double")
            lo_t, hi_t = F.col(f"lo{i}"), F.col(f"hi{i}")
        entries.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.col(f"n{i}").alias("value_count"),
                mean.alias("mean"),
                sd.alias("stddev"),
                lo.alias("min_number"),
                hi.alias("max_number"),
                lo_t.alias("min_text"),
                hi_t.alias("max_text"),
            )
        )
    return df.agg(*aggs).select(F.inline(F.array(*entries)))


def null_counts(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """One row with the number of NULLs in each column (NaN is not NULL)."""
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a total order: every column ascending, NULL first.

    NaN sorts after every number and text by code point. Spark keeps the top ``n``
    per task and merges them, so no full sort happens.
    """
    keys = list(order_by) if order_by is not None else df.columns
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in keys]).limit(n)


def schema_conformance(df: DataFrame, declared: DataFrame) -> DataFrame:
    """Compare a table's columns with a declared (position, column_name, data_type) list.

    One row per position present on either side; conforms is true when names match
    ignoring case and types are equal, false otherwise (also when a side is missing).
    """
    spark = df.sparkSession
    actual = spark.createDataFrame(
        [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)],
        T.StructType(
            [
                T.StructField("position", T.IntegerType(), False),
                T.StructField("actual_name", T.StringType(), True),
                T.StructField("actual_type", T.StringType(), True),
            ]
        ),
    )
    decl = declared.select(
        F.col("position").cast("int").alias("position"),
        F.col("column_name").alias("declared_name"),
        F.col("data_type").alias("declared_type"),
    )
    joined = decl.join(actual, "position", "full_outer")
    conforms = F.coalesce(
        (F.lower("declared_name") == F.lower("actual_name"))
        & (F.col("declared_type") == F.col("actual_type")),
        F.lit(False),
    )
    return joined.select(
        "position", "declared_name", "declared_type", "actual_name", "actual_type", conforms.alias("conforms")
    )
