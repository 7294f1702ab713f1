"""Stored summaries of dated rows, from which any span of dates is profiled without reading the rows again.

A summary holds counts and two sketches a column: one counts distinct values, one keeps the order of numbers.
Sketches merge, so a span is the sum of its dates, and rows that come late only add a summary to their date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.columns import nan_to_null

DISTINCT_BITS = 14  # distinct counts are off by about 0.8 %
RANK_DETAIL = 1600  # a median's rank is off by about 0.2 %


def exact_text(column: str, kind: str) -> Column:
    """The value as text that is never empty, equal for equal values: NaN is one value, and so is zero."""
    value = F.col(column) + F.lit(0.0) if kind == "double" else F.col(column)
    return F.concat(F.lit("="), value.cast("string"))


def summarize_by(rows: DataFrame, date: str, columns: Sequence[tuple[str, str]]) -> DataFrame:
    """A summary row for each value of ``date`` and each of the columns, given with their types (int, double, string)."""
    entries = []
    for column, kind in columns:
        number = nan_to_null(F.col(column).cast("double")) if kind != "string" else F.lit(None).cast("double")
        entries.append(
            F.struct(
                F.lit(column).alias("column_name"),
                F.count(F.lit(1)).alias("row_count"),
                F.count_if(F.col(column).isNull()).alias("null_count"),
                F.hll_sketch_agg(exact_text(column, kind), DISTINCT_BITS).alias("distinct_sketch"),
                F.kll_sketch_agg_double(number, RANK_DETAIL).alias("order_sketch"),
            )
        )
    return rows.groupBy(date).agg(F.array(*entries).alias("all")).select(date, F.inline("all"))


def profile_spans(summaries: DataFrame, span: str | Column) -> DataFrame:
    """For each value of ``span`` and column: rows, NULLs, distinct values and the median, from summaries alone.

    The median is a value present; it is NULL for text and where there is no number.
    """
    merged = summaries.groupBy(span, "column_name").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("null_count").alias("null_count"),
        F.hll_sketch_estimate(F.hll_union_agg("distinct_sketch")).alias("distinct_count"),
        F.kll_merge_agg_double("order_sketch").alias("order"),
    )
    median = F.when(F.kll_sketch_get_n_double("order") > 0, F.kll_sketch_get_quantile_double("order", F.lit(0.5)))
    return merged.withColumn("median", median).drop("order")
