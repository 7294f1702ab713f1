"""Whole-row duplicate handling.

Rows match on every column: NULL equals NULL, NaN equals NaN and -0.0 equals 0.0
(Spark normalises floating keys of an aggregate). Deduplication is a hash
aggregate on all columns; its map-side partial aggregate collapses repeated
copies before the shuffle, so a row repeated billions of times sends at most one
copy per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deduplicate(df: DataFrame) -> DataFrame:
    """Keep one copy of each set of rows equal in every column."""
    return df.dropDuplicates()


def row_count(df: DataFrame) -> DataFrame:
    """One row: ``row_count``, every copy counted."""
    return df.agg(F.count(F.lit(1)).alias("row_count"))


def distinct_row_count(df: DataFrame) -> DataFrame:
    """One row: ``distinct_rows``, rows holding NULLs included (unlike count(DISTINCT ...))."""
    return deduplicate(df).agg(F.count(F.lit(1)).alias("distinct_rows"))


def duplicate_audit(df: DataFrame) -> DataFrame:
    """One row: total_rows, distinct_rows and duplicate_rows (surplus copies).

    One shuffle: group by all columns with a copy count, then a global sum.
    """
    groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return groups.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).withColumn("duplicate_rows", F.col("total_rows") - F.col("distinct_rows"))
