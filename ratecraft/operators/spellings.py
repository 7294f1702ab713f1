"""Finds different spellings of one category and merges them into the most frequent one."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from unicodedata import normalize

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.operators.fits import value_counts


def plain_spelling(value: str) -> str:
    """What all spellings of a category share: letters regardless of case, accents kept, and single spaces.

    A Greek sigma has two small forms and counts as one. Accents may be written as part of a letter or after it.
    """
    lower = normalize("NFC", value).lower().replace("ς", "σ")
    return " ".join(normalize("NFC", lower).split())


def spellings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Each value of each column, its rows, and the ``preferred`` spelling of its category.

    That is the category's most frequent value; ties go to the smallest by code point. NULL has no spelling. Values
    are counted first, so Python sees each distinct value once, and a frequent one costs no more than a rare one.
    """

    @F.arrow_udf("string")
    def plain_spellings(values: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in values:
            yield pa.array([None if v is None else plain_spelling(v) for v in column.to_pylist()], pa.string())

    counts = value_counts(df, columns).where(F.col("value").isNotNull())
    known = counts.select("column_name", "value", "row_count", plain_spellings("value").alias("category"))
    order = F.struct((-F.col("row_count")).alias("n"), F.col("value").alias("value"))
    best = known.groupBy("column_name", "category").agg(F.min(order).getField("value").alias("preferred"))
    return known.join(best, ["column_name", "category"]).select("column_name", "value", "preferred", "row_count")


def with_preferred(df: DataFrame, known: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows with every value of the columns in its preferred spelling; ``known`` is a stored result of spellings."""
    for column in columns:
        changes = known.where((F.col("column_name") == column) & (F.col("value") != F.col("preferred")))
        changes = changes.select(F.col("value").alias("_from"), F.col("preferred").alias("_to"))
        merged = [F.coalesce("_to", column).alias(column) if c == column else c for c in df.columns]
        df = df.join(changes, df[column] == changes["_from"], "left").select(*merged)
    return df
