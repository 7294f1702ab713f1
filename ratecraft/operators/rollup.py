"""The default-rate report computed from per-value class counts.

Every quantity of the full report (fills, filled values, bands and the
measures) is a function of one small table: for each report source column and
each of its raw values, the number of deduplicated rows with label 0, label 1
and in total. That table is additive, so a stream can keep it up to date
incrementally, and its size is bounded by the columns' value domains rather
than by the number of rows. Applying fills and bands to it gives exactly the
report that filling and banding every row would give.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.columns import band_column, days_to_years, nan_to_null
from ratecraft.operators.fits import lower_medians
from ratecraft.operators.outcomes import outcome_counts, with_rates
from ratecraft.spec import TableSpec


def report_sources(spec: TableSpec) -> list[str]:
    """Stored columns the report reads: categorical, reported numeric and banded sources."""
    derived = {d.name: d.source for d in spec.derived}
    cols = list(spec.categorical) + list(spec.report_numeric)
    for b in spec.bands:
        src = derived.get(b.source, b.source)
        if src not in cols:
            cols.append(src)
    return cols


def value_class_counts(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Per (column_name, text, num) raw value of each report source: class counts.

    Text columns fill ``text``; numeric columns fill ``num`` as a double (NaN kept).
    """
    entries = []
    for c in report_sources(spec):
        if spec.types[c] == "string":
            entries.append(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text"),
                                    F.lit(None).cast("double").alias("num")))
        else:
            entries.append(F.struct(F.lit(c).alias("column_name"), F.lit(None).cast("string").alias("text"),
                                    F.col(c).cast("double").alias("num")))
    long = df.select(F.col(spec.label).alias("_label"), F.inline(F.array(*entries)))
    return long.groupBy("column_name", "text", "num").agg(*outcome_counts("_label"))


def _fits_from_counts(counts: DataFrame, spec: TableSpec) -> dict:
    """Modes and exact lower medians of the report sources, weighted by row counts."""
    fills: dict = {}
    cat = [c for c in report_sources(spec) if spec.types[c] == "string"]
    num = [c for c in report_sources(spec) if spec.types[c] != "string"]
    if cat:
        best = (
            counts.where(F.col("column_name").isin(cat) & F.col("text").isNotNull())
            .groupBy("column_name", "text")
            .agg(F.sum("total_count").alias("n"))
            .groupBy("column_name")
            .agg(F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("text"))).alias("best"))
            .select("column_name", "best.text")
            .collect()
        )
        fills.update({r["column_name"]: r["text"] for r in best})
    if num:
        long = (
            counts.where(F.col("column_name").isin(num))
            .select("column_name", nan_to_null("num").alias("v"), F.col("total_count").alias("w"))
            .where(F.col("v").isNotNull())
        )
        for r in lower_medians(long).collect():
            fills[r["column_name"]] = r["median_value"]
    return fills


def report_from_counts(counts: DataFrame, spec: TableSpec) -> DataFrame:
    """The full report (dimension, value, five measures) from per-value class counts."""
    fills = _fits_from_counts(counts, spec)
    derived = {d.name: d.source for d in spec.derived}
    parts = []
    for dim in spec.report_dimensions():
        if dim in spec.categorical:
            src, value = dim, None
        elif dim in spec.report_numeric:
            src, value = dim, None
        else:
            band = spec.band(dim)
            src = derived.get(band.source, band.source)
            value = band
        fill = fills.get(src)
        if spec.types[src] == "string":
            filled = F.coalesce(F.col("text"), F.lit(fill).cast("string")) if fill is not None else F.col("text")
        else:
            raw = F.col("num")
            filled = F.coalesce(nan_to_null(raw), F.lit(fill).cast("double")) if fill is not None else raw
            filled = filled.cast(spec.types[src])
        if value is None:
            dim_value = filled.cast("string")
        else:
            x = days_to_years(filled) if value.source in derived else filled
            dim_value = band_column(x, value.rules)
        parts.append(
            counts.where(F.col("column_name") == src).select(
                F.lit(dim).alias("dimension"), dim_value.alias("value"),
                "target_0_count", "target_1_count", "total_count",
            )
        )
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    summed = stacked.groupBy("dimension", "value").agg(
        F.sum("target_0_count").alias("target_0_count"),
        F.sum("target_1_count").alias("target_1_count"),
        F.sum("total_count").alias("total_count"),
    )
    return with_rates(summed)
