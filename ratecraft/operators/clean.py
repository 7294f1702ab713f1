"""Gap filling: categorical NULLs get the mode, numeric NULL and NaN the median.

Filling is fit-then-apply. The fit runs a few aggregate jobs over the input and
returns one value per column (a handful of scalars, like a fitted imputer); the
apply step is a single projection with those values as literals, so it stays in
generated code and needs no join. A column with nothing to fit keeps its values,
NaN included; id and label columns are never touched.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.functions.columns import nan_to_null
from ratecraft.operators.dedup import deduplicate
from ratecraft.operators.fits import RELATIVE_ERROR, lower_medians, median_magnitudes, medians, modes, numeric_long
from ratecraft.spec import TableSpec


@dataclass(frozen=True)
class Fills:
    """Fitted fill values: column name to value (None when the column had nothing to fit)."""

    categorical: dict
    numeric: dict


def fit_modes(df: DataFrame, cols: Sequence[str]) -> dict:
    return {r["column_name"]: r["mode_value"] for r in modes(df, cols).collect()} if cols else {}


def fit_medians(df: DataFrame, cols: Sequence[str], relative_error: float = RELATIVE_ERROR) -> dict:
    if not cols:
        return {}
    return {r["column_name"]: r["median_value"] for r in medians(df, cols, relative_error).collect()}


def fit(df: DataFrame, spec: TableSpec, relative_error: float = RELATIVE_ERROR) -> Fills:
    """Fit every fill on ``df``: modes of its categorical and medians of its numeric columns.

    For exact medians the modes and the medians' first counting pass are one job (a
    union of the two small aggregates); the median refinement continues from there.
    """
    categorical = [c for c in spec.categorical if c in df.columns]
    numbers = [c for c in spec.numeric if c in df.columns]
    if relative_error != 0 or not categorical or not numbers:
        return Fills(fit_modes(df, categorical), fit_medians(df, numbers, relative_error))
    long = numeric_long(df, numbers)
    first = modes(df, categorical).unionByName(median_magnitudes(long), allowMissingColumns=True).collect()
    mode_rows = [r for r in first if r["column_name"] in set(categorical) and r["n"] is None]
    median_rows = [r for r in first if r["n"] is not None]
    fitted = lower_medians(long, first=median_rows).collect()
    numeric = {c: None for c in numbers}
    numeric.update({r["column_name"]: r["median_value"] for r in fitted})
    return Fills({r["column_name"]: r["mode_value"] for r in mode_rows}, numeric)


def save_fills(spark: SparkSession, fills: Fills, path: str) -> None:
    """Keep fitted fills as a small table at ``path`` (which must not exist yet)."""
    rows = [(c, v, None) for c, v in fills.categorical.items()] + [(c, None, v) for c, v in fills.numeric.items()]
    frame = spark.createDataFrame(rows, "column_name string, mode string, median double")
    frame.withColumn("numeric", F.col("column_name").isin(list(fills.numeric))).write.parquet(path)


def load_fills(spark: SparkSession, path: str) -> Fills:
    rows = spark.read.parquet(path).collect()
    return Fills(
        {r["column_name"]: r["mode"] for r in rows if not r["numeric"]},
        {r["column_name"]: r["median"] for r in rows if r["numeric"]},
    )


def _fill(c: str, dtype: str, value, numeric: bool) -> Column:
    if value is None:
        return F.col(c)
    lit = F.lit(value).cast(dtype)
    if numeric and dtype in ("double", "float"):
        return F.coalesce(nan_to_null(c), lit)
    return F.coalesce(F.col(c), lit)


def apply_fills(df: DataFrame, fills: Fills) -> DataFrame:
    """Replace NULLs (and NaN in numeric doubles) by the fitted values, keeping column types."""
    types = dict(df.dtypes)
    out = []
    for c in df.columns:
        if c in fills.categorical:
            out.append(_fill(c, types[c], fills.categorical[c], False).alias(c))
        elif c in fills.numeric:
            out.append(_fill(c, types[c], fills.numeric[c], True).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def _unique(df: DataFrame, materialize: Callable[[DataFrame], DataFrame] | None) -> DataFrame:
    unique = deduplicate(df)
    return materialize(unique) if materialize is not None else unique


def impute_mode(
    df: DataFrame, spec: TableSpec, materialize: Callable[[DataFrame], DataFrame] | None = None
) -> DataFrame:
    """Deduplicate, then fill categorical gaps with the mode."""
    unique = _unique(df, materialize)
    return apply_fills(unique, Fills(fit_modes(unique, spec.categorical), {}))


def impute_median(
    df: DataFrame,
    spec: TableSpec,
    relative_error: float = RELATIVE_ERROR,
    materialize: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Deduplicate, then fill numeric gaps with the median (exact lower median when 0)."""
    unique = _unique(df, materialize)
    return apply_fills(unique, Fills({}, fit_medians(unique, spec.numeric, relative_error)))


def clean(
    df: DataFrame,
    spec: TableSpec,
    relative_error: float = RELATIVE_ERROR,
    materialize: Callable[[DataFrame], DataFrame] | None = None,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Deduplicate once, fit every fill on the deduplicated rows, then fill.

    ``relative_error`` is the rank error of the median fits (0 for exact lower medians).
    With ``columns``, duplicates are still judged by every column, but only these are
    stored, fitted and returned.

    ``materialize`` (for instance :func:`ratecraft.session.materialize`) stores the
    deduplicated rows once so that the fit jobs and the final projection read them
    instead of repeating the deduplication. Fits are independent of each other (all
    read the unfilled rows), so filling may leave rows that are equal; they stay.
    """
    unique = deduplicate(df)
    if columns is not None:
        unique = unique.select(*[c for c in df.columns if c in set(columns)])
    unique = materialize(unique) if materialize is not None else unique
    return apply_fills(unique, fit(unique, spec, relative_error))
