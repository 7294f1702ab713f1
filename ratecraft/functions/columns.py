"""Column expressions shared by the operators. All are built-in Spark expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from ratecraft.spec import BandRule

DAYS_PER_YEAR = 365


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """Turn NaN into NULL so that NULL-skipping aggregates also skip NaN (doubles only)."""
    return F.nanvl(col_of(c), F.lit(None).cast("double"))


def days_to_years(days: str | Column) -> Column:
    """Whole years from a signed day count: days / -365, truncated toward zero.

    Leap years are ignored, so 365243 becomes -1000, 365 becomes -1 and -364 becomes 0.
    The quotient of two integers is exact when whole, so the truncation never rounds.
    """
    return (col_of(days) / F.lit(-DAYS_PER_YEAR)).cast("int")


def band_column(value: str | Column, rules: Sequence[BandRule]) -> Column:
    """Label a number by the first rule whose bounds it meets; the fallback takes the rest.

    Closed bounds include the edge and open bounds exclude it. NULL meets no bounded
    rule, so it falls to the fallback.
    """
    v = col_of(value)
    expr = None
    fallback = None
    for rule in rules:
        if rule.is_fallback:
            fallback = rule.label
            continue
        cond = v.isNotNull()
        if rule.lower is not None:
            cond = cond & ((v >= F.lit(rule.lower)) if rule.lower_closed else (v > F.lit(rule.lower)))
        if rule.upper is not None:
            cond = cond & ((v <= F.lit(rule.upper)) if rule.upper_closed else (v < F.lit(rule.upper)))
        expr = F.when(cond, F.lit(rule.label)) if expr is None else expr.when(cond, F.lit(rule.label))
    fallback_col = F.lit(fallback).cast("string")
    return fallback_col if expr is None else expr.otherwise(fallback_col)


def percentage(part: str | Column, total: str | Column, digits: int = 2) -> Column:
    """(part / total) * 100 rounded half up to ``digits`` places; NULL when total is 0.

    Dividing before multiplying matters: 23 of 160 gives 14.37 this way.
    Spark rounds a double from its shortest decimal form.
    """
    return F.round(F.try_divide(col_of(part), col_of(total)) * F.lit(100), digits)
