"""Shifts of a segment's outcome rate from one period to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

THRESHOLD = 3.0  # standard errors
FEWEST = 5.0  # positives expected in the period, below which the standard error means little


def rate_shifts(
    counts: DataFrame, segment: list[str], period: str, threshold: float = THRESHOLD, fewest: float = FEWEST
) -> DataFrame:
    """Compares the default rate of each segment and period with that of all its earlier periods.

    ``counts`` has one row per segment and period with ``row_count`` and ``default_count``. ``shift`` is
    the difference of both rates in standard errors, by the rate of both together; NULL for a segment's first
    period and where that rate is 0 or 1. ``alarm`` marks shifts of at least ``threshold`` in periods in
    which at least ``fewest`` defaults were to be expected.
    """
    earlier = Window.partitionBy(*segment).orderBy(period).rowsBetween(Window.unboundedPreceding, -1)
    n, m = F.col("row_count"), F.col("earlier_count")
    pooled = (F.col("default_count") + F.col("earlier_defaults")) / (n + m)
    error = F.sqrt(pooled * (1 - pooled) * (1 / n + 1 / m))
    return (
        counts.withColumn("earlier_count", F.sum("row_count").over(earlier))
        .withColumn("earlier_defaults", F.sum("default_count").over(earlier))
        .withColumn("default_rate", F.col("default_count") / n)
        .withColumn("earlier_rate", F.col("earlier_defaults") / m)
        .withColumn("shift", F.when((pooled > 0) & (pooled < 1), (F.col("default_rate") - F.col("earlier_rate")) / error))
        .withColumn("alarm", F.coalesce((F.abs("shift") >= threshold) & (n * pooled >= fewest), F.lit(False)))
        .select(*segment, period, "row_count", "default_rate", "earlier_rate", "shift", "alarm")
    )
