"""How far the rows of each period differ from those known before, one dimension at a time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stability(history: DataFrame, arrived: DataFrame, period: str, dimensions: Sequence[str]) -> DataFrame:
    """For each period and dimension: its rows, those with a value unknown before, and the stability index.

    The index adds up (m - h) * ln(m / h) over all values of either side, where m and h are the value's shares of the
    period and of ``history``, half a row added to each of its counts. It is 0 for equal shares; above 0.25 it usually
    counts as a shift. NULL is a value. Both sides are counted first; only counts are joined.
    """
    dims = [F.col(d).cast("string").alias(d) for d in dimensions]
    known = history.select(*dims).unpivot([], list(dimensions), "dimension", "value").groupBy("dimension", "value")
    known = known.agg(F.count(F.lit(1)).alias("h"))
    new = arrived.select(period, *dims).unpivot([period], list(dimensions), "dimension", "value")
    new = new.groupBy(period, "dimension", "value").agg(F.count(F.lit(1)).alias("m"))
    periods = new.groupBy("dimension").agg(F.collect_set(F.struct(period)).alias("periods"))
    # a value of the history counts in every period, be it with no rows
    expected = known.join(periods, "dimension").select("dimension", "value", "h", F.inline("periods")).withColumn("m", F.lit(0))
    both = expected.unionByName(new.withColumn("h", F.lit(0))).groupBy(period, "dimension", "value")
    both = both.agg(F.sum("h").alias("h"), F.sum("m").alias("m"))
    totals = both.groupBy(F.col(period).alias("of_period"), F.col("dimension").alias("of_dimension")).agg(
        F.sum("h").alias("all_h"), F.sum("m").alias("all_m"), F.count(F.lit(1)).alias("k"),
        F.sum(F.when(F.col("h") == 0, F.col("m")).otherwise(0)).alias("unseen_rows"),
    )
    share = lambda n, total: (F.col(n) + 0.5) / (F.col(total) + F.col("k") * 0.5)
    m, h = share("m", "all_m"), share("h", "all_h")
    same = F.col(period).eqNullSafe(F.col("of_period")) & (F.col("dimension") == F.col("of_dimension"))
    return (
        both.join(totals, same)
        .groupBy(period, "dimension")
        .agg(F.first("all_m").alias("new_rows"), F.first("unseen_rows").alias("unseen_rows"), F.sum((m - h) * F.log(m / h)).alias("stability_index"))
    )
