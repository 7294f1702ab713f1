"""A dated history of records that arrive in dated files, in any order.

The kept table holds each record's state on each drop date. New deliveries are merged into
it by a mergeable aggregate, so a late file corrects the past and an identical redelivery
changes nothing; the history is read off the states.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ratecraft.sources.csv_lines import drop_date, parse_lines, validate_lines
from ratecraft.spec import TableSpec

# Of a drop date's rows with one id, the last in this order is the state.
ORDER = ("file_name", "arrived_at", "line_no", "line_id")


def daily_states(lines: DataFrame, spec: TableSpec, earlier: DataFrame | None = None) -> DataFrame:
    """Each id's last good row per drop date: id, drop_date, place (its ORDER) and row.

    ``earlier`` holds the states of the deliveries before; the result takes them in.
    """
    good = validate_lines(lines, spec).where(F.col("reason").isNull())
    rows = parse_lines(good, spec.schema(), keep=ORDER).where(F.col(spec.id_column).isNotNull())
    states = rows.select(
        F.col(spec.id_column).alias("id"),
        drop_date("file_name").alias("drop_date"),
        F.struct(*ORDER).alias("place"),
        F.struct(*spec.names).alias("row"),
    )
    if earlier is not None:
        states = states.unionByName(earlier)
    last = F.max(F.struct("place", "row")).alias("last")
    return states.groupBy("id", "drop_date").agg(last).select("id", "drop_date", "last.place", "last.row")


def versions(states: DataFrame, spec: TableSpec) -> DataFrame:
    """The records with valid_from and valid_to: a version begins where a state differs from the one before.

    NULL equals NULL, NaN equals NaN and -0.0 equals 0.0. The last version has no valid_to,
    and absence from a drop ends nothing. An id has at most one state per drop date.
    """
    by_date = Window.partitionBy("id").orderBy("drop_date")
    before = F.lag("row").over(by_date)
    same = F.lit(True)
    for c in spec.names:
        same = same & F.col("row")[c].eqNullSafe(F.col("before")[c])
    begins = states.withColumn("before", before).where(F.col("before").isNull() | ~same)
    return begins.withColumn("valid_to", F.lead("drop_date").over(by_date)).select(
        "row.*", F.col("drop_date").alias("valid_from"), "valid_to"
    )
