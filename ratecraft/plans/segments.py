"""Jobs that look for segments in the loan applications instead of taking them as given.

Each takes a Spark session and a data folder, as the jobs in :mod:`ratecraft.plans.loans` do.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.functions.columns import band_column, nan_to_null, percentage
from ratecraft.operators import dedup
from ratecraft.operators.balance import balance
from ratecraft.operators.combinations import frequent_risks
from ratecraft.operators.drift import stability
from ratecraft.operators.intervals import rate_intervals
from ratecraft.operators.linkage import near_copies
from ratecraft.operators.monotone import RULES, as_rules, monotone_bands
from ratecraft.operators.spellings import spellings, with_preferred
from ratecraft.plans import loans
from ratecraft.session import materialize, scratch_folder
from ratecraft.sources.csv_lines import drop_date, parse_lines
from ratecraft.sources.tables import read_table
from ratecraft.sources.views import write_table
from ratecraft.spec import TableSpec

# What the years employed of applicants without a job come to; it is no length of employment.
NOT_EMPLOYED = {"YEARS_EMPLOYED": (-1000.0, "Not employed")}
OWNS_CAR = "FLAG_OWN_CAR"


def stored_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Every cleaned application's id, label and 19 report dimensions, stored."""
    spec = loans.load_spec(spark, folder)
    columns = dict.fromkeys([spec.id_column, spec.label, *spec.report_dimensions()])
    return materialize(loans.analysed(spark, folder).select(*columns), "segments")


def learned_bands(spark: SparkSession, folder: str, rules_out: str | None = None) -> DataFrame:
    """For each banded number, the bands that default rates themselves draw: they only rise or only fall.

    Of all cuts into as many bands as the column has rules, or fewer, these leave the least squared error. The bands
    are also written as a band-rules table to ``rules_out`` (else a new folder under the checkpoint folder), to be
    used in place of the rules set by hand.
    """
    spec = loans.load_spec(spark, folder)
    sources = {b.source: b for b in spec.bands}
    columns = [spec.label, *[loans.stored_column(spec, c) for c in sources]]
    rows = loans.with_years(loans.cleaned(spark, folder, columns=columns), spec)
    for column, (value, _) in NOT_EMPLOYED.items():
        if column in sources:
            rows = rows.withColumn(column, F.when(F.col(column) != value, F.col(column)))
    values = rows.select(F.col(spec.label).alias("label"), *[F.col(c).cast("double").alias(c) for c in sources])
    bands = monotone_bands(values.unpivot(["label"], list(sources), "source_column", "value"), {c: len(b.rules) for c, b in sources.items()})
    rules = as_rules(bands, {c: b.name for c, b in sources.items()}, NOT_EMPLOYED)
    write_table(spark.createDataFrame(rules, RULES).coalesce(1), rules_out or scratch_folder(spark, "learned-band-rules"))
    found = [(c, i, b.lower, b.upper, b.n - b.ones, b.ones) for c, blocks in bands.items() for i, b in enumerate(blocks, 1)]
    schema = "source_column string, band_number int, lower double, upper double, target_0_count bigint, target_1_count bigint"
    return spark.createDataFrame(found, schema).withColumn(
        "target_1_percentage", percentage("target_1_count", F.col("target_0_count") + F.col("target_1_count"))
    )


def risky_combinations(spark: SparkSession, folder: str) -> DataFrame:
    """Combinations of two to four traits, held by 1 % of applicants or more, with twice the overall default rate."""
    spec = loans.load_spec(spark, folder)
    return frequent_risks(stored_segments(spark, folder), spec.report_dimensions(), spec.label)


def default_rate_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Every default rate of the full report with the bounds between which 95 % of new draws of applicants would put it."""
    spec = loans.load_spec(spark, folder)
    return rate_intervals(stored_segments(spark, folder), spec.report_dimensions(), spec.label, spec.id_column)


def linked_applications(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of applications that differ in at most two features from one to the next: their ids and outcomes."""
    spec = loans.load_spec(spark, folder)
    unique = dedup.deduplicate(loans.load_applications(spark, folder).select(*spec.names))
    rows = materialize(unique.withColumn("_row", F.monotonically_increasing_id()), "numbered-applications")
    groups = near_copies(rows, "_row", spec.features)
    label = F.col(spec.label)
    return (
        rows.join(groups, rows["_row"] == groups["row"])
        .groupBy("component")
        .agg(
            F.array_sort(F.collect_set(spec.id_column)).alias("ids"),
            F.count(F.lit(1)).alias("row_count"),
            F.count_if(label == 0).alias("target_0_count"),
            F.count_if(label == 1).alias("target_1_count"),
        )
        .drop("component")
    )


def merge_spellings(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Each category's spellings and the one to keep; the applications with those are written to ``out``.

    Without ``out``, they go to a new folder under the checkpoint folder.
    """
    spec = loans.load_spec(spark, folder)
    unique = materialize(dedup.deduplicate(loans.load_applications(spark, folder).select(*spec.names)), "unique-applications")
    known = materialize(spellings(unique, spec.categorical), "spellings")
    write_table(with_preferred(unique, known, spec.categorical), out or scratch_folder(spark, "merged-spellings"))
    return known


def car_owner_comparison(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Labelled applicants with and without a car, weighted so that those without resemble the owners in all else.

    The default rates of both, and their difference, are written to ``out`` (else a new folder under the checkpoint
    folder). Labels play no part in the weights.
    """
    spec = loans.load_spec(spark, folder)
    rows = loans.cleaned(spark, folder).where(F.col(spec.label).isin(0, 1) & F.col(OWNS_CAR).isin("Y", "N"))
    rows = materialize(rows.select(*spec.names), "car-comparison")
    categorical = [c for c in spec.categorical if c != OWNS_CAR]
    owner = F.col(OWNS_CAR) == "Y"
    weighted = balance(rows, owner, categorical, spec.numeric, "comparison_weight").select(*spec.names, "comparison_weight")
    weighted = materialize(weighted, "comparison-weights")
    rate = lambda group: F.try_divide(
        F.sum(F.when(group, F.col("comparison_weight") * F.col(spec.label))), F.sum(F.when(group, F.col("comparison_weight")))
    )
    rates = weighted.agg(rate(owner).alias("owner_default_rate"), rate(~owner).alias("comparable_default_rate"))
    rates = rates.withColumn("difference", F.col("owner_default_rate") - F.col("comparable_default_rate"))
    write_table(rates, out or scratch_folder(spark, "car-owner-rates"))
    return weighted


def drift_dimensions(df: DataFrame, spec: TableSpec) -> DataFrame:
    """The rows with their bands, which are NULL where the number is missing: nothing was filled."""
    df = loans.with_years(df, spec)
    for band in spec.bands:
        number = nan_to_null(F.col(band.source).cast("double"))
        df = df.withColumn(band.name, F.when(number.isNotNull(), band_column(band.source, band.rules)))
    return df


def population_drift(spark: SparkSession, folder: str) -> DataFrame:
    """For each drop month of the delivered files and each report dimension, how far applicants differ from the loaded ones."""
    spec = loans.load_spec(spark, folder)
    history = dedup.deduplicate(loans.load_applications(spark, folder).select(*spec.names))
    rows = parse_lines(read_table(spark, folder, "application_csv"), spec.schema(), keep=("file_name",))
    month = F.trunc(drop_date("file_name"), "month").alias("drop_month")
    arrived = dedup.deduplicate(rows.select(month, *spec.names))
    found = stability(drift_dimensions(history, spec), drift_dimensions(arrived, spec), "drop_month", spec.report_dimensions())
    return found.select("drop_month", "dimension", "new_rows", "unseen_rows", "stability_index")
