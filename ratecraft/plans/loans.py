"""The loan-application analysis: default rates across applicant segments.

Every job takes a Spark session and a data folder holding ``applications``
(typed application rows, as loaded), ``column_roles`` (declared schema and
roles) and ``band_rules`` (the rules that turn amounts and years into bands),
and returns a lazy DataFrame. Cleaning means: drop rows equal in every column,
fit the mode of each categorical column and the lower median of each numeric
column on the remaining rows, then fill gaps with them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.functions.columns import band_column, days_to_years
from ratecraft.operators import clean as cleaning
from ratecraft.operators import dedup, fits, outcomes, profile
from ratecraft.sources.tables import read_table
from ratecraft.session import materialize
from ratecraft.sources.views import register
from ratecraft.spec import DayYears, TableSpec, spec_from_tables

# Whole-year columns derived from day counts, in the order they are added.
DERIVED_YEARS = (DayYears("AGE_YEARS", "DAYS_BIRTH"), DayYears("YEARS_EMPLOYED", "DAYS_EMPLOYED"))
# Numeric columns reported as segments in their own right.
REPORT_NUMERIC = ("CNT_CHILDREN", "CNT_FAM_MEMBERS", "REGION_RATING_CLIENT")
# The six ranges: (column, result name).
RANGES = (
    ("AMT_INCOME_TOTAL", "income"),
    ("AMT_CREDIT", "credit"),
    ("AMT_ANNUITY", "annuity"),
    ("AMT_GOODS_PRICE", "goods_price"),
    ("AGE_YEARS", "age"),
    ("YEARS_EMPLOYED", "years_employed"),
)
VIEW_NAME = "credit_data"
# The default-share chart compares applicants with and without a car.
CAR_LABELS = (("Y", "With Car"), ("N", "Without Car"))
# Relative rank error of the sketch median used by the quick cleaning variant.
APPROX_RELATIVE_ERROR = 0.01


def load_spec(spark: SparkSession, folder: str) -> TableSpec:
    """The loan spec from the folder's column_roles and band_rules tables as they are now."""
    return spec_from_tables(
        read_table(spark, folder, "column_roles"),
        read_table(spark, folder, "band_rules"),
        derived=DERIVED_YEARS,
        report_numeric=REPORT_NUMERIC,
    )


def load_applications(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "applications")


def with_years(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add each derived whole-years column whose day count is there."""
    for d in spec.derived:
        if d.source in df.columns:
            df = df.withColumn(d.name, days_to_years(d.source))
    return df


def stored_column(spec: TableSpec, name: str) -> str:
    """The loaded column that a column comes from: the day count of derived years, else itself."""
    return next((d.source for d in spec.derived if d.name == name), name)


def band_columns(spec: TableSpec) -> list:
    """One labelled column per band of the spec (needs the derived columns present)."""
    return [band_column(b.source, b.rules).alias(b.name) for b in spec.bands]


def with_bands(df: DataFrame, spec: TableSpec) -> DataFrame:
    return df.select("*", *band_columns(spec))


def _store_unique(df: DataFrame) -> DataFrame:
    return materialize(df, "unique-applications")


def clean_applications(
    df: DataFrame, spec: TableSpec, relative_error: float = 0.0, columns: Sequence[str] | None = None
) -> DataFrame:
    """Deduplicate (stored once), fit modes and medians, fill; only ``columns``, if given."""
    return cleaning.clean(df.select(*spec.names), spec, relative_error, materialize=_store_unique, columns=columns)


def cleaned(
    spark: SparkSession, folder: str, relative_error: float = 0.0, columns: Sequence[str] | None = None
) -> DataFrame:
    spec = load_spec(spark, folder)
    return clean_applications(load_applications(spark, folder), spec, relative_error, columns)


def analysed(spark: SparkSession, folder: str, relative_error: float = 0.0) -> DataFrame:
    """Cleaned rows with derived years and all bands."""
    spec = load_spec(spark, folder)
    return with_bands(with_years(cleaned(spark, folder, relative_error), spec), spec)


def _unique(spark: SparkSession, folder: str) -> DataFrame:
    spec = load_spec(spark, folder)
    return dedup.deduplicate(load_applications(spark, folder).select(*spec.names))


# ---------------------------------------------------------------- profiling


def schema_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Position, name, type and non-NULL count of each loaded column."""
    return profile.schema_profile(load_applications(spark, folder))


def summary_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, stddev, min and max of every raw column, duplicates included."""
    return profile.summarize(load_applications(spark, folder))


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.row_count(load_applications(spark, folder))


def distinct_row_count(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.distinct_row_count(load_applications(spark, folder))


def duplicate_audit(spark: SparkSession, folder: str) -> DataFrame:
    return dedup.duplicate_audit(load_applications(spark, folder))


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 raw rows ordered by every column."""
    return profile.preview(load_applications(spark, folder), 20)


def schema_conformance(spark: SparkSession, folder: str) -> DataFrame:
    """The loaded table's columns against the declared column_roles."""
    return profile.schema_conformance(
        load_applications(spark, folder), read_table(spark, folder, "column_roles")
    )


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs per feature column after deduplication."""
    spec = load_spec(spark, folder)
    return profile.null_counts(_unique(spark, folder), spec.features)


def null_counts_after_impute(spark: SparkSession, folder: str) -> DataFrame:
    spec = load_spec(spark, folder)
    return profile.null_counts(cleaned(spark, folder), spec.features)


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    spec = load_spec(spark, folder)
    return fits.value_counts(_unique(spark, folder), spec.categorical)


def top_values(spark: SparkSession, folder: str) -> DataFrame:
    spec = load_spec(spark, folder)
    return fits.top_values(_unique(spark, folder), spec.categorical, 3)


# ---------------------------------------------------------------- cleaning


def drop_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return _unique(spark, folder)


def column_modes(spark: SparkSession, folder: str) -> DataFrame:
    spec = load_spec(spark, folder)
    return fits.modes(_unique(spark, folder), spec.categorical)


def column_medians(spark: SparkSession, folder: str) -> DataFrame:
    spec = load_spec(spark, folder)
    return fits.medians(_store_unique(_unique(spark, folder)), spec.numeric, 0.0)


def column_medians_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch median of each numeric column (1% rank error): column_name, value_count, median_value."""
    spec = load_spec(spark, folder)
    return fits.medians(_unique(spark, folder), spec.numeric, APPROX_RELATIVE_ERROR).select(
        "column_name", "value_count", "median_value"
    )


def impute_mode(spark: SparkSession, folder: str) -> DataFrame:
    spec = load_spec(spark, folder)
    return cleaning.impute_mode(
        load_applications(spark, folder).select(*spec.names), spec, materialize=_store_unique
    )


def impute_median(spark: SparkSession, folder: str) -> DataFrame:
    spec = load_spec(spark, folder)
    return cleaning.impute_median(
        load_applications(spark, folder).select(*spec.names), spec, 0.0, materialize=_store_unique
    )


def impute_median_approx(spark: SparkSession, folder: str) -> DataFrame:
    spec = load_spec(spark, folder)
    return cleaning.impute_median(
        load_applications(spark, folder).select(*spec.names),
        spec,
        APPROX_RELATIVE_ERROR,
        materialize=_store_unique,
    )


def clean_table(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned(spark, folder)


def clean_table_approx(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned(spark, folder, APPROX_RELATIVE_ERROR)


# ---------------------------------------------------------------- views and derived columns


def publish(df: DataFrame, spec: TableSpec, name: str = VIEW_NAME) -> DataFrame:
    """Register the cleaned rows as a view, then replace it after adding each derived column."""
    view = register(df, name)
    for d in spec.derived:
        view = register(view.withColumn(d.name, days_to_years(d.source)), name)
    return view


def view_replace(spark: SparkSession, folder: str) -> DataFrame:
    """The published credit_data view: cleaned rows plus AGE_YEARS and YEARS_EMPLOYED."""
    return publish(cleaned(spark, folder), load_spec(spark, folder))


# The contract-type question asked in SQL over the published view.
RATE_BY_CONTRACT_TYPE_OVER_VIEW = """
SELECT
    NAME_CONTRACT_TYPE,
    count_if(TARGET = 0) AS target_0_count,
    count_if(TARGET = 1) AS target_1_count,
    count(*) AS total_count,
    round((count_if(TARGET = 0) / count(*)) * 100, 2) AS target_0_percentage,
    round((count_if(TARGET = 1) / count(*)) * 100, 2) AS target_1_percentage
FROM credit_data
GROUP BY NAME_CONTRACT_TYPE
"""


def sql_over_view(spark: SparkSession, folder: str) -> DataFrame:
    view_replace(spark, folder)
    return spark.sql(RATE_BY_CONTRACT_TYPE_OVER_VIEW)


def age_years(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned(spark, folder, columns=["SK_ID_CURR", "DAYS_BIRTH"]).select(
        "SK_ID_CURR", "DAYS_BIRTH", days_to_years("DAYS_BIRTH").alias("AGE_YEARS")
    )


def years_employed(spark: SparkSession, folder: str) -> DataFrame:
    return cleaned(spark, folder, columns=["SK_ID_CURR", "DAYS_EMPLOYED"]).select(
        "SK_ID_CURR", "DAYS_EMPLOYED", days_to_years("DAYS_EMPLOYED").alias("YEARS_EMPLOYED")
    )


def assign_bands(spark: SparkSession, folder: str) -> DataFrame:
    """Each cleaned application's id and its six band labels."""
    spec = load_spec(spark, folder)
    columns = [spec.id_column, *[stored_column(spec, b.source) for b in spec.bands]]
    return with_years(cleaned(spark, folder, columns=columns), spec).select(spec.id_column, *band_columns(spec))


# ---------------------------------------------------------------- ranges


def _with_raw_years(spark: SparkSession, folder: str) -> DataFrame:
    """The raw rows. Cleaning never changes a range: duplicates repeat values, and a median is one."""
    return with_years(load_applications(spark, folder), load_spec(spark, folder))


def _range(spark: SparkSession, folder: str, column: str, name: str) -> DataFrame:
    return outcomes.ranges(_with_raw_years(spark, folder), [(column, name)])


def range_income(spark: SparkSession, folder: str) -> DataFrame:
    return _range(spark, folder, "AMT_INCOME_TOTAL", "income")


def range_credit(spark: SparkSession, folder: str) -> DataFrame:
    return _range(spark, folder, "AMT_CREDIT", "credit")


def range_annuity(spark: SparkSession, folder: str) -> DataFrame:
    return _range(spark, folder, "AMT_ANNUITY", "annuity")


def range_goods_price(spark: SparkSession, folder: str) -> DataFrame:
    return _range(spark, folder, "AMT_GOODS_PRICE", "goods_price")


def range_age(spark: SparkSession, folder: str) -> DataFrame:
    return _range(spark, folder, "AGE_YEARS", "age")


def range_years_employed(spark: SparkSession, folder: str) -> DataFrame:
    return _range(spark, folder, "YEARS_EMPLOYED", "years_employed")


def all_ranges(spark: SparkSession, folder: str) -> DataFrame:
    return outcomes.ranges(_with_raw_years(spark, folder), RANGES)


# ---------------------------------------------------------------- default-rate breakdowns


def rate_by(spark: SparkSession, folder: str, dimension: str, ordered: bool = False) -> DataFrame:
    """Default counts and rates per value of a column or band of the cleaned rows."""
    spec = load_spec(spark, folder)
    band = spec.band(dimension) if dimension in {b.name for b in spec.bands} else None
    source = stored_column(spec, band.source if band else dimension)
    df = cleaned(spark, folder, columns=[source, spec.label])
    if band:
        df = with_years(df, spec)
        key = band_column(band.source, band.rules).alias(dimension)
    else:
        key = F.col(dimension)
    return outcomes.breakdown(df, key, spec.label, ordered=ordered)


def rate_by_contract_type(spark: SparkSession, folder: str) -> DataFrame:
    return rate_by(spark, folder, "NAME_CONTRACT_TYPE")


def rate_by_gender(spark: SparkSession, folder: str) -> DataFrame:
    return rate_by(spark, folder, "CODE_GENDER")


def rate_by_car(spark: SparkSession, folder: str) -> DataFrame:
    return rate_by(spark, folder, "FLAG_OWN_CAR")


def rate_by_children(spark: SparkSession, folder: str) -> DataFrame:
    return rate_by(spark, folder, "CNT_CHILDREN", ordered=True)


def rate_by_realty(spark: SparkSession, folder: str) -> DataFrame:
    return rate_by(spark, folder, "FLAG_OWN_REALTY")


def rate_by_suite(spark: SparkSession, folder: str) -> DataFrame:
    return rate_by(spark, folder, "NAME_TYPE_SUITE")


def rate_by_income_type(spark: SparkSession, folder: str) -> DataFrame:
    return rate_by(spark, folder, "NAME_INCOME_TYPE")


def rate_by_education(spark: SparkSession, folder: str) -> DataFrame:
    return rate_by(spark, folder, "NAME_EDUCATION_TYPE")


def rate_by_family_status(spark: SparkSession, folder: str) -> DataFrame:
    return rate_by(spark, folder, "NAME_FAMILY_STATUS")


def rate_by_housing(spark: SparkSession, folder: str) -> DataFrame:
    return rate_by(spark, folder, "NAME_HOUSING_TYPE")


def rate_by_occupation(spark: SparkSession, folder: str) -> DataFrame:
    return rate_by(spark, folder, "OCCUPATION_TYPE")


def rate_by_family_size(spark: SparkSession, folder: str) -> DataFrame:
    return rate_by(spark, folder, "CNT_FAM_MEMBERS")


def rate_by_region_rating(spark: SparkSession, folder: str) -> DataFrame:
    return rate_by(spark, folder, "REGION_RATING_CLIENT")


def rate_by_income_band(spark: SparkSession, folder: str) -> DataFrame:
    return rate_by(spark, folder, "income_category", ordered=True)


def rate_by_credit_band(spark: SparkSession, folder: str) -> DataFrame:
    return rate_by(spark, folder, "credit_category", ordered=True)


def rate_by_annuity_band(spark: SparkSession, folder: str) -> DataFrame:
    return rate_by(spark, folder, "annuity_range", ordered=True)


def rate_by_goods_price_band(spark: SparkSession, folder: str) -> DataFrame:
    return rate_by(spark, folder, "goods_price_category", ordered=True)


def rate_by_age_band(spark: SparkSession, folder: str) -> DataFrame:
    return rate_by(spark, folder, "age_group", ordered=True)


def rate_by_tenure_band(spark: SparkSession, folder: str) -> DataFrame:
    return rate_by(spark, folder, "employment_category", ordered=True)


def rate_by_region_and_age_band(spark: SparkSession, folder: str) -> DataFrame:
    """Default counts and rates for each present pair of region rating and age band."""
    spec = load_spec(spark, folder)
    band = spec.band("age_group")
    columns = ["REGION_RATING_CLIENT", stored_column(spec, band.source), spec.label]
    df = with_years(cleaned(spark, folder, columns=columns), spec)
    return outcomes.breakdown(
        df, ["REGION_RATING_CLIENT", band_column(band.source, band.rules).alias("age_group")], spec.label
    )


def full_report(spark: SparkSession, folder: str) -> DataFrame:
    """All 19 breakdowns (13 columns, 6 bands) as dimension, value and five measures."""
    spec = load_spec(spark, folder)
    return outcomes.report(analysed(spark, folder), spec.report_dimensions(), spec.label)


def full_report_approx(spark: SparkSession, folder: str) -> DataFrame:
    """The full report on rows cleaned with sketch medians (1% rank error), the quick variant."""
    spec = load_spec(spark, folder)
    return outcomes.report(
        analysed(spark, folder, APPROX_RELATIVE_ERROR), spec.report_dimensions(), spec.label
    )


def segment_information_value(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of evidence of every report segment and information value of each dimension.

    How strongly each segmentation of the cleaned applications separates defaulters
    from the rest: a dimension with information value above about 0.1 is a useful
    predictor of default.
    """
    return outcomes.information_value(full_report(spark, folder))


def default_rate_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Every report segment's default rate and its lift over the overall default rate.

    A lift of 2 means applicants in that segment default twice as often as applicants
    overall; it ranks segments by relative risk across all 19 dimensions.
    """
    return outcomes.rate_lift(full_report(spark, folder))


def default_dependence(spark: SparkSession, folder: str) -> DataFrame:
    """Whether default depends on each of the 19 dimensions, and where groups are too small to tell."""
    return outcomes.dependence(full_report(spark, folder))


def _figures(df: DataFrame, section: str, item: str | Column, value: str | Column | None, measures: dict) -> DataFrame:
    """One row per row and measure of ``df``: section, item, value, measure, number."""
    entries = [F.struct(F.lit(m).alias("measure"), F.col(c).cast("double").alias("number")) for m, c in measures.items()]
    return df.select(
        F.lit(section).alias("section"), item, F.lit(value).cast("string").alias("value"), F.inline(F.array(*entries))
    )


def credit_analysis_session(spark: SparkSession, folder: str) -> DataFrame:
    """The whole analysis from applications cleaned once: duplicates, gaps, ranges and default rates.

    One row per figure, named by section, item, value and measure. The cleaned rows stay
    published as the view credit_data, with ages and years employed, for further questions.
    """
    spec = load_spec(spark, folder)
    raw = load_applications(spark, folder)
    unique = _store_unique(_unique(spark, folder))
    filled = cleaning.apply_fills(unique, cleaning.fit(unique, spec, 0.0))
    view = publish(materialize(filled, "clean-applications"), spec)

    counts = dedup.row_count(raw).unionByName(
        dedup.row_count(unique).withColumnRenamed("row_count", "distinct_rows"), allowMissingColumns=True
    )
    rows = counts.agg(F.max("row_count").alias("total_rows"), F.max("distinct_rows").alias("distinct_rows"))
    rows = rows.withColumn("duplicate_rows", F.col("total_rows") - F.col("distinct_rows"))
    figures = _figures(
        rows, "duplicates", F.lit("rows").alias("item"), None,
        {m: m for m in ("total_rows", "distinct_rows", "duplicate_rows")},
    )
    for measure, df in (("before", unique), ("after", view)):
        gaps = profile.null_counts(df, spec.features).unpivot([], spec.features, "item", "gaps")
        figures = figures.unionByName(_figures(gaps, "missing", "item", None, {measure: "gaps"}))
    ranges = [
        F.struct(F.lit(name).alias("item"), *[F.col(f"{m}_{name}").cast("double").alias(m) for m in ("min", "max")])
        for _, name in RANGES
    ]
    extremes = outcomes.ranges(view, RANGES).select(F.inline(F.array(*ranges)))
    figures = figures.unionByName(_figures(extremes, "range", "item", None, {"min": "min", "max": "max"}))
    report = outcomes.report(with_bands(view, spec), spec.report_dimensions(), spec.label)
    measures = {m: m for m in outcomes.MEASURES}
    return figures.unionByName(
        _figures(report, "rate", F.col("dimension").alias("item"), F.col("value"), measures)
    )


# ---------------------------------------------------------------- chart tables


def outcome_series(spark: SparkSession, folder: str) -> DataFrame:
    spec = load_spec(spark, folder)
    return outcomes.outcome_series(cleaned(spark, folder, columns=["NAME_CONTRACT_TYPE", spec.label]), "NAME_CONTRACT_TYPE", spec.label)


def stacked_segments(spark: SparkSession, folder: str) -> DataFrame:
    spec = load_spec(spark, folder)
    return outcomes.stacked_segments(cleaned(spark, folder, columns=["CODE_GENDER", spec.label]), "CODE_GENDER", spec.label)


def default_share(spark: SparkSession, folder: str) -> DataFrame:
    spec = load_spec(spark, folder)
    return outcomes.outcome_share(cleaned(spark, folder, columns=["FLAG_OWN_CAR", spec.label]), "FLAG_OWN_CAR", spec.label, CAR_LABELS)


def normalized_stack(spark: SparkSession, folder: str) -> DataFrame:
    spec = load_spec(spark, folder)
    return outcomes.normalized_stack(cleaned(spark, folder, columns=["CNT_CHILDREN", spec.label]), "CNT_CHILDREN", spec.label)
