"""Jobs over delivered application CSV files.

Application exports arrive as CSV files in dated drop folders. These jobs read
them under the declared schema of the loan spec, profile and clean them,
publish the cleaned table and report default rates, writing their results
under an output folder. The raw line feed (one row per delivered line, with
its file name and arrival time) serves validation and redelivery checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators import dedup, history, outcomes, profile
from ratecraft.operators.clean import apply_fills, fit
from ratecraft.operators.summaries import profile_spans, summarize_by
from ratecraft.plans import loans
from ratecraft.session import scratch_folder
from ratecraft.sources.csv_files import read_csv
from ratecraft.sources.csv_lines import drop_date, is_late, parse_lines, reconcile, redelivered_files, split_good_bad
from ratecraft.sources.tables import read_table
from ratecraft.sources.views import add_changes, register, write_table
from ratecraft.spec import TableSpec


def _write(df: DataFrame, path: str) -> DataFrame:
    """Write a result table into the job's output folder (a new path) and read it back."""
    return write_table(df, path)


def typed_scan(spark: SparkSession, location: str, spec: TableSpec) -> DataFrame:
    """Every body line of every delivered file under ``location`` as a typed row."""
    return read_csv(spark, location, spec.schema())


def land(spark: SparkSession, location: str, spec: TableSpec, out: str) -> DataFrame:
    """Parse the delivered files once into a typed Parquet table under ``out``/typed."""
    return _write(typed_scan(spark, location, spec), f"{out}/typed")


def load_profile(spark: SparkSession, location: str, spec: TableSpec, out: str) -> DataFrame:
    """Read the files, write a 20-row preview, the schema, a per-column summary and a
    duplicate audit under ``out``; return the audit (total, distinct, surplus copies)."""
    raw = land(spark, location, spec, out)
    _write(profile.preview(raw, 20), f"{out}/preview")
    _write(profile.schema_profile(raw), f"{out}/schema")
    _write(profile.summarize(raw), f"{out}/summary")
    return _write(dedup.duplicate_audit(raw), f"{out}/audit")


def clean_publish(spark: SparkSession, location: str, spec: TableSpec, out: str) -> DataFrame:
    """Read, deduplicate, fill with modes and medians, write and register the cleaned table.

    NULL counts per feature are written before and after filling. The cleaned rows
    are published as the view credit_data and returned.
    """
    unique = _write(dedup.deduplicate(typed_scan(spark, location, spec)), f"{out}/unique")
    _write(profile.null_counts(unique, spec.features), f"{out}/null_counts_before")
    cleaned = _write(apply_fills(unique, fit(unique, spec, relative_error=0.0)), f"{out}/cleaned")
    _write(profile.null_counts(cleaned, spec.features), f"{out}/null_counts_after")
    return register(cleaned, loans.VIEW_NAME)


def credit_report(spark: SparkSession, location: str, spec: TableSpec, out: str) -> DataFrame:
    """From delivered files to the full default-rate report, written under ``out``."""
    cleaned = clean_publish(spark, location, spec, out)
    analysed = loans.with_bands(loans.with_years(cleaned, spec), spec)
    return _write(outcomes.report(analysed, spec.report_dimensions(), spec.label), f"{out}/report")


def validate_quarantine(spark: SparkSession, lines: DataFrame, spec: TableSpec, out: str) -> DataFrame:
    """Write good body lines as typed rows and bad lines with a reason; return the bad lines."""
    good, bad = split_good_bad(lines, spec)
    _write(good, f"{out}/good")
    return _write(bad, f"{out}/quarantine")


def csv_validate_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the folder's delivered lines (application_csv) against the declared schema."""
    spec = loans.load_spec(spark, folder)
    lines = read_table(spark, folder, "application_csv")
    return validate_quarantine(spark, lines, spec, scratch_folder(spark, "intake-validation"))


def redelivered(spark: SparkSession, folder: str) -> DataFrame:
    """Files delivered more than once in the folder's application_csv, and whether identical."""
    return redelivered_files(read_table(spark, folder, "application_csv"))


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Account for every line of the folder's deliveries: why a load holds more rows than expected."""
    return reconcile(read_table(spark, folder, "application_csv"), loans.load_spec(spark, folder))


def applicant_history(spark: SparkSession, folder: str) -> DataFrame:
    """The dated history of every applicant in the folder's deliveries.

    Files that arrived on time are written as a first history; the late ones then correct it,
    the way later deliveries would.
    """
    spec = loans.load_spec(spark, folder)
    lines = read_table(spark, folder, "application_csv")
    states = None
    for batch in (lines.where(~is_late()), lines.where(is_late())):
        states = write_table(history.daily_states(batch, spec, states), scratch_folder(spark, "applicant-states"))
        versions = write_table(history.versions(states, spec), scratch_folder(spark, "applicant-history"))
    return versions


def add_daily_summaries(spark: SparkSession, lines: DataFrame, spec: TableSpec, root: str, version: int) -> DataFrame:
    """Add the summaries of newly arrived lines to those under ``root``; returns the summaries of all drop dates.

    A late file's lines become one more summary of their drop date, and nothing stored is read for it. A ``version``
    stored again counts once. All summaries are returned, as they are or merged.
    """
    rows = parse_lines(lines, spec.schema(), keep=("file_name",)).withColumn("drop_date", drop_date("file_name"))
    return add_changes(spark, summarize_by(rows, "drop_date", spec.columns), root, version, lambda table: table)


def intake_profile_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """A profile of each column for every drop month of the deliveries, and for all of them together.

    Files that arrived on time are summarized first; late ones then add to their dates. Months are answered from the
    stored summaries alone, as any other span would be.
    """
    spec = loans.load_spec(spark, folder)
    lines, root = read_table(spark, folder, "application_csv"), scratch_folder(spark, "daily-summaries")
    for version, batch in enumerate((lines.where(~is_late()), lines.where(is_late()))):
        summaries = add_daily_summaries(spark, batch, spec, root, version)
    spans = F.array_distinct(F.array(F.trunc("drop_date", "month"), F.lit(None).cast("date")))
    return profile_spans(summaries.withColumn("drop_month", F.explode(spans)), "drop_month").select(
        "drop_month", "column_name", "row_count", "null_count", "distinct_count", "median"
    )
