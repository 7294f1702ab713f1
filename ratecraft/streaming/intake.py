"""Structured Streaming jobs over a feed of delivered CSV lines.

The feed has the columns of :data:`ratecraft.sources.csv_lines.LINE_SCHEMA`
(line_id, file_name, arrived_at, line_no, line) and arrives as Parquet files in
a landing folder, each delivery whole. Every job keeps its progress and state
in a checkpoint folder, so a stopped job restarts where it left off, and
publishes each trigger's result with ``foreachBatch`` as a new version folder
under its output folder, replacing nothing: a batch replayed after a failure
writes the same version again, so nothing is lost or counted twice. Nothing is
dropped for lateness (no watermark): late files update the groups they belong to.

Tables that grow with the data are kept as changes: a trigger writes only what its input
adds (see :func:`ratecraft.sources.views.add_changes`). At scale, keep the state of
:func:`unique_rows` in RocksDB (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ratecraft.functions.columns import band_column, nan_to_null
from ratecraft.operators.fits import lower_medians
from ratecraft.operators.outcomes import outcome_counts, with_rates
from ratecraft.operators.rollup import report_from_counts, value_class_counts
from ratecraft.operators.shifts import rate_shifts
from ratecraft.sources.csv_lines import LINE_SCHEMA, drop_date, is_body, is_late, parse_lines
from ratecraft.sources.views import add_changes, publish_version, read_changes, read_latest
from ratecraft.spec import TableSpec

CLASS_COUNTS = ("target_0_count", "target_1_count", "total_count")
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def line_stream(spark: SparkSession, landing: str, files_per_trigger: int | None = None) -> DataFrame:
    """Stream the line feed from Parquet files under ``landing`` (a glob is allowed)."""
    reader = spark.readStream.schema(LINE_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing)


def _normalized(df: DataFrame) -> DataFrame:
    """Doubles with -0.0 turned into 0.0, so that equal rows have equal keys in the state store."""
    cols = []
    for name, dtype in df.dtypes:
        c = F.col(name)
        cols.append(F.when(c == 0, F.lit(0.0)).otherwise(c).alias(name) if dtype == "double" else c)
    return df.select(*cols)


def unique_rows(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Typed rows of the stream, each distinct row once across the whole stream."""
    return _normalized(parse_lines(lines, spec.schema())).dropDuplicates()


def _start(
    result: DataFrame,
    publish,
    checkpoint: str,
    name: str,
    available_now: bool,
    shuffle_partitions: int | None = None,
    mode: str = "append",
) -> StreamingQuery:
    """Start a query publishing each trigger through ``publish``.

    ``shuffle_partitions`` sets the number of state-store partitions (and of shuffle
    partitions inside each trigger) for this query only; Spark fixes it when the query
    first starts and keeps it in the checkpoint.
    """
    writer = (
        result.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .queryName(name)
        .foreachBatch(publish)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    if shuffle_partitions is None:
        return writer.start()
    conf = result.sparkSession.conf
    previous = conf.get(SHUFFLE_PARTITIONS)
    conf.set(SHUFFLE_PARTITIONS, str(shuffle_partitions))
    try:
        return writer.start()
    finally:
        conf.set(SHUFFLE_PARTITIONS, previous)


# ---------------------------------------------------------------- intake by drop date


def deliveries(lines: DataFrame) -> DataFrame:
    """Per delivery (file_name, arrived_at): drop date, whether it is late, and body line count."""
    return lines.groupBy(
        drop_date("file_name").alias("drop_date"), "file_name", "arrived_at", is_late().alias("late")
    ).agg(F.count_if(is_body()).alias("body_lines"))


def _whole_deliveries(parts: DataFrame) -> DataFrame:
    """One row per delivery, also when its lines came in several triggers."""
    return parts.groupBy("drop_date", "file_name", "arrived_at", "late").agg(F.sum("body_lines").alias("body_lines"))


def intake_by_drop_date(per_delivery: DataFrame) -> DataFrame:
    """Per drop date: deliveries, distinct files, body lines and late deliveries."""
    return per_delivery.groupBy("drop_date").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.countDistinct("file_name").alias("distinct_files"),
        F.sum("body_lines").cast("bigint").alias("body_lines"),
        F.count_if("late").alias("late_deliveries"),
    )


def start_intake_by_drop_date(
    lines: DataFrame, out: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Count deliveries, files and lines per drop date; publishes versions under ``out``.

    The query keeps no state: each trigger stores its own deliveries (``out``-deliveries).
    """
    session = lines.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        parts = add_changes(session, deliveries(batch), f"{out.rstrip('/')}-deliveries", batch_id, _whole_deliveries)
        publish_version(intake_by_drop_date(_whole_deliveries(parts)), out, batch_id)

    return _start(lines, publish, checkpoint, "intake_by_drop_date", available_now)


# ---------------------------------------------------------------- running rate by contract type


def start_rate_by(
    lines: DataFrame,
    spec: TableSpec,
    by: str,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    shuffle_partitions: int | None = None,
) -> StreamingQuery:
    """Running default counts and rates per value of ``by`` over distinct rows.

    Publishes versions under ``out``.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        publish_version(with_rates(batch), out, batch_id)

    counts = unique_rows(lines, spec).groupBy(by).agg(*outcome_counts(spec.label))
    return _start(counts, publish, checkpoint, f"rate_by_{by.lower()}", available_now, shuffle_partitions, "complete")


# ---------------------------------------------------------------- the full report, kept current


def start_credit_report(
    lines: DataFrame,
    spec: TableSpec,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    shuffle_partitions: int | None = None,
) -> StreamingQuery:
    """Keep the full default-rate report current; publishes versions under ``out``.

    State: the distinct rows seen (to judge duplicates). Each trigger stores the per-value
    class counts of its new rows (``out``-counts), then refits modes and medians from all
    counts and rebuilds the report, so fills always reflect every row seen.
    """
    session = lines.sparkSession

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The refit runs several jobs; they read stored counts, not the streaming plan, which
        # each of them would otherwise run again, and they run in the caller's session, where
        # adaptive execution sizes their shuffles.
        counts = add_changes(
            session, value_class_counts(batch, spec), f"{out.rstrip('/')}-counts", batch_id,
            lambda df: _summed(df, "column_name", "text", "num"),
        )
        publish_version(report_from_counts(counts, spec), out, batch_id)

    return _start(unique_rows(lines, spec), publish, checkpoint, "credit_report", available_now, shuffle_partitions)


def _summed(counts: DataFrame, *keys: str) -> DataFrame:
    return counts.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in CLASS_COUNTS])


# ---------------------------------------------------------------- drift of a band's rates by drop month


def _band_rates_by_month(counts: DataFrame, spec: TableSpec, band_name: str) -> DataFrame:
    """Rates per drop month and band label from class counts per (overall, drop_month, amount)."""
    band = spec.band(band_name)
    everything = counts.where("overall").select(
        F.lit(band.source).alias("column_name"), nan_to_null("amount").alias("v"), F.col("total_count").alias("w")
    )
    fitted = lower_medians(everything.where(F.col("v").isNotNull())).first()
    median = F.lit(fitted["median_value"] if fitted else None).cast("double")
    filled = F.coalesce(nan_to_null("amount"), median)
    labelled = counts.where(~F.col("overall")).withColumn(band_name, band_column(filled, band.rules))
    return with_rates(_summed(labelled, "drop_month", band_name))


def start_band_rate_by_month(
    lines: DataFrame,
    spec: TableSpec,
    band_name: str,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    shuffle_partitions: int | None = None,
) -> StreamingQuery:
    """Keep default rates per drop month and label of a band current, to watch drift.

    A row counts once in each month that delivered it, however often; the median that fills
    missing amounts is fitted on rows counted once over all months. The stream therefore
    carries each row twice, for its month and for the whole, and one state removes the
    duplicates of both. Late files correct earlier months. The band must read a loaded column.
    """
    session = lines.sparkSession
    source = spec.band(band_name).source
    month = F.trunc(drop_date("file_name"), "month")
    rows = parse_lines(lines.withColumn("drop_month", month), spec.schema(), keep=("drop_month",))
    scopes = F.array(
        F.struct(F.lit(False).alias("overall"), F.col("drop_month").alias("month")),
        F.struct(F.lit(True).alias("overall"), F.lit(None).cast("date").alias("month")),
    )
    scoped = rows.select(*spec.names, F.inline(scopes)).withColumnRenamed("month", "drop_month")

    def publish(batch: DataFrame, batch_id: int) -> None:
        new = batch.groupBy("overall", "drop_month", F.col(source).cast("double").alias("amount"))
        counts = add_changes(
            session, new.agg(*outcome_counts(spec.label)), f"{out.rstrip('/')}-counts", batch_id,
            lambda df: _summed(df, "overall", "drop_month", "amount"),
        )
        publish_version(_band_rates_by_month(counts, spec, band_name), out, batch_id)

    unique = _normalized(scoped).dropDuplicates()
    return _start(unique, publish, checkpoint, f"{band_name}_by_month", available_now, shuffle_partitions)


# ---------------------------------------------------------------- alarms on shifted default rates

SEGMENT_MONTH = ("column_name", "value", "drop_month")
ALARM_SCHEMA = (
    "column_name string, value string, drop_month date, row_count bigint, default_rate double, earlier_rate double, shift double"
)


def segment_month_counts(rows: DataFrame, spec: TableSpec) -> DataFrame:
    """Rows and defaults per value of each categorical column and drop month."""
    segments = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in spec.categorical])
    return (
        rows.select("drop_month", F.col(spec.label).alias("label"), F.inline(segments))
        .groupBy(*SEGMENT_MONTH)
        .agg(F.count(F.lit(1)).alias("row_count"), F.sum("label").cast("bigint").alias("default_count"))
    )


def start_rate_alarms(
    lines: DataFrame,
    spec: TableSpec,
    out: str,
    checkpoint: str,
    available_now: bool = True,
    shuffle_partitions: int | None = None,
) -> StreamingQuery:
    """Watch the default rate of every segment by drop month, and raise an alarm where it shifts.

    Segments are the values of the categorical columns. A row counts once in each month that delivered
    it. Late files correct their month and all that follow. Publishes all segments and months as versions
    under ``out``. An alarm is written to a log (:func:`read_alarms`) when its segment and month first
    shift; it is not written again when a late file moves the rate, nor after a restart.
    """
    session = lines.sparkSession
    month = F.trunc(drop_date("file_name"), "month")
    rows = parse_lines(lines.withColumn("drop_month", month), spec.schema(), keep=("drop_month",))
    unique = _normalized(rows.where(F.col(spec.label).isin(0, 1))).dropDuplicates()

    def summed(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*SEGMENT_MONTH).agg(*[F.sum(c).alias(c) for c in ("row_count", "default_count")])

    def publish(batch: DataFrame, batch_id: int) -> None:
        root = out.rstrip("/")
        counts = add_changes(session, segment_month_counts(batch, spec), f"{root}-counts", batch_id, summed)
        path = publish_version(rate_shifts(summed(counts), ["column_name", "value"], "drop_month"), out, batch_id)
        raised = session.read.parquet(path).where("alarm").drop("alarm").alias("new")
        known = read_changes(session, f"{root}-alarms", raised.schema, batch_id - 1).alias("old")
        same = [F.col(f"new.{c}").eqNullSafe(F.col(f"old.{c}")) for c in SEGMENT_MONTH]
        add_changes(session, raised.join(known, same, "left_anti"), f"{root}-alarms", batch_id, lambda log: log.coalesce(1))

    return _start(unique, publish, checkpoint, "rate_alarms", available_now, shuffle_partitions)


def read_alarms(spark: SparkSession, out: str) -> DataFrame:
    """All alarms that :func:`start_rate_alarms` has raised, each once, with the rates at that time."""
    return read_changes(spark, f"{out.rstrip('/')}-alarms", StructType.fromDDL(ALARM_SCHEMA))


def read_result(spark: SparkSession, out: str) -> DataFrame:
    """The latest published result of a streaming job."""
    return read_latest(spark, out)
