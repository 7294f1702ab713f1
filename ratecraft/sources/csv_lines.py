"""CSV deliveries recorded as lines: one row per text line of a delivered file.

A line feed has the columns of :data:`LINE_SCHEMA`. A delivery is all lines
sharing (file_name, arrived_at); line 1 is its header. These operators work on
such feeds, batch or streaming: they parse body lines with Spark's own CSV
parser (``from_csv``, the same parser the file reader uses), validate them, and
compare deliveries of the same file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from ratecraft.spec import TableSpec

LINE_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType(), True),
        T.StructField("file_name", T.StringType(), True),
        T.StructField("arrived_at", T.TimestampType(), True),
        T.StructField("line_no", T.IntegerType(), True),
        T.StructField("line", T.StringType(), True),
    ]
)

LATE_AFTER_DAYS = 2

# Valid text of numbers in a delivered file (NA and empty fields are allowed everywhere).
INT_PATTERN = r"^-?[0-9]+$"
DOUBLE_PATTERN = r"^[-+]?(([0-9]+(\.[0-9]*)?)|(\.[0-9]+))([eE][-+]?[0-9]+)?$|^[-+]?Infinity$|^NaN$"


def line_text(line: str | Column = "line") -> Column:
    """The line without a trailing carriage return."""
    c = F.col(line) if isinstance(line, str) else line
    return F.regexp_replace(c, "\r$", "")


def is_body(line_no: str = "line_no", line: str = "line") -> Column:
    """True for lines other than the header that are not empty once the carriage return is gone."""
    return (F.col(line_no) != 1) & (F.length(line_text(line)) > 0)


def drop_date(file_name: str | Column = "file_name") -> Column:
    """The drop date in a path like intake/YYYY-MM-DD/name.csv."""
    c = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.to_date(F.regexp_extract(c, r"(\d{4}-\d{2}-\d{2})", 1))


def is_late(file_name: str = "file_name", arrived_at: str = "arrived_at") -> Column:
    """True for a delivery at least LATE_AFTER_DAYS after midnight UTC starting its drop date."""
    due = (F.unix_date(drop_date(file_name)).cast("bigint") + LATE_AFTER_DAYS) * 86400
    return F.coalesce(F.unix_seconds(F.col(arrived_at)) >= due, F.lit(False))


def ddl(schema: T.StructType) -> str:
    """The schema as a DDL column list, e.g. "`a` int, `b` string"."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def parse_lines(lines: DataFrame, schema: T.StructType, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed rows from the body lines of a line feed, one per body line.

    Parsing follows Spark's CSV reader: fields bind by position, unparsable fields
    become NULL, short rows are padded, long rows cut and lines of white space skipped. ``keep`` names line-feed
    columns to carry along in front of the typed columns.
    """
    parsed = F.from_csv(line_text("line"), ddl(schema), {"mode": "PERMISSIVE"})
    # inline() parses each line once: filters on the fields cannot be pushed below it,
    # which would repeat the parse inside every field reference.
    return lines.where(is_body() & F.col("line").rlike(r"[^\x00-\x20]")).select(*keep, F.inline(F.array(parsed)))


def field_count(line: Column) -> Column:
    """Number of comma-separated fields, commas inside double quotes not counting."""
    unquoted = F.regexp_replace(line, r'"[^"]*"', "")
    return F.size(F.split(unquoted, ",", -1))


def validate_lines(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Body lines of a line feed with a ``reason``: NULL when good, else why the line is bad.

    'field_count' when the line does not split into as many fields as the schema has;
    otherwise 'bad_value' when a non-empty field other than NA is not a valid value of
    its column's type (int: optional minus and digits within 32 bits; double: a
    decimal or exponent number, NaN or Infinity). Adds ``_fields`` (the raw texts).
    """
    n = len(spec.columns)
    text_schema = ", ".join(f"f{i} string" for i in range(n))
    body = lines.where(is_body()).withColumn("_text", line_text("line"))
    fields = F.from_csv(F.col("_text"), text_schema, {"mode": "PERMISSIVE"})
    # Parsed once per line (see parse_lines).
    body = body.select("*", F.inline(F.array(F.struct(fields.alias("_fields")))))
    problems = []
    for i, (_, dtype) in enumerate(spec.columns):
        v = F.col(f"_fields.f{i}")
        present = v.isNotNull() & (v != "") & (v != "NA")
        if dtype == "int":
            ok = v.rlike(INT_PATTERN) & F.expr(f"try_cast(_fields.f{i} AS INT)").isNotNull()
        elif dtype == "double":
            ok = v.rlike(DOUBLE_PATTERN)
        else:
            continue
        problems.append(present & ~ok)
    any_bad = F.lit(False)
    for p in problems:
        any_bad = any_bad | p
    reason = (
        F.when(field_count(F.col("_text")) != n, F.lit("field_count"))
        .when(any_bad, F.lit("bad_value"))
        .otherwise(F.lit(None).cast("string"))
    )
    return body.withColumn("reason", reason).drop("_text")


def split_good_bad(lines: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """(typed rows of good body lines, bad lines as line_id, file_name, line_no, reason)."""
    checked = validate_lines(lines, spec)
    good = parse_lines(checked.where(F.col("reason").isNull()).drop("_fields", "reason"), spec.schema())
    bad = checked.where(F.col("reason").isNotNull()).select(
        "line_id", "file_name", F.col("line_no").cast("int"), "reason"
    )
    return good, bad


def redelivered_files(lines: DataFrame) -> DataFrame:
    """Files delivered more than once, and whether all deliveries carried the same lines.

    One row per file_name with two or more deliveries: deliveries, first_arrived_at,
    last_arrived_at and identical (same number of lines and the same text at every
    line_no, byte for byte). The deliveries of a file agree exactly when each of them has
    every line number (the fewest copies of a number equal the number of deliveries) and
    the smallest and largest text of each are equal. These are mergeable aggregates: no
    task ever holds a whole file, and only one row per file is joined.
    """
    per_file = (
        lines.groupBy("file_name", "arrived_at").agg(F.count(F.lit(1)).alias("_lines"))
        .groupBy("file_name")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.min("arrived_at").alias("first_arrived_at"),
            F.max("arrived_at").alias("last_arrived_at"),
        )
        .where(F.col("deliveries") >= 2)
    )
    agreement = (
        lines.groupBy("file_name", "line_no")
        .agg(F.count(F.lit(1)).alias("copies"), (F.min("line") == F.max("line")).alias("same"))
        .groupBy("file_name")
        .agg(F.min("copies").alias("fewest"), F.bool_and("same").alias("same"))
    )
    return per_file.join(agreement, "file_name").select(
        "file_name",
        "deliveries",
        "first_arrived_at",
        "last_arrived_at",
        ((F.col("fewest") >= F.col("deliveries")) & F.col("same")).alias("identical"),
    )


def reconcile(lines: DataFrame, spec: TableSpec) -> DataFrame:
    """Where every line of every delivery went, one row per (file_name, arrived_at).

    total_lines = header_lines + blank_lines + loaded_rows, and ``bad_rows`` of the loaded
    rows break the declared schema. Each loaded row counts once more, by where an equal row
    (in all typed columns) was first: redelivered_rows were in an earlier delivery of the
    same file, other_file_rows in an earlier one of another file; of the rest, new_rows is
    the first copy in this delivery and repeated_rows its further copies. Deliveries follow
    each other by arrival, then by file name. Copies are counted before rows are compared,
    so a row in every file costs one record per delivery.
    """
    delivery = ["file_name", "arrived_at"]
    checked = validate_lines(lines, spec).withColumn("_bad", F.col("reason").isNotNull())
    rows = parse_lines(checked, spec.schema(), keep=(*delivery, "_bad"))
    copies = rows.groupBy(*delivery, *spec.names).agg(
        F.count(F.lit(1)).alias("copies"), F.count_if("_bad").alias("bad")
    )
    equal = Window.partitionBy(*spec.names)
    here = F.struct("arrived_at", "file_name")
    seen = copies.select(
        *delivery, "copies", "bad",
        (F.col("arrived_at") > F.min("arrived_at").over(Window.partitionBy(*spec.names, "file_name"))).alias("in_file"),
        (here > F.min(here).over(equal)).alias("anywhere"),
    )
    elsewhere, fresh = ~F.col("in_file") & F.col("anywhere"), ~F.col("anywhere")
    loads = seen.groupBy(*delivery).agg(
        F.sum("copies").alias("loaded_rows"),
        F.sum("bad").alias("bad_rows"),
        F.sum(F.when(F.col("in_file"), F.col("copies"))).alias("redelivered_rows"),
        F.sum(F.when(elsewhere, F.col("copies"))).alias("other_file_rows"),
        F.count_if(fresh).alias("new_rows"),
        F.sum(F.when(fresh, F.col("copies") - 1)).alias("repeated_rows"),
    )
    totals = lines.groupBy(*delivery).agg(
        F.count(F.lit(1)).alias("total_lines"), F.count_if(F.col("line_no") == 1).alias("header_lines")
    )
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in loads.columns if c not in delivery]
    blank = F.col("total_lines") - F.col("header_lines") - F.col("loaded_rows")
    return totals.join(loads, delivery, "left").select(*delivery, "total_lines", "header_lines", *counts).select(
        *delivery, "total_lines", "header_lines", blank.alias("blank_lines"), *[c for c in loads.columns if c not in delivery]
    )
