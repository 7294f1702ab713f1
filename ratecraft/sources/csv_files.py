"""Reading delivered CSV files under a declared schema.

Spark's CSV reader is used as is: the header line of every file is skipped,
fields bind by position whatever the header says, blank lines are skipped,
a trailing carriage return ends a line, double quotes enclose fields holding
commas, and a field that does not parse as its column's type becomes NULL
(``2.0`` in an int column, ``n/a`` in a double column) while the rest of the
row is kept. Short rows are padded with NULL and long rows cut. The text
``NA`` stays text and ``NaN`` parses as NaN.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_csv(spark: SparkSession, uri: str, schema: T.StructType, recursive: bool = True) -> DataFrame:
    """Read every CSV file under ``uri`` (a file-system or object-store URI) with ``schema``.

    ``recursive`` reads files in nested folders (dated drop folders) without turning
    folder names into columns.
    """
    reader = (
        spark.read.schema(schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
    )
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    return reader.csv(uri)


def write_csv(df: DataFrame, uri: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV files with a header line under ``uri``.

    Fields holding commas or quotes are quoted; NULL is written as an empty field,
    and white space around text is kept (Spark's writer trims it by default), so
    :func:`read_csv` with the same schema reads the rows back.
    """
    (
        df.write.mode(mode)
        .option("header", True)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(uri)
    )
