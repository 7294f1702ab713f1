"""Publishing frames: session views for SQL, written tables and versioned results."""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^v=(\d+)-[0-9a-f]+$")


def register(df: DataFrame, name: str) -> DataFrame:
    """Register ``df`` as the temporary view ``name``, replacing any earlier one; returns the view."""
    df.createOrReplaceTempView(name)
    return df.sparkSession.table(name)


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (which must not exist yet) and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _complete_versions(spark: SparkSession, root: str) -> dict[int, str]:
    """Version number -> path of a completely written version folder under ``root``."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found: dict[int, str] = {}
    if not fs.exists(path):
        return found
    for status in fs.listStatus(path):
        match = _VERSION.match(status.getPath().getName())
        if match and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.setdefault(int(match.group(1)), status.getPath().toString())
    return found


def publish_version(df: DataFrame, root: str, version: int) -> str:
    """Publish ``df`` as version ``version`` under ``root`` without replacing anything.

    The data goes to a new folder v=<version>-<id>; a version written again (a batch
    run again after a stop) holds the same rows, so readers may take either copy.
    Returns the new folder's path.
    """
    path = f"{root.rstrip('/')}/v={version:012d}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return path


def read_latest(spark: SparkSession, root: str) -> DataFrame:
    """The newest completely written version under ``root``."""
    versions = _complete_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no published version under {root}")
    return spark.read.parquet(versions[max(versions)])


def read_changes(spark: SparkSession, root: str, schema: StructType, version: int | None = None) -> DataFrame:
    """What :func:`add_changes` stored under ``root`` up to ``version`` (or all of it), each version once."""
    root = root.rstrip("/")
    changes = _complete_versions(spark, f"{root}/changes")
    version = max(changes, default=-1) if version is None else version
    totals = {v: path for v, path in _complete_versions(spark, f"{root}/totals").items() if v < version}
    since = max(totals, default=-1)
    paths = [p for v, p in changes.items() if since < v <= version] + [totals[v] for v in totals if v == since]
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


def add_changes(
    spark: SparkSession,
    changes: DataFrame,
    root: str,
    version: int,
    merge: Callable[[DataFrame], DataFrame],
    merge_every: int = 32,
) -> DataFrame:
    """Store what ``version`` adds to a growing table under ``root``; return the table up to it.

    Only the changes are written, so each write follows its input. ``merge`` sums rows that
    belong together; the result may hold them apart. Every ``merge_every`` versions the
    merged table is stored, which bounds the folders that a reader opens. A version stored
    again (after a stop) counts once.
    """
    root = root.rstrip("/")
    publish_version(changes, f"{root}/changes", version)
    table = read_changes(spark, root, changes.schema, version)
    if (version + 1) % merge_every == 0:
        return spark.read.parquet(publish_version(merge(table), f"{root}/totals", version))
    return table
