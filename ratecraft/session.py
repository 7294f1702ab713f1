"""Session helpers: a configured local session and the shared checkpoint folder."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"
_stored: ContextVar[list[str] | None] = ContextVar("stored", default=None)  # folders made inside temporary_tables


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "ratecraft") -> SparkSession:
    """A local session for tests and single-machine runs (no UI, UTC, adaptive execution on)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session (spark.checkpoint.dir).

    On a cluster the folder must be on shared storage and come from the cluster's
    configuration; without it, this stops with an error. Only a local session, which has
    no other machines, gets a fresh local folder.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        configured = sc.getConf().get(CHECKPOINT_KEY, None)
        if not configured and not sc.master.startswith("local"):
            raise ValueError(f"set {CHECKPOINT_KEY} to a folder that all machines share")
        sc.setCheckpointDir(configured or tempfile.mkdtemp(prefix="ratecraft-checkpoints-"))
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint root for one run's intermediate data."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, purpose: str = "table") -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint root and read it back.

    Cuts the lineage (a lost executor never forces recomputing the upstream plan)
    and lets later passes read only the columns they need.
    """
    spark = df.sparkSession
    path = scratch_folder(spark, purpose)
    made = _stored.get()
    if made is not None:
        made.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Deletes the intermediate tables that jobs store inside the block when it ends.

    Write or collect results inside the block: the DataFrames that jobs return there may read
    these tables. Without such a block, intermediate tables stay under the checkpoint folder.
    """
    made: list[str] = []
    outer = _stored.set(made)
    try:
        yield
    finally:
        _stored.reset(outer)
        for folder in made:
            path = spark._jvm.org.apache.hadoop.fs.Path(folder)
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
