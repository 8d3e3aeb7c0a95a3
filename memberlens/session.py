"""Session settings the engine relies on, and where jobs keep their outputs."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Settings every job needs: UTC wall-clock semantics for dates and CSV text,
# and adaptive execution so joins and aggregates re-plan from real sizes
# (coalescing small partitions, splitting skewed join partitions).
REQUIRED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}

# How many rows at most go to a Python task, and are read from a Parquet file, at a time.
BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"
READ_ROWS = "spark.sql.parquet.columnarReaderBatchSize"

# For tables of long texts: of these, Spark's usual thousands of rows take tens of megabytes a task.
LONG_TEXTS = {BATCH_ROWS: "1000", READ_ROWS: "512"}


def build_session(master: str | None = None, app_name: str = "memberlens", **conf: str) -> SparkSession:
    """A session configured for the engine; extra settings go in ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**REQUIRED_CONF, "spark.ui.enabled": "false", **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the engine's required runtime settings to an existing session."""
    for key, value in REQUIRED_CONF.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write to: the session's checkpoint directory.

    On a cluster it must be set (``spark.checkpoint.dir``) to a folder every
    executor can reach.  Only a local-mode session without one gets a fresh
    folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="memberlens-"))
    else:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of a job under the shared work root."""
    return f"{work_root(spark)}/memberlens/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Queries run inside this block read long texts, and send them to Python, few at a time."""
    before = {key: spark.conf.get(key) for key in LONG_TEXTS}
    for key, rows in LONG_TEXTS.items():
        spark.conf.set(key, rows)
    try:
        yield
    finally:
        for key, rows in before.items():
            spark.conf.set(key, rows)


_stage_folder: ContextVar[str | None] = ContextVar("stage_folder", default=None)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[None]:
    """Tables staged by ``materialize`` inside this block are deleted when it ends.

    For jobs that write their results elsewhere; a DataFrame that still reads a
    staged table must not leave the block.  Applies to the calling thread.
    """
    folder = run_folder(spark, "stages")
    token = _stage_folder.set(folder)
    try:
        yield
    finally:
        _stage_folder.reset(token)
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame, outlive_stages: bool = False) -> DataFrame:
    """Compute ``df`` once into a Parquet table in the shared checkpoint folder
    and read it back, cutting its lineage.

    Used where a result feeds several later actions: the inputs are read
    once, and a lost executor only costs re-reading the written files.  The
    plan runs once, and the table is compressed and columnar (a ``checkpoint``
    would cache the rows and then write them again serialized row by row).
    ``outlive_stages`` keeps a block's result when ``temporary_stages`` deletes the rest.
    """
    folder = None if outlive_stages else _stage_folder.get()
    path = f"{folder}/{uuid.uuid4().hex[:12]}" if folder else run_folder(df.sparkSession, "stage")
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
