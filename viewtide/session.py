"""Spark session setup and shared storage for checkpoints and intermediate tables."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # One micro-batch can generate more classes than the default codegen cache holds, forcing all to be recompiled.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_WORKING_AREA: ContextVar[str | None] = ContextVar("working_area", default=None)


def create_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library's defaults. If ``master`` is omitted, the launcher sets it."""
    builder = SparkSession.builder.appName("viewtide").config(
        map={**SESSION_DEFAULTS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark SQL settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes shuffle files after each action instead of at garbage collection."""
    return settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """Return a directory that is accessible to all executors and survives executor loss.

    On a cluster, it must be configured in ``spark.checkpoint.dir``. Local sessions fall back to a temporary directory.
    """
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"Set {CHECKPOINT_DIR} to a folder that all executors share")
    return _create_local_folder()


@cache
def _create_local_folder() -> str:
    return Path(tempfile.mkdtemp(prefix="viewtide-")).as_uri()


def make_unique_path(spark: SparkSession, label: str, parent: str | None = None) -> str:
    """Return a unique path under ``parent``, falling back to the active ``working_area``, then the shared directory."""
    parent = (
        parent
        or _WORKING_AREA.get()
        or f"{get_shared_folder(spark).rstrip('/')}/viewtide"
    )
    return f"{parent}/{label}-{uuid.uuid4().hex}"


@contextmanager
def working_area(spark: SparkSession) -> Iterator[str]:
    """Yield a temporary directory on shared storage for intermediate tables, and delete it on exit."""
    path = make_unique_path(spark, "area")
    token = _WORKING_AREA.set(path)
    try:
        yield path
    finally:
        _WORKING_AREA.reset(token)
        hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to an intermediate table on shared storage and read it back.

    This truncates lineage and survives executor loss. Unlike ``checkpoint()``, it also gives the optimizer
    accurate size statistics and allows column pruning downstream.
    """
    return _stored(rows, make_unique_path(rows.sparkSession, "working"))


def materialize_with_cleanup(
    spark: SparkSession, steps: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``steps`` and delete the intermediate tables it created."""
    path = make_unique_path(spark, "working")
    with working_area(spark):
        return _stored(steps(), path)


def _stored(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` while the block writes them to multiple sinks, and unpersist them on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
