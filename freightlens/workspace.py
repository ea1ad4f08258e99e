"""Scratch space on storage shared by all executors.

Intermediate results are written under the directory set in ``spark.checkpoint.dir``, so they
survive the loss of the executor that computed them.
"""

import os
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONFIG_KEY = "spark.checkpoint.dir"
LOCAL_SCRATCH_ENV_VAR = "FREIGHTLENS_SCRATCH_DIR"

_SCOPE_PROPERTY = "freightlens.scratch.scope"
_SHUFFLE_CLEANUP_CONFIG_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shuffle_cleanup_lock = threading.Lock()


def get_scratch_root(spark: SparkSession) -> str:
    """Return the shared scratch directory.

    It must be configured on a cluster. In local mode it falls back to
    ``FREIGHTLENS_SCRATCH_DIR``, and then to the session's warehouse directory.
    """
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_CONFIG_KEY, None) or sc.getCheckpointDir()
    if root is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"Set {CHECKPOINT_CONFIG_KEY} to a folder that all executors share"
            )
        root = os.environ.get(LOCAL_SCRATCH_ENV_VAR) or spark.conf.get(
            "spark.sql.warehouse.dir"
        )
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared scratch directory."""
    return f"{get_scratch_root(spark)}/freightlens/{label}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in a block when it exits, even on failure.

    The scope extends to threads that inherit the caller's local properties. Any data needed after
    the block must be written elsewhere.
    """
    sc = spark.sparkContext
    scope_dir = new_scratch_path(spark, "scratch")
    outer_dir = sc.getLocalProperty(_SCOPE_PROPERTY)
    sc.setLocalProperty(_SCOPE_PROPERTY, scope_dir)
    try:
        yield
    finally:
        sc.setLocalProperty(_SCOPE_PROPERTY, outer_dir)
        fs, path = _get_filesystem_and_path(spark, scope_dir)
        fs.delete(path, True)


class ScratchSpace:
    """A dedicated directory of scratch tables, deleted when the application exits."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, "scratch")

    def put(self, name: str, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to a table and read it back. Reusing a name overwrites that table."""
        table_path = f"{self._folder}/{name}"
        rows.write.parquet(table_path, mode="overwrite")
        fs, path = _get_filesystem_and_path(self._spark, self._folder)
        fs.deleteOnExit(path)
        return self._spark.read.schema(rows.schema).parquet(table_path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and read it back.

    Downstream steps avoid recomputation, see the same values on every retry, and are planned with
    the table's actual size rather than an estimate. The table is deleted when the enclosing
    ``scratch_scope`` exits or, outside a scope, when the application does.
    """
    spark = rows.sparkSession
    scope_dir = spark.sparkContext.getLocalProperty(_SCOPE_PROPERTY)
    table_path = (
        f"{scope_dir}/{uuid.uuid4().hex}"
        if scope_dir
        else new_scratch_path(spark, "scratch")
    )
    rows.write.parquet(table_path)
    if not scope_dir:
        fs, path = _get_filesystem_and_path(spark, table_path)
        fs.deleteOnExit(path)
    return spark.read.schema(rows.schema).parquet(table_path)


def materialize_and_release(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and delete the shuffle files as soon as the write completes.

    Spark otherwise keeps shuffle files until their plan happens to be garbage-collected.
    """
    conf = rows.sparkSession.conf
    with _shuffle_cleanup_lock:
        previous_value = conf.get(_SHUFFLE_CLEANUP_CONFIG_KEY)
        conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, "true")
        try:
            return materialize(rows)
        finally:
            conf.set(_SHUFFLE_CLEANUP_CONFIG_KEY, previous_value)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Truncate the lineage of ``rows``, preserving partitioning and sort order."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern, on any file system that Spark can read."""
    fs, path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(path) or ()]


def resolve_uri(spark: SparkSession, location: str) -> str:
    """Resolve a path as Spark does, to a fully qualified URI that is unambiguous on every node."""
    fs, path = _get_filesystem_and_path(spark, location)
    return fs.makeQualified(path).toUri().toASCIIString()


def _get_filesystem_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
