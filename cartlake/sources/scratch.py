"""Intermediate tables that survive executor loss.

They are written to the shared folder set by ``spark.checkpoint.dir``, in one subfolder per
application. Tables from :func:`materialize` are deleted when the application exits. Tables from
trial runs and killed applications are not cleaned up, so set a retention policy on that folder.
"""

import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from cartlake.sources import files
from cartlake.sources.buckets import read_buckets, write_buckets
from cartlake.sources.lake import read_lake
from cartlake.sources.warehouse import DEFAULT_DATASET, Warehouse

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, and set it on the SparkContext if none is set there.

    It must be configured except in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="cartlake-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path under the checkpoint directory."""
    app_dir = f"cartlake-{spark.sparkContext.applicationId}"
    return files.join(get_checkpoint_dir(spark), app_dir, f"{label}-{uuid.uuid4().hex}")


def scratch_warehouse(spark: SparkSession) -> Warehouse:
    """Return a new dataset in scratch space, for trial runs that must not overwrite real tables."""
    dataset = f"{DEFAULT_DATASET}_{uuid.uuid4().hex}"
    return Warehouse(dataset, location=scratch_path(spark, "warehouse"))


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write the rows to scratch space and return a DataFrame that reads them back.

    Like ``checkpoint()``, this truncates lineage and avoids recomputation, but it also gives the
    optimizer accurate size statistics. A checkpoint inherits its plan's size estimate, which is
    squared by every self-join in a loop.
    """
    return _write_and_read_back(rows, scratch_path(rows.sparkSession, label))


@contextmanager
def materialized(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the files when the ``with`` block completes."""
    path = scratch_path(rows.sparkSession, label)
    yield _write_and_read_back(rows, path)
    files.remove(rows.sparkSession, path)


@contextmanager
def bucketed(
    rows: DataFrame, label: str, key: str, buckets: int
) -> Iterator[DataFrame]:
    """Like :func:`materialized`, but bucketed so queries grouping by ``key`` share one shuffle."""
    spark = rows.sparkSession
    path = scratch_path(rows.sparkSession, label)
    write_buckets(spark, rows.repartition(buckets, key).write, path, key, buckets)
    files.remove_at_exit(spark, path)
    yield read_buckets(spark, path, rows.schema, key, buckets)
    files.remove(spark, path)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, clean up each query's shuffle files as soon as the query finishes.

    Otherwise they accumulate until garbage collection happens to find them unused.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


@contextmanager
def secured_for(rows: DataFrame, table_path: str) -> Iterator[DataFrame]:
    """Yield the rows that will overwrite a table, materializing them first if the table exists.

    Spark clears a table before computing its replacement, so an unreadable input or an overflow
    would otherwise leave it empty. The staged files are deleted when the block completes.
    """
    spark = rows.sparkSession
    if not files.exists(spark, files.join(table_path, "*")):
        yield rows
        return
    path = scratch_path(spark, "replacement")
    yield _write_and_read_back(rows, path)
    files.remove(spark, path)


class IterativeMaterializer:
    """Materializes results in a loop where each iteration depends only on the previous one."""

    def __init__(self, label: str):
        self._label, self._last_path = label, None

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize this iteration and delete the previous one, invalidating its DataFrame."""
        path = scratch_path(rows.sparkSession, self._label)
        materialized_df = _write_and_read_back(rows, path)
        if self._last_path:
            files.remove(rows.sparkSession, self._last_path)
        self._last_path = path
        return materialized_df


def _write_and_read_back(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path, mode="errorifexists")
    files.remove_at_exit(rows.sparkSession, path)
    return read_lake(rows.sparkSession, path, rows.schema)
