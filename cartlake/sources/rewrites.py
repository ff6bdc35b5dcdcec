"""In-place table rewrites that lose no data if the job is interrupted.

The new rows are staged next to the table and copied into it only once they are marked complete.
A job that finds a ``staged`` marker without a matching ``done`` marker first retries the copy.

    _<table>.rewrite/rows          the staged rows
    _<table>.rewrite/<n>.staged    marks staging as complete
    _<table>.rewrite/<n>.done      marks the copy as complete
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from cartlake.sources import files


@dataclass(frozen=True)
class TableRewrite:
    """A resumable table rewrite. ``install`` overwrites the affected data from a staging path."""

    spark: SparkSession
    table_path: str
    install: Callable[[str], object]

    def resume(self) -> None:
        """Finish any interrupted rewrite. Call this before reading the table."""
        if _has_pending_rewrite(self.spark, self.table_path):
            self.install(_rewrite_path(self.spark, self.table_path, "rows"))
            self._mark("done")

    def run(self, write_staging: Callable[[str], object]) -> None:
        """Call ``write_staging`` to write the new rows to the staging path, then install them."""
        staging_path = _rewrite_path(self.spark, self.table_path, "rows")
        write_staging(staging_path)
        self._mark("staged")
        self.resume()
        files.remove(self.spark, staging_path)

    def _mark(self, step: str) -> None:
        index = files.count_matches(
            self.spark, _rewrite_path(self.spark, self.table_path, f"*.{step}")
        )
        files.touch(
            self.spark, _rewrite_path(self.spark, self.table_path, f"{index}.{step}")
        )


def require_no_pending_rewrite(spark: SparkSession, table_path: str) -> None:
    """Raise if the table has a pending rewrite, since resuming it would discard newer writes."""
    if _has_pending_rewrite(spark, table_path):
        raise RuntimeError(
            f"the erasure or compaction of {table_path} was stopped; run it again"
        )


def _has_pending_rewrite(spark: SparkSession, table_path: str) -> bool:
    staged, done = (
        _rewrite_path(spark, table_path, f"*.{step}") for step in ("staged", "done")
    )
    return files.count_matches(spark, staged) > files.count_matches(spark, done)


def _rewrite_path(spark: SparkSession, table_path: str, name: str) -> str:
    return files.join(files.sibling_path(spark, table_path, "_{}.rewrite"), name)
