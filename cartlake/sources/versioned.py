"""Versioned tables with atomic batch commits, so readers never see a partial write.

Plain Parquet has no transactions, and a merge cannot overwrite the table it reads. Each batch
therefore writes alongside the current tables, then creates a single commit marker that atomically
publishes its writes and records the batch as applied. An uncommitted batch has no visible effect,
and the next batch overwrites its leftover files. Concurrent writers are not supported.

    <root>/_commits/<version>=<batch id>    commit markers
    <root>/_notes/<even|odd>                metadata carried over to the next version
    <root>/<table>/<even|odd>/              snapshot table: current and previous versions
    <root>/<table>/version=<n>/             append-only table: rows added by each version
    <root>/<table>/day=<n>/side=<0|1>/      day-partitioned table: last two versions of each day
"""

import logging
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cartlake.concurrency import run_concurrently
from cartlake.sources import files
from cartlake.sources.buckets import read_buckets, write_buckets
from cartlake.sources.lake import Schema, read_lake, replace_partitions, write_lake

logger = logging.getLogger(__name__)

TableTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Version:
    """The state of the tables after a batch. Version 0 is the state before the first batch.

    ``notes`` holds small metadata values, committed with the tables and passed to the next version.
    """

    spark: SparkSession
    root: str
    number: int
    notes: dict = field(default_factory=dict)

    def read(self, table: str, schema: Schema | None = None) -> DataFrame:
        """Read a snapshot table. The DataFrame is valid until version ``number + 2`` is written.

        Before the first batch, returns an empty DataFrame if given a schema and raises otherwise.
        """
        return self._scan(self.path(table), schema or self.notes.get(f"{table}.schema"))

    def read_appended(self, table: str, schema: Schema | None = None) -> DataFrame:
        """Read all rows appended to a table up to and including this version."""
        df = self._scan(files.join(self.root, table), schema)
        # A table with no files has no partition column.
        if "version" not in df.columns:
            return df
        return df.filter(col("version") <= self.number).drop("version")

    def read_days(
        self,
        table: str,
        schema: Schema | None = None,
        days: Iterable[int] | None = None,
    ) -> DataFrame:
        """Read a day-partitioned table, optionally pruned to the given days."""
        sides = self.notes.get(f"{table}.sides", {})
        day_keys = sides if days is None else sides.keys() & map(str, days)
        paths = [
            files.join(self.day_path(table, day), f"side={sides[day]}")
            for day in day_keys
        ]
        schema = schema or self.notes.get(f"{table}.schema")
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            *paths
        )

    def days(self, table: str) -> list[int]:
        """Return the sorted days of a day-partitioned table."""
        return sorted(map(int, self.notes.get(f"{table}.sides", {})))

    def replace(self, **tables: DataFrame) -> list[DataFrame]:
        """Write this version of the named tables concurrently and read each one back."""
        writes = [
            partial(write_lake, df, self.path(table)) for table, df in tables.items()
        ]
        return run_concurrently(self.spark, writes)

    def replace_keys(
        self,
        table: str,
        updates: DataFrame,
        key: str,
        merge: TableTransform,
        **overrides: Column,
    ) -> tuple[DataFrame, DataFrame]:
        """Write this version of a table by upserting the keys present in ``updates``.

        ``merge`` receives the existing and incoming rows for those keys, flagged by ``is_new``, and
        returns their replacement rows. All other rows get the ``overrides`` columns and are never
        shuffled, because the table is bucketed by key. The first batch's shuffle partition count
        sets the bucket count. Returns DataFrames of the written table and of the incoming keys.
        """
        shuffle_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        buckets = self.notes.setdefault("buckets", shuffle_partitions)
        existing = updates.limit(0)
        if self.number > 1:
            previous = Version(self.spark, self.root, self.number - 1)
            existing = read_buckets(
                self.spark, previous.path(table), updates.schema, key, buckets
            )
            updates = write_lake(updates, self.path(f"_{table}_arrived"))
        keys = updates.select(key)
        affected = existing.join(keys.hint("merge"), key, "semi").withColumn(
            "is_new", lit(False)
        )
        affected = affected.unionByName(updates.withColumn("is_new", lit(True)))
        unaffected = existing.join(keys.hint("merge"), key, "anti").withColumns(
            overrides
        )
        merged = unaffected.unionByName(merge(affected.repartition(buckets, key)))
        write_buckets(self.spark, merged.write, self.path(table), key, buckets)
        # Empty buckets produce no files, so an empty table's schema could not be inferred.
        self.notes[f"{table}.schema"] = merged.schema.toNullable().toDDL()
        return (
            read_buckets(self.spark, self.path(table), merged.schema, key, buckets),
            keys,
        )

    def replace_days(self, table: str, df: DataFrame, days: Iterable[int]) -> None:
        """Overwrite the given day partitions. Each must appear in the ``day`` column of ``df``."""
        sides = self.notes.setdefault(f"{table}.sides", {})
        sides |= {day: 1 - sides.get(day, 1) for day in map(str, days)}
        side = col("day").isin([int(day) for day in sides if sides[day]]).cast("int")
        output_df = df.withColumn("side", side)
        replace_partitions(output_df, files.join(self.root, table), "day", "side")
        self.notes[f"{table}.schema"] = df.drop("day").schema.toNullable().toDDL()

    def drop_days(self, table: str, days: Iterable[int]) -> None:
        """Drop day partitions from the metadata. Their files remain but are no longer read."""
        for day in days:
            del self.notes[f"{table}.sides"][str(day)]

    def append(self, table: str, df: DataFrame) -> None:
        """Write the rows that this version appends to a table."""
        df.write.parquet(self.added_path(table), mode="overwrite")

    def path(self, table: str) -> str:
        """Return the path of this version of a snapshot table."""
        return files.join(self.root, table, "odd" if self.number % 2 else "even")

    def day_path(self, table: str, day: int | str) -> str:
        """Return the path that holds the versions of one day partition."""
        return files.join(self.root, table, f"day={day}")

    def added_path(self, table: str) -> str:
        """Return the path of the partition that this version appends to a table."""
        return files.join(self.root, table, f"version={self.number}")

    def _scan(self, path: str, schema: Schema | None) -> DataFrame:
        if self.number > 0:
            return read_lake(self.spark, path, schema)
        if schema is None:
            raise FileNotFoundError(f"no batch has been committed to {self.root}")
        # The limit lets the optimizer see that the table is empty.
        return self.spark.createDataFrame([], schema).limit(0)


@dataclass(frozen=True)
class VersionedTables:
    """A folder of tables that are versioned and committed together."""

    spark: SparkSession
    root: str

    def current(self) -> Version:
        """Return the latest committed version."""
        num_commits = files.count_matches(self.spark, self._marker("*", "*"))
        version = Version(self.spark, self.root, num_commits)
        if num_commits:
            version.notes.update(files.read_json(self.spark, version.path("_notes")))
        return version

    def applied(self, batch_id: str) -> bool:
        """Return whether a batch with this id has been committed."""
        return files.exists(
            self.spark, self._marker("*", files.validate_label(batch_id))
        )

    @contextmanager
    def commit(self, batch_id: str) -> Iterator[tuple[Version, Version]]:
        """Yield the current version to read and the next to write; commit if the block succeeds.

        The block must write every snapshot table that is read later, even if it is unchanged.
        """
        files.validate_label(batch_id)
        old = self.current()
        new = Version(self.spark, self.root, old.number + 1, deepcopy(old.notes))
        yield old, new
        files.write_json(self.spark, new.path("_notes"), new.notes)
        files.touch(self.spark, self._marker(f"{new.number:010d}", batch_id))
        logger.info("committed %s as version %d of %s", batch_id, new.number, self.root)

    def _marker(self, version: str, batch_id: str) -> str:
        return files.join(self.root, "_commits", f"{version}={batch_id}")


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the current version of ``<root>/<table>``, or plain Parquet if it is not versioned."""
    root, _, table = files.qualify_path(spark, path).rpartition("/")
    if not files.exists(spark, files.join(root, "_commits")):
        return read_lake(spark, path)
    version = VersionedTables(spark, root).current()
    if f"{table}.sides" in version.notes:
        return version.read_days(table)
    is_append_only = files.exists(spark, files.join(path, "version=*"))
    return version.read_appended(table) if is_append_only else version.read(table)


def read_tables(spark: SparkSession, paths: Iterable[str]) -> list[DataFrame]:
    """Read several tables with :func:`read_table`, listing and opening them concurrently."""
    return run_concurrently(spark, [partial(read_table, spark, path) for path in paths])
