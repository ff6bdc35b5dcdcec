"""Helpers for building small test tables and comparing results as multisets of rows."""

import os
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager, suppress
from datetime import UTC, date, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from cartlake.crosscheck import expand_fragments
from cartlake.sources import files
from cartlake.sources.datasets import CATS, EVENTS, PROPS, Dataset

EXPORT_TABLES = (
    "raw_cats",
    "raw_events",
    "raw_props",
    "cat_lines",
    "event_lines",
    "prop_lines",
)
EXPORT_TABLES += ("erasure_requests",)

# Results must not depend on these settings.
NON_DEFAULT_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "America/St_Johns",
    "spark.sql.ansi.enabled": "false",
}

START = datetime(2024, 1, 1)


def day(offset: int) -> date:
    """Return the date ``offset`` days after 2024-01-01."""
    return START.date() + timedelta(days=offset)


def timestamp_at(seconds: float = 0, days: int = 0) -> datetime:
    """Return the naive UTC datetime at an offset from 2024-01-01, matching collected results."""
    return START + timedelta(days=days, seconds=seconds)


def millis(seconds: float = 0, days: int = 0) -> int:
    """Return ``timestamp_at(seconds, days)`` in epoch milliseconds, as used by the source data."""
    return round(timestamp_at(seconds, days).replace(tzinfo=UTC).timestamp() * 1000)


def table(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame from tuples, using Arrow to avoid starting a Python worker."""
    spark_schema = spark.createDataFrame([], schema).schema
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )


def make_cats_df(spark: SparkSession, rows) -> DataFrame:
    """Build the lake category tree from (categoryid, parentid) tuples."""
    return table(spark, CATS.schema, rows)


def make_events_df(spark: SparkSession, rows) -> DataFrame:
    """Build lake events from (milliseconds, visitorid, event, itemid, transactionid) tuples."""
    return EVENTS.to_lake(table(spark, EVENTS.schema, rows))


def make_props_df(spark: SparkSession, rows) -> DataFrame:
    """Build the lake property history from (milliseconds, itemid, property, value) tuples."""
    return PROPS.to_lake(table(spark, PROPS.schema, rows))


def write_csv(path: Path, dataset: Dataset, rows) -> None:
    """Write a CSV file with a header row. Values must not require quoting."""
    path.parent.mkdir(parents=True, exist_ok=True)
    lines = [
        ",".join("" if value is None else str(value) for value in row) for row in rows
    ]
    path.write_text("\n".join([dataset.header, *lines, ""]))


def list_parquet_files(folder: str | Path) -> set[Path]:
    """List Parquet files recursively. Spark never reuses a name, so a rewrite changes the set."""
    return set(Path(folder).rglob("*.parquet"))


def list_shuffle_files() -> set[Path]:
    """List the shuffle files in the active Spark session's local directories."""
    sc = SparkSession.active().sparkContext
    local_dirs = os.environ.get("SPARK_LOCAL_DIRS") or sc.getConf().get(
        "spark.local.dir"
    )
    return {
        path
        for root in local_dirs.split(",")
        for path in Path(root).glob("blockmgr-*/*/*.data")
    }


@contextmanager
def shuffling_under(megabytes: float) -> Iterator[None]:
    """Assert that the enclosed block writes less than ``megabytes`` of shuffle data."""
    existing_files = list_shuffle_files()
    bytes_written = 0
    yield
    for path in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            bytes_written += path.stat().st_size
    assert (
        bytes_written / 1e6 < megabytes
    ), f"{bytes_written / 1e6:.1f} MB were shuffled"


def unregister_tables(spark: SparkSession, dataset: str) -> None:
    """Drop tables from the catalog but keep their files, simulating a new Spark application."""
    for catalog_table in spark.catalog.listTables(dataset):
        spark.sql(f"DROP TABLE {dataset}.{catalog_table.name}")


def inject_commit_failure(committed: bool = False):
    """Return a context manager that fails batches before or after writing their commit marker."""
    original_touch = files.touch

    def fail_commit(spark: SparkSession, path: str) -> None:
        if committed:
            original_touch(spark, path)
        raise OSError("stopped at the commit")

    return patch.object(files, "touch", fail_commit)


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect rows in order, converting timestamps to naive UTC datetimes and lists to tuples."""
    return _arrow_to_tuples(df.toArrow(), times_as=pa.timestamp("us"))


def assert_rows_equal(df: DataFrame, expected) -> None:
    """Assert that ``df`` has exactly the expected rows, ignoring order and float rounding error."""
    _assert_equal_unordered(collect_rows(df), [_to_hashable(row) for row in expected])


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run SQL in DuckDB against the tables in an export folder."""
    with duckdb.connect() as connection:
        for name in EXPORT_TABLES:
            connection.read_parquet(str(Path(folder, f"{name}.parquet"))).create_view(
                name
            )
        return connection.sql(sql).to_arrow_table()


def lake_rows(select_sql: str, folder: str) -> list[tuple]:
    """Return the rows of a DuckDB SELECT over the lake tables derived from an export folder."""
    return _arrow_to_tuples(
        run_sql(expand_fragments(f"WITH $lake {select_sql}"), folder),
        times_as=pa.timestamp("us"),
    )


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that ``df`` has the same columns, types and rows as the DuckDB query result."""
    expected = run_sql(sql, folder)
    assert df.dtypes == [
        (field.name, field.dataType.simpleString())
        for field in from_arrow_schema(expected.schema)
    ]
    # Compare timestamps as integers because a window may start just before datetime.min.
    _assert_equal_unordered(
        _arrow_to_tuples(df.toArrow(), pa.int64()),
        _arrow_to_tuples(expected, pa.int64()),
    )


def _assert_equal_unordered(actual: list[tuple], expected: list[tuple]) -> None:
    unexpected = Counter(actual) - Counter(expected)
    missing = Counter(expected) - Counter(actual)
    assert sorted(unexpected.elements(), key=_non_float_sort_key) == [
        tuple(
            pytest.approx(cell, rel=1e-9) if isinstance(cell, float) else cell
            for cell in row
        )
        for row in sorted(missing.elements(), key=_non_float_sort_key)
    ]


def _arrow_to_tuples(arrow_table: pa.Table, times_as: pa.DataType) -> list[tuple]:
    columns = [
        c.cast(times_as) if pa.types.is_timestamp(c.type) else c
        for c in arrow_table.columns
    ]
    return list(zip(*(map(_to_hashable, column.to_pylist()) for column in columns)))


def _to_hashable(value):
    if isinstance(value, dict):
        return _to_hashable(list(value.values()))
    return tuple(map(_to_hashable, value)) if isinstance(value, list | tuple) else value


def _non_float_sort_key(row: tuple) -> str:
    return repr([value for value in row if not isinstance(value, float)])
