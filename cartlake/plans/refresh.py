"""Full refresh: rebuild the lake, the item fact and the warehouse from all source data.

Rereading all data picks up late-arriving rows and makes reruns idempotent.
Ingestion writes one lake file per input split, so it needs no shuffle.
"""

import uuid
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, lit

from cartlake.concurrency import run_concurrently
from cartlake.functions.events import sum_counts
from cartlake.operators.copies import union_all
from cartlake.plans.stages import build_items, publish, write_dataset
from cartlake.sources import files
from cartlake.sources.csv import read_csv
from cartlake.sources.datasets import DATASETS, Dataset
from cartlake.sources.lake import ITEMS, lake_paths, read_lake, write_lake
from cartlake.sources.warehouse import Warehouse

RawReader = Callable[[Dataset], DataFrame]

# Formats that Spark writes natively in a single pass. Connectors may not report observed metrics.
OBSERVED_FORMATS = ("parquet", "orc")


class DailyRefreshError(RuntimeError):
    """One or more daily refresh runs failed; ``errors`` maps each failed date to its exception."""

    def __init__(self, errors: dict[date, Exception]):
        super().__init__(f"the refresh failed on {', '.join(map(str, errors))}")
        self.errors = errors


def full_refresh(
    spark: SparkSession,
    source_root: str,
    lake_root: str,
    warehouse: Warehouse,
    run_id: str | None = None,
    count_type: str = "int",
) -> DataFrame:
    """Run :func:`refresh` on the source's ``cats``, ``events`` and ``props`` CSV folders."""
    sources = {name: files.join(source_root, name, "*") for name in DATASETS}
    for table_path in lake_paths(lake_root).values():
        files.require_disjoint_paths(spark, table_path, sources.values())

    def read_raw(dataset: Dataset) -> DataFrame:
        return read_csv(spark, sources[dataset.name], dataset)

    return refresh(spark, read_raw, lake_root, warehouse, run_id, count_type)


def refresh(
    spark: SparkSession,
    read_raw: RawReader,
    lake_root: str,
    warehouse: Warehouse,
    run_id: str | None = None,
    count_type: str = "int",
    row_counts: Mapping[str, Observation] | None = None,
) -> DataFrame:
    """Rebuild the lake, publish its four tables, and return the published item fact.

    If a stage fails, its error propagates and later stages do not run. To resume from that stage,
    call again with the same ``run_id``. All four tables are then republished, so the warehouse is
    not left with tables from different runs. See :func:`publish` for ``row_counts``.
    """
    paths = rebuild_lake(spark, read_raw, lake_root, run_id, count_type)
    publish(spark, paths, warehouse, row_counts)
    return warehouse.read(spark, ITEMS)


def rebuild_lake(
    spark: SparkSession,
    read_raw: RawReader,
    lake_root: str,
    run_id: str | None = None,
    count_type: str = "int",
    num_item_files: int | None = None,
) -> dict[str, str]:
    """Ingest the three datasets concurrently, build the item fact, and return the four table paths.

    Each completed table gets a marker file with the run ID and is skipped if that run is retried.
    The marker is stored in the table's directory, so overwriting the table also removes it.
    """
    paths = lake_paths(lake_root)
    marker_name = f"_REFRESH_{files.validate_label(run_id or uuid.uuid4().hex)}"
    markers = {table: files.join(path, marker_name) for table, path in paths.items()}

    def ingest(dataset: Dataset) -> int:
        marker = markers[dataset.name]
        if files.modified_at(spark, marker) is None:
            write_dataset(read_raw(dataset), dataset, paths[dataset.name])
            files.touch(spark, marker)
        return files.modified_at(spark, marker)

    ingested_at = run_concurrently(
        spark, [partial(ingest, dataset) for dataset in DATASETS.values()]
    )
    built_at = files.modified_at(spark, markers[ITEMS])
    if built_at is None or built_at < max(ingested_at):
        build_items(spark, *paths.values(), num_item_files, count_type)
        files.touch(spark, markers[ITEMS])
    return paths


def daily_refresh(
    spark: SparkSession,
    read_raw: RawReader,
    run_dates: Sequence[date],
    lake_root: str,
    warehouse: Warehouse,
    count_type: str = "int",
) -> DataFrame:
    """Run one refresh per date on the rows ``delivered`` by then, and log the published totals.

    Returns these runs' entries from the lake's ``refresh_log`` table. A failed run does not block
    later runs; all failures are raised together as :class:`DailyRefreshError` at the end.
    """
    log_path = files.join(lake_root, "refresh_log")
    observed_tables = (
        ("events", "props") if warehouse.format in OBSERVED_FORMATS else ()
    )
    errors = {}
    for run_date in sorted(run_dates):
        try:
            read_as_of = delivered_by(read_raw, run_date)
            row_counts = {table: Observation() for table in observed_tables}
            refresh(
                spark, read_as_of, lake_root, warehouse, None, count_type, row_counts
            )
            partition_path = files.join(log_path, f"run_date={run_date}")
            write_lake(_published_totals(spark, warehouse, row_counts), partition_path)
        except Exception as error:
            errors[run_date] = error
    if errors:
        raise DailyRefreshError(errors) from next(iter(errors.values()))
    log = read_lake(spark, log_path)
    return log.select(
        col("run_date").cast("date"), *log.drop("run_date").columns
    ).filter(col("run_date").isin(*run_dates))


def delivered_by(read_raw: RawReader, as_of_date: date) -> RawReader:
    """Return a reader for the source as of a date. Datasets lacking ``delivered`` are unfiltered."""

    def read_as_of(dataset: Dataset) -> DataFrame:
        df = read_raw(dataset)
        return (
            df.filter(col("delivered") <= as_of_date)
            if "delivered" in df.columns
            else df
        )

    return read_as_of


def _published_totals(
    spark: SparkSession, warehouse: Warehouse, row_counts: Mapping[str, Observation]
) -> DataFrame:
    """Compute the refresh log metrics, using any observed row counts to avoid rereading tables."""
    one = lit(1)

    def get_partial_counts(table: str, count_col: str) -> DataFrame:
        if table not in row_counts:
            return warehouse.read(spark, table).select(one.alias(count_col))
        rows_written = lit(row_counts[table].get["rows"])
        return spark.range(1, numPartitions=1).select(rows_written.alias(count_col))

    partial_counts = union_all(
        [
            get_partial_counts("events", "event_rows"),
            get_partial_counts("props", "prop_rows"),
            warehouse.read(spark, ITEMS).select(
                one.alias("fact_rows"), col("views").alias("total_views")
            ),
        ]
    )
    return partial_counts.agg(*sum_counts(partial_counts.columns))
