"""The stages of a refresh: ingest, build the item fact, publish.

Each stage reads stored data and overwrites its whole output, so it can be run on its own and safely
rerun. Rows are repartitioned evenly into ``files`` output files. For large tables, pass None
instead: each task then writes its own file, and ingestion needs no shuffle.
"""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count

from cartlake.concurrency import run_concurrently
from cartlake.items.fact import build_counted_item_fact, with_count_type
from cartlake.operators.copies import explode_duplicates
from cartlake.sources.csv import read_csv
from cartlake.sources.datasets import CATS, EVENTS, PROPS, Dataset
from cartlake.sources.erased import exclude_erased_visitors
from cartlake.sources.files import require_disjoint_paths
from cartlake.sources.lake import write_lake
from cartlake.sources.rewrites import require_no_pending_rewrite
from cartlake.sources.scratch import secured_for
from cartlake.sources.versioned import read_tables
from cartlake.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

ITEM_FILES = 24


def ingest_categories(
    spark: SparkSession, source: str, output: str, files: int | None = CATS.files
) -> DataFrame:
    """Overwrite the category tree from the CSVs at ``source``, writing 4 files by default."""
    return ingest(spark, CATS, source, output, files)


def ingest_events(
    spark: SparkSession, source: str, output: str, files: int | None = EVENTS.files
) -> DataFrame:
    """Overwrite the events table from the CSVs at ``source``, writing 24 files by default."""
    return ingest(spark, EVENTS, source, output, files)


def ingest_properties(
    spark: SparkSession, source: str, output: str, files: int | None = PROPS.files
) -> DataFrame:
    """Overwrite the property history from the CSVs at ``source``, writing 24 files by default."""
    return ingest(spark, PROPS, source, output, files)


def ingest(
    spark: SparkSession, dataset: Dataset, source: str, output: str, files: int | None
) -> DataFrame:
    """Overwrite a lake table from the CSVs in a folder or glob, and return the stored table."""
    require_disjoint_paths(spark, output, [source])
    return write_dataset(read_csv(spark, source, dataset), dataset, output, files)


def write_dataset(
    raw_df: DataFrame, dataset: Dataset, output: str, files: int | None = None
) -> DataFrame:
    """Overwrite a lake table with parsed source rows, excluding erased visitors.

    All input is read before the overwrite starts, so a corrupt delivery leaves the table intact.
    """
    require_no_pending_rewrite(raw_df.sparkSession, output)
    logger.info("storing %s in %s", dataset.name, output)
    df = exclude_erased_visitors(
        dataset.to_lake(raw_df.select(*dataset.fields)), output
    )
    with secured_for(df, output) as staged_df:
        return write_lake(staged_df, output, files)


def build_items(
    spark: SparkSession,
    cats_path: str,
    events_path: str,
    props_path: str,
    output: str,
    files: int | None = ITEM_FILES,
    count_type: str = "int",
) -> DataFrame:
    """Rebuild the item fact from the other three lake tables.

    The new fact is fully computed before the overwrite starts, so an unreadable input or a count
    overflow leaves the existing table intact.
    """
    input_paths = [cats_path, events_path, props_path]
    require_disjoint_paths(spark, output, input_paths)
    logger.info("building the item fact in %s", output)
    counted_fact = with_count_type(
        build_counted_item_fact(*read_tables(spark, input_paths)), count_type
    )
    with secured_for(counted_fact, output) as staged_df:
        return write_lake(explode_duplicates(staged_df, files), output)


def publish(
    spark: SparkSession,
    paths: Mapping[str, str],
    warehouse: Warehouse,
    row_counts: Mapping[str, Observation] | None = None,
) -> None:
    """Copy lake tables unchanged into the warehouse; ``paths`` maps table names to lake paths.

    All inputs are opened before the first write, so a missing one leaves the warehouse unchanged.
    Publishing is not atomic across tables, so rerun it after a failure. Each observation in
    ``row_counts`` records the number of rows written to its table as the ``rows`` metric.
    """
    if warehouse.location:
        for name in paths:
            require_disjoint_paths(spark, warehouse.table_path(name), paths.values())
    tables = dict(zip(paths, read_tables(spark, paths.values())))
    for name, observation in (row_counts or {}).items():
        tables[name] = tables[name].observe(observation, count("*").alias("rows"))
    logger.info("publishing %s to %s", ", ".join(tables), warehouse.dataset)
    warehouse.create_dataset(spark)
    run_concurrently(
        spark, [partial(warehouse.write, df, name) for name, df in tables.items()]
    )
