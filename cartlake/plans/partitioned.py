"""Date-partitioned lake tables in which each job overwrites only its own partitions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit

from cartlake.functions.time import utc_date
from cartlake.items.fact import item_fact_snapshots
from cartlake.sources import files
from cartlake.sources.datasets import EVENTS
from cartlake.sources.erased import exclude_erased_visitors
from cartlake.sources.lake import read_lake, replace_partitions, write_lake
from cartlake.sources.rewrites import require_no_pending_rewrite

_LOADED_EVENTS_SCHEMA = """
    timestamp timestamp, visitorid bigint, event string, itemid bigint, transactionid bigint,
    event_date date, load_id string
"""
_LOADS_DIR = "_loads"
_OUTDATED = "_OUTDATED"


def load_events(raw_events: DataFrame, table_path: str, load_id: str) -> None:
    """Load a batch of raw events into a table partitioned by ``event_date``.

    Each load overwrites only its own ``part`` subpartition, so late-arriving rows are added without
    rewriting the whole date. Retrying an interrupted load overwrites only that load's output. A
    completed load is skipped, since compaction may have merged its subpartitions with others.
    """
    spark = raw_events.sparkSession
    marker = files.join(table_path, _LOADS_DIR, files.validate_label(load_id))
    if files.exists(spark, f"{marker}.done"):
        return
    require_no_pending_rewrite(spark, table_path)
    events = exclude_erased_visitors(
        EVENTS.to_lake(raw_events.select(*EVENTS.fields)), table_path
    )
    load_id_col = lit(load_id)
    load_cols = {
        "event_date": utc_date("timestamp"),
        "load_id": load_id_col,
        "part": load_id_col,
    }
    files.touch(spark, f"{marker}.started")
    replace_partitions(events.withColumns(load_cols), table_path, "event_date", "part")
    files.touch(spark, f"{marker}.done")


def require_complete_loads(spark: SparkSession, table_path: str) -> None:
    """Raise if the table has an incomplete load, which must be rerun before any rewrite."""
    started, done = (
        files.join(table_path, _LOADS_DIR, f"*.{step}") for step in ("started", "done")
    )
    if files.count_matches(spark, started) > files.count_matches(spark, done):
        raise RuntimeError(f"a load of {table_path} was stopped; run it again first")


def read_loaded_events(spark: SparkSession, table_path: str) -> DataFrame:
    """Read the table written by :func:`load_events`. Undated events have a null ``event_date``."""
    return read_lake(spark, table_path, _LOADED_EVENTS_SCHEMA).drop("part")


def summarise_loads(loaded_events: DataFrame) -> DataFrame:
    """Count the rows, distinct visitors and distinct loads for each ``event_date``."""
    return loaded_events.groupBy("event_date").agg(
        count("*").alias("event_rows"),
        count_distinct("visitorid").alias("visitors"),
        count_distinct("load_id").cast("int").alias("loads"),
    )


def write_snapshots(
    cats: DataFrame,
    events: DataFrame,
    props: DataFrame,
    snapshot_dates: Sequence[date],
    table_path: str,
    count_type: str = "int",
) -> DataFrame:
    """Write item fact snapshots to a table partitioned by ``snapshot_date``.

    Only the partitions for the given dates are overwritten. Returns the whole table.
    """
    spark = events.sparkSession
    snapshots = item_fact_snapshots(cats, events, props, snapshot_dates, count_type)
    partition_paths = [
        files.join(table_path, f"snapshot_date={day}") for day in snapshot_dates
    ]
    for path in partition_paths:
        files.touch(spark, files.join(path, _OUTDATED))
    replace_partitions(snapshots, table_path, "snapshot_date")
    # A snapshot that is now empty did not overwrite its partition, so its marker is still there.
    for path in partition_paths:
        if files.exists(spark, files.join(path, _OUTDATED)):
            write_lake(snapshots.drop("snapshot_date").limit(0), path)
    return read_lake(spark, table_path, snapshots.schema).select(snapshots.columns)
