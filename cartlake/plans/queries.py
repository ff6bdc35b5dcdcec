"""Named jobs that load a folder of exports into a lake or warehouse and return the stored data.

Jobs write under ``output``, which defaults to the session's scratch space. When rerun on the same
output, loads and merges add only the missing delivery dates. The default dates suit exports from
early 2024.
"""

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cartlake.plans import erasure, partitioned, refresh, retention
from cartlake.plans.stages import ITEM_FILES
from cartlake.quality.profile import null_counts
from cartlake.quality.publication import compare_published
from cartlake.sources.exports import Exports
from cartlake.sources.files import join
from cartlake.sources.lake import ITEMS, LAKE_TABLES, lake_paths, read_lake, write_lake
from cartlake.sources.scratch import scratch_path, scratch_warehouse
from cartlake.visitors.fact import visitor_fact

RUN_DATES = (date(2024, 5, 4), date(2024, 5, 5), date(2024, 5, 6))
MONTH_ENDS = (
    date(2024, 1, 31),
    date(2024, 2, 29),
    date(2024, 3, 31),
    date(2024, 4, 30),
)
RUN_DATES_WITH_RETRY = ()
EXPIRY_DAYS = (date(2024, 4, 22), date(2024, 5, 6), date(2024, 5, 6))


def build_items(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files: int | None = ITEM_FILES,
    count_type: str = "int",
) -> DataFrame:
    """Load the exports into a lake and build the item fact from its tables."""
    lake_root = output or scratch_path(spark, "lake")
    read_raw = Exports(spark, folder).raw
    paths = refresh.rebuild_lake(spark, read_raw, lake_root, None, count_type, files)
    return read_lake(spark, paths[ITEMS])


def item_fact_snapshots(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    snapshot_dates: Sequence[date] = MONTH_ENDS,
    count_type: str = "int",
) -> DataFrame:
    """Backfill point-in-time snapshots of the item fact, for analysis without look-ahead bias."""
    exports = Exports(spark, folder)
    output = output or scratch_path(spark, "item-snapshots")
    return partitioned.write_snapshots(
        exports.cats, exports.events, exports.props, snapshot_dates, output, count_type
    )


def erase_visitors(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_day: date = RUN_DATES[-1],
    count_type: str = "int",
) -> DataFrame:
    """Build a lake with a visitor table, then apply the erasure requests made up to ``run_day``."""
    exports = Exports(spark, folder)
    lake_root = output or scratch_path(spark, "lake")
    paths = refresh.rebuild_lake(spark, exports.raw, lake_root, count_type=count_type)
    write_lake(
        visitor_fact(read_lake(spark, paths["events"])),
        join(lake_root, erasure.VISITORS),
    )
    return erasure.erase_visitors(
        exports.erasure_requests, lake_root, run_day, count_type
    )


def expire_old_events(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    run_days: Sequence[date] = EXPIRY_DAYS,
    age_days: int = retention.RETENTION_DAYS,
) -> DataFrame:
    """Load and expire events for each run day, then return the lifetime counts per item.

    Runs on the last day load all deliveries; earlier runs load only those received by their day.
    """
    events = Exports(spark, folder).events
    root = output or scratch_path(spark, "recent-events")
    for run_day in run_days:
        is_delivered = events["delivered"] <= (
            run_day if run_day < max(run_days) else date.max
        )
        retention.load_deliveries(events.filter(is_delivered), root)
        retention.expire_events(spark, root, run_day, age_days)
    return retention.lifetime_counts(spark, root)
