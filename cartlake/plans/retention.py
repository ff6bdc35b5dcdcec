"""Event retention: keep recent deliveries and roll up older ones into per-item totals.

Events are partitioned by delivery date, and each commit lists the table's active partitions. Expiry
reads only the expiring partitions and removes them from that list in the same commit that updates
the totals. Retained partitions are never rewritten, and every event is counted exactly once.

Files in expired partitions are no longer read, but this module does not delete them. Cleanup is
left to the storage operator, who can list them with :func:`expired_folders`.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, unix_date

from cartlake.functions.events import COUNTS, count_events, sum_counts
from cartlake.operators.copies import union_all
from cartlake.sources import files
from cartlake.sources.erased import exclude_erased_visitors
from cartlake.sources.lake import read_lake, write_lake
from cartlake.sources.versioned import Version, VersionedTables

RETENTION_DAYS = 90

_EVENTS_SCHEMA = """
    timestamp timestamp, visitorid bigint, event string, itemid bigint, transactionid bigint,
    delivered date
"""
_TOTALS_SCHEMA = ", ".join(
    f"{name} bigint" for name in ("itemid", "expired_rows", *COUNTS)
)


def load_deliveries(events: DataFrame, root: str) -> None:
    """Load events for each ``delivered`` date that has not already been loaded or expired.

    A date is treated as complete once loaded, so loading it again is a no-op.
    """
    tables = VersionedTables(events.sparkSession, root)
    current = tables.current()
    dated = events.withColumn("day", unix_date("delivered"))
    # Safe to collect: there is at most one row per calendar day.
    days = {day for (day,) in dated.select("day").distinct().collect()}
    if None in days:
        raise ValueError("every event needs the day on which it was delivered")
    days -= {*current.days("events"), *_expired_days(current)}
    if not days:
        return
    new_events = exclude_erased_visitors(
        dated.filter(col("day").isin(*days)), files.join(root, "events")
    )
    with tables.commit(f"load-{current.number}") as (_, new):
        new.replace_days("events", new_events, days)


def expire_events(
    spark: SparkSession, root: str, run_day: date, age_days: int = RETENTION_DAYS
) -> None:
    """Roll up events delivered at least ``age_days`` before ``run_day`` into per-item totals.

    Expiry is based on delivery date, not event time. It is idempotent and atomic: a rerun is a
    no-op, and an interrupted run leaves the table unchanged.
    """
    tables = VersionedTables(spark, root)
    current = tables.current()
    cutoff_day = (run_day - date(1970, 1, 1)).days - age_days
    expiring_days = [day for day in current.days("events") if day <= cutoff_day]
    if not expiring_days:
        return
    with tables.commit(f"expiry-{current.number}") as (old, new):
        counts = _read_expired_totals(old).unionByName(
            _count_events_by_item(old, expiring_days, "expired_rows")
        )
        new.drop_days("events", expiring_days)
        new.notes["expired_days"] = sorted([*_expired_days(old), *expiring_days])
        new.notes["totals_side"] = 1 - old.notes.get("totals_side", 1)
        totals = counts.groupBy("itemid").agg(*sum_counts(["expired_rows", *COUNTS]))
        write_lake(totals, _expired_totals_path(new))


def lifetime_counts(spark: SparkSession, root: str) -> DataFrame:
    """Return ``kept_rows``, ``expired_rows`` and lifetime event counts per item, including null."""
    current = VersionedTables(spark, root).current()
    counts = union_all(
        [
            _count_events_by_item(current, current.days("events"), "kept_rows"),
            _read_expired_totals(current),
        ]
    )
    return counts.groupBy("itemid").agg(
        *sum_counts(["kept_rows", "expired_rows", *COUNTS])
    )


def expired_folders(spark: SparkSession, root: str) -> list[str]:
    """Return the paths of all expired partitions, oldest first. They are safe to delete."""
    current = VersionedTables(spark, root).current()
    return [current.day_path("events", day) for day in _expired_days(current)]


def _expired_days(version: Version) -> list[int]:
    return version.notes.get("expired_days", [])


def _count_events_by_item(
    version: Version, days: Iterable[int], count_col: str
) -> DataFrame:
    events = version.read_days("events", _EVENTS_SCHEMA, days)
    return events.groupBy("itemid").agg(count("*").alias(count_col), *count_events())


def _read_expired_totals(version: Version) -> DataFrame:
    if "totals_side" not in version.notes:
        return _count_events_by_item(version, [], "expired_rows")
    return read_lake(version.spark, _expired_totals_path(version), _TOTALS_SCHEMA)


def _expired_totals_path(version: Version) -> str:
    return files.join(
        version.root, "expired_totals", f"side={version.notes['totals_side']}"
    )
