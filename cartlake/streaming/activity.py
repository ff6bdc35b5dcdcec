"""Streaming event counts by hour and by category."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    sequence,
    timestamp_seconds,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from cartlake.functions.events import COUNTS, count_events, is_counted_event, sum_counts
from cartlake.functions.nulls import all_not_null
from cartlake.functions.time import DAY, HOUR, period_number
from cartlake.items.properties import CATEGORY, get_current_categories
from cartlake.sources.datasets import EVENTS
from cartlake.sources.scratch import materialize
from cartlake.sources.versioned import Version, VersionedTables
from cartlake.streaming.lateness import MAX_DAYS_LATE, is_on_time, filter_on_time_events
from cartlake.streaming.run import Progress, append_to_table, commit_each_batch

SLIDE_SECONDS = 6 * HOUR
SLIDES_PER_WINDOW = DAY // SLIDE_SECONDS

_WINDOWS_SCHEMA = """
    window_start timestamp, categoryid bigint, views bigint, added_to_cart bigint, purchased bigint
"""


def build_hourly_session(spark: SparkSession) -> SparkSession:
    """Create a dedicated session for opening the input stream of :func:`hourly_activity`.

    It uses few shuffle partitions: the job's state is one row per hour at any scale, and each
    partition adds a checkpoint file to every micro-batch.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 4)
    return session


def hourly_activity(
    raw_events: DataFrame,
    quarantine_path: str,
    output: str,
    progress: Progress,
    max_days_late: int = MAX_DAYS_LATE,
) -> list[StreamingQuery]:
    """Maintain a table of hourly event counts and quarantine rows that are not on time.

    Quarantined rows are stored raw so that bad timestamps can be investigated. No watermark is used
    because it would drop a day that arrives out of order; state is limited to one row per hour.
    """
    hourly = (
        filter_on_time_events(raw_events, max_days_late)
        .groupBy(window("timestamp", "1 hour"))
        .agg(count("*").alias("event_rows"), *count_events())
        .select(col("window.start").alias("hour_start"), "event_rows", *COUNTS)
    )

    # Each micro-batch contains the full totals for the hours it updated. Totals never decrease, so
    # taking the max of the existing and new values is an upsert.
    def upsert(updates: DataFrame, old: Version, new: Version) -> None:
        combined = old.read("hours", updates.schema).unionByName(updates)
        totals = [F.max(name).alias(name) for name in ["event_rows", *COUNTS]]
        new.replace(hours=combined.groupBy("hour_start").agg(*totals))

    quarantined = raw_events.filter(~is_on_time(max_days_late))
    return [
        commit_each_batch(
            hourly, upsert, output, progress.part("hours"), output_mode="update"
        ),
        append_to_table(quarantined, quarantine_path, progress.part("set_aside")),
    ]


def read_hourly_activity(spark: SparkSession, output: str) -> DataFrame:
    """Read the table maintained by :func:`hourly_activity`."""
    return VersionedTables(spark, output).current().read("hours")


def category_activity(
    raw_events: DataFrame, props: DataFrame, output: str, progress: Progress
) -> StreamingQuery:
    """Maintain per-category event counts over one-day windows that slide every six hours.

    Item categories are snapshotted from ``props`` when the stream starts. The output table is the
    only state, so late events are always counted. It is partitioned by window start day, and each
    micro-batch rewrites only the affected partitions.
    """
    categories = materialize(get_current_categories(props), "item-categories")

    def merge(batch: DataFrame, old: Version, new: Version) -> None:
        earliest_start = timestamp_seconds(
            unix_seconds("timestamp") + SLIDE_SECONDS - DAY
        )
        day_bounds = array(
            period_number(earliest_start, DAY), period_number("timestamp", DAY)
        )
        affected_days = [
            day for (day,) in batch.select(explode(day_bounds)).distinct().collect()
        ]
        existing = old.read_days("windows", _WINDOWS_SCHEMA, affected_days)
        combined = existing.unionByName(_window_counts(batch, categories))
        windows = combined.groupBy("window_start", CATEGORY).agg(*sum_counts())
        windows_with_day = windows.withColumn("day", period_number("window_start", DAY))
        new.replace_days("windows", windows_with_day, affected_days)

    events = EVENTS.to_lake(raw_events).filter(
        is_counted_event() & all_not_null("timestamp")
    )
    return commit_each_batch(
        events.select("timestamp", "event", "itemid"), merge, output, progress
    )


def read_category_activity(spark: SparkSession, output: str) -> DataFrame:
    """Read the table maintained by :func:`category_activity`."""
    return (
        VersionedTables(spark, output).current().read_days("windows", _WINDOWS_SCHEMA)
    )


def _window_counts(events: DataFrame, categories: DataFrame) -> DataFrame:
    """Return partial counts by window and category, pre-aggregating items to avoid join skew."""
    grouped = events.groupBy(
        "itemid", period_number("timestamp", SLIDE_SECONDS).alias("slide")
    )
    start_slides = sequence(col("slide") - (SLIDES_PER_WINDOW - 1), "slide")
    return (
        grouped.agg(*count_events())
        .join(categories, "itemid", "left")
        .withColumn("slide", explode(start_slides))
        .select(
            timestamp_seconds(col("slide") * SLIDE_SECONDS).alias("window_start"),
            CATEGORY,
            *COUNTS,
        )
    )
