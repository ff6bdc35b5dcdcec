"""Streaming jobs that ingest events into the lake and deduplicate them."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    create_map,
    lit,
    pmod,
    struct,
    try_element_at,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from cartlake.functions.time import DAY, epoch_timestamp, period_number
from cartlake.sources import files
from cartlake.sources.buckets import read_buckets, write_buckets
from cartlake.sources.csv import stream_csv
from cartlake.sources.datasets import EVENTS
from cartlake.sources.erased import exclude_erased_visitors
from cartlake.sources.versioned import Version, VersionedTables
from cartlake.streaming.run import Progress, append_to_table, commit_each_batch

# Approximate maximum size of a lot (a salted slice of a day), based on the day's first batch.
EVENTS_PER_FILE = 2_000_000

# The default bucket count is derived from the size of the first batch.
EVENTS_PER_BUCKET = 250_000
MIN_BUCKETS = 32


def ingest_events(
    spark: SparkSession,
    source: str,
    output: str,
    progress: Progress,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Append each new CSV file at ``source`` to the lake's events table, exactly once."""
    for write_path in (output, progress.path):
        files.require_disjoint_paths(spark, write_path, [source])
    raw_events = stream_csv(spark, source, EVENTS, files_per_batch)
    return append_to_table(
        exclude_erased_visitors(EVENTS.to_lake(raw_events), output), output, progress
    )


def dedupe_events(
    raw_events: DataFrame, output: str, progress: Progress, buckets: int | None = None
) -> StreamingQuery:
    """Append the first occurrence of each event to a table, however late its duplicates arrive.

    Lateness is unbounded, so no watermark applies and ``dropDuplicates`` would keep a second copy
    of all history in its state store. Batches are deduplicated against the output table instead.
    It is partitioned by event date, and each day is salted into one or a few ``lot`` values, which
    are hashed into buckets. A batch is therefore compared only with the days it contains, each
    task reads only a few of those, and stored events are never shuffled.
    """

    def append_new_events(batch: DataFrame, old: Version, new: Version) -> None:
        day_counts = dict(batch.groupBy("day").count().collect())
        default_buckets = max(
            MIN_BUCKETS, sum(day_counts.values()) // EVENTS_PER_BUCKET
        )
        num_buckets = new.notes.setdefault("buckets", buckets or default_buckets)
        # Tables created without the lot column stay bucketed by event hash.
        key = new.notes.setdefault("bucket_key", "hash" if old.number else "lot")
        if key == "lot":
            batch = batch.withColumn("lot", _event_bucket(day_counts, new.notes))
        new_events = _deduplicate_batch(batch, old, day_counts, key).withColumn(
            "bucket", pmod(F.hash(key), num_buckets)
        )
        rebalanced = new_events.hint("rebalance", "day", "bucket").drop("bucket")
        writer = rebalanced.write.partitionBy("day").option(
            "partitionOverwriteMode", "static"
        )
        write_buckets(new.spark, writer, new.added_path("events"), key, num_buckets)

    day = zeroifnull(period_number(epoch_timestamp("timestamp"), DAY)).alias("day")
    events = raw_events.select(
        *EVENTS.fields, F.hash(*EVENTS.fields).alias("hash"), day
    )
    return commit_each_batch(events, append_new_events, output, progress)


def read_distinct_events(spark: SparkSession, output: str) -> DataFrame:
    """Read the table written by :func:`dedupe_events`."""
    stored = (
        VersionedTables(spark, output).current().read_appended("events", EVENTS.schema)
    )
    return stored.select(*EVENTS.fields)


def _event_bucket(day_counts: dict[int, int], metadata: dict) -> Column:
    """Return each event's salted bucket key (``lot``).

    ``metadata`` records the number of salts per day, so duplicates always get the same key.
    """
    default_salts = metadata.setdefault(
        "usual_lots", 1 + max(day_counts.values(), default=0) // EVENTS_PER_FILE
    )
    salts_by_day = metadata.setdefault("lots", {})
    overrides = []
    for day, row_count in day_counts.items():
        num_salts = salts_by_day.setdefault(
            str(day), max(default_salts, 1 + row_count // EVENTS_PER_FILE)
        )
        overrides += (
            [lit(day).cast("long"), lit(num_salts)]
            if num_salts != default_salts
            else []
        )
    day_override = (
        try_element_at(create_map(*overrides), col("day")) if overrides else lit(None)
    )
    return F.hash("day", pmod("hash", coalesce(day_override, lit(default_salts))))


def _deduplicate_batch(
    batch: DataFrame, old: Version, days: Iterable[int], key: str
) -> DataFrame:
    """Return the distinct events in a batch that are not already stored."""
    version_glob, day_glob = (
        ",".join(map(str, values)) for values in (range(old.number + 1), days)
    )
    path_glob = files.join(
        old.root, "events", f"version={{{version_glob}}}", f"day={{{day_glob}}}"
    )
    if not files.exists(old.spark, path_glob):
        return batch.distinct()
    schema = batch.drop("day").schema
    stored = read_buckets(old.spark, path_glob, schema, key, old.notes["buckets"])
    batch_event, stored_event = (
        struct(*(df[name] for name in EVENTS.fields)) for df in (batch, stored)
    )
    # Allow a bucketed join with extra join keys. This only affects the stream's cloned session.
    old.spark.conf.set("spark.sql.requireAllClusterKeysForCoPartition", "false")
    is_duplicate = [batch[name] == stored[name] for name in sorted({"hash", key})] + [
        batch_event == stored_event
    ]
    return batch.distinct().join(stored.hint("merge"), is_duplicate, "anti")
