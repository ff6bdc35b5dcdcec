"""Validate and deduplicate raw events, which have epoch milliseconds and a ``delivered`` date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    broadcast,
    col,
    count,
    isnotnull,
    isnull,
    size,
    when,
)

from cartlake.functions.events import PURCHASE, is_counted_event
from cartlake.functions.nulls import all_not_null
from cartlake.functions.time import epoch_date
from cartlake.items.properties import get_distinct_items
from cartlake.operators.joins import salted_join
from cartlake.sources import files
from cartlake.sources.datasets import EVENTS
from cartlake.sources.lake import read_lake, write_lake
from cartlake.sources.scratch import materialize

# Maximum number of unknown items to broadcast, at 16 bytes each.
MAX_BROADCAST_ITEMS = 1_000_000


def check_events(raw_events: DataFrame, props: DataFrame) -> DataFrame:
    """Add ``failed_rules``, listing the validation rules that each event fails, in rule order."""
    event_date = epoch_date("timestamp")
    rules = {
        "no_time": event_date.isNull(),
        "future": event_date > col("delivered"),
        "no_visitor": isnull("visitorid"),
        "unknown_event": isnull("event") | ~is_counted_event(),
        "no_item": isnull("itemid"),
        "unknown_item": isnotnull("key_rows"),
        "order_mismatch": col("event").eqNullSafe(PURCHASE)
        != isnotnull("transactionid"),
    }
    # Avoid array_compact here because it disables whole-stage code generation.
    rule_results = (
        when(is_violated, name).otherwise("") for name, is_violated in rules.items()
    )
    failed_rules = array_remove(array(*rule_results), "")
    return _flag_unknown_items(raw_events, props).select(
        *raw_events.columns, failed_rules.alias("failed_rules")
    )


def quarantine_events(
    raw_events: DataFrame, props: DataFrame, output: str
) -> DataFrame:
    """Split events by :func:`check_events` result, write both sets, and return the invalid events.

    A single write produces both ``<output>/verdict=valid`` and ``<output>/verdict=quarantine``.
    """
    spark = raw_events.sparkSession
    checked_events = check_events(raw_events, props)
    verdict = when(size("failed_rules") == 0, "valid").otherwise("quarantine")
    writer = checked_events.withColumn("verdict", verdict).write.partitionBy("verdict")
    writer.option("partitionOverwriteMode", "static").parquet(output, mode="overwrite")
    valid_path, quarantine_path = (
        files.join(output, f"verdict={name}") for name in ("valid", "quarantine")
    )
    for path in (valid_path, quarantine_path):
        if not files.exists(spark, path):
            write_lake(checked_events.limit(0), path)
    return read_lake(spark, quarantine_path, checked_events.schema)


def distinct_events(raw_events: DataFrame) -> DataFrame:
    """Deduplicate events, adding the ``first_delivered`` date and the number of ``copies``.

    Events are compared at millisecond precision, since lake timestamps can conflate rapid clicks.
    """
    return raw_events.groupBy(*EVENTS.fields).agg(
        F.min("delivered").alias("first_delivered"), count("*").alias("copies")
    )


def _flag_unknown_items(events: DataFrame, props: DataFrame) -> DataFrame:
    """Add ``key_rows``, which is non-null only for items missing from the property history.

    Even large catalogs usually have few unknown items, so broadcasting avoids shuffling the events.
    """
    item_counts = (
        events.filter(all_not_null("itemid"))
        .groupBy("itemid")
        .agg(count("*").alias("key_rows"))
    )
    unknown_items = item_counts.join(get_distinct_items(props), "itemid", "left_anti")
    unknown_items = materialize(unknown_items, "unknown-items")
    if unknown_items.count() <= MAX_BROADCAST_ITEMS:
        return events.join(broadcast(unknown_items), "itemid", "left")
    return salted_join(events, unknown_items, ["itemid"], sizes=unknown_items)
