"""Streaming jobs that maintain the item fact table and availability alerts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, isnotnull, lag
from pyspark.sql.streaming import StreamingQuery

from cartlake.functions.events import is_counted_event
from cartlake.items.properties import (
    AVAILABLE,
    PROPERTY_KEY,
    STATE_TYPES,
    parse_state_value,
    filter_valid_properties,
)
from cartlake.operators.copies import union_all
from cartlake.operators.history import latest_record, get_latest_values
from cartlake.plans.merges import merge_item_fact
from cartlake.sources.datasets import PROPS
from cartlake.sources.versioned import Version, VersionedTables
from cartlake.streaming.lateness import get_last_delivery_date, record_deliveries
from cartlake.streaming.run import Progress, commit_each_batch, for_each_batch


def item_fact(
    cats: DataFrame,
    raw_events: DataFrame,
    raw_props: DataFrame,
    output: str,
    progress: Progress,
    count_type: str = "int",
) -> StreamingQuery:
    """Merge streaming events and property changes into the item fact table, in any arrival order.

    The two streams run as one query so that they share a checkpoint. Read the table with
    :func:`cartlake.plans.merges.read_item_fact`.
    """
    events = raw_events.filter(is_counted_event()).select("itemid", "event")
    props = filter_valid_properties(PROPS.to_lake(raw_props), *STATE_TYPES)
    changes = union_all([events, props.select(*PROPERTY_KEY, "value", "date")])

    # Each row is either an event or a property, so each side of the merge filters its own rows.
    def merge_batch(batch: DataFrame, batch_id: str) -> None:
        merge_item_fact(cats, batch, batch, output, batch_id, count_type)

    return for_each_batch(changes, merge_batch, output, progress)


def availability_changes(
    raw_props: DataFrame, output: str, progress: Progress
) -> StreamingQuery:
    """Append an alert whenever a daily delivery changes an item's current availability.

    An item's first delivery raises no alert, nor does a late row superseded by a newer one. Alerts
    cannot be retracted, so the stream fails if a day arrives out of order or is split across
    batches.
    """

    def emit_alerts(batch: DataFrame, old: Version, new: Version) -> None:
        prev_max_date = get_last_delivery_date(old)
        batch_min_date = record_deliveries(batch, new)
        if prev_max_date and batch_min_date and batch_min_date <= prev_max_date:
            raise ValueError(
                f"rows delivered on {batch_min_date} came after the alerts for {prev_max_date} were raised;"
                " start again with a new output and progress folder"
            )
        records = batch.drop("delivered")
        state = old.read("availability", records.schema)
        new.append("alerts", _detect_changes(state, batch))
        new.replace(
            availability=get_latest_values(state.unionByName(records), ["itemid"])
        )

    history = filter_valid_properties(PROPS.to_lake(raw_props), AVAILABLE)
    updates = history.select("itemid", "date", "value", "delivered")
    return commit_each_batch(updates, emit_alerts, output, progress)


def read_availability_changes(spark: SparkSession, output: str) -> DataFrame:
    """Read the alerts written by :func:`availability_changes`."""
    return VersionedTables(spark, output).current().read_appended("alerts")


def _detect_changes(state: DataFrame, batch: DataFrame) -> DataFrame:
    """Detect availability changes by delivery date. State rows have none, so they sort first."""
    daily_latest = get_latest_values(union_all([state, batch]), ["itemid", "delivered"])
    item_window = Window.partitionBy("itemid").orderBy("delivered")
    transitions = daily_latest.withColumn(
        "new", latest_record().over(item_window)
    ).withColumn("old", lag("new").over(item_window))
    return (
        transitions.filter(isnotnull("old"))
        .select(
            "itemid",
            "delivered",
            parse_state_value(AVAILABLE, "old.value").alias("old_available"),
            parse_state_value(AVAILABLE, "new.value").alias("new_available"),
        )
        .filter(~col("old_available").eqNullSafe(col("new_available")))
    )
