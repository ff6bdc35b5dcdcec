"""Each refresh step as a standalone named query over an export folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartlake.functions.events import (
    COUNTS,
    PURCHASE,
    VIEW,
    is_event,
    checked_cast_count,
)
from cartlake.functions.numbers import lenient_int
from cartlake.functions.time import (
    epoch_date,
    epoch_seconds,
    epoch_timestamp,
    format_utc,
)
from cartlake.items.activity import count_item_events, aggregate_item_activity
from cartlake.items.fact import get_latest_property, with_parent
from cartlake.items.properties import (
    AVAILABLE,
    CATEGORY,
    STATE_TYPES,
    get_current_categories,
    is_property,
    get_distinct_items,
)
from cartlake.operators.history import get_latest_rows
from cartlake.operators.joins import skew_join
from cartlake.sources.datasets import EVENTS
from cartlake.sources.exports import Exports
from cartlake.sources.lake import read_lake, write_lake
from cartlake.sources.scratch import scratch_path, scratch_warehouse
from cartlake.sources.views import query_lake

HISTORY_DEPTH_SQL = """
SELECT property, count(*) AS item_count, max(recorded_days) AS most_recorded_days
FROM (
  SELECT property, itemid, count(DISTINCT date) AS recorded_days
  FROM property_history
  WHERE itemid IS NOT NULL
  GROUP BY property, itemid
)
GROUP BY property
"""


def parquet_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw events, inferring the schema from the Parquet files."""
    return read_lake(spark, Exports(spark, folder).raw_path(EVENTS))


def epoch_ms_to_seconds(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event's raw timestamp and the whole epoch seconds stored in the lake."""
    seconds = epoch_seconds("timestamp").alias("seconds")
    return Exports(spark, folder).raw_events.select("timestamp", seconds)


def epoch_ms_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event's raw timestamp and its lake timestamp, which is null if out of range."""
    event_time = epoch_timestamp("timestamp").alias("event_time")
    return Exports(spark, folder).raw_events.select("timestamp", event_time)


def format_unixtime(spark: SparkSession, folder: str) -> DataFrame:
    """Return each event's raw timestamp and its formatted UTC string."""
    formatted_time = format_utc(epoch_timestamp("timestamp")).alias("event_time")
    return Exports(spark, folder).raw_events.select("timestamp", formatted_time)


def epoch_ms_to_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return each property history row's raw timestamp and the date stored in the lake."""
    date = epoch_date("timestamp").alias("date")
    return Exports(spark, folder).raw_props.select("timestamp", date)


def derive_column(spark: SparkSession, folder: str) -> DataFrame:
    """Return the events with epoch milliseconds converted to timestamps."""
    return Exports(spark, folder).events


def drop_column(spark: SparkSession, folder: str) -> DataFrame:
    """Return the property history in the lake schema, without raw timestamp or delivery date."""
    return Exports(spark, folder).props.drop("delivered")


def parquet_overwrite_sink(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Overwrite a lake table with the typed property history, without a shuffle."""
    return write_lake(
        drop_column(spark, folder), output or scratch_path(spark, "props")
    )


def repartitioned_write(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    files: int = EVENTS.files,
) -> DataFrame:
    """Overwrite a lake table with the typed events, repartitioned into evenly sized files."""
    events = Exports(spark, folder).events.drop("delivered")
    return write_lake(events, output or scratch_path(spark, "events"), files)


def temp_view_sql(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each property's item count and maximum history depth using SQL."""
    return query_lake(
        spark, HISTORY_DEPTH_SQL, {"property_history": Exports(spark, folder).props}
    )


def filter_property(spark: SparkSession, folder: str) -> DataFrame:
    """Filter the history to the fact's category rows, matching the property name exactly."""
    return drop_column(spark, folder).filter(is_property(CATEGORY))


def self_join_group_max(spark: SparkSession, folder: str) -> DataFrame:
    """Return the category rows on each item's latest date, before values are cast to integers."""
    return get_latest_rows(filter_property(spark, folder), ["itemid"])


def lenient_int_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Return every category and availability value with its parsed integer."""
    props = Exports(spark, folder).props.filter(col("property").isin(*STATE_TYPES))
    return props.select(
        "itemid", "property", "value", lenient_int(col("value")).alias("number")
    )


def inner_join_attribute(spark: SparkSession, folder: str) -> DataFrame:
    """Join latest availability rows to current categories, dropping items that lack either."""
    props = Exports(spark, folder).props
    return skew_join(
        get_latest_property(props, AVAILABLE),
        get_current_categories(props),
        ["itemid"],
        "inner",
    )


def left_join_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Join each item's current category to all matching tree rows, with a null parent if none."""
    exports = Exports(spark, folder)
    return with_parent(get_current_categories(exports.props), exports.cats)


def project_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Select the two event columns used by the fact table."""
    return Exports(spark, folder).events.select("itemid", "event")


def filter_event_type(spark: SparkSession, folder: str) -> DataFrame:
    """Return the per-item purchase counts used by the fact table."""
    return count_item_events(Exports(spark, folder).events).filter(is_event(PURCHASE))


def rename_column(spark: SparkSession, folder: str) -> DataFrame:
    """Return the per-item view counts, renamed to ``views`` as in the fact table."""
    counts = count_item_events(Exports(spark, folder).events).filter(is_event(VIEW))
    return counts.drop("event").withColumnRenamed("event_count", "views")


def narrow_count_cast(spark: SparkSession, folder: str) -> DataFrame:
    """Cast the event counts to 32-bit integers, the fact table's default count type."""
    counts = count_item_events(Exports(spark, folder).events)
    return counts.withColumn("event_count", checked_cast_count("event_count"))


def sort_by_item(spark: SparkSession, folder: str) -> DataFrame:
    """Return the three event counts for each active item, sorted by item id."""
    return aggregate_item_activity(Exports(spark, folder).events).orderBy("itemid")


def left_join_aggregate(spark: SparkSession, folder: str) -> DataFrame:
    """Return every catalog item with its event counts, which are null if it has no activity."""
    exports = Exports(spark, folder)
    return get_distinct_items(exports.props).join(
        aggregate_item_activity(exports.events), "itemid", "left"
    )


def fill_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """Return every catalog item with its event counts, which are 0 if it has no activity."""
    return left_join_aggregate(spark, folder).fillna(0, COUNTS)
