"""Named item queries, each of which reads from an export folder."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartlake.items import activity, fact, properties
from cartlake.items.properties import AVAILABLE, CATEGORY
from cartlake.sources.exports import Exports

# Default watermark: the last delivery synced to downstream copies of the fact table.
LAST_SYNCED_DELIVERY = date(2024, 5, 5)


def item_fact(spark: SparkSession, folder: str, count_type: str = "int") -> DataFrame:
    """Return each item's category, parent, availability and event counts; ties add extra rows."""
    exports = Exports(spark, folder)
    return fact.item_fact(exports.cats, exports.events, exports.props, count_type)


def item_fact_one_row(
    spark: SparkSession, folder: str, count_type: str = "int"
) -> DataFrame:
    """Return the item fact table with one row per item, so that sums do not overcount."""
    exports = Exports(spark, folder)
    return fact.item_fact_one_row(
        exports.cats, exports.events, exports.props, count_type
    )


def item_fact_changes(
    spark: SparkSession,
    folder: str,
    since: date = LAST_SYNCED_DELIVERY,
    count_type: str = "int",
) -> DataFrame:
    """Return the item fact rows added or removed by the latest deliveries."""
    exports = Exports(spark, folder)
    return fact.item_fact_changes(
        exports.cats, exports.events, exports.props, since, count_type
    )


def distinct_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return every item in the property history, including those excluded from the fact table."""
    return properties.get_distinct_items(Exports(spark, folder).props)


def max_date_by_item(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date each item's category was last recorded."""
    return properties.last_recorded(Exports(spark, folder).props, CATEGORY)


def latest_property_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return every value recorded on each item property's latest date."""
    return properties.latest_property_rows(Exports(spark, folder).props)


def latest_item_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item's latest category, including ties."""
    return fact.get_latest_property(Exports(spark, folder).props, CATEGORY)


def latest_item_availability(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item's latest availability, including ties."""
    return fact.get_latest_property(Exports(spark, folder).props, AVAILABLE)


def item_parent_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item's latest category with that category's direct parents."""
    exports = Exports(spark, folder)
    return fact.with_parent(
        fact.get_latest_property(exports.props, CATEGORY), exports.cats
    )


def item_attribute_table(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per item with all of its current attributes."""
    return properties.build_attribute_table(Exports(spark, folder).props)


def property_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Return the coverage and cardinality of each attribute per category."""
    return properties.compute_property_coverage(Exports(spark, folder).props)


def count_by_item_event(spark: SparkSession, folder: str) -> DataFrame:
    """Count events by item and event name, sorted by item, including unexpected names and items."""
    return activity.count_item_events(Exports(spark, folder).events).orderBy("itemid")


def item_event_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot each active item's view, add-to-cart and purchase counts into columns."""
    return activity.aggregate_item_activity(Exports(spark, folder).events)


def item_daily_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily event counts per item, with rolling 7-day views and cumulative purchases."""
    return activity.compute_daily_activity(Exports(spark, folder).events)


def top_items_per_category(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five best-selling items in each category."""
    exports = Exports(spark, folder)
    return activity.get_best_sellers(exports.events, exports.props)


def trending_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 20 items by audience growth for each week."""
    return activity.get_trending_items(Exports(spark, folder).events)


def item_sales_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all sold items and assign ABC classes by cumulative share of purchases."""
    return activity.compute_sales_concentration(Exports(spark, folder).events)
