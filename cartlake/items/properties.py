"""Current item properties, derived from the property history.

The history has one row per recorded value: ``itemid``, ``property``, ``value`` (always a string)
and ``date``. A property's current value is the one on its latest date. It is selected before being
parsed as a number, so a null or malformed value never falls back to an older one.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    isnotnull,
    sort_array,
    struct,
    when,
)

from cartlake.functions.nulls import all_not_null
from cartlake.functions.numbers import lenient_int
from cartlake.operators.history import latest_record, get_latest_rows, get_latest_values

CATEGORY = "categoryid"
AVAILABLE = "available"
PRICE = "price"

# The properties that make up an item's state, mapped to the integer type each is parsed as.
STATE_TYPES = {CATEGORY: "bigint", AVAILABLE: "int"}

PROPERTY_KEY = ["itemid", "property"]


def filter_valid_properties(props: DataFrame, *names: str) -> DataFrame:
    """Keep rows with a non-null item, property and date, restricted to ``names`` if given."""
    valid_props = props.filter(all_not_null(*PROPERTY_KEY, "date"))
    return valid_props.filter(col("property").isin(*names)) if names else valid_props


def is_property(name: str) -> Column:
    """Check whether ``property`` matches ``name`` exactly, including case and whitespace."""
    return col("property") == name


def parse_state_value(name: str, value_col: str = "value") -> Column:
    """Parse ``value_col`` as a category or availability value and alias it to ``name``."""
    return lenient_int(col(value_col), STATE_TYPES[name]).alias(name)


def get_distinct_items(props: DataFrame) -> DataFrame:
    """Return every distinct ``itemid`` in the history, including null."""
    return props.select("itemid").distinct()


def last_recorded(props: DataFrame, name: str) -> DataFrame:
    """Return the latest date a property was recorded for each item, as ``max_date``."""
    return (
        filter_valid_properties(props, name)
        .groupBy("itemid")
        .agg(F.max("date").alias("max_date"))
    )


def latest_property_rows(props: DataFrame) -> DataFrame:
    """Return the rows on each item property's latest date, ``max_date``, including ties."""
    valid_props = filter_valid_properties(props).select(*PROPERTY_KEY, "value", "date")
    return get_latest_rows(valid_props, PROPERTY_KEY).withColumnRenamed(
        "date", "max_date"
    )


def current_properties(props: DataFrame) -> DataFrame:
    """Return one row per item and property, with the current ``value`` and its ``date``."""
    return get_latest_values(filter_valid_properties(props), PROPERTY_KEY).select(
        *PROPERTY_KEY, "value", "date"
    )


def get_current_records(props: DataFrame, *names: str) -> DataFrame:
    """Pivot the named properties into structs of the latest ``date`` and ``value``, or null."""
    record_cols = (latest_record(is_property(name)).alias(name) for name in names)
    return filter_valid_properties(props, *names).groupBy("itemid").agg(*record_cols)


def get_current_categories(props: DataFrame) -> DataFrame:
    """Return one row per item that was ever assigned a category, with its current ``categoryid``."""
    latest = get_latest_values(filter_valid_properties(props, CATEGORY), ["itemid"])
    return latest.select("itemid", parse_state_value(CATEGORY))


def build_attribute_table(props: DataFrame) -> DataFrame:
    """Return one row per item with its current non-null values, sorted by property.

    Attributes are stored in an array instead of columns, as the shop can add properties at any time.
    """
    attribute = when(isnotnull("value"), struct("property", "value"))
    return (
        current_properties(props)
        .groupBy("itemid")
        .agg(
            sort_array(collect_list(attribute)).alias("attributes"),
            count("value").cast("int").alias("attribute_count"),
            F.max("date").alias("last_recorded"),
        )
    )


def compute_property_coverage(props: DataFrame) -> DataFrame:
    """Compute the non-null item count, cardinality and top value per category and property.

    ``coverage`` is the fraction of the category's items that have a value. Uncategorised items are
    grouped under a null category.
    """
    item_window = Window.partitionBy("itemid")
    current = current_properties(props).withColumns(
        {
            "category": F.max(when(is_property(CATEGORY), col("value"))).over(
                item_window
            ),
            "stands_for_item": col("property") == F.min("property").over(item_window),
        }
    )
    value_counts = current.groupBy(
        parse_state_value(CATEGORY, "category"), "property", "value"
    ).agg(
        count("value").alias("items"),
        count_if("stands_for_item").alias("category_items"),
    )
    most_common = F.min(when(isnotnull("value"), struct(-col("items"), "value")))
    property_stats = value_counts.groupBy(CATEGORY, "property").agg(
        F.sum("items").alias("item_count"),
        F.sum("category_items").alias("category_items"),
        count("value").alias("value_count"),
        most_common["value"].alias("top_value"),
    )
    category_size = F.sum("category_items").over(Window.partitionBy(CATEGORY))
    return (
        property_stats.withColumn("coverage", col("item_count") / category_size)
        .filter(col("item_count") > 0)
        .select(
            CATEGORY, "property", "item_count", "coverage", "value_count", "top_value"
        )
    )
