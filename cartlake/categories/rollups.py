"""Item and activity rollups over the category tree. Items count once, in their current category."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    grouping,
    lit,
    size,
    try_divide,
    when,
)

from cartlake.categories.tree import (
    get_ancestors,
    build_category_paths,
    deduplicate_categories,
)
from cartlake.functions.events import COUNTS, PURCHASE, is_event, sum_counts
from cartlake.functions.nulls import all_not_null
from cartlake.items.activity import aggregate_item_activity
from cartlake.items.properties import get_current_categories
from cartlake.operators.copies import union_all
from cartlake.operators.joins import skew_join

_TOTAL_COLUMNS = ["item_count", *COUNTS]


def build_activity_rollup(
    cats: DataFrame, events: DataFrame, props: DataFrame
) -> DataFrame:
    """Roll up item counts, event counts and purchases per view by category, parent and overall.

    ``rollup_level`` distinguishes subtotal rows from groups whose category or parent is null.
    """
    category_totals = _aggregate_category_totals(events, get_current_categories(props))
    rollup_level = (
        when(grouping("parentid") == 1, "total")
        .when(grouping("categoryid") == 1, "parent")
        .otherwise("category")
    )
    rollup_totals = (
        category_totals.join(deduplicate_categories(cats), "categoryid", "left")
        .rollup("parentid", "categoryid")
        .agg(rollup_level.alias("rollup_level"), *sum_counts(_TOTAL_COLUMNS))
    )
    # A rollup of empty input returns no rows, so add a placeholder to guarantee a grand total.
    total_placeholder = cats.sparkSession.range(1).select(
        lit("total").alias("rollup_level")
    )
    return (
        union_all([rollup_totals, total_placeholder])
        .groupBy("rollup_level", "parentid", "categoryid")
        .agg(*sum_counts(_TOTAL_COLUMNS))
        .withColumn("conversion", try_divide("purchased", "views"))
    )


def aggregate_subtree_activity(
    cats: DataFrame, events: DataFrame, props: DataFrame
) -> DataFrame:
    """Count items, events and distinct ``buyers`` for each category, including its descendants.

    Counts are pre-aggregated by category before the join to ancestors. Distinct buyer counts are
    not additive, so distinct category-visitor pairs are joined instead. Parents with no row of
    their own in ``cats`` are excluded.
    """
    item_categories = get_current_categories(props)
    ancestors = get_ancestors(cats).drop("distance")
    totals = skew_join(
        ancestors, _aggregate_category_totals(events, item_categories), ["categoryid"]
    )
    purchases = events.filter(is_event(PURCHASE) & all_not_null("itemid", "visitorid"))
    item_buyers = purchases.select("itemid", "visitorid").distinct()
    category_buyers = (
        skew_join(item_buyers, item_categories, ["itemid"], "inner")
        .drop("itemid")
        .distinct()
    )
    buyer_counts = (
        skew_join(category_buyers, ancestors, ["categoryid"], "inner")
        .groupBy("ancestorid")
        .agg(count_distinct("visitorid").alias("buyers"))
    )
    return (
        union_all([totals, buyer_counts])
        .groupBy(col("ancestorid").alias("categoryid"))
        .agg(*sum_counts([*_TOTAL_COLUMNS, "buyers"]))
        .join(deduplicate_categories(cats), "categoryid", "left_semi")
    )


def build_item_paths(cats: DataFrame, props: DataFrame) -> DataFrame:
    """Build each categorised item's root-first path. Unknown categories get a one-element path."""
    item_categories = get_current_categories(props).filter(all_not_null("categoryid"))
    path = coalesce("category_path", array("categoryid"))
    return skew_join(
        item_categories, build_category_paths(cats), ["categoryid"]
    ).select(
        "itemid",
        "categoryid",
        path[0].alias("top_category"),
        size(path).alias("depth"),
        path.alias("category_path"),
    )


def with_item_count(categories: DataFrame, props: DataFrame) -> DataFrame:
    """Add the current ``item_count`` of each row's category, excluding its descendants."""
    item_counts = (
        get_current_categories(props)
        .groupBy("categoryid")
        .agg(count("*").alias("item_count"))
    )
    return categories.join(item_counts, "categoryid", "left").fillna(0, ["item_count"])


def _aggregate_category_totals(
    events: DataFrame, item_categories: DataFrame
) -> DataFrame:
    return (
        item_categories.join(aggregate_item_activity(events), "itemid", "left")
        .groupBy("categoryid")
        .agg(count("*").alias("item_count"), *sum_counts())
    )
