"""View, add-to-cart and purchase counts per item, and rankings based on them.

Events are not deduplicated, so an event logged twice is counted twice.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    unix_date,
    when,
    zeroifnull,
)

from cartlake.functions.events import (
    PURCHASE,
    VIEW,
    count_events,
    is_counted_event,
    is_event,
)
from cartlake.functions.nulls import all_not_null
from cartlake.functions.time import utc_date, week_start
from cartlake.items.properties import CATEGORY, get_current_categories
from cartlake.operators.ranking import top_n_per_group, with_global_running_totals

# An item gets the first class whose threshold exceeds the purchase share of all higher-ranked items.
ABC_PERCENTAGES = {"A": 80, "B": 95, "C": 100}


def count_item_events(events: DataFrame) -> DataFrame:
    """Return ``event_count`` per item and event type. A null event type has a count of 0."""
    return events.groupBy("itemid", "event").agg(count("event").alias("event_count"))


def aggregate_item_activity(
    events: DataFrame, group_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Count ``views``, ``added_to_cart`` and ``purchased`` per active item and ``group_by`` key."""
    valid_events = events.filter(all_not_null("itemid") & is_counted_event())
    return valid_events.groupBy("itemid", *group_by).agg(*count_events())


def aggregate_activity_by_date(events: DataFrame) -> DataFrame:
    """Apply :func:`aggregate_item_activity` per ``date``, excluding events with a null timestamp."""
    return aggregate_item_activity(
        events.filter(all_not_null("timestamp")), [utc_date("timestamp").alias("date")]
    )


def compute_daily_activity(events: DataFrame) -> DataFrame:
    """Return counts per item and active day, with rolling 7-day views and cumulative purchases."""
    date_window = Window.partitionBy("itemid").orderBy(unix_date("event_date"))
    return (
        aggregate_activity_by_date(events)
        .withColumnRenamed("date", "event_date")
        .withColumns(
            {
                "views_7d": F.sum("views").over(date_window.rangeBetween(-6, 0)),
                "purchased_to_date": F.sum("purchased").over(date_window),
            }
        )
    )


def get_best_sellers(events: DataFrame, props: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the most purchased items per current category, breaking ties by views, then lowest ID."""
    sold_items = aggregate_item_activity(events).filter(col("purchased") > 0)
    categorised_items = sold_items.join(
        get_current_categories(props).filter(all_not_null(CATEGORY)), "itemid"
    )
    order_by = [desc("purchased"), desc("views"), "itemid"]
    return top_n_per_group(
        categorised_items, [CATEGORY], order_by, top_n, "item_rank"
    ).select(CATEGORY, "item_rank", "itemid", "purchased", "views")


def get_trending_items(events: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each week's top items by week-over-week increase in distinct viewers."""
    weekly_viewers = (
        events.filter(is_event(VIEW) & all_not_null("itemid", "visitorid", "timestamp"))
        .groupBy("itemid", week_start(utc_date("timestamp")).alias("week_start"))
        .agg(count_distinct("visitorid").alias("viewers"))
    )
    prev_week_window = (
        Window.partitionBy("itemid")
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7, -7)
    )
    trending = (
        weekly_viewers.withColumn(
            "previous_viewers", zeroifnull(F.sum("viewers").over(prev_week_window))
        )
        .withColumn("gain", col("viewers") - col("previous_viewers"))
        .filter(col("gain") > 0)
    )
    top_items = top_n_per_group(
        trending, ["week_start"], [desc("gain"), "itemid"], top_n, "item_rank"
    )
    return top_items.select(
        "week_start", "item_rank", "itemid", "viewers", "previous_viewers", "gain"
    )


def compute_sales_concentration(events: DataFrame) -> DataFrame:
    """Rank all sold items by purchase count, with their cumulative share and ABC class."""
    purchases = events.filter(is_event(PURCHASE) & all_not_null("itemid"))
    purchase_counts = purchases.groupBy("itemid").agg(count("*").alias("purchased"))
    ranked = with_global_running_totals(
        purchase_counts,
        [desc("purchased"), "itemid"],
        item_rank=lit(1),
        so_far=col("purchased"),
    )
    ranked = ranked.withColumn("total", ranked.agg(F.sum("purchased")).scalar())
    preceding_total = col("so_far") - col("purchased")
    abc_cases = (
        when(preceding_total * 100 < col("total") * percentage, label)
        for label, percentage in ABC_PERCENTAGES.items()
    )
    return ranked.select(
        "itemid",
        "purchased",
        "item_rank",
        (col("so_far") / col("total")).alias("cumulative_share"),
        coalesce(*abc_cases).alias("abc_class"),
    )
