"""Lifetime visitor metrics and weekly cohort retention."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    max_by,
    nullifzero,
)

from cartlake.functions.events import PURCHASE, VIEW, count_events, is_event, sum_counts
from cartlake.functions.nulls import all_not_null
from cartlake.functions.time import utc_date, week_start
from cartlake.operators.copies import union_all


def visitor_fact(events: DataFrame) -> DataFrame:
    """Return one row per visitor: first and last seen, activity counts and most viewed item."""
    valid_events = events.filter(all_not_null("visitorid"))
    # Aggregate days, orders and items separately so each scans and buffers only its own columns.
    # In a single pass, a task would hold the aggregation state for all three at once.
    daily_stats = valid_events.groupBy(
        "visitorid", utc_date("timestamp").alias("date")
    ).agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        *count_events(),
    )
    orders = (
        valid_events.filter(is_event(PURCHASE))
        .select("visitorid", "transactionid")
        .distinct()
    )
    # Break ties here so the favourite item depends only on the view count, avoiding a sort.
    item_stats = (
        valid_events.filter(all_not_null("itemid"))
        .groupBy("visitorid", "itemid")
        .agg(count_if(is_event(VIEW)).alias("item_views"))
        .groupBy("visitorid", "item_views")
        .agg(count("*").alias("item_count"), F.min("itemid").alias("itemid"))
    )
    partial_aggregates = union_all([daily_stats, orders, item_stats])
    return partial_aggregates.groupBy("visitorid").agg(
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        count("date").alias("active_days"),
        *sum_counts(["item_count"]),
        *sum_counts(),
        count("transactionid").alias("order_count"),
        max_by("itemid", nullifzero("item_views")).alias("favourite_item"),
    )


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute active visitors, buyers and retention by week for each weekly new-visitor cohort."""
    weekly_activity = (
        events.filter(all_not_null("visitorid", "timestamp"))
        .groupBy("visitorid", week_start(utc_date("timestamp")).alias("week"))
        .agg(bool_or(is_event(PURCHASE)).alias("bought"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("visitorid")))
    )
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int")
    cohorts = weekly_activity.groupBy(
        "cohort_week", weeks_since.alias("weeks_since")
    ).agg(count("*").alias("active_visitors"), count_if("bought").alias("buyers"))
    # Every visitor is active in their first week, so the maximum count is the cohort size.
    cohort_size = F.max("active_visitors").over(Window.partitionBy("cohort_week"))
    return cohorts.withColumn("retention", col("active_visitors") / cohort_size)
