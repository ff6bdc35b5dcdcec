"""Sessionization of visitor events by inactivity gap."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, struct, when

from cartlake.functions.events import COUNTS, count_events, sum_counts
from cartlake.functions.nulls import all_not_null
from cartlake.functions.time import period_number
from cartlake.operators.timelines import number_runs

SESSION_GAP_SECONDS = 1_800


def sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Return one row per session, numbered from 1 per visitor, with event counts and entry item.

    A session ends after more than ``gap_seconds`` of inactivity. It has no maximum length.
    """
    first_item = F.min(when(all_not_null("itemid"), struct("timestamp", "itemid")))
    fragments = session_fragments(events, gap_seconds, first_item.alias("entry"))
    return merge_session_fragments(
        fragments, gap_seconds, F.min("entry")["itemid"].alias("entry_item")
    )


def entry_outcomes(sessions_df: DataFrame) -> DataFrame:
    """Count the :func:`sessions` that bounced, added to cart and purchased, per entry item."""
    return (
        sessions_df.filter(all_not_null("entry_item"))
        .groupBy(col("entry_item").alias("itemid"))
        .agg(
            count("*").alias("visits"),
            count_if(col("event_rows") == 1).alias("bounces"),
            count_if(col("added_to_cart") > 0).alias("carting_visits"),
            count_if(col("purchased") > 0).alias("buying_visits"),
        )
        .withColumn("conversion", col("buying_visits") / col("visits"))
    )


def session_fragments(
    events: DataFrame, gap_seconds: int, *extra_aggs: Column
) -> DataFrame:
    """Pre-aggregate each visitor's events into tumbling windows of ``gap_seconds``.

    No gap within a window can exceed the session gap, so each window belongs to a single session.
    This reduces even a crawler to a few dozen rows per day before any sorting.
    """
    return (
        events.filter(all_not_null("visitorid", "timestamp"))
        .groupBy("visitorid", period_number("timestamp", gap_seconds).alias("slot"))
        .agg(
            F.min("timestamp").alias("started_at"),
            F.max("timestamp").alias("ended_at"),
            count("*").alias("event_rows"),
            *count_events(),
            *extra_aggs,
        )
        .drop("slot")
    )


def merge_session_fragments(
    fragments: DataFrame, gap_seconds: int, *extra_aggs: Column
) -> DataFrame:
    """Merge fragments or existing sessions that are at most ``gap_seconds`` apart."""
    return (
        number_runs(fragments, ["visitorid"], gap_seconds, "session_no")
        .groupBy("visitorid", "session_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *sum_counts(["event_rows", *COUNTS]),
            *extra_aggs,
        )
    )
