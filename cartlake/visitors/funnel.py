"""The view-cart-purchase conversion funnel. Events in the same second count as in order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from cartlake.functions.events import CART, PURCHASE, VIEW, is_counted_event, is_event
from cartlake.functions.nulls import all_not_null
from cartlake.functions.time import DAY, seconds_between
from cartlake.operators.copies import union_all
from cartlake.operators.joins import skew_join
from cartlake.operators.timelines import with_next_time

VISITOR_ITEM_KEYS = ["visitorid", "itemid"]


def item_funnel(events: DataFrame) -> DataFrame:
    """Count the visitors who viewed, then carted, then bought each viewed item.

    A buyer is a visitor with a cart addition between their first view and last purchase, so no
    per-visitor sort is needed. The first and last additions nearly always decide this; the others
    are checked only if those two fall on opposite sides of that interval.
    """
    funnel_events = events.filter(
        is_counted_event() & all_not_null(*VISITOR_ITEM_KEYS, "timestamp")
    )
    event_time = col("timestamp")
    viewers = (
        funnel_events.groupBy(VISITOR_ITEM_KEYS)
        .agg(
            F.min(when(is_event(VIEW), event_time)).alias("first_view"),
            F.min(when(is_event(CART), event_time)).alias("first_cart"),
            F.max(when(is_event(CART), event_time)).alias("last_cart"),
            F.max(when(is_event(PURCHASE), event_time)).alias("last_purchase"),
        )
        .filter(all_not_null("first_view"))
    )

    def is_in_order(cart_col: str) -> Column:
        return col(cart_col).between(col("first_view"), col("last_purchase"))

    ambiguous = viewers.filter("first_cart < first_view AND last_purchase < last_cart")
    other_buyers = (
        skew_join(
            funnel_events.filter(is_event(CART)), ambiguous, VISITOR_ITEM_KEYS, "inner"
        )
        .filter(is_in_order("timestamp"))
        .select(*VISITOR_ITEM_KEYS, lit(True).alias("bought"))
        .distinct()
    )
    outcomes = viewers.withColumn(
        "bought", is_in_order("first_cart") | is_in_order("last_cart")
    )
    return (
        union_all([outcomes, other_buyers])
        .groupBy("itemid")
        .agg(
            count("first_view").alias("viewers"),
            count_if(col("last_cart") >= col("first_view")).alias("carters"),
            count_if("bought").alias("buyers"),
        )
        .withColumn("conversion", col("buyers") / col("viewers"))
    )


def cart_outcomes(events: DataFrame) -> DataFrame:
    """Return distinct cart additions with ``next_purchase_at`` for the same visitor and item."""
    funnel_events = events.filter(
        is_event(CART, PURCHASE) & all_not_null(*VISITOR_ITEM_KEYS, "timestamp")
    )
    distinct_events = funnel_events.select(
        *VISITOR_ITEM_KEYS, "timestamp", "event"
    ).distinct()
    return (
        with_next_time(
            distinct_events,
            VISITOR_ITEM_KEYS,
            "next_purchase_at",
            where=is_event(PURCHASE),
        )
        .filter(is_event(CART))
        .select(
            *VISITOR_ITEM_KEYS, col("timestamp").alias("carted_at"), "next_purchase_at"
        )
    )


def abandoned_carts(events: DataFrame, timeout_seconds: int = DAY) -> DataFrame:
    """Return cart additions not purchased within the timeout, with any later purchase time."""
    delay = seconds_between("carted_at", "next_purchase_at")
    return cart_outcomes(events).filter(delay.isNull() | (delay > timeout_seconds))
