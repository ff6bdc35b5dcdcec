"""Predict whether a cart addition converts to a purchase, using point-in-time features."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub

from cartlake.functions.events import COUNTS, count_events, is_counted_event
from cartlake.functions.nulls import all_not_null
from cartlake.functions.time import DAY, seconds_between, utc_date
from cartlake.items.history import values_in_force
from cartlake.items.properties import AVAILABLE, PRICE
from cartlake.models.common import (
    events_before,
    events_between,
    fit_classifier,
    log_count,
    offer_features,
    with_probability,
)
from cartlake.operators.history import join_as_of
from cartlake.operators.joins import skew_join
from cartlake.operators.timelines import with_running_aggregate
from cartlake.sources.scratch import materialize
from cartlake.visitors.funnel import VISITOR_ITEM_KEYS, cart_outcomes

HORIZON_DAYS = 7

_ADDITION_KEY = [*VISITOR_ITEM_KEYS, "timestamp"]


def score_additions(
    events: DataFrame,
    props: DataFrame,
    cutoff: date,
    end: date,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Return ``probability`` and the ``bought`` label for additions from ``cutoff`` until ``end``.

    The model is trained only on additions whose entire conversion horizon is before ``cutoff``.
    """
    examples = materialize(
        build_cart_examples(events, props, horizon_days), "cart-additions"
    )
    train_df = events_before(examples, cutoff - timedelta(days=horizon_days))
    model = fit_classifier(
        train_df, examples.drop(*_ADDITION_KEY, "bought").columns, "bought"
    )
    return with_probability(model, events_between(examples, cutoff, end)).select(
        *VISITOR_ITEM_KEYS, col("timestamp").alias("carted_at"), "probability", "bought"
    )


def build_cart_examples(
    events: DataFrame, props: DataFrame, horizon_days: int
) -> DataFrame:
    """Build a labelled example with point-in-time features for each distinct cart addition.

    Events are included up to the second before the addition. Properties have no time of day, so
    they are joined as of the previous day.
    """
    is_converted = (
        seconds_between("carted_at", "next_purchase_at") <= horizon_days * DAY
    )
    additions = cart_outcomes(events).select(
        *VISITOR_ITEM_KEYS,
        col("carted_at").alias("timestamp"),
        is_converted.eqNullSafe(True).alias("bought"),
        date_sub(utc_date("carted_at"), 1).alias("date"),
    )
    offer_history = values_in_force(props, AVAILABLE, PRICE)
    offer_columns = offer_features(col(AVAILABLE), col(PRICE))
    enriched_df = (
        join_as_of(materialize(additions, "cart-outcomes"), offer_history, "itemid")
        .withColumns(offer_columns)
        .select(*_ADDITION_KEY, "bought", *offer_columns)
    )
    return skew_join(
        enriched_df,
        _build_visitor_features(events),
        ["visitorid", "timestamp"],
        "inner",
    )


def _build_visitor_features(events: DataFrame) -> DataFrame:
    """Compute log counts of a visitor's same-day and earlier-day events before each cart time."""
    counts_per_second = (
        events.filter(is_counted_event() & all_not_null("visitorid", "timestamp"))
        .groupBy("visitorid", "timestamp")
        .agg(*count_events())
    )
    running_totals = with_running_aggregate(
        counts_per_second, ["visitorid"], COUNTS, F.sum
    )
    features = {}
    for name in COUNTS:
        features[f"log_{name}_today"] = log_count(col(f"{name}_same_day") - col(name))
        features[f"log_{name}_before"] = log_count(f"{name}_other_days")
    cart_rows = running_totals.filter(col("added_to_cart") > 0)
    return cart_rows.withColumns(features).select("visitorid", "timestamp", *features)
