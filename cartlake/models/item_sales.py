"""Predict which items will sell within the forecast horizon."""

from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, datediff, lit

from cartlake.functions.events import COUNT_COLUMNS, PURCHASE, is_event
from cartlake.functions.nulls import all_not_null
from cartlake.functions.time import utc_date
from cartlake.items.properties import AVAILABLE, PRICE, get_current_records
from cartlake.models.common import (
    events_before,
    events_between,
    fit_classifier,
    log_count,
    offer_features,
    with_probability,
)

HORIZON_DAYS = 14
LOOKBACK_DAYS = (14, 91)


def train(
    events: DataFrame,
    props: DataFrame,
    cutoff: date,
    model_path: str,
    horizon_days: int = HORIZON_DAYS,
) -> None:
    """Train on the last full horizon before ``cutoff`` and save the model for :func:`score`."""
    feature_cutoff = cutoff - timedelta(days=horizon_days)
    features = item_features(events, props, feature_cutoff)
    train_df = with_sold_label(features, events, feature_cutoff, horizon_days)
    model = fit_classifier(train_df, features.drop("itemid").columns, "sold")
    model.write().overwrite().save(model_path)


def score(
    events: DataFrame, props: DataFrame, cutoff: date, model_path: str
) -> DataFrame:
    """Predict the sale ``probability`` of each item seen before ``cutoff`` using a saved model."""
    features = item_features(events, props, cutoff)
    scored = with_probability(PipelineModel.load(model_path), features)
    return scored.select("itemid", "probability")


def with_sold_label(
    items: DataFrame, events: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Add a ``sold`` label marking items purchased within the horizon starting on ``cutoff``."""
    horizon_events = events_between(
        events, cutoff, cutoff + timedelta(days=horizon_days)
    )
    sold_items = (
        horizon_events.filter(is_event(PURCHASE))
        .select("itemid", lit(True).alias("sold"))
        .distinct()
    )
    return items.join(sold_items, "itemid", "left").fillna({"sold": False})


def item_features(events: DataFrame, props: DataFrame, cutoff: date) -> DataFrame:
    """Build per-item activity, availability and price features from data before ``cutoff``."""
    age_days = datediff(lit(cutoff), utc_date("timestamp"))
    counts = [
        log_count(count_if(is_event(event) & (age_days <= days))).alias(
            f"log_{name}_{days}d"
        )
        for event, name in COUNT_COLUMNS.items()
        for days in LOOKBACK_DAYS
    ]
    activity = (
        events_before(events, cutoff)
        .filter(all_not_null("itemid"))
        .groupBy("itemid")
        .agg(*counts, log_count(F.min(age_days)).alias("log_days_idle"))
    )
    offer_cols = offer_features(col(f"{AVAILABLE}.value"), col(f"{PRICE}.value"))
    latest_props = get_current_records(
        props.filter(col("date") < cutoff), AVAILABLE, PRICE
    )
    return (
        activity.join(latest_props, "itemid", "left")
        .withColumns(offer_cols)
        .drop(AVAILABLE, PRICE)
    )
