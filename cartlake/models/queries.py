"""Named entry points that each run a model on a folder of exports.

The default dates hold out the last weeks of exports that end in early May 2024, so that
predictions can be compared with actual outcomes.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartlake.models import (
    cart_conversion,
    categorisation,
    embeddings,
    forecast,
    item_sales,
    recommendations,
    segments,
)
from cartlake.models.common import events_before
from cartlake.sources.exports import Exports
from cartlake.sources.lake import write_lake
from cartlake.sources.scratch import scratch_path

CUTOFF = date(2024, 4, 22)
CART_CUTOFF = date(2024, 4, 1)
CART_END = date(2024, 4, 29)
NEW_ITEMS_FROM = date(2024, 2, 1)


def item_sale_model(
    spark: SparkSession, folder: str, output: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Train and save a model that predicts item sales within two weeks, then score all items."""
    exports = Exports(spark, folder)
    events, props = exports.events, exports.props
    model_path = output or scratch_path(spark, "item-sale-model")
    item_sales.train(events, props, cutoff, model_path)
    scores = item_sales.score(events, props, cutoff, model_path)
    return item_sales.with_sold_label(scores, events, cutoff)


def cart_conversion_model(
    spark: SparkSession, folder: str, cutoff: date = CART_CUTOFF, end: date = CART_END
) -> DataFrame:
    """Predict each cart addition's probability of converting within a week, as of event time."""
    exports = Exports(spark, folder)
    return cart_conversion.score_additions(exports.events, exports.props, cutoff, end)


def forecast_category_views(
    spark: SparkSession, folder: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Forecast each category's daily views for two weeks."""
    exports = Exports(spark, folder)
    return forecast.forecast_views(exports.events, exports.props, cutoff)


def predict_item_category(
    spark: SparkSession, folder: str, cutoff: date = NEW_ITEMS_FROM
) -> DataFrame:
    """Predict a category for each new or uncategorised item from its attributes."""
    return categorisation.suggest_categories(Exports(spark, folder).props, cutoff)


def recommend_items(
    spark: SparkSession, folder: str, output: str | None = None, cutoff: date = CUTOFF
) -> DataFrame:
    """Recommend ten unseen items for each visitor and write them to the lake."""
    history = events_before(Exports(spark, folder).events, cutoff)
    output = output or scratch_path(spark, "recommendations")
    return write_lake(recommendations.recommend(history), output)


def item_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster items into eight segments by their views, cart additions and purchases."""
    return segments.item_segments(Exports(spark, folder).events)


def item_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Learn an embedding for each item from visitors' browsing sequences."""
    return embeddings.item_embeddings(Exports(spark, folder).events)
