"""Named order queries, each run against an export folder."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.orders import affinity, attribution, fact, revenue
from cartlake.sources.exports import Exports


def order_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per order, with its lines priced as of the purchase date."""
    exports = Exports(spark, folder)
    return fact.order_fact(exports.events, exports.props)


def category_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily orders and revenue by category, using point-in-time categories and prices."""
    exports = Exports(spark, folder)
    return revenue.category_revenue(exports.events, exports.props)


def buyer_rfm_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each buyer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    exports = Exports(spark, folder)
    return revenue.buyer_scores(exports.events, exports.props)


def order_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute orders to the items their buyers viewed in the preceding week."""
    return attribution.attribute_orders(Exports(spark, folder).events)


def items_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Return item pairs that share at least two orders, with confidence and lift."""
    return affinity.bought_together(Exports(spark, folder).events)


def frequent_item_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Return sets of two or more items that appear together in at least three orders."""
    return affinity.frequent_item_sets(Exports(spark, folder).events)


def copurchase_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Return groups of items connected directly or transitively by repeated co-purchases."""
    return affinity.copurchase_groups(Exports(spark, folder).events)


def similar_items(spark: SparkSession, folder: str) -> DataFrame:
    """Return each item's ten most similar items, based on who carted or bought them."""
    return affinity.similar_items(Exports(spark, folder).events)
