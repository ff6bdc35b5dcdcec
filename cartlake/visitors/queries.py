"""Named visitor queries, each run against a folder of exports."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.sources.exports import Exports
from cartlake.visitors import fact, funnel, sessions, traffic


def visitor_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Return each visitor's lifetime activity, recency, orders and favourite item."""
    return fact.visitor_fact(Exports(spark, folder).events)


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Count the visitors in each weekly cohort who return and buy in later weeks."""
    return fact.cohort_retention(Exports(spark, folder).events)


def visitor_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize each visitor's events, splitting on inactivity gaps of over 30 minutes."""
    return sessions.sessions(Exports(spark, folder).events)


def entry_item_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate session outcomes by entry item to compare landing page performance."""
    return sessions.entry_outcomes(visitor_sessions(spark, folder))


def item_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Count the visitors who view, then cart, then buy each item."""
    return funnel.item_funnel(Exports(spark, folder).events)


def abandoned_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Return cart additions not purchased within a day."""
    return funnel.abandoned_carts(Exports(spark, folder).events)


def lake_sql_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report traffic by month and event name, using SQL over views of the lake tables."""
    exports = Exports(spark, folder)
    return traffic.monthly_traffic(exports.events, exports.props)
