"""Named approximate queries over an export folder."""

from pyspark.sql import DataFrame, SparkSession

from cartlake.sketches import audiences, frequencies
from cartlake.sources.exports import Exports
from cartlake.sources.lake import write_lake
from cartlake.sources.scratch import scratch_path


def approx_item_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Return the event count and approximate distinct visitor count for each item."""
    return audiences.item_visitors(Exports(spark, folder).events)


def approx_active_visitors(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write daily visitor sketches and estimate active visitors over 1-day to 4-week windows."""
    sketches = audiences.daily_visitor_sketches(Exports(spark, folder).events)
    stored_sketches = write_lake(
        sketches, output or scratch_path(spark, "visitor-sketches")
    )
    return audiences.active_visitors(stored_sketches)


def approx_audience_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the visitor overlap between each pair of the 20 most active categories."""
    exports = Exports(spark, folder)
    return audiences.audience_overlap(exports.events, exports.props)


def approx_heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the items and visitors that each account for at least 0.5% of events."""
    return frequencies.heavy_hitters(
        Exports(spark, folder).events, ["itemid", "visitorid"]
    )


def approx_dwell_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-item quantiles of dwell time, the time until the visitor's next action."""
    return frequencies.dwell_quantiles(Exports(spark, folder).events)
