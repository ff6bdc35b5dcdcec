"""Named data quality queries that run on a folder of exports.

Queries that write tables do so under ``output``, which defaults to the session's scratch space.
"""

from pyspark.sql import DataFrame, SparkSession

from cartlake.items.fact import build_counted_item_fact
from cartlake.quality import deliveries, events, fact_audit, profile
from cartlake.sources import files
from cartlake.sources.datasets import DATASETS
from cartlake.sources.exports import Exports
from cartlake.sources.lake import write_lake
from cartlake.sources.scratch import scratch_path, scratch_warehouse


def validate_events(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Write the valid events and quarantine the invalid ones with their failed rules."""
    exports = Exports(spark, folder)
    output = output or scratch_path(spark, "checked-events")
    return events.quarantine_events(exports.raw_events, exports.props, output)


def dedupe_events(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Deduplicate events that were logged or delivered more than once, and write the result."""
    deduped_events = events.distinct_events(Exports(spark, folder).raw_events)
    return write_lake(deduped_events, output or scratch_path(spark, "distinct-events"))


def profile_lake_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Report the null count, cardinality and most frequent value of every ingested column."""
    exports = Exports(spark, folder)
    tables = {"cats": exports.cats, "events": exports.events, "props": exports.props}
    return profile.profile_columns(
        {name: df.drop("delivered") for name, df in tables.items()}
    )


def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report late-arrival metrics for each delivery."""
    exports = Exports(spark, folder)
    return deliveries.late_arrivals(exports.events, exports.props)


def daily_volume_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily delivered event volumes, flagging outliers against the trailing 14-day median."""
    return deliveries.volume_anomalies(Exports(spark, folder).events)


def audit_item_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each item is dropped, duplicated or present exactly once in the item fact."""
    exports = Exports(spark, folder)
    return fact_audit.audit_items(exports.cats, exports.events, exports.props)


def reconcile_event_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile item fact totals with the event log, reporting missing and overcounted events."""
    exports = Exports(spark, folder)
    fact = build_counted_item_fact(exports.cats, exports.events, exports.props)
    return fact_audit.reconcile_totals(exports.events, fact)


def property_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find item properties with multiple values on the same date."""
    return fact_audit.property_conflicts(Exports(spark, folder).raw_props)
