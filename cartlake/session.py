"""Spark session setup for the CLI and tests.

The library works with any session: results do not depend on the session time zone or ANSI mode.
These settings only improve performance and stability.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Above 2,000 shuffle partitions, Spark reports average block sizes by default,
    # which would hide skewed keys from adaptive query execution (AQE).
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Unlike the INT96 default, this encoding has min/max statistics that enable data skipping.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "cartlake", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. Set the master through ``spark-submit`` or ``settings``."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()
