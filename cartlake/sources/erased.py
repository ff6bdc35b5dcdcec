"""The suppression list of erased visitors, stored in the lake and applied to every event load."""

from pyspark.sql import DataFrame

from cartlake.operators.joins import skew_join
from cartlake.sources import files
from cartlake.sources.lake import read_lake

ERASED_VISITORS = "erased_visitors"


def exclude_erased_visitors(df: DataFrame, table_path: str) -> DataFrame:
    """Filter out rows whose visitor was erased from the lake that contains ``table_path``."""
    spark = df.sparkSession
    path = files.sibling_path(spark, table_path, ERASED_VISITORS)
    if "visitorid" not in df.columns or not files.exists(spark, path):
        return df
    erased_visitors = read_lake(spark, path, "visitorid bigint")
    return skew_join(df, erased_visitors, ["visitorid"], "left_anti").select(df.columns)
