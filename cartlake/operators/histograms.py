"""Exact percentiles for low-cardinality values, such as whole days or seconds."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, when


def histogram_percentiles(
    histogram: DataFrame,
    keys: Sequence[str],
    value_col: str,
    weight_col: str,
    percentiles: Mapping[str, int],
    *extra_aggs: Column,
) -> DataFrame:
    """Compute ``extra_aggs`` and the named percentiles of non-null ``value_col`` values per key.

    ``histogram`` has one row per key and value, with the observation count in ``weight_col``.
    Each percentile is the smallest value whose cumulative frequency reaches that percentage.
    """
    key_window = Window.partitionBy(*keys)
    valid_weight = when(isnotnull(value_col), col(weight_col))
    cumulative = histogram.withColumns(
        {
            "_up_to": F.sum(valid_weight).over(key_window.orderBy(value_col)),
            "_all": F.sum(valid_weight).over(key_window),
        }
    )
    percentile_aggs = [
        F.min(when(col("_up_to") * 100 >= col("_all") * percent, col(value_col))).alias(
            name
        )
        for name, percent in percentiles.items()
    ]
    return cumulative.groupBy(*keys).agg(*extra_aggs, *percentile_aggs)
