"""Heavy hitters and dwell time quantiles, computed in bounded memory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, isnotnull, struct, when

from cartlake.operators.histograms import histogram_percentiles
from cartlake.visitors.browsing import dwell_histogram

# A single task merges all per-partition summaries, so their number must not grow with the input.
MAX_SUMMARIES = 10_000


def heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.005
) -> DataFrame:
    """Return the ids that make up at least ``min_share`` of each id column's non-null values.

    The first pass builds a Misra-Gries summary with ``2 / min_share`` counters, which may give
    false positives but no false negatives. The second pass counts only those candidates, giving
    exact counts without shuffling every id.
    """
    freq_items = (
        df.coalesce(MAX_SUMMARIES)
        .freqItems(list(columns), support=min_share / 2)
        .first()
    )
    key_structs = [
        struct(
            when(isnotnull(name), name).alias("key_column"),
            when(col(name).isin(candidates), col(name)).alias("key_value"),
        )
        for name, candidates in zip(columns, freq_items)
    ]
    counts = (
        df.select(inline(array(*key_structs)))
        .groupBy("key_column", "key_value")
        .agg(count("*").alias("estimated_rows"))
    )
    share = col("estimated_rows") / F.sum("estimated_rows").over(
        Window.partitionBy("key_column")
    )
    return (
        counts.withColumn("share", share)
        .filter(isnotnull("key_value") & (col("share") >= min_share))
        .drop("share")
    )


def dwell_quantiles(events: DataFrame) -> DataFrame:
    """Return the median, 90th and 99th percentile of dwell time per item, in seconds.

    Dwell times are whole seconds up to 30 minutes, so an exact histogram is no larger than a
    quantile sketch would be.
    """
    return histogram_percentiles(
        dwell_histogram(events),
        ["itemid"],
        "dwell",
        "views",
        {"p50": 50, "p90": 90, "p99": 99},
        F.sum("views").alias("dwell_count"),
    )
