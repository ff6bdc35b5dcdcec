"""Per-group and global ranking operators."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    get,
    lit,
    spark_partition_id,
)

from cartlake.operators.joins import skew_join
from cartlake.sources.scratch import materialize


def top_n_per_group(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``.

    Spark turns the filter into a limit on each side of the shuffle, so every task sends at most
    ``n`` rows per group, regardless of group size.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= n)


def with_global_running_totals(
    df: DataFrame, order_by: Sequence[Column | str], **amounts: Column
) -> DataFrame:
    """Add a running total over the whole table for each named integer amount.

    ``order_by`` must have no ties. An unpartitioned window would move all rows to a single task.
    Instead, rows are range-partitioned and each partition is offset by the totals of the preceding
    ones. Only those totals, one row per shuffle partition, are collected to the driver.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id()),
        "ranges",
    )
    sums = [F.sum(amount).alias(name) for name, amount in amounts.items()]
    totals = {
        row["_range"]: row for row in partitioned.groupBy("_range").agg(*sums).collect()
    }

    def get_partition_offset(name: str) -> Column:
        subtotals = (
            totals[i][name] if i in totals else 0 for i in range(max(totals, default=0))
        )
        return get(lit(list(accumulate(subtotals, initial=0))), "_range")

    window = Window.partitionBy("_range").orderBy(*order_by)
    running_totals = {
        name: get_partition_offset(name) + F.sum(amount).over(window)
        for name, amount in amounts.items()
    }
    return partitioned.withColumns(running_totals).drop("_range")


def with_global_rank(
    df: DataFrame, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add a 1-based global row number. ``order_by`` must have no ties."""
    return with_global_running_totals(df, order_by, **{rank_col: lit(1)})


def with_group_rank(
    df: DataFrame, key: str, order_by: Sequence[Column | str], rank_col: str
) -> DataFrame:
    """Add a 1-based row number per key, tolerating skewed keys. ``order_by`` must have no ties."""
    ranked = with_global_rank(df, [key, *order_by], rank_col)
    min_ranks = ranked.groupBy(key).agg(F.min(rank_col).alias("_first"))
    group_rank = col(rank_col) - col("_first") + 1
    return (
        skew_join(ranked, min_ranks, [key])
        .withColumn(rank_col, group_rank)
        .drop("_first")
    )


def quantile_bins(
    df: DataFrame, value_col: str, num_bins: int, bin_col: str
) -> DataFrame:
    """Map each distinct value to one of ``num_bins`` equal-frequency bins, numbered from 1.

    Tied rows all take the bin of the first row with that value.
    """
    histogram = with_global_running_totals(
        df.groupBy(value_col).count(), [value_col], up_to=col("count")
    )
    rows_below = col("up_to") - col("count")
    total_rows = df.agg(count("*")).scalar()
    bin_index = call_function("div", rows_below * num_bins, total_rows)
    return histogram.select(value_col, (bin_index + 1).cast("int").alias(bin_col))
