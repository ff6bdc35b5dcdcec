"""Operators for values versioned by ``date``: latest records, validity intervals and as-of joins.

Windows here run over one row per key and date, so their size is bounded by the number of dates
regardless of how many records a key has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    lag,
    last,
    lead,
    rank,
    spark_partition_id,
    struct,
    when,
)

from cartlake.functions.nulls import all_not_null
from cartlake.operators.joins import skew_join, salted_join


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: str = "date"
) -> DataFrame:
    """Return all rows with the maximum ``order_by`` per key, including ties and duplicates.

    Rows with a null key or a null ``order_by`` are excluded. Each partition first drops locally
    superseded rows, so old values are not shuffled and large numbers of ties stay distributed.
    """
    local_window = Window.partitionBy(*keys, "_task").orderBy(desc(order_by))
    candidates = (
        df.filter(all_not_null(*keys, order_by))
        .withColumn("_task", spark_partition_id())
        .withColumn("_recency", rank().over(local_window))
        .filter(col("_recency") == 1)
        .select(df.columns)
    )
    # Reading every column lets both sides of the join share one scan and one shuffle.
    max_order_value = F.max(struct(order_by, struct(*df.columns)))[order_by]
    latest = candidates.groupBy(*keys).agg(max_order_value.alias(order_by))
    return skew_join(candidates, latest, [*keys, order_by], "left_semi").select(
        df.columns
    )


def latest_record(condition: Column | None = None) -> Column:
    """Build an aggregate for the ``date`` and ``value`` of the latest row matching ``condition``.

    The lake stores no time of day, so ties are broken by the greatest string value, nulls lowest.
    The result is a struct, which distinguishes a null value from a missing record.
    """
    record = struct("date", "value")
    return F.max(record if condition is None else when(condition, record))


def get_latest_values(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key with the ``date`` and ``value`` selected by :func:`latest_record`."""
    return (
        df.groupBy(*keys).agg(latest_record().alias("latest")).select(*keys, "latest.*")
    )


def build_validity_intervals(
    daily_df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Collapse one row per key and date into SCD Type 2 intervals of consecutive equal values.

    ``valid_from`` is inclusive. ``valid_to`` is exclusive, and null for the current interval.
    """
    date_window = Window.partitionBy(*keys).orderBy("date")
    state = struct(*value_cols)
    return (
        daily_df.withColumn("unchanged", state.eqNullSafe(lag(state).over(date_window)))
        .filter(~col("unchanged"))
        .select(
            *keys,
            col("date").alias("valid_from"),
            lead("date").over(date_window).alias("valid_to"),
            *value_cols,
        )
    )


def join_as_of(df: DataFrame, daily_df: DataFrame, key: str) -> DataFrame:
    """Left-join each row to the latest ``daily_df`` row for its key on or before its date.

    ``daily_df`` must have at most one row per key and date. Unmatched rows get nulls. Matches are
    resolved once per distinct key and date, then attached with an equi-join.
    """
    join_keys = [key, "date"]
    value_cols = [name for name in daily_df.columns if name not in join_keys]
    key_counts = (
        df.filter(all_not_null(*join_keys))
        .groupBy(join_keys)
        .agg(count("*").alias("key_rows"))
    )
    states = daily_df.select(*join_keys, struct(*value_cols).alias("_state"))
    # The default range frame includes all rows with the same date as the current row.
    date_window = Window.partitionBy(key).orderBy("date")
    matches = (
        key_counts.unionByName(states, allowMissingColumns=True)
        .withColumn("_state", last("_state", ignorenulls=True).over(date_window))
        .filter(all_not_null("key_rows", "_state"))
        .select(*join_keys, "_state.*")
    )
    return salted_join(df, matches, join_keys, sizes=key_counts).select(
        *df.columns, *value_cols
    )
