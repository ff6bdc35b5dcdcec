"""Repartitioning and equi-join helpers for tables with skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from cartlake.functions.nulls import all_not_null

# Cap the number of salted keys to bound the broadcast size. Any other key holds under 0.1% of
# the rows, and adaptive query execution (AQE) can still split it if needed.
MAX_HOT_KEYS = 1_000
MAX_SALT_BUCKETS = 4_096
ROWS_PER_SALT_BUCKET = 50_000


def repartition_for_fanout(
    df: DataFrame, keys: Sequence[str], num_partitions: int | None = None
) -> DataFrame:
    """Repartition by ``keys`` before a fan-out, defaulting to ``spark.sql.shuffle.partitions``.

    Without an explicit partition count, AQE coalesces partitions based on their current size,
    which would run the entire fan-out in one task.
    """
    num_partitions = num_partitions or int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return df.repartition(num_partitions, *keys)


def skew_join(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``left_df`` to ``right_df`` with a plan that lets AQE split skewed partitions.

    Spark splits a skewed partition only if both sides read directly from a shuffle and nothing
    downstream relies on the join's partitioning. Joining an aggregate on its grouping key, or
    grouping by that key afterwards, therefore disables skew handling. Adding a key's hash as an
    extra join key matches the same rows but forces dedicated shuffles for the join.

    No join hint is set: Spark broadcasts ``right_df`` only if it is small enough.
    """
    # Cast first, since equal numbers hash to the same value only if their types match.
    key_hash = F.hash(
        col(keys[0]).try_cast(left_df.schema[keys[0]].dataType.simpleString())
    )
    return (
        left_df.withColumn("_key_hash", key_hash)
        .join(right_df.withColumn("_key_hash", key_hash), [*keys, "_key_hash"], how)
        .drop("_key_hash")
    )


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    sizes: DataFrame,
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Left-join ``left_df`` to ``right_df``, salting hot keys before the shuffle.

    Use this for the largest inputs, which cannot be pre-aggregated. ``sizes`` holds per-key row
    counts in ``key_rows``; it affects only the distribution, never the result. Only hot-key rows
    of ``right_df`` are replicated. Rows with a null key never match and may go to any partition.

    The salt hashes each row's content with its partition id, so exact duplicates are also
    distributed and a retried task assigns the same salts as the failed attempt.
    """
    hot_keys = broadcast(
        sizes.filter(col("key_rows") > rows_per_slice)
        .orderBy(desc("key_rows"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, ceil(col("key_rows") / rows_per_slice).alias("_slices"))
    )
    num_buckets = least(coalesce("_slices", lit(1)), lit(MAX_SALT_BUCKETS))
    row_hash = xxhash64(spark_partition_id(), *left_df.columns)
    salt = when(all_not_null(*keys), pmod("_salt", num_buckets)).otherwise(col("_salt"))
    salted = left_df.withColumn("_salt", row_hash).join(hot_keys, list(keys), "left")
    right_with_buckets = right_df.join(hot_keys, list(keys), "left")
    return (
        salted.withColumn("_salt", salt)
        .join(
            right_with_buckets.withColumn(
                "_salt", explode(sequence(lit(0), num_buckets - 1))
            ),
            [*keys, "_salt"],
            "left",
        )
        .drop("_salt", "_slices")
    )
