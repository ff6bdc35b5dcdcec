"""Represent duplicate rows as a single row with a ``copies`` count.

Counting collapses duplicates before any shuffle, so many identical rows pass through joins and
windows as a single row and are only exploded again at the end.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, greatest, lit, sequence

from cartlake.operators.joins import repartition_for_fanout

COPIES_PER_CHUNK = 10_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence count as ``copies``."""
    return df.groupBy(df.columns).agg(count("*").alias("copies"))


def merge_duplicate_counts(counts_df: DataFrame) -> DataFrame:
    """Sum ``copies`` across rows that match on all other columns."""
    group_cols = [name for name in counts_df.columns if name != "copies"]
    return counts_df.groupBy(group_cols).agg(F.sum("copies").alias("copies"))


def explode_numbered_duplicates(
    counts_df: DataFrame,
    index_col: str,
    num_partitions: int | None = None,
    chunk: int = COPIES_PER_CHUNK,
) -> DataFrame:
    """Repeat each row ``copies`` times (must be positive), numbered from 1 in ``index_col``.

    Rows with many copies are exploded in chunks distributed across ``num_partitions`` partitions.
    """
    chunk_ends = explode(sequence("copies", lit(1), lit(-chunk)))
    chunks = repartition_for_fanout(
        counts_df.withColumn("copies", chunk_ends), counts_df.columns, num_partitions
    )
    chunk_start = greatest(col("copies") - (chunk - 1), lit(1))
    return chunks.withColumn(index_col, explode(sequence(chunk_start, "copies"))).drop(
        "copies"
    )


def explode_duplicates(
    counts_df: DataFrame,
    num_partitions: int | None = None,
    chunk: int = COPIES_PER_CHUNK,
) -> DataFrame:
    """Repeat each row ``copies`` times; the inverse of :func:`count_duplicates`."""
    return explode_numbered_duplicates(counts_df, "_copy", num_partitions, chunk).drop(
        "_copy"
    )
