"""Verify that the published warehouse tables match the lake.

Tables are published separately, so a failure can leave a mix of stale and current tables. Row counts
alone would miss a stale item fact, whose event counts change while its items stay the same.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnull, lit, xxhash64, zeroifnull

from cartlake.functions.events import sum_counts
from cartlake.operators.copies import union_all
from cartlake.sources.versioned import read_tables
from cartlake.sources.warehouse import Warehouse


def compare_published(
    spark: SparkSession, paths: Mapping[str, str], warehouse: Warehouse
) -> DataFrame:
    """Return lake and warehouse row counts and an ``identical`` flag for each table in ``paths``.

    Each side's fingerprint is the sum of its 64-bit row hashes, which is order-independent but
    sensitive to duplicates. This scans each side once and shuffles a single row per task.
    """
    fingerprints = []
    for name, lake_df in zip(paths, read_tables(spark, paths.values())):
        # Cast to the lake schema: the warehouse may widen numeric types, which changes the hash.
        warehouse_df = warehouse.read(spark, name).to(lake_df.schema)
        fingerprints.append(_fingerprint(name, lake_df, "lake_rows"))
        fingerprints.append(_fingerprint(name, warehouse_df, "warehouse_rows"))
    is_identical = F.min("fingerprint") == F.max("fingerprint")
    return (
        union_all(fingerprints)
        .groupBy("table_name")
        .agg(
            *sum_counts(["lake_rows", "warehouse_rows"]),
            is_identical.alias("identical")
        )
    )


def _fingerprint(table: str, df: DataFrame, count_col: str) -> DataFrame:
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    return df.agg(
        lit(table).alias("table_name"),
        count("*").alias(count_col),
        zeroifnull(F.sum(row_hash.cast("decimal(38,0)"))).alias("fingerprint"),
    )
