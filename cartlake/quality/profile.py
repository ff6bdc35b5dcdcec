"""Exact column profiles: null counts, cardinality and the most frequent value."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    grouping,
    inline,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructField, TimestampType

from cartlake.functions.time import format_utc
from cartlake.operators.copies import union_all


def null_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``row_count`` and ``null_count`` of every column, scanning each table once."""

    def build_summary(name: str) -> Column:
        return struct(
            lit(name).alias("column_name"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("null_count"),
        )

    return union_all(
        _unpivot_summaries(table, df, [build_summary(name) for name in df.columns])
        for table, df in tables.items()
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the :func:`null_counts` metrics plus each column's distinct count and mode.

    Ties for the mode resolve to the smallest value. Each table is scanned once, using one grouping
    set per column to count values in their original type.
    """
    profiles = []
    for table, df in tables.items():
        grouping_col = coalesce(
            *(when(grouping(name) == 0, name) for name in df.columns)
        )
        frequencies = df.groupingSets([[name] for name in df.columns], *df.columns).agg(
            grouping_col.alias("_of"), count("*").alias("_rows")
        )
        summaries = [_column_profile(field) for field in df.schema]
        profiles.append(_unpivot_summaries(table, frequencies, summaries))
    return union_all(profiles)


def _column_profile(field: StructField) -> Column:
    """Build an aggregate that profiles one column from the value frequencies of all columns."""
    value = col(field.name)
    freq = when(col("_of") == field.name, col("_rows"))
    top = F.min(
        when(value.isNotNull(), struct((-freq).alias("rarity"), value.alias("value")))
    )
    is_timestamp = isinstance(field.dataType, TimestampType)
    return struct(
        lit(field.name).alias("column_name"),
        zeroifnull(F.sum(freq)).alias("row_count"),
        zeroifnull(F.sum(when(value.isNull(), freq))).alias("null_count"),
        count(value).alias("distinct_count"),
        (
            format_utc(top["value"]) if is_timestamp else top["value"].cast("string")
        ).alias("top_value"),
        zeroifnull(-top["rarity"]).alias("top_count"),
    )


def _unpivot_summaries(table: str, df: DataFrame, summaries: list[Column]) -> DataFrame:
    totals = df.agg(array(*summaries).alias("columns"))
    return totals.select(lit(table).alias("table_name"), inline("columns"))
