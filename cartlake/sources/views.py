"""SQL queries over lake tables, using temporary views named by the caller."""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession


@contextmanager
def lake_views(spark: SparkSession, tables: Mapping[str, DataFrame]) -> Iterator[None]:
    """Register each table as a temporary view for the duration of a ``with`` block.

    Raises ValueError if a name is already in use, since the view would silently shadow that table.
    """
    conflicts = sorted(name for name in tables if spark.catalog.tableExists(name))
    if conflicts:
        raise ValueError(f"a table or view already has the name {', '.join(conflicts)}")
    with ExitStack() as stack:
        for name, df in tables.items():
            df.createTempView(name)
            stack.callback(spark.catalog.dropTempView, name)
        yield


def query_lake(
    spark: SparkSession, sql: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run a SQL query over the named tables. The result is lazy and the views are dropped."""
    with lake_views(spark, tables):
        return spark.sql(sql)
