"""Bucketed Parquet folders, which Spark can join and group on the bucket key without a shuffle.

Spark tracks bucketing only in its catalog, so a folder is temporarily registered as an external
table to read or write it. Dropping that table does not delete the files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from cartlake.sources.files import qualify_path


def write_buckets(
    spark: SparkSession, writer: DataFrameWriter, path: str, key: str, num_buckets: int
) -> None:
    """Overwrite a folder with bucketed Parquet. Each task writes one file per non-empty bucket."""
    with _temp_table_name(spark) as name:
        bucketed_writer = writer.bucketBy(num_buckets, key).sortBy(key)
        bucketed_writer.saveAsTable(
            name, "parquet", "overwrite", path=qualify_path(spark, path)
        )


def read_buckets(
    spark: SparkSession, path: str, schema: StructType, key: str, num_buckets: int
) -> DataFrame:
    """Read a folder, or a glob of folders, written with the same bucket key and bucket count."""
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema.toNullable().toDDL()}) USING parquet"
            f" CLUSTERED BY ({key}) INTO {num_buckets} BUCKETS LOCATION :path",
            {"path": qualify_path(spark, path)},
        )
        return spark.table(name)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"cartlake_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
