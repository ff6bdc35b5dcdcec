"""The Parquet lake: one folder per table, overwritten in full."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartlake.sources.files import join

Schema = StructType | str

ITEMS = "items"
LAKE_TABLES = ("cats", "events", "props", ITEMS)


def lake_paths(lake_root: str) -> dict[str, str]:
    """Return the paths of the four lake tables, keyed by table name."""
    return {table: join(lake_root, table) for table in LAKE_TABLES}


def read_lake(
    spark: SparkSession, path: str, schema: Schema | None = None
) -> DataFrame:
    """Read a lake table. Passing a schema avoids the job that infers it from the files.

    The path may be a glob. Fails immediately if the table does not exist.
    """
    return (spark.read if schema is None else spark.read.schema(schema)).parquet(path)


def write_lake(rows: DataFrame, path: str, files: int | None = None) -> DataFrame:
    """Overwrite a table and return a DataFrame that reads it back.

    If ``files`` is set, the rows are repartitioned round-robin into that many files.
    Otherwise the existing partitions are written without a shuffle.
    """
    output_df = rows if files is None else rows.repartition(files)
    output_df.write.mode("overwrite").parquet(path)
    return read_lake(rows.sparkSession, path, rows.schema)


def replace_partitions(rows: DataFrame, path: str, *partition_cols: str) -> None:
    """Overwrite only the partitions present in ``rows`` (dynamic partition overwrite).

    Rebalancing writes one file for a small partition and splits a large one into several.
    """
    writer = rows.hint("rebalance", *partition_cols).write.partitionBy(*partition_cols)
    writer.option("partitionOverwriteMode", "dynamic").parquet(path, mode="overwrite")
