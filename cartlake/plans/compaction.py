"""Compact the small files left by daily and late loads in a table partitioned by ``event_date``."""

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    lit,
    regexp_extract,
    substring_index,
)

from cartlake.concurrency import run_concurrently
from cartlake.plans.partitioned import require_complete_loads
from cartlake.sources import files
from cartlake.sources.lake import read_lake, write_lake
from cartlake.sources.rewrites import TableRewrite
from cartlake.sources.scratch import materialize

logger = logging.getLogger(__name__)

TARGET_BYTES = 128 << 20


def compact_by_date(
    spark: SparkSession, table_path: str, target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Compact partitions whose files average under half ``target_bytes`` into target-sized files.

    Returns each ``event_date`` with its ``bytes_before``, ``files_before`` and ``files_after``. Row
    contents and all other partitions are unchanged. If interrupted, rerun to resume.
    """
    require_complete_loads(spark, table_path)
    rewrite = TableRewrite(
        spark,
        table_path,
        partial(_replace_staged_partitions, spark, table_path, target_bytes),
    )
    rewrite.resume()
    sizes = materialize(_list_partition_sizes(spark, table_path), "file-sizes")
    partitions = sizes.collect()
    fragmented = [
        row for row in partitions if row.files > max(1, 2 * row.bytes / target_bytes)
    ]
    if fragmented:
        logger.info(
            "compacting %d of the %d dates of %s",
            len(fragmented),
            len(partitions),
            table_path,
        )
        partition_paths = [files.join(table_path, row.folder) for row in fragmented]
        df = spark.read.option("basePath", table_path).parquet(*partition_paths)
        writer = df.hint("rebalance", "event_date").write.partitionBy("event_date")
        rewrite.run(
            writer.option("partitionOverwriteMode", "static").mode("overwrite").parquet
        )
    before = sizes.toDF("folder", "bytes_before", "files_before")
    after = _list_partition_sizes(spark, table_path).select(
        "folder", col("files").alias("files_after")
    )
    event_date = substring_index("folder", "=", -1).try_cast("date").alias("event_date")
    return before.join(after, "folder").select(
        event_date, "bytes_before", "files_before", "files_after"
    )


def with_partition_stats(report: DataFrame, events: DataFrame) -> DataFrame:
    """Add each partition's current row, visitor and item counts to the compaction report."""
    stats = events.groupBy(col("event_date").alias("day")).agg(
        count("*").alias("event_rows"),
        count_distinct("visitorid").alias("visitors"),
        count_distinct("itemid").alias("item_count"),
    )
    joined = stats.join(report, col("day").eqNullSafe(col("event_date")))
    return joined.drop("event_date").withColumnRenamed("day", "event_date")


def _list_partition_sizes(spark: SparkSession, path: str) -> DataFrame:
    """Return total ``bytes`` and ``files`` per partition ``folder``, without opening any files."""
    listing = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    folder = regexp_extract("path", ".*/(event_date=[^/]+)/", 1).alias("folder")
    return listing.groupBy(folder).agg(
        F.sum("length").alias("bytes"), count("*").alias("files")
    )


def _replace_staged_partitions(
    spark: SparkSession, table_path: str, target_bytes: int, staged: str
) -> None:
    """Overwrite partitions from staging concurrently, deriving file counts from the staged sizes."""
    partitions = _list_partition_sizes(spark, staged).collect()
    schema = read_lake(spark, files.join(staged, partitions[0].folder)).schema

    def replace_partition(folder: str, size_bytes: int, _: int) -> None:
        df = read_lake(spark, files.join(staged, folder), schema)
        target_path = files.join(table_path, folder)
        num_files = max(1, round(size_bytes / target_bytes))
        df = df.repartition(num_files) if num_files > 1 else df.coalesce(1)
        if "part" not in df.columns:
            write_lake(df, target_path)
            return
        writer = df.withColumn("part", lit("_compacted")).write.partitionBy("part")
        writer.option("partitionOverwriteMode", "static").parquet(
            target_path, mode="overwrite"
        )

    run_concurrently(spark, [partial(replace_partition, *row) for row in partitions])
