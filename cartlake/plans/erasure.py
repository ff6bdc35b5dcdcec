"""Apply visitor erasure requests to the lake and its derived tables."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cartlake.functions.nulls import all_not_null
from cartlake.plans.stages import build_items
from cartlake.sources import files
from cartlake.sources.erased import ERASED_VISITORS, exclude_erased_visitors
from cartlake.sources.lake import lake_paths, read_lake, write_lake
from cartlake.sources.rewrites import TableRewrite

logger = logging.getLogger(__name__)

VISITORS = "visitors"

HASH_JOIN_SETTING = "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold"
PARTITION_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"


def erase_visitors(
    requests: DataFrame, lake_root: str, run_date: date, count_type: str = "int"
) -> DataFrame:
    """Apply erasures ``requested`` on or before ``run_date`` and return the remaining events.

    The visitors are first added to the lake's suppression list, which excludes them from all later
    loads. Their rows are then deleted from ``events`` and, if it exists, ``visitors``, and the item
    fact is rebuilt. Each table is fully overwritten, so no older version remains. If interrupted,
    rerun to resume. Downstream copies, such as the warehouse, must be rebuilt separately.
    """
    spark = requests.sparkSession
    paths = lake_paths(lake_root)
    due_requests = requests.filter(
        all_not_null("visitorid") & (col("requested") <= run_date)
    ).select("visitorid")
    suppression_path = files.join(lake_root, ERASED_VISITORS)
    exclude_erased_visitors(due_requests.distinct(), suppression_path).write.parquet(
        suppression_path, mode="append"
    )
    erased = read_lake(spark, suppression_path, due_requests.schema)
    for table in ("events", VISITORS):
        _erase_from_table(spark, files.join(lake_root, table), erased)
    build_items(spark, *paths.values(), files=None, count_type=count_type)
    return read_lake(spark, paths["events"])


def _erase_from_table(spark: SparkSession, path: str, erased: DataFrame) -> None:
    rewrite = TableRewrite(
        spark,
        path,
        lambda staging_path: write_lake(read_lake(spark, staging_path), path),
    )
    rewrite.resume()
    if not files.exists(spark, path):
        return
    df = read_lake(spark, path)
    if (
        df.select("visitorid")
        .distinct()
        .join(erased, "visitorid", "left_semi")
        .isEmpty()
    ):
        return
    if files.exists(spark, files.join(path, "{*=*,_spark_metadata}")):
        raise ValueError(
            f"{path} is kept by a load or a stream; run that again into a new table"
        )
    logger.info("erasing visitors from %s", path)
    with _prefer_hash_joins(spark):
        rewrite.run(
            lambda staging_path: write_lake(
                exclude_erased_visitors(df, path), staging_path
            )
        )


@contextmanager
def _prefer_hash_joins(spark: SparkSession) -> Iterator[None]:
    """Temporarily prefer shuffled hash joins, to apply the suppression list without sorting rows.

    Unlike a join hint, this uses runtime statistics: Spark still broadcasts a small list, and still
    uses a sort-merge join if a partition of the list exceeds the advisory partition size.
    """
    original_threshold = spark.conf.get(HASH_JOIN_SETTING)
    spark.conf.set(HASH_JOIN_SETTING, spark.conf.get(PARTITION_SIZE_SETTING))
    try:
        yield
    finally:
        spark.conf.set(HASH_JOIN_SETTING, original_threshold)
