"""Land daily CSV deliveries in the export folder read by the named queries and streams."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import SparkSession

from cartlake.concurrency import run_concurrently
from cartlake.sources import files
from cartlake.sources.csv import read_csv
from cartlake.sources.datasets import CATS, DATASETS, Dataset
from cartlake.sources.exports import Exports
from cartlake.sources.lake import write_lake

logger = logging.getLogger(__name__)


def land_delivery(
    spark: SparkSession, source_root: str, export_root: str, delivery_date: date
) -> None:
    """Load one day's CSV folders into the exports. At least one of the three must be present.

    Unlike the lake, the exports preserve millisecond precision and each row's ``delivered`` date.
    The category tree is a full snapshot and overwrites the previous one. Events and properties
    already landed for the date are skipped, because a stream would treat rewritten files as new.
    """
    files.require_disjoint_paths(spark, export_root, [source_root])
    source_paths = {name: files.join(source_root, name) for name in DATASETS}
    available_datasets = [
        DATASETS[name]
        for name, path in source_paths.items()
        if files.exists(spark, path)
    ]
    if not available_datasets:
        raise FileNotFoundError(
            f"{source_root} has none of the folders {', '.join(DATASETS)}"
        )

    def land_dataset(dataset: Dataset) -> None:
        target_path = Exports(spark, export_root).raw_path(dataset)
        if dataset is not CATS:
            target_path = files.join(target_path, f"delivered={delivery_date}")
            if files.exists(spark, files.join(target_path, "_SUCCESS")):
                logger.info("%s of %s have landed before", dataset.name, delivery_date)
                return
        write_lake(read_csv(spark, source_paths[dataset.name], dataset), target_path)
        logger.info("landed %s in %s", dataset.name, target_path)

    run_concurrently(
        spark, [partial(land_dataset, dataset) for dataset in available_datasets]
    )
