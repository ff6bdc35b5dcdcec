"""Subcommands for loading CSV deliveries into the lake and the warehouse."""

from argparse import Namespace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartlake.cli import options
from cartlake.plans import (
    compaction,
    erasure,
    landing,
    merges,
    partitioned,
    refresh,
    retention,
    stages,
)
from cartlake.quality.lines import audit_files, quarantine_lines
from cartlake.quality.publication import compare_published
from cartlake.sources import files
from cartlake.sources.csv import read_csv, read_lines
from cartlake.sources.datasets import CATS, DATASETS, EVENTS, PROPS, Dataset
from cartlake.sources.exports import Exports
from cartlake.sources.lake import LAKE_TABLES, read_lake, write_lake
from cartlake.sources.versioned import VersionedTables

_SOURCE_ROOT_HELP = "folder with the CSV folders cats, events and props"


def add_commands(subparsers) -> None:
    """Register the loading and maintenance subcommands."""
    for name, dataset in {
        "categories": CATS,
        "events": EVENTS,
        "properties": PROPS,
    }.items():
        parser = options.add_command(
            subparsers,
            f"ingest-{name}",
            _ingest,
            source="CSV folder or glob",
            output="lake table",
        )
        parser.set_defaults(ingested=dataset)
        options.add_files_option(parser, dataset.files)

    input_args = {name: f"lake table of {name}" for name in DATASETS}
    parser = options.add_command(
        subparsers, "build-items", _build, **input_args, output="lake table"
    )
    options.add_files_option(parser, stages.ITEM_FILES)
    options.add_count_type_option(parser)

    for name, handler in {"publish": _publish, "verify": _verify}.items():
        parser = options.add_command(
            subparsers, name, handler, **input_args, items="the item fact"
        )
        parser.add_argument(
            "--tables",
            nargs=4,
            default=LAKE_TABLES,
            metavar="NAME",
            help="names in the warehouse",
        )
        options.add_warehouse_options(parser)

    parser = options.add_command(
        subparsers,
        "refresh",
        _refresh,
        source_root=_SOURCE_ROOT_HELP,
        lake_root="folder of the lake",
    )
    parser.add_argument(
        "--run-id", help="name of this run; give it again to resume after a stop"
    )
    options.add_count_type_option(parser)
    options.add_warehouse_options(parser)

    parser = options.add_command(
        subparsers,
        "merge",
        _merge,
        source_root=f"{_SOURCE_ROOT_HELP} of one batch",
        output="table folder",
    )
    parser.add_argument(
        "--into",
        required=True,
        choices=["events", "current-properties", "item-dimension", "item-fact"],
        help="which kind of table the output is",
    )
    parser.add_argument(
        "--batch-id", required=True, help="name under which the batch counts once"
    )
    options.add_count_type_option(parser)

    parser = options.add_command(
        subparsers,
        "land",
        _land,
        source_root=f"{_SOURCE_ROOT_HELP} of one day",
        folder="export folder",
    )
    parser.add_argument(
        "--delivered",
        required=True,
        type=date.fromisoformat,
        help="day on which the files came",
    )

    parser = options.add_command(
        subparsers, "compact", _compact, table="events stored by date"
    )
    parser.add_argument(
        "--target-mb", type=int, default=128, help="file size (default: 128)"
    )

    parser = options.add_command(
        subparsers,
        "erase",
        _erase,
        lake_root="folder of the lake",
        requests="Parquet table",
    )
    parser.add_argument(
        "--day",
        required=True,
        type=date.fromisoformat,
        help="later requests wait for a later run",
    )
    options.add_count_type_option(parser)

    parser = options.add_command(
        subparsers, "expire", _expire, lake_root="lake of recent events"
    )
    parser.add_argument(
        "--day", required=True, type=date.fromisoformat, help="day of the run"
    )
    parser.add_argument(
        "--age-days",
        type=int,
        default=retention.RETENTION_DAYS,
        help="age at which a delivery expires (default: %(default)s)",
    )
    parser.add_argument(
        "--load-from", help="export folder whose new days are loaded first"
    )

    options.add_command(
        subparsers,
        "check-files",
        _check,
        source_root=_SOURCE_ROOT_HELP,
        output="folder for the results",
    )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Overwrite a lake table with typed rows parsed from its CSV files."""
    stages.ingest(spark, args.ingested, args.source, args.output, args.files)


def _build(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the item fact table from the three lake tables."""
    stages.build_items(
        spark,
        args.cats,
        args.events,
        args.props,
        args.output,
        args.files,
        args.count_type,
    )


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Copy the four lake tables into the warehouse."""
    stages.publish(spark, _paths_by_table(args), options.warehouse_from_args(args))


def _verify(spark: SparkSession, args: Namespace) -> None:
    """Reconcile the four warehouse tables against the lake and fail on any row mismatch."""
    report = compare_published(
        spark, _paths_by_table(args), options.warehouse_from_args(args)
    )
    if mismatched_tables := sorted(
        row.table_name for row in report.collect() if not row.identical
    ):
        raise SystemExit(
            f"the warehouse differs from the lake in {', '.join(mismatched_tables)}"
        )


def _paths_by_table(args: Namespace) -> dict[str, str]:
    if len(set(args.tables)) < len(args.tables):
        raise SystemExit("the four table names must differ")
    return dict(zip(args.tables, [args.cats, args.events, args.props, args.items]))


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Rebuild the lake, the item fact table and the warehouse from all CSV files."""
    warehouse = options.warehouse_from_args(args)
    refresh.full_refresh(
        spark, args.source_root, args.lake_root, warehouse, args.run_id, args.count_type
    )


def _merge(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of new CSV files into a table without rereading earlier batches.

    For the item fact table, the batch's cats folder must contain the full category tree.
    """
    files.require_disjoint_paths(spark, args.output, [args.source_root])

    def read_raw(dataset: Dataset) -> DataFrame:
        return read_csv(spark, files.join(args.source_root, dataset.name), dataset)

    def read_typed(dataset: Dataset) -> DataFrame:
        return dataset.to_lake(read_raw(dataset))

    merge_args = args.output, args.batch_id
    match args.into:
        case "events":
            partitioned.load_events(read_raw(EVENTS), *merge_args)
        case "current-properties":
            merges.merge_current_properties(read_typed(PROPS), *merge_args)
        case "item-dimension":
            merges.merge_item_dimension(read_typed(PROPS), *merge_args)
        case "item-fact":
            merges.merge_item_fact(
                *map(read_typed, DATASETS.values()), *merge_args, args.count_type
            )


def _land(spark: SparkSession, args: Namespace) -> None:
    """Load one day's CSV files into the export folder read by named queries and streaming jobs."""
    landing.land_delivery(spark, args.source_root, args.folder, args.delivered)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact the small files in each date partition without changing the data."""
    compaction.compact_by_date(spark, args.table, args.target_mb << 20)


def _erase(spark: SparkSession, args: Namespace) -> None:
    """Apply visitor erasure requests up to the given day and suppress those IDs in future loads."""
    requests = read_lake(spark, args.requests)
    erasure.erase_visitors(requests, args.lake_root, args.day, args.count_type)


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Aggregate expired event deliveries into item totals and print the folders safe to delete."""
    if args.load_from:
        files.require_disjoint_paths(spark, args.lake_root, [args.load_from])
        retention.load_deliveries(Exports(spark, args.load_from).events, args.lake_root)
    elif not VersionedTables(spark, args.lake_root).current().number:
        raise SystemExit(
            f"no deliveries have been loaded into {args.lake_root}; see --load-from"
        )
    retention.expire_events(spark, args.lake_root, args.day, args.age_days)
    for folder in retention.expired_folders(spark, args.lake_root):
        print(folder)


def _check(spark: SparkSession, args: Namespace) -> None:
    """Audit CSV files, write valid lines to typed tables and quarantine the rest.

    Writes the tables cats, events, props, quarantine and audit to the output folder.
    """
    files.require_disjoint_paths(spark, args.output, [args.source_root])
    lines = {
        name: read_lines(spark, files.join(args.source_root, name)) for name in DATASETS
    }
    write_lake(audit_files(lines), files.join(args.output, "audit"))
    quarantine_lines(spark, lines, args.output, files.join(args.output, "quarantine"))
