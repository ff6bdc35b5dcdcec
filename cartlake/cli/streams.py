"""Subcommands for running the streaming jobs."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from cartlake.cli import options
from cartlake.sources.datasets import EVENTS, PROPS, Dataset
from cartlake.sources.deliveries import stream_deliveries
from cartlake.sources.lake import read_lake
from cartlake.streaming import activity, events, items, visitors
from cartlake.streaming.run import Progress, await_queries

_EVENTS_PATH_ARG = {"events": "folder in which Parquet files of delivered events land"}
_PROPS_PATH_ARG = {
    "props": "folder in which Parquet files of delivered property rows land"
}


def add_commands(subparsers) -> None:
    """Register the streaming subcommands."""
    jobs = {
        "ingest-events": (
            _ingest,
            {"source": "folder in which CSV files of events land"},
        ),
        "dedupe-events": (_dedupe, _EVENTS_PATH_ARG),
        "hourly-activity": (
            _count_hourly_events,
            {**_EVENTS_PATH_ARG, "set_aside": "table for unpunctual rows"},
        ),
        "category-activity": (
            _count_category_events,
            {**_EVENTS_PATH_ARG, "catalog": "lake table of props"},
        ),
        "sessions": (_sessionize, _EVENTS_PATH_ARG),
        "cart-conversions": (_match_conversions, _EVENTS_PATH_ARG),
        "item-fact": (
            _update_item_fact,
            {"cats": "lake table of cats", **_EVENTS_PATH_ARG, **_PROPS_PATH_ARG},
        ),
        "availability-changes": (_alert_on_availability, _PROPS_PATH_ARG),
    }
    for name, (handler, input_args) in jobs.items():
        parser = options.add_command(
            subparsers,
            f"stream-{name}",
            handler,
            **input_args,
            output="table",
            progress="checkpoint folder",
        )
        parser.add_argument(
            "--every",
            help="keep running at this interval, such as '5 minutes' (default: run once)",
        )
        parser.add_argument(
            "--files-per-batch", type=int, help="default: all new files"
        )
        if handler is _update_item_fact:
            options.add_count_type_option(parser)


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Append each incoming CSV file to the lake's events table exactly once."""
    await_queries(
        events.ingest_events(
            spark, args.source, *_get_sink_args(args), args.files_per_batch
        )
    )


def _dedupe(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the event stream."""
    await_queries(
        events.dedupe_events(_read_stream(spark, args, EVENTS), *_get_sink_args(args))
    )


def _count_hourly_events(spark: SparkSession, args: Namespace) -> None:
    """Maintain hourly event counts."""
    raw_events = _read_stream(activity.build_hourly_session(spark), args, EVENTS)
    await_queries(
        activity.hourly_activity(raw_events, args.set_aside, *_get_sink_args(args))
    )


def _count_category_events(spark: SparkSession, args: Namespace) -> None:
    """Maintain event counts per category over a one-day sliding window."""
    props = read_lake(spark, args.catalog)
    await_queries(
        activity.category_activity(
            _read_stream(spark, args, EVENTS), props, *_get_sink_args(args)
        )
    )


def _sessionize(spark: SparkSession, args: Namespace) -> None:
    """Maintain a table of visitor sessions."""
    await_queries(
        visitors.sessions(_read_stream(spark, args, EVENTS), *_get_sink_args(args))
    )


def _match_conversions(spark: SparkSession, args: Namespace) -> None:
    """Match add-to-cart events with purchases that follow within an hour."""
    await_queries(
        visitors.cart_conversions(
            _read_stream(spark, args, EVENTS), *_get_sink_args(args)
        )
    )


def _update_item_fact(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the item fact table."""
    streams = _read_stream(spark, args, EVENTS), _read_stream(spark, args, PROPS)
    cats = read_lake(spark, args.cats)
    await_queries(
        items.item_fact(cats, *streams, *_get_sink_args(args), args.count_type)
    )


def _alert_on_availability(spark: SparkSession, args: Namespace) -> None:
    """Emit an alert when an item goes out of stock or is restocked.

    A day's rows must be in the same micro-batch, so set --files-per-batch only if there is one
    file per day.
    """
    await_queries(
        items.availability_changes(
            _read_stream(spark, args, PROPS), *_get_sink_args(args)
        )
    )


def _read_stream(spark: SparkSession, args: Namespace, dataset: Dataset) -> DataFrame:
    return stream_deliveries(
        spark, getattr(args, dataset.name), dataset, args.files_per_batch
    )


def _get_sink_args(args: Namespace) -> tuple[str, Progress]:
    return args.output, Progress(args.progress, args.every)
