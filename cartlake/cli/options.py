"""Command-line arguments shared across subcommands."""

import inspect
from argparse import (
    ArgumentParser,
    ArgumentTypeError,
    Namespace,
    RawDescriptionHelpFormatter,
)
from collections.abc import Callable

from pyspark.sql import SparkSession

from cartlake.sources.warehouse import DEFAULT_DATASET, Warehouse

Handler = Callable[[SparkSession, Namespace], None]


def add_command(
    subparsers, name: str, run: Handler, **positional_args: str
) -> ArgumentParser:
    """Add a subcommand with the given positional arguments, using its handler's docstring as help."""
    parser = subparsers.add_parser(
        name,
        help=inspect.getdoc(run).splitlines()[0],
        description=inspect.getdoc(run),
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.set_defaults(run=run)
    for arg_name, help_text in positional_args.items():
        parser.add_argument(arg_name, help=help_text)
    return parser


def assignment(text: str) -> tuple[str, str]:
    """Parse ``NAME=VALUE``."""
    name, separator, value = text.partition("=")
    if not (name and separator):
        raise ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def add_key_value_option(parser: ArgumentParser, flag: str, help_text: str) -> None:
    """Add a repeatable ``NAME=VALUE`` option."""
    parser.add_argument(
        flag,
        action="append",
        default=[],
        type=assignment,
        metavar="NAME=VALUE",
        help=help_text,
    )


def file_count(text: str) -> int | None:
    """Parse a file count, returning None for ``auto`` (one file per task)."""
    return None if text == "auto" else int(text)


def add_files_option(parser: ArgumentParser, default: int) -> None:
    """Add the option for the number of output files."""
    help_text = "files to write, or auto for one from each task (default: %(default)s)"
    parser.add_argument("--files", type=file_count, default=default, help=help_text)


def add_count_type_option(parser: ArgumentParser) -> None:
    """Add the option for the integer type of the item fact table's count columns."""
    parser.add_argument(
        "--count-type",
        choices=["int", "bigint"],
        default="int",
        help="type of the item fact's counts (default: int)",
    )


def add_warehouse_options(
    parser: ArgumentParser, dataset: str | None = DEFAULT_DATASET
) -> None:
    """Add the options that :func:`warehouse_from_args` reads."""
    group = parser.add_argument_group("warehouse")
    group.add_argument(
        "--dataset", default=dataset, help="dataset to fill (default: %(default)s)"
    )
    group.add_argument("--format", default="parquet", help="table format or connector")
    group.add_argument("--location", help="folder for the files of catalog tables")
    add_key_value_option(
        group, "--option", "option for the format, such as a staging bucket"
    )


def warehouse_from_args(args: Namespace) -> Warehouse:
    """Build a ``Warehouse`` from parsed command-line arguments."""
    return Warehouse(args.dataset, args.format, dict(args.option), args.location)
