"""Subcommands for running named queries and ad hoc SQL over lake tables."""

import inspect
from argparse import Namespace
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartlake.catalog import AREAS, Query, get_area_queries, get_named_queries
from cartlake.cli import options
from cartlake.sources.deliveries import DeliveryRange, split_deliveries
from cartlake.sources.files import require_disjoint_paths
from cartlake.sources.lake import write_lake
from cartlake.sources.versioned import read_table
from cartlake.sources.views import query_lake


def _parse_dates(text: str) -> list[date]:
    return [date.fromisoformat(date_str) for date_str in text.split(",")]


# Parsers for --set values, keyed by the query parameter's type annotation.
_SETTING_PARSERS = {
    str: str,
    int: int,
    int | None: options.file_count,
    date: date.fromisoformat,
    Sequence[date]: _parse_dates,
    Sequence[DeliveryRange]: lambda text: split_deliveries(*_parse_dates(text)),
}


def add_commands(subparsers) -> None:
    """Register the analysis subcommands."""
    query_parser = options.add_command(subparsers, "query", _query)
    query_parser.epilog = _format_query_list()
    query_parser.add_argument(
        "name", choices=get_named_queries(), metavar="name", help="see below"
    )
    query_parser.add_argument("folder", help="folder of exports")
    query_parser.add_argument(
        "--output", help="where a job keeps its tables (default: scratch space)"
    )
    options.add_key_value_option(
        query_parser, "--set", "a query's parameter; several dates take commas"
    )
    options.add_warehouse_options(query_parser, dataset=None)

    sql_parser = options.add_command(subparsers, "sql", _sql, text="the statement")
    options.add_key_value_option(
        sql_parser, "--table", "offer the table at VALUE under NAME"
    )

    for parser in (query_parser, sql_parser):
        parser.add_argument(
            "--save", help="write the result here instead of showing its start"
        )


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a folder of exports."""
    query = get_named_queries()[args.name]
    parameters = _get_optional_parameters(query)
    cli_options = {
        "output": args.output,
        "warehouse": args.dataset and options.warehouse_from_args(args),
    }
    query_kwargs = {name: value for name, value in cli_options.items() if value}
    for name, text in args.set:
        if (
            name not in parameters
            or parameters[name].annotation not in _SETTING_PARSERS
        ):
            raise SystemExit(f"{args.name} has no setting {name}")
        query_kwargs[name] = _SETTING_PARSERS[parameters[name].annotation](text)
    if unsupported := query_kwargs.keys() - parameters.keys():
        raise SystemExit(f"{args.name} takes no {' and no '.join(sorted(unsupported))}")
    input_paths = [args.folder]
    if args.output:
        require_disjoint_paths(spark, args.output, input_paths)
        input_paths.append(args.output)
    _output_result(query(spark, args.folder, **query_kwargs), args.save, input_paths)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a SQL query against lake tables."""
    paths = dict(args.table)
    tables = {name: read_table(spark, path) for name, path in paths.items()}
    _output_result(
        query_lake(spark, args.text, tables), args.save, list(paths.values())
    )


def _output_result(result: DataFrame, path: str | None, input_paths: list[str]) -> None:
    if path is None:
        result.show(truncate=False)
        return
    require_disjoint_paths(result.sparkSession, path, input_paths)
    write_lake(result, path)


def _get_optional_parameters(query: Query) -> dict[str, inspect.Parameter]:
    parameters = inspect.signature(query).parameters
    return {name: p for name, p in parameters.items() if p.default is not p.empty}


def _format_query_list() -> str:
    lines = []
    for area in AREAS:
        lines.append(f"\n{area}:")
        for name, query in get_area_queries(area).items():
            parameters = _get_optional_parameters(query).values()
            settings = [
                f"[{p.name}]" for p in parameters if p.annotation in _SETTING_PARSERS
            ]
            lines.append(" ".join([" ", name, *settings]))
            lines.append(f"      {inspect.getdoc(query).splitlines()[0]}")
    return "\n".join(lines)
