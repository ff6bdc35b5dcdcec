"""The command line: ``python -m cartlake.llm QUERY CORPUS_FOLDER OUTPUT``."""

import argparse
import inspect
from collections.abc import Sequence

from cartlake.catalog import get_public_functions
from cartlake.llm import queries
from cartlake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one named query on a corpus folder and write its result to a new Parquet folder."""
    queries_by_name = get_public_functions(queries)
    parser = argparse.ArgumentParser(
        prog="cartlake.llm",
        description=inspect.getdoc(main),
        epilog="\n".join(
            f"{name}\n    {inspect.getdoc(query)}"
            for name, query in queries_by_name.items()
        ),
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "query", choices=queries_by_name, metavar="query", help="see below"
    )
    parser.add_argument("corpus", help="folder with the tables, each as <name>.parquet")
    parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(f"cartlake {args.query}")
    queries_by_name[args.query](spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    main()
