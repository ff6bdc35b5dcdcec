"""Command-line interface with one subcommand per job, for manual or scheduled runs."""

import argparse
import logging
from collections.abc import Sequence

import cartlake
from cartlake.cli import analysis, loading, streams
from cartlake.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Job errors propagate so that the process exits with a non-zero status."""
    parser = argparse.ArgumentParser(prog="cartlake", description=cartlake.__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for module in (loading, streams, analysis):
        module.add_commands(subparsers)
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger(cartlake.__name__).setLevel(logging.INFO)
    args.run(build_session(f"cartlake {args.command}"), args)
