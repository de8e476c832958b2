"""Command-line interface with one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from pagepulse.cli.commands import COMMANDS
from pagepulse.cli.options import RunContext, add_options
from pagepulse.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser, using each subcommand's docstring as its help text."""
    parser = argparse.ArgumentParser(
        prog="pagepulse",
        description="Capture, store and analyse wiki change events on Spark.",
    )
    subcommands = parser.add_subparsers(
        dest="command", required=True, metavar="COMMAND"
    )
    for name, (action, options) in COMMANDS.items():
        summary = inspect.getdoc(action)
        add_options(
            subcommands.add_parser(name, help=summary, description=summary), options
        )
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand, blocking until any streaming query finishes, fails or is stopped."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("pagepulse").setLevel(logging.INFO)
    spark = spark or build_session(f"pagepulse {args.command}")
    query = COMMANDS[args.command].action(RunContext(spark, args))
    if query is not None:
        query.awaitTermination()
