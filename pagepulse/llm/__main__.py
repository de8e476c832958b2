"""Run a predefined corpus query and write its result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from pagepulse import build_session
from pagepulse.llm import queries

QUERIES = {
    name: query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if inspect.getmodule(query) is queries and query is not queries.read_table
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected query."""
    parser = argparse.ArgumentParser(
        prog="python -m pagepulse.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        subparser = subparsers.add_parser(name, help=inspect.getdoc(query))
        subparser.add_argument(
            "--source", required=True, help="folder of <table>.parquet entries"
        )
        subparser.add_argument(
            "--output", required=True, help="new folder for the result"
        )
    args = parser.parse_args(argv)
    spark = build_session(f"pagepulse {args.query}")
    QUERIES[args.query](spark, args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
