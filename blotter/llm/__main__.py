"""Run a corpus query on a data directory and write the result as Parquet."""

import argparse
import inspect
from collections.abc import Sequence

from blotter.llm import queries
from blotter.scratch import tidied_up
from blotter.session import build_session

QUERIES = {
    name: function
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if function.__module__ == queries.__name__ and not name.startswith("_")
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the query."""
    parser = argparse.ArgumentParser(prog="python -m blotter.llm", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master (default: as submitted, or local)"
    )
    subparsers = parser.add_subparsers(dest="query", required=True, metavar="QUERY")
    for name, query in QUERIES.items():
        query_parser = subparsers.add_parser(name, help=query.__doc__)
        query_parser.add_argument("data_dir")
        query_parser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    with tidied_up(spark):
        QUERIES[args.query](spark, args.data_dir).write.parquet(args.output)


if __name__ == "__main__":
    main()
