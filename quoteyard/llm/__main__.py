"""Run a named corpus query: ``python -m quoteyard.llm --help``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from quoteyard.llm import queries
from quoteyard.session import build_session


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("quoteyard.llm", description=queries.__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default the one of spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="QUERY")
    for name, query in inspect.getmembers(queries, inspect.isfunction):
        if query.__module__ == queries.__name__ and not name.startswith("_"):
            command = commands.add_parser(name, help=query.__doc__.splitlines()[0])
            command.add_argument(
                "--data", required=True, help="folder that holds the tables"
            )
            command.add_argument(
                "--output", required=True, help="new folder for the result"
            )
            command.set_defaults(query=query)
    args = parser.parse_args(argv)
    args.query(build_session(args.master), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
