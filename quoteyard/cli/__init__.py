"""Command-line interface. See ``python -m quoteyard --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from quoteyard.cli import loads, queue, tables
from quoteyard.cli.options import Invocation, UsageError
from quoteyard.operators.constraints import ConstraintError
from quoteyard.session import build_session

COMMANDS = (*loads.COMMANDS, *queue.COMMANDS, *tables.COMMANDS)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "quoteyard", description="Load and query market data."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one of spark-submit"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command in COMMANDS:
        command.add_to(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Exit with a message and status 1 on a usage error or constraint violation."""
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        args.run(Invocation(args, lambda: build_session(args.master)))
    except (UsageError, ConstraintError) as error:
        parser.exit(1, f"quoteyard: {error}\n")
