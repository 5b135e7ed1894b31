"""Command declaration helpers, shared CLI options and the runtime context built from them."""

from __future__ import annotations

import argparse
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from quoteyard.feed.providers import LiveProvider, Provider, RecordedProvider
from quoteyard.feed.requests import PAGE_SIZE, Endpoints
from quoteyard.functions.times import utc_now
from quoteyard.settings import ENDPOINTS
from quoteyard.sources.data_folder import DataFolder
from quoteyard.sources.export import FORMATS, export
from quoteyard.sources.transport import HttpTransport
from quoteyard.sources.warehouse import Warehouse

Option = Callable[[argparse.ArgumentParser], object]


class UsageError(Exception):
    """Raised when command-line arguments are missing, invalid or incompatible."""


def option(*names: str, **kwargs: object) -> Option:
    return lambda parser: parser.add_argument(*names, **kwargs)


def flag(name: str, help_text: str) -> Option:
    return option(name, action="store_true", help=help_text)


def assignment(text: str) -> tuple[str, str]:
    """Parse a ``name=value`` argument into a tuple."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"{text!r} is not name=value")
    return name, value


SOURCE_OPTION = option("--source", help="data folder that holds the logs")
TARGET_OPTIONS = (
    option("--target", required=True, help="warehouse folder"),
    option(
        "--seed",
        help="data folder from which tables start until they are first written",
    ),
)
NOW_OPTION = option(
    "--now", type=datetime.fromisoformat, help="UTC time to stamp rows with"
)
URL_OPTIONS = (
    option(
        "--feed-url",
        default=ENDPOINTS.feed,
        help="URL template of the feed, with {path}",
    ),
    option(
        "--page-url",
        default=ENDPOINTS.dividend_page,
        help="of a dividend page, with {secid}",
    ),
)
CLIENT_OPTIONS = (
    *URL_OPTIONS,
    option(
        "--connections",
        type=int,
        default=HttpTransport.connections,
        help="requests at a time",
    ),
    option(
        "--timeout",
        type=float,
        default=HttpTransport.timeout,
        help="seconds for one request",
    ),
    option("--page-size", type=int, default=PAGE_SIZE, help="rows per feed page"),
)
RESPONSE_OPTIONS = (
    SOURCE_OPTION,
    flag("--live", "fetch over HTTP instead of reading recorded logs"),
    *CLIENT_OPTIONS,
)
OUTPUT_OPTIONS = (
    option(
        "--output",
        help="new folder for the result; without it the first rows are shown",
    ),
    option("--format", choices=("parquet", *FORMATS), default="parquet"),
)


@dataclass
class Invocation:
    """Runtime context for one command run. The Spark session is created lazily."""

    args: argparse.Namespace
    start_spark: Callable[[], SparkSession]

    @cached_property
    def spark(self) -> SparkSession:
        return self.start_spark()

    @cached_property
    def now(self) -> datetime:
        return self.args.now or utc_now()

    @property
    def source(self) -> DataFolder:
        if not self.args.source:
            raise UsageError("--source is needed")
        return DataFolder(self.spark, self.args.source)

    @property
    def target(self) -> Warehouse:
        seed = DataFolder(self.spark, self.args.seed) if self.args.seed else None
        return Warehouse(self.spark, self.args.target, seed)

    @property
    def endpoints(self) -> Endpoints:
        return Endpoints(self.args.feed_url, self.args.page_url)

    @property
    def transport(self) -> HttpTransport:
        return HttpTransport(self.args.connections, self.args.timeout)

    @property
    def provider(self) -> Provider:
        if not self.args.live:
            return RecordedProvider(self.source)
        return LiveProvider(
            self.target,
            self.endpoints,
            self.transport,
            run=getattr(self.args, "run_name", None),
            page_size=self.args.page_size,
        )

    def deliver(self, df: DataFrame) -> None:
        """Write a result to the output folder, or show its first rows if no folder is set."""
        if not self.args.output:
            df.show(truncate=60)
        elif self.args.format in FORMATS:
            export(df, self.args.output, self.args.format)
        else:
            df.write.parquet(self.args.output)


class Command:
    """A subcommand and its options. The handler's name and docstring supply its name and help."""

    def __init__(self, run: Callable[[Invocation], None], *options: Option):
        self.run = run
        self.name = run.__name__.replace("_", "-")
        self.options = options

    def add_to(self, subparsers: argparse._SubParsersAction) -> None:
        parser = subparsers.add_parser(
            self.name, help=self.run.__doc__, description=self.run.__doc__
        )
        parser.set_defaults(run=self.run)
        for add_option in self.options:
            add_option(parser)
