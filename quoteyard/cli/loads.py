"""Commands that load market data."""

from __future__ import annotations

import json
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteyard.cli.options import (
    RESPONSE_OPTIONS,
    CLIENT_OPTIONS,
    NOW_OPTION,
    OUTPUT_OPTIONS,
    SOURCE_OPTION,
    TARGET_OPTIONS,
    Command,
    Invocation,
    UsageError,
    flag,
    option,
)
from quoteyard.feed.paging import RANGE_KEY
from quoteyard.feed.providers import LiveProvider
from quoteyard.feed.requests import DEFAULT_ENGINE, DEFAULT_MARKET
from quoteyard.feed.securities import MAIN_BOARD_SHARES, SecurityFilter
from quoteyard.plans import dividend_refresh, feed_loads, full_refresh, live_loads
from quoteyard.schemas import FEED_RESPONSES, SECURITIES
from quoteyard.sources.writes import TableChange


def _print_changes(*changes: TableChange) -> None:
    for change in changes:
        print(json.dumps(asdict(change)))


def load_securities(run: Invocation) -> None:
    """Upsert the securities list, or replace it."""
    args = run.args
    responses = run.provider.securities(run.args.start)
    options = {"start": args.start, "truncate": args.truncate, "strict": args.strict}
    _print_changes(
        feed_loads.load_securities(responses, run.target, run.now, **options)
    )


def crawl_securities(run: Invocation) -> None:
    """Fetch the securities list into the response log in waves of pages, and report each page."""
    args = run.args
    paging_options = {
        "start": args.start,
        "page_size": args.page_size,
        "wave_pages": args.wave_pages,
    }
    crawl_args = run.transport, run.target, run.endpoints
    run.deliver(
        live_loads.crawl_securities(*crawl_args, **paging_options, run=args.run_name)
    )


def record_versions(run: Invocation) -> None:
    """Rebuild the securities change history from a baseline snapshot and later feed runs."""
    responses = run.source.read(FEED_RESPONSES)
    baseline = run.source.read(SECURITIES)
    feed_loads.record_security_versions(responses, baseline, run.target)


def load_dictionaries(run: Invocation) -> None:
    """Upsert security types, security groups, engines, markets and boards."""
    responses = run.provider.dictionaries()
    _print_changes(
        *feed_loads.load_dictionaries(responses, run.target, run.now, run.args.truncate)
    )


def _fetch_history(run: Invocation) -> DataFrame:
    args = run.args
    if not (args.first_day and args.last_day):
        raise UsageError("--live needs --first-day and --last-day")
    engine = args.engine or DEFAULT_ENGINE
    market = args.market or DEFAULT_MARKET
    if args.secid:
        range_values = map(
            F.lit, (args.secid, args.first_day, args.last_day, engine, market)
        )
        return run.provider.security_history(
            run.spark.range(1).select(*range_values).toDF(*RANGE_KEY)
        )
    market_days = run.spark.range((args.last_day - args.first_day).days + 1).select(
        F.lit(engine).alias("engine"),
        F.lit(market).alias("market"),
        F.date_add(F.lit(args.first_day), F.col("id").cast("int")).alias("trade_date"),
    )
    return run.provider.history(market_days)


def backfill_history(run: Invocation) -> None:
    """Upsert daily bars, rewriting only the affected days."""
    args = run.args
    if args.live:
        responses, filters = _fetch_history(run), ()
    elif args.secid:
        raise UsageError("--secid needs --live")
    else:
        responses = run.source.read(FEED_RESPONSES)
        filters = (args.engine, args.market, args.first_day, args.last_day)
    _print_changes(
        feed_loads.backfill_history(
            responses, run.target, run.now, *filters, strict=args.strict
        )
    )


def _build_ranges(run: Invocation) -> DataFrame:
    args = run.args
    if args.ranges:
        return run.spark.read.parquet(args.ranges)
    if not (args.first_day and args.last_day):
        raise UsageError("give --ranges, or --first-day and --last-day")
    secids = SecurityFilter(args.is_traded, args.group, args.board).secids(
        run.target.read(SECURITIES)
    )
    date_range = {"first_day": F.lit(args.first_day), "last_day": F.lit(args.last_day)}
    return secids.withColumns(date_range)


def backfill_securities(run: Invocation) -> None:
    """Fetch and upsert daily bars for multiple securities, each with its own date range."""
    args = run.args
    feed_options = {
        "engine": args.engine,
        "market": args.market,
        "page_size": args.page_size,
    }
    backfill_args = (
        _build_ranges(run),
        run.transport,
        run.target,
        run.endpoints,
        run.now,
    )
    _print_changes(
        live_loads.backfill_security_history(
            *backfill_args, **feed_options, run=args.run_name
        )
    )


def _build_refresh_args(run: Invocation) -> tuple:
    security_filter = SecurityFilter(run.args.is_traded, run.args.group, run.args.board)
    pages = run.provider.dividend_pages(
        security_filter.secids(run.target.read(SECURITIES))
    )
    return pages, run.target, run.now, security_filter, run.args.truncate


def refresh_dividends(run: Invocation) -> None:
    """Upsert the dividends of the selected securities and archive their pages."""
    _print_changes(*dividend_refresh.refresh_dividends(*_build_refresh_args(run)))


def refresh_archive(run: Invocation) -> None:
    """Archive the latest page of each selected security without updating dividends."""
    _print_changes(dividend_refresh.refresh_archive(*_build_refresh_args(run)))


def refresh_all(run: Invocation) -> None:
    """Run all four loads. If interrupted, rerun with the same --now to resume."""
    print(f"to resume after a stop, add --now {run.now.isoformat()}", flush=True)
    full_refresh.refresh_all(run.source, run.target, run.now).show()


_RUN_NAME_OPTION = option(
    "--run-name", help="a live load repeated under its name reuses stored answers"
)
_LOAD_OPTIONS = (*RESPONSE_OPTIONS, _RUN_NAME_OPTION, *TARGET_OPTIONS, NOW_OPTION)
_STRICT_OPTION = flag("--strict", "fail on an invalid row instead of quarantining it")
_START_OPTION = option("--start", type=int, default=0, help="first offset to read")
_DATE_RANGE_OPTIONS = (
    option("--first-day", type=date.fromisoformat),
    option("--last-day", type=date.fromisoformat),
)
_SELECTION_OPTIONS = (
    option("--is-traded", type=int, default=MAIN_BOARD_SHARES.is_traded),
    option("--group", default=MAIN_BOARD_SHARES.sec_group),
    option("--board", default=MAIN_BOARD_SHARES.primary_boardid),
)
_REFRESH_OPTIONS = (
    *_LOAD_OPTIONS,
    *_SELECTION_OPTIONS,
    flag("--truncate", "empty the archive first; dividends always stay"),
)

COMMANDS = (
    Command(
        load_securities,
        *_LOAD_OPTIONS,
        _START_OPTION,
        flag("--truncate", "drop the securities that the feed no longer lists"),
        _STRICT_OPTION,
    ),
    Command(
        crawl_securities,
        *CLIENT_OPTIONS,
        _RUN_NAME_OPTION,
        *TARGET_OPTIONS,
        _START_OPTION,
        option(
            "--wave-pages",
            type=int,
            default=LiveProvider.wave_pages,
            help="pages per wave",
        ),
        *OUTPUT_OPTIONS,
    ),
    Command(
        load_dictionaries,
        *_LOAD_OPTIONS,
        flag("--truncate", "drop entries that are no longer listed"),
    ),
    Command(
        backfill_history,
        *_LOAD_OPTIONS,
        option("--engine"),
        option("--market"),
        option("--secid", help="fetch only the bars of this security"),
        *_DATE_RANGE_OPTIONS,
        _STRICT_OPTION,
    ),
    Command(
        backfill_securities,
        *CLIENT_OPTIONS,
        _RUN_NAME_OPTION,
        *TARGET_OPTIONS,
        NOW_OPTION,
        option(
            "--ranges",
            help="Parquet of secid, first_day and last_day; else the selection",
        ),
        *_SELECTION_OPTIONS,
        *_DATE_RANGE_OPTIONS,
        option("--engine", default=DEFAULT_ENGINE),
        option("--market", default=DEFAULT_MARKET),
    ),
    Command(refresh_dividends, *_REFRESH_OPTIONS),
    Command(refresh_archive, *_REFRESH_OPTIONS),
    Command(refresh_all, SOURCE_OPTION, *TARGET_OPTIONS, NOW_OPTION),
    Command(record_versions, SOURCE_OPTION, *TARGET_OPTIONS),
)
