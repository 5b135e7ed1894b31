"""Commands that query, import, export and maintain tables."""

from __future__ import annotations

import json
from pathlib import Path

from quoteyard.catalog import discover_queries
from quoteyard.cli.options import (
    OUTPUT_OPTIONS,
    TARGET_OPTIONS,
    Command,
    Invocation,
    UsageError,
    assignment,
    option,
)
from quoteyard.plans.backtest import (
    HOLDINGS,
    NUM_PORTFOLIOS,
    RESULTS,
    backtest_dividend_portfolios,
)
from quoteyard.plans.feed_loads import SECURITY_VERSIONS
from quoteyard.plans.full_refresh import LOAD_STATUS
from quoteyard.plans.live_loads import FAILED_RANGES
from quoteyard.plans.migration import RELATIONAL_TABLES, import_tables
from quoteyard.plans.quarantine import quarantine_of
from quoteyard.plans.task_tables import DUPLICATE_SUBTASKS
from quoteyard.schemas import (
    RESPONSE_LOGS,
    DICTIONARIES,
    DIVIDENDS,
    HISTORY,
    LOG_TABLES,
    MESSAGES,
    SECURITIES,
    TASK_REGISTRY,
)
from quoteyard.sources.adhoc_sql import run_sql
from quoteyard.sources.database import Database
from quoteyard.sources.table import StoredTable
from quoteyard.sources.warehouse import Warehouse
from quoteyard.sources.writes import delete_from
from quoteyard.spec import TableSpec
from quoteyard.streaming import market_data, queue_watch, task_tracking, topics
from quoteyard.streaming.runner import dead_letters_of

_VIEWS = (DICTIONARIES, TASK_REGISTRY, MESSAGES)
_KNOWN_SPECS = (
    *RELATIONAL_TABLES,
    *_VIEWS,
    *LOG_TABLES,
    *map(quarantine_of, (DICTIONARIES, SECURITIES, HISTORY, DIVIDENDS)),
    *map(dead_letters_of, ("intake", "relay", "routing", "worker")),
    SECURITY_VERSIONS,
    LOAD_STATUS,
    DUPLICATE_SUBTASKS,
    FAILED_RANGES,
    HOLDINGS,
    RESULTS,
    topics.ROUTED,
    task_tracking.TRACKED_TASKS,
    market_data.ANNOUNCEMENTS,
    market_data.FEED_HEALTH,
    market_data.SEEN_RESPONSES,
    queue_watch.RELAY_LATENCY,
    queue_watch.SEEN_MESSAGES,
    queue_watch.SESSIONS,
    queue_watch.SEEN_DELIVERIES,
)


def _get_table_specs(warehouse: Warehouse) -> dict[str, TableSpec]:
    """Return specs by table name for the known job tables and each consumer group's table."""
    consumer_tables = [
        name for name in warehouse.table_names() if name.startswith(topics.CONSUMED_BY)
    ]
    consumer_specs = [
        topics.consumed_by(name.removeprefix(topics.CONSUMED_BY))
        for name in consumer_tables
    ]
    return {spec.name: spec for spec in (*_KNOWN_SPECS, *consumer_specs)}


def _resolve_spec(run: Invocation) -> TableSpec:
    specs = _get_table_specs(run.target)
    if run.args.table not in specs:
        raise UsageError(
            f"no table {run.args.table}; there are {', '.join(sorted(specs))}"
        )
    return specs[run.args.table]


def _resolve_table(run: Invocation, num_buckets: int | None = None) -> StoredTable:
    spec = _resolve_spec(run)
    if spec in (*_VIEWS, *RESPONSE_LOGS):
        raise UsageError(f"{spec.name} is a view or a log and cannot be changed")
    return run.target.table(spec, num_buckets)


def queries(run: Invocation) -> None:
    """List the named queries."""
    for name, function in sorted(discover_queries().items()):
        print(f"{name:27} {function.__doc__.splitlines()[0]}")


def query(run: Invocation) -> None:
    """Run a named query on a data folder."""
    run.deliver(discover_queries()[run.args.name](run.spark, run.args.data))


def tables(run: Invocation) -> None:
    """List the tables that have been written to a warehouse."""
    print(
        *sorted(_get_table_specs(run.target).keys() & run.target.table_names()),
        sep="\n",
    )


def sql(run: Invocation) -> None:
    """Run SQL on the tables of a warehouse."""
    sql_text, target = run.args.text, run.target
    referenced_tables = {
        name: target.read(spec)
        for name, spec in _get_table_specs(target).items()
        if name.lower() in sql_text.lower()
    }
    run.deliver(run_sql(run.spark, sql_text, referenced_tables, dict(run.args.param)))


def export(run: Invocation) -> None:
    """Show a warehouse table, or export it as Parquet, JSON or CSV."""
    run.deliver(run.target.read(_resolve_spec(run)))


def delete(run: Invocation) -> None:
    """Delete the rows that match a predicate; 'true' truncates the table."""
    delete_from(_resolve_table(run), run.args.where)


def compact(run: Invocation) -> None:
    """Compact a table into evenly sized files and list the superseded folders."""
    table = _resolve_table(run, run.args.buckets)
    table.compact()
    print(*table.superseded_folders(), sep="\n")


def backtest(run: Invocation) -> None:
    """Backtest portfolios of the stored shares, formed monthly by dividend yield."""
    target = run.target
    input_dfs = map(target.read, (DIVIDENDS, HISTORY, SECURITIES))
    backtest_dividend_portfolios(*input_dfs, target, run.args.portfolios)
    run.deliver(target.read(RESULTS))


def import_database(run: Invocation) -> None:
    """Copy the tables of an existing relational database into a warehouse."""
    args = run.args
    properties = json.loads(args.properties.read_text()) if args.properties else {}
    specs = [
        spec for spec in RELATIONAL_TABLES if not args.table or spec.name in args.table
    ]
    database = Database(run.spark, args.url, properties, args.slices)
    import_tables(database, run.target, specs, dict(args.source_name))


COMMANDS = (
    Command(queries),
    Command(
        query,
        option("name", choices=discover_queries(), metavar="NAME"),
        option("--data", required=True, help="data folder"),
        *OUTPUT_OPTIONS,
    ),
    Command(tables, *TARGET_OPTIONS),
    Command(
        sql,
        option("text", help="a query, with :name for each parameter"),
        option(
            "--param",
            action="append",
            default=[],
            type=assignment,
            metavar="name=value",
        ),
        *TARGET_OPTIONS,
        *OUTPUT_OPTIONS,
    ),
    Command(export, option("table"), *TARGET_OPTIONS, *OUTPUT_OPTIONS),
    Command(delete, option("table"), option("--where", required=True), *TARGET_OPTIONS),
    Command(
        compact,
        option("table"),
        option(
            "--buckets",
            type=int,
            help="new number of buckets of a table divided by hash",
        ),
        *TARGET_OPTIONS,
    ),
    Command(
        backtest,
        option("--portfolios", type=int, default=NUM_PORTFOLIOS),
        *TARGET_OPTIONS,
        *OUTPUT_OPTIONS,
    ),
    Command(
        import_database,
        option("url", help="JDBC URL"),
        option("--properties", type=Path, help="JSON file of connection properties"),
        option(
            "--slices", type=int, default=Database.slices, help="connections at a time"
        ),
        option(
            "--table",
            action="append",
            choices=[spec.name for spec in RELATIONAL_TABLES],
        ),
        option(
            "--source-name",
            action="append",
            default=[],
            type=assignment,
            metavar="TABLE=NAME",
        ),
        *TARGET_OPTIONS,
    ),
)
