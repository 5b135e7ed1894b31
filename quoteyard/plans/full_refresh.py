"""Run the dictionary, securities, history and dividend loads as one resumable job."""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import asdict
from datetime import datetime
from functools import partial
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteyard.functions.times import timestamp_literal
from quoteyard.operators.grouping import union_by_name
from quoteyard.operators.mutations import join_on_key
from quoteyard.plans.dividend_refresh import refresh_dividends
from quoteyard.plans.feed_loads import (
    backfill_history,
    load_dictionaries,
    load_securities,
)
from quoteyard.schemas import (
    DICTIONARY_RESPONSES,
    DIVIDEND_PAGES,
    FEED_RESPONSES,
    MARKET_TABLES,
    TIMESTAMP_TYPE,
)
from quoteyard.session import run_together
from quoteyard.sources.data_folder import DataFolder
from quoteyard.sources.table import StoredTable
from quoteyard.sources.warehouse import Warehouse
from quoteyard.sources.writes import TableChange, replace_rows
from quoteyard.spec import SYS_CREATED, SYS_UPDATED, Field, TableSpec
from quoteyard.tasks.status import DONE, ERROR

_CHANGES_TYPE = "array<struct<table_name:string, inserted:bigint, updated:bigint>>"
LOAD_STATUS = TableSpec(
    "load_status",
    (
        Field("run_at", TIMESTAMP_TYPE, required=True),
        Field("load_name", required=True),
        Field("status", required=True),
        Field("error_message"),
        Field("changes", _CHANGES_TYPE),
    ),
    key=("run_at", "load_name", "status", "error_message"),
)
LOAD_BASELINES = TableSpec(
    "load_baselines",
    (
        Field("run_at", TIMESTAMP_TYPE, required=True),
        Field("versions", "map<string,int>", required=True),
    ),
    key=("run_at",),
)

# Loads within a chain run in order, because dividends are selected from the new securities list.
_LOAD_CHAINS = (("dictionaries",), ("securities", "dividends"), ("history",))


def _build_report(changes: DataFrame, target: Warehouse) -> DataFrame:
    """Add each table's ``row_count`` and ``untouched`` row count to its change counts."""
    all_rows = union_by_name(
        target.read(spec).select(F.lit(spec.name).alias("table_name"))
        for spec in MARKET_TABLES
    )
    row_counts = all_rows.groupBy("table_name").agg(F.count("*").alias("row_count"))
    untouched = F.col("row_count") - F.col("inserted") - F.col("updated")
    return (
        row_counts.join(changes, "table_name", "right")
        .fillna(0)
        .withColumn("untouched", untouched)
    )


def _get_baseline_versions(target: Warehouse, now: datetime) -> dict[str, int]:
    """Return the table versions at the start of the run for ``now``, saving them on first call."""
    baselines = target.table(LOAD_BASELINES)
    if (
        existing := baselines.read()
        .filter(F.col("run_at") == timestamp_literal(now))
        .first()
    ):
        return existing.versions
    versions = {spec.name: target.table(spec).version for spec in MARKET_TABLES}
    versions_map = F.from_json(
        F.lit(json.dumps(versions)), LOAD_BASELINES.field("versions").type
    )
    entry = target.spark.range(1, numPartitions=1).select(
        timestamp_literal(now), versions_map
    )
    baselines.append(entry.toDF(*LOAD_BASELINES.columns))
    return versions


def _reconcile_interrupted_load(
    baseline_version: int, change: TableChange, table: StoredTable, now: datetime
) -> TableChange:
    """Correct for an interrupted attempt that wrote to ``table`` after ``baseline_version``.

    The retry treated the rows inserted by that attempt as updates. Restore their original
    ``sys_updated`` values and count them as inserts.
    """
    if table.version <= baseline_version + 1:
        return change
    spec = table.spec
    created_in_run = table.read().filter(
        F.col(SYS_CREATED.name) == timestamp_literal(now)
    )
    new_rows = join_on_key(
        created_in_run, table.read_version(baseline_version), spec, "left_anti"
    )
    if num_inserted := new_rows.count():
        original_timestamps = table.read_version(baseline_version + 1).select(
            *spec.key, SYS_UPDATED.name
        )
        replace_rows(
            table,
            join_on_key(
                new_rows.drop(SYS_UPDATED.name), original_timestamps, spec, "inner"
            ),
        )
    return TableChange(
        change.table_name, num_inserted, change.inserted + change.updated - num_inserted
    )


def refresh_all(sources: DataFolder, target: Warehouse, now: datetime) -> DataFrame:
    """Run every load not yet completed for ``now`` and return per-table change counts.

    Each load's outcome is appended to ``load_status``. To resume after an interruption, call this
    again with the same ``now``; the tables and report will match those of an uninterrupted run.
    """
    loads: dict[str, Callable[[], list[TableChange]]] = {
        "dictionaries": lambda: load_dictionaries(
            sources.read(DICTIONARY_RESPONSES), target, now
        ),
        "securities": lambda: [
            load_securities(sources.read(FEED_RESPONSES), target, now)
        ],
        "history": lambda: [
            backfill_history(sources.read(FEED_RESPONSES), target, now)
        ],
        "dividends": lambda: refresh_dividends(
            sources.read(DIVIDEND_PAGES), target, now
        ),
    }
    status_table = target.table(LOAD_STATUS)
    write_lock = Lock()
    tables = {spec.name: target.table(spec) for spec in MARKET_TABLES}
    baseline_versions = _get_baseline_versions(target, now)

    def reconcile_change(change: TableChange) -> TableChange:
        return _reconcile_interrupted_load(
            baseline_versions[change.table_name], change, tables[change.table_name], now
        )

    def read_completed_loads() -> DataFrame:
        return status_table.read().filter(
            (F.col("run_at") == timestamp_literal(now)) & (F.col("status") == DONE)
        )

    def record_status(
        name: str, changes: list[TableChange], error: str | None = None
    ) -> None:
        entry = target.spark.range(1, numPartitions=1).select(
            timestamp_literal(now),
            F.lit(name),
            F.lit(ERROR if error else DONE),
            F.lit(error).cast("string"),
            F.from_json(
                F.lit(json.dumps([asdict(change) for change in changes])), _CHANGES_TYPE
            ),
        )
        with write_lock:
            status_table.append(entry.toDF(*LOAD_STATUS.columns))

    def run_chain(load_names: list[str]) -> None:
        for name in load_names:
            try:
                changes = loads[name]()
            except Exception as error:
                record_status(name, [], f"{type(error).__name__}: {error}")
                raise
            record_status(name, list(map(reconcile_change, changes)))

    completed_names = read_completed_loads().agg(F.collect_set("load_name")).first()[0]
    pending_chains = [
        [name for name in chain if name not in completed_names]
        for chain in _LOAD_CHAINS
    ]
    run_together(target.spark, *[partial(run_chain, chain) for chain in pending_chains])
    return _build_report(read_completed_loads().select(F.inline("changes")), target)
