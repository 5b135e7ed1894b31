"""Maintain the current status of every task from the stream of task events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteyard.operators.grouping import union_by_name
from quoteyard.sources.warehouse import Warehouse
from quoteyard.spec import PartitionSpec, Field, TableSpec
from quoteyard.streaming.runner import Runner
from quoteyard.tasks.status import known_tasks, latest_settings, status_settings

# One row per task and event day. The affected partitions can therefore be derived from a batch
# without looking up its tasks, and all other partitions are left untouched.
TRACKED_TASKS = TableSpec(
    "tracked_tasks",
    (
        Field("task_id", required=True),
        Field("parent_task_id"),
        Field("master_task_id"),
        Field("status", required=True),
        Field("error_message"),
        Field("status_seq", "bigint", required=True),
        Field("own_seq", "bigint", internal=True),
        Field("event_day", "date", required=True, internal=True),
    ),
    key=("task_id", "event_day"),
    division=PartitionSpec("event_day", "day"),
)


def track_statuses(runner: Runner, events: DataFrame) -> StreamingQuery:
    """Merge each batch of events into the stored statuses, keeping the latest by ``event_seq``."""
    table = runner.target.table(TRACKED_TASKS)

    def merge_statuses(*dfs: DataFrame) -> DataFrame:
        return latest_settings(union_by_name(dfs), "event_day")

    def process_batch(batch: DataFrame) -> None:
        table.rewrite(
            lambda stored: merge_statuses(stored, batch), table.partitions_of(batch)
        )

    status_updates = status_settings(events).withColumn(
        "event_day", F.col("event_at").cast("date")
    )
    return runner.start("task-tracking", status_updates, process_batch, merge_statuses)


def get_tracked_statuses(warehouse: Warehouse) -> DataFrame:
    """Return the current status of every task with at least one tracked event."""
    return known_tasks(latest_settings(warehouse.table(TRACKED_TASKS).read()))
