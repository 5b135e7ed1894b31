"""Named queries over the queue and task logs in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteyard.operators.graph import find_tree_roots
from quoteyard.schemas import (
    DELIVERIES,
    MESSAGES,
    SECURITIES,
    TASK_EVENTS,
    TASK_REGISTRY,
)
from quoteyard.settings import AS_OF
from quoteyard.sources.data_folder import DataFolder
from quoteyard.tasks import diagnostics, queue_health
from quoteyard.tasks.messages import LOAD_DIVIDEND_PAGE


def task_tree_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored task's root and depth, derived only from parent links."""
    tasks = DataFolder(spark, data_dir).read(TASK_REGISTRY)
    edges = tasks.select(
        F.col("task_id").alias("node"), F.col("parent_task_id").alias("parent")
    )
    return find_tree_roots(edges).withColumnsRenamed(
        {"node": "task_id", "root": "root_task_id"}
    )


def retry_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return failed and stuck tasks with the messages needed to requeue them."""
    data = DataFolder(spark, data_dir)
    candidates = diagnostics.find_tasks_to_retry(
        data.read(TASK_EVENTS), data.read(MESSAGES), AS_OF
    )
    return candidates.drop("seq")


def task_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return task failures grouped by task type and error pattern."""
    return diagnostics.summarize_error_patterns(
        DataFolder(spark, data_dir).read(TASK_EVENTS)
    )


def approx_task_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of queue wait and run time for each task type."""
    return diagnostics.estimate_latency_quantiles(
        DataFolder(spark, data_dir).read(TASK_EVENTS)
    )


def topic_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's message count and its first and last entry."""
    return queue_health.summarize_topics(DataFolder(spark, data_dir).read(MESSAGES))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the consumers, entries read, pending messages, offset and lag per consumer group."""
    data = DataFolder(spark, data_dir)
    return queue_health.compute_group_offsets(
        data.read(MESSAGES), data.read(DELIVERIES)
    )


def pending_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten oldest unacknowledged messages per consumer group."""
    return queue_health.get_oldest_pending(
        DataFolder(spark, data_dir).read(DELIVERIES), AS_OF
    )


def queue_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly backlog of undelivered messages per consumer group."""
    data = DataFolder(spark, data_dir)
    return queue_health.compute_hourly_backlog(
        data.read(MESSAGES), data.read(DELIVERIES)
    )


def lost_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return requests that intake acknowledged but never relayed."""
    data = DataFolder(spark, data_dir)
    return queue_health.find_unrelayed_requests(
        data.read(MESSAGES), data.read(DELIVERIES)
    )
