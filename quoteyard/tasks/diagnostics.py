"""Analyze task events for failures, stuck tasks and latency."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteyard.functions.times import timestamp_literal, millis_between
from quoteyard.operators.grouping import last_per_key
from quoteyard.operators.ordered import OrderedGroups
from quoteyard.tasks.messages import TASKS_TOPIC, decode_topic_tasks
from quoteyard.tasks.status import (
    CREATED,
    FINISHED,
    LIFECYCLE,
    STARTED,
    failed,
    is_kind,
)

_LATENCY_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}
_QUANTILE_ACCURACY = 2000


def find_tasks_to_retry(
    events: DataFrame,
    messages: DataFrame,
    now: datetime,
    timeout: timedelta = timedelta(hours=1),
) -> DataFrame:
    """Return tasks that failed or are still running past ``timeout``, with their latest message."""
    event_struct = F.struct("task_type", "kind", "success", "error_message", "event_at")
    is_stuck = is_kind(STARTED) & (F.col("event_at") < timestamp_literal(now - timeout))
    candidates = (
        events.filter(is_kind(*LIFECYCLE))
        .groupBy("task_id")
        .agg(
            F.max_by(event_struct, "event_seq").alias("last"),
            F.count_distinct(F.when(is_kind(STARTED), F.col("event_seq"))).alias(
                "attempts"
            ),
        )
        .select("task_id", "last.*", "attempts")
        .filter(failed() | is_stuck)
        .select(
            "task_id",
            "task_type",
            F.when(is_stuck, "stuck").otherwise("failed").alias("reason"),
            "error_message",
            F.col("event_at").alias("last_event_at"),
            "attempts",
        )
    )
    task_messages = decode_topic_tasks(messages, TASKS_TOPIC).select(
        "task_id", "seq", "header", "message"
    )
    return candidates.join(
        last_per_key(task_messages, ["task_id"], ["seq"]), "task_id", "left"
    )


def summarize_error_patterns(events: DataFrame) -> DataFrame:
    """Group failures by task type and error message, with numbers masked."""
    pattern = F.coalesce(
        F.regexp_replace("error_message", "[0-9]+", "#"), F.lit("(none)")
    )
    return (
        events.filter(failed())
        .dropDuplicates(["event_seq"])
        .groupBy("task_type", pattern.alias("pattern"))
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("task_id").alias("tasks"),
            F.count_distinct(F.coalesce("master_task_id", "task_id")).alias("roots"),
            F.min("event_at").alias("first_at"),
            F.max("event_at").alias("last_at"),
            F.max_by("error_message", "event_seq").alias("example"),
        )
    )


def compute_phase_durations(events: DataFrame) -> DataFrame:
    """Compute ``duration_ms`` for each ``wait`` (queued) and ``run`` phase.

    A phase is the interval between two consecutive events of a task. Negative durations, caused
    by worker clock skew, are dropped.
    """
    events = events.select("task_id", "event_seq", "task_type", "kind", "event_at")
    timeline = OrderedGroups.of(events, ["task_id"], ["event_seq"])
    transitions = timeline.last_before(
        events.distinct(), before=F.struct("kind", "event_at")
    )
    prev_kind = F.col("before.kind")
    phase = F.when((prev_kind == CREATED) & is_kind(STARTED), "wait").when(
        (prev_kind == STARTED) & is_kind(FINISHED), "run"
    )
    duration = millis_between(F.col("before.event_at"), F.col("event_at"))
    phases = transitions.select(
        "task_type", phase.alias("phase"), duration.alias("duration_ms")
    )
    return phases.filter(F.col("phase").isNotNull() & (F.col("duration_ms") >= 0))


def estimate_latency_quantiles(events: DataFrame) -> DataFrame:
    """Estimate wait and run time percentiles per task type using mergeable sketches."""
    approx_quantiles = F.percentile_approx(
        "duration_ms", list(_LATENCY_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    quantile_cols = [
        F.col("quantiles")[i].alias(name) for i, name in enumerate(_LATENCY_QUANTILES)
    ]
    return (
        compute_phase_durations(events)
        .groupBy("task_type", "phase")
        .agg(F.count("*").alias("samples"), approx_quantiles.alias("quantiles"))
        .select("task_type", "phase", "samples", *quantile_cols)
    )
