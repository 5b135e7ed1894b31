"""Estimate a task's failure probability from its type and start hour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteyard.operators.grouping import with_group_stats
from quoteyard.operators.joins import broadcast_if_small
from quoteyard.tasks.status import FINISHED, STARTED, failed, is_kind

# Pseudo-counts: the weight, in tasks, of each rate when used as the prior for a finer-grained one.
_OVERALL_PRIOR_WEIGHT = 1
_TYPE_PRIOR_WEIGHT = 25


def get_first_attempts(events: DataFrame) -> DataFrame:
    """Return each task's first start and whether the next finish ``failed`` (null if unfinished)."""
    seq = F.col("event_seq")
    start_seq = F.when(is_kind(STARTED), seq)
    finish_seq = F.when(is_kind(FINISHED) & (seq > F.col("first_start")), seq)
    columns = ["task_id", "event_seq", "task_type", "kind", "success", "event_at"]
    run_events = events.filter(is_kind(STARTED, FINISHED)).select(*columns).distinct()
    return (
        with_group_stats(
            run_events, ["task_id"], ["event_seq"], first_start=F.min(start_seq)
        )
        .filter(F.col("first_start").isNotNull())
        .groupBy("task_id")
        .agg(
            F.min_by("task_type", start_seq).alias("task_type"),
            F.min_by("event_at", start_seq).alias("started_at"),
            F.min_by(failed(), finish_seq).alias("failed"),
        )
    )


def _smoothed_rate(counts: Column, prior: Column, weight: int) -> Column:
    return F.coalesce(
        (counts["failures"] + weight * prior) / (counts["tasks"] + weight), prior
    )


def predict_failure_risk(train_df: DataFrame, attempts: DataFrame) -> DataFrame:
    """Add a failure ``risk`` column to ``attempts``, estimated from the attempts in ``train_df``.

    The rate per task type and hour of day is shrunk towards the type's rate, which is shrunk
    towards the overall rate. Sparse groups stay close to their prior, and unseen ones fall back to it.
    """
    hour = F.hour("started_at")
    hourly_entry = F.struct("hour", F.struct("failures", "tasks"))
    type_counts = (
        train_df.groupBy("task_type", hour.alias("hour"))
        .agg(F.count_if("failed").alias("failures"), F.count("failed").alias("tasks"))
        .groupBy("task_type")
        .agg(
            F.struct(
                *[F.sum(name).alias(name) for name in ("failures", "tasks")]
            ).alias("all_day"),
            F.map_from_entries(F.collect_list(hourly_entry)).alias("by_hour"),
        )
    )
    overall_rate = train_df.agg(
        (F.count_if("failed") + 1) / (F.count("failed") + 2)
    ).first()[0]
    type_rate = _smoothed_rate(
        F.col("all_day"), F.lit(overall_rate), _OVERALL_PRIOR_WEIGHT
    )
    risk = _smoothed_rate(
        F.try_element_at("by_hour", hour), type_rate, _TYPE_PRIOR_WEIGHT
    )
    joined = attempts.join(broadcast_if_small(type_counts), "task_type", "left")
    return joined.select(*attempts.columns, risk.alias("risk"))
