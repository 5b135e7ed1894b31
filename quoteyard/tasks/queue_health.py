"""Topic and consumer group metrics, computed from the message and delivery logs.

There are only a few topics and groups, so each is a hot key. Data is pre-aggregated per message
or per hour, and individual messages are never joined to every consumer group.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteyard.functions.times import hour_start, timestamp_literal, millis_between
from quoteyard.operators.grouping import union_by_name, top_n_per_key
from quoteyard.operators.joins import broadcast_if_small, lookup_join
from quoteyard.operators.ordered import OrderedGroups
from quoteyard.operators.reuse import materialize
from quoteyard.tasks.messages import (
    FRONT_TOPIC,
    TASKS_TOPIC,
    WORKER_GROUP,
    filter_by_topic,
    decode_topic_tasks,
)

CONSUMER_GROUP_KEY = ["topic", "consumer_group"]


def summarize_topics(messages: DataFrame) -> DataFrame:
    """Return the message count and the first and last message of each topic."""
    message_columns = ["seq", "message_id", "header", "message"]
    first_and_last = messages.groupBy("topic").agg(
        *[F.min_by(name, "seq").alias(f"first_{name}") for name in message_columns],
        *[F.max_by(name, "seq").alias(f"last_{name}") for name in message_columns],
    )
    message_counts = messages.groupBy("topic").agg(
        F.count_distinct("seq").alias("messages")
    )
    return message_counts.join(first_and_last, "topic")


def compute_group_offsets(messages: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return each consumer group's last delivered offset, pending message count and lag."""
    consumer_counts = deliveries.groupBy(*CONSUMER_GROUP_KEY).agg(
        F.count_distinct("consumer").alias("consumers")
    )
    progress = (
        deliveries.groupBy(*CONSUMER_GROUP_KEY, "seq")
        .agg(F.bool_or("acked").alias("acked"))
        .groupBy(*CONSUMER_GROUP_KEY)
        .agg(
            F.count("*").alias("entries_read"),
            F.count_if(~F.col("acked")).alias("pending"),
            F.max("seq").alias("seq"),
        )
    )
    group_offsets = materialize(consumer_counts.join(progress, CONSUMER_GROUP_KEY))
    min_offsets = group_offsets.groupBy("topic").agg(F.min("seq").alias("slowest"))
    unread_messages = (
        messages.join(broadcast_if_small(min_offsets), "topic")
        .filter(F.col("seq") > F.col("slowest"))
        .select("topic", "seq")
        .distinct()
    )
    # In descending order, a group's offset row sorts just before its last delivered message.
    offsets_and_messages = materialize(union_by_name([group_offsets, unread_messages]))
    newest_first = OrderedGroups.of(
        offsets_and_messages, ["topic"], ["seq", "consumer_group"]
    ).reversed()
    is_message = F.col("consumer_group").isNull()
    with_lag = newest_first.sum_before(offsets_and_messages, lag=is_message.cast("int"))
    return with_lag.filter(~is_message).withColumnRenamed("seq", "last_delivered_seq")


def get_oldest_pending(
    deliveries: DataFrame, now: datetime, count: int = 10
) -> DataFrame:
    """Return the ``count`` oldest delivered but unacknowledged messages of each consumer group."""
    message_key = [*CONSUMER_GROUP_KEY, "seq"]
    acknowledged = deliveries.filter("acked").select(*message_key).distinct()
    pending = (
        deliveries.filter(~F.col("acked"))
        .distinct()
        .groupBy(*message_key)
        .agg(
            F.max(F.struct("delivered_at", "consumer")).alias("latest"),
            F.count("*").alias("delivery_count"),
        )
        .join(acknowledged, message_key, "left_anti")
    )
    idle_ms = millis_between(
        F.col("latest.delivered_at"), timestamp_literal(now)
    ).alias("idle_ms")
    oldest = top_n_per_key(pending, CONSUMER_GROUP_KEY, ["seq"], count)
    return oldest.select(
        *message_key, "place", "latest.consumer", idle_ms, "delivery_count"
    )


def compute_hourly_backlog(messages: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return the published count, first-delivery count and running backlog per group and hour."""
    messages = messages.select("topic", "seq", "published_at").dropDuplicates(
        ["topic", "seq"]
    )
    by_topic_hour = messages.groupBy(
        "topic", hour_start(F.col("published_at")).alias("hour_start")
    )
    published_counts = by_topic_hour.agg(F.count("*").alias("published")).join(
        deliveries.select(*CONSUMER_GROUP_KEY).distinct(), "topic"
    )
    delivered_counts = (
        deliveries.groupBy(*CONSUMER_GROUP_KEY, "seq")
        .agg(F.min("delivered_at").alias("delivered_at"))
        .join(messages, ["topic", "seq"])
        .groupBy(
            *CONSUMER_GROUP_KEY,
            hour_start(F.greatest("delivered_at", "published_at")).alias("hour_start"),
        )
        .agg(F.count("*").alias("taken"))
    )
    hourly_counts = (
        union_by_name([published_counts, delivered_counts])
        .groupBy(*CONSUMER_GROUP_KEY, "hour_start")
        .agg(
            *[
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("published", "taken")
            ]
        )
    )
    cumulative_window = Window.partitionBy(*CONSUMER_GROUP_KEY).orderBy("hour_start")
    return hourly_counts.withColumn(
        "backlog", F.sum(F.col("published") - F.col("taken")).over(cumulative_window)
    )


def find_unrelayed_requests(
    messages: DataFrame, deliveries: DataFrame, consumer_group: str = WORKER_GROUP
) -> DataFrame:
    """Return requests acknowledged by ``consumer_group`` but never relayed to the worker topic.

    Relays that predate the request's publication are ignored.
    """
    acknowledged = (
        filter_by_topic(deliveries, FRONT_TOPIC)
        .filter((F.col("consumer_group") == consumer_group) & F.col("acked"))
        .groupBy("seq")
        .agg(F.min("delivered_at").alias("delivered_at"))
    )
    columns = ["seq", "task_id", "task_type", "published_at"]
    requests = (
        decode_topic_tasks(messages, FRONT_TOPIC)
        .select(*columns)
        .dropDuplicates(["seq"])
    )
    relays_by_task = decode_topic_tasks(messages, TASKS_TOPIC).groupBy("task_id")
    latest_relays = relays_by_task.agg(F.max("published_at").alias("relayed_at"))
    return (
        lookup_join(requests.join(acknowledged, "seq"), latest_relays, ["task_id"])
        .filter(
            F.col("relayed_at").isNull() | (F.col("relayed_at") < F.col("published_at"))
        )
        .select(*columns, "delivered_at")
    )
