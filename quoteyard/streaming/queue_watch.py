"""Streaming queue monitoring: request relay latency and consumer sessions."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteyard.functions.times import millis_between
from quoteyard.operators.joins import lookup_join
from quoteyard.operators.ordered import OrderedGroups
from quoteyard.schemas import DELIVERIES, MESSAGES, TIMESTAMP_TYPE
from quoteyard.sources.table import StoredTable
from quoteyard.sources.writes import append_new_rows, replace_rows
from quoteyard.spec import PartitionSpec, Field, TableSpec
from quoteyard.streaming.runner import Runner
from quoteyard.tasks.messages import FRONT_TOPIC, TASKS_TOPIC, decode

CONSUMER_KEY = ["topic", "consumer_group", "consumer"]

RELAY_LATENCY = TableSpec(
    "relay_latency",
    (
        MESSAGES.field("seq"),
        Field("task_id"),
        MESSAGES.field("published_at"),
        Field("relayed_at", TIMESTAMP_TYPE),
        Field("latency_ms", "bigint"),
        Field("on_time", "boolean"),
    ),
    key=("seq",),
    division=PartitionSpec("published_at", "day"),
)
SEEN_MESSAGES = TableSpec(
    "relay_latency_messages",
    (*map(MESSAGES.field, ("seq", "topic", "published_at")), Field("task_id")),
    MESSAGES.key,
    PartitionSpec("published_at", "day"),
)

# ``arrival`` is the ``SEEN_DELIVERIES`` table version in which a delivery first appeared.
_ARRIVAL_FIELD = Field("arrival", "bigint", internal=True)
SESSIONS = TableSpec(
    "consumer_sessions",
    (
        *map(DELIVERIES.field, CONSUMER_KEY),
        Field("session_start", TIMESTAMP_TYPE, required=True),
        Field("session_end", TIMESTAMP_TYPE, required=True),
        Field("deliveries", "bigint"),
        Field("unacked", "bigint"),
        _ARRIVAL_FIELD,
    ),
    key=(*CONSUMER_KEY, "session_start"),
    division=PartitionSpec("session_end", "day"),
)
SEEN_DELIVERIES = TableSpec(
    "consumer_session_deliveries",
    (*DELIVERIES.fields, _ARRIVAL_FIELD),
    DELIVERIES.key,
    PartitionSpec("delivered_at", "day"),
)


def match_relays(
    messages: DataFrame, task_ids: DataFrame, deadline: timedelta
) -> DataFrame:
    """Match each request for one of ``task_ids`` to its first relay within ``deadline``.

    Scans each task's messages from newest to oldest, backfilling the next relay time. This avoids
    a many-to-many join of requests and relays, so a hot key costs no more than its row count.
    """
    messages = messages.withColumn("is_relay", F.col("topic") == TASKS_TOPIC)
    published_at = F.col("published_at")
    timeline = OrderedGroups.of(
        messages, ["task_id"], ["published_at", "is_relay", "seq"]
    )
    task_messages = lookup_join(messages, task_ids, ["task_id"], "left_semi")
    backfilled = timeline.reversed().last_before(
        task_messages, next_relay=F.when(F.col("is_relay"), published_at)
    )
    relayed_at = F.when(
        F.col("next_relay") <= published_at + deadline, F.col("next_relay")
    )
    return backfilled.filter(~F.col("is_relay")).select(
        "seq",
        "task_id",
        "published_at",
        relayed_at.alias("relayed_at"),
        millis_between(published_at, relayed_at).alias("latency_ms"),
        relayed_at.isNotNull().alias("on_time"),
    )


def _get_partitions_in_range(
    table: StoredTable, batch: DataFrame, margin: timedelta
) -> set[str]:
    """Return the daily partitions within ``margin`` of any row's timestamp in the batch."""
    event_time = F.col(table.spec.division.column)
    days = F.explode(
        F.sequence(
            (event_time - margin).cast("date"), (event_time + margin).cast("date")
        )
    )
    return table.partitions_of(batch.select(days.alias(table.spec.division.column)))


def measure_relay_latency(
    runner: Runner, messages: DataFrame, deadline: timedelta = timedelta(minutes=10)
) -> StreamingQuery:
    """Maintain one latency row per request, reported as overdue until its relay is seen.

    Each batch recomputes the matches for requests with the same task IDs on the affected days.
    """
    seen_table = runner.target.table(SEEN_MESSAGES)
    latency_table = runner.target.table(RELAY_LATENCY)

    def process_batch(batch: DataFrame) -> None:
        append_new_rows(seen_table, batch)
        affected_days = _get_partitions_in_range(seen_table, batch, deadline)
        candidates = seen_table.read(
            _get_partitions_in_range(
                seen_table, batch, 2 * deadline + timedelta(days=1)
            )
        )
        matches = match_relays(candidates, batch.select("task_id").distinct(), deadline)
        replace_rows(
            latency_table,
            matches.filter(RELAY_LATENCY.division.label().isin(*affected_days)),
        )

    decoded = decode(messages.filter(F.col("topic").isin(FRONT_TOPIC, TASKS_TOPIC)))
    stream = decoded.filter("decodable").select(*SEEN_MESSAGES.columns)
    return runner.start("relay-latency", stream, process_batch)


def build_partial_sessions(deliveries: DataFrame, gap: timedelta) -> DataFrame:
    """Pre-aggregate deliveries into one partial session per consumer and tumbling window.

    Windows are ``gap`` long, so deliveries in the same window always belong to the same session.
    The number of partial sessions per consumer is bounded by elapsed time, regardless of volume.
    """
    return (
        deliveries.groupBy(
            *CONSUMER_KEY, F.window("delivered_at", f"{gap.total_seconds()} seconds")
        )
        .agg(
            F.min("delivered_at").alias("session_start"),
            F.max("delivered_at").alias("session_end"),
            F.count("*").alias("deliveries"),
            F.count_if(~F.col("acked")).alias("unacked"),
            F.max("arrival").alias("arrival"),
        )
        .drop("window")
    )


def merge_sessions(partial_sessions: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each consumer's partial sessions that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(*CONSUMER_KEY).orderBy("session_start")
    prev_max_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        partial_sessions.withColumn(
            "opens", F.col("session_start") > prev_max_end + gap
        )
        .withColumn("session", F.count_if("opens").over(window))
        .groupBy(*CONSUMER_KEY, "session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("deliveries").alias("deliveries"),
            F.sum("unacked").alias("unacked"),
            F.max("arrival").alias("arrival"),
        )
        .drop("session")
    )


def track_consumer_sessions(
    runner: Runner, deliveries: DataFrame, gap: timedelta = timedelta(minutes=5)
) -> StreamingQuery:
    """Sessionize each consumer's deliveries. A late delivery can merge two stored sessions.

    New deliveries are persisted first, then merged with the sessions that end late enough to be
    affected. Sessions store ``arrival`` as a high-water mark, so a restart does not double count.
    """
    seen_table = runner.target.table(SEEN_DELIVERIES)
    sessions_table = runner.target.table(SESSIONS)

    def process_batch(batch: DataFrame) -> None:
        days = _get_partitions_in_range(seen_table, batch, gap)
        if not days:
            return
        append_new_rows(
            seen_table,
            batch.withColumn("arrival", F.lit(seen_table.version + 1).cast("bigint")),
        )
        affected_days = days | {
            day for day in sessions_table.partitions() if day >= min(days)
        }
        high_water_mark = (
            sessions_table.read(affected_days).agg(F.max("arrival")).first()[0] or 0
        )
        partial_sessions = build_partial_sessions(
            seen_table.read(days).filter(F.col("arrival") > high_water_mark), gap
        )
        sessions_table.rewrite(
            lambda stored: merge_sessions(stored.unionByName(partial_sessions), gap),
            affected_days,
        )

    return runner.start("consumer-sessions", deliveries, process_batch)
