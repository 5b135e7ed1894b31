"""Update history, dividend announcements and feed health from streams of responses and pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quoteyard.dividends.pages import parse
from quoteyard.dividends.payments import (
    PAYMENT,
    first_sightings,
    trusted_sightings,
    unknown_payments,
)
from quoteyard.feed.history import validate_pages
from quoteyard.feed.responses import filter_valid_rows, parse_statuses
from quoteyard.functions.times import hour_start
from quoteyard.operators.joins import broadcast_if_small, prefilter_by_batch
from quoteyard.operators.mutations import with_stored_values
from quoteyard.plans.quarantine import set_aside, settle
from quoteyard.schemas import DIVIDENDS, FEED_RESPONSES, HISTORY, TIMESTAMP_TYPE
from quoteyard.sources.table import StoredTable
from quoteyard.sources.writes import append_new_rows, replace_rows, upsert_into
from quoteyard.spec import PartitionSpec, Field, TableSpec
from quoteyard.streaming.runner import Runner

ANNOUNCEMENTS = TableSpec(
    "dividend_announcements",
    (*map(DIVIDENDS.field, PAYMENT), Field("kind"), Field("fetch_id", "bigint")),
    DIVIDENDS.key,
)
FEED_HEALTH = TableSpec(
    "feed_health",
    (
        Field("block_name", required=True),
        Field("hour_start", TIMESTAMP_TYPE, required=True),
        *[
            Field(name, "bigint")
            for name in ("responses", "failures", "empty_pages", "row_count")
        ],
    ),
    key=("block_name", "hour_start"),
)
SEEN_RESPONSES = TableSpec(
    "feed_health_responses",
    (
        *map(FEED_RESPONSES.field, ("response_id", "block_name", "fetched_at")),
        Field("row_count", "int"),
    ),
    FEED_RESPONSES.key,
    PartitionSpec("fetched_at", "day"),
)


def _find_stale_bar_keys(bars: DataFrame, history: StoredTable) -> DataFrame:
    """Return the keys of bars already stored from the same or a later response."""
    stored = history.read(history.partitions_of(bars))
    matched = with_stored_values(bars, stored, HISTORY, "inner")
    return matched.filter("stored_source_response_id >= source_response_id").select(
        *HISTORY.key
    )


def upsert_history(runner: Runner, responses: DataFrame) -> StreamingQuery:
    """Upsert each history page on arrival, without waiting for the rest of its batch.

    Each bar stores its source response ID, so a late page cannot overwrite newer data.
    """
    table = runner.target.table(HISTORY)

    def process_batch(batch: DataFrame) -> None:
        now = runner.now()
        bars = filter_valid_rows(batch).withColumnRenamed(
            "response_id", "source_response_id"
        )
        stale_keys = broadcast_if_small(_find_stale_bar_keys(bars, table))
        updates = bars.join(stale_keys, list(HISTORY.key), "left_anti")
        upsert_into(
            table,
            updates,
            now,
            first=lambda: set_aside(batch, runner.target, HISTORY, now),
        )

    return runner.start(
        "history-upsert",
        validate_pages(responses),
        process_batch,
        lambda df: settle(df, HISTORY),
    )


def announce_dividends(runner: Runner, pages: DataFrame) -> StreamingQuery:
    """Append one announcement for each scraped payment that is not in the dividends table."""
    table = runner.target.table(ANNOUNCEMENTS)

    def process_batch(batch: DataFrame) -> None:
        stored = prefilter_by_batch(runner.target.read(DIVIDENDS), batch, "secid")
        append_new_rows(table, unknown_payments(batch, stored))

    scraped_payments = trusted_sightings(parse(pages))
    return runner.start(
        "dividend-announcements", scraped_payments, process_batch, first_sightings
    )


def watch_feed_health(runner: Runner, responses: DataFrame) -> StreamingQuery:
    """Maintain hourly counts of responses, failures, empty pages and rows for each block.

    Each batch recomputes the affected daily partitions from all responses seen so far.
    """
    seen_table = runner.target.table(SEEN_RESPONSES)
    health_table = runner.target.table(FEED_HEALTH)

    def process_batch(batch: DataFrame) -> None:
        append_new_rows(seen_table, batch)
        row_count = F.col("row_count")
        hourly_counts = (
            seen_table.read(seen_table.partitions_of(batch))
            .groupBy("block_name", hour_start(F.col("fetched_at")).alias("hour_start"))
            .agg(
                F.count("*").alias("responses"),
                F.count_if(row_count.isNull()).alias("failures"),
                F.count_if(row_count == 0).alias("empty_pages"),
                F.coalesce(F.sum(row_count), F.lit(0)).alias("row_count"),
            )
        )
        replace_rows(health_table, hourly_counts)

    return runner.start(
        "feed-health",
        parse_statuses(responses).select(*SEEN_RESPONSES.columns),
        process_batch,
    )
