"""Named queries over the feed logs in a data folder."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteyard.feed import audits, history, securities
from quoteyard.feed.paging import build_crawl_report
from quoteyard.feed.recorded_crawls import recorded_crawls
from quoteyard.feed.requests import build_initial_requests, build_probe_params
from quoteyard.feed.responses import (
    HISTORY_BLOCK,
    ROW_ORDER,
    SECURITIES_BLOCK,
    filter_valid_rows,
    summarize_batches,
    is_block,
    validate_rows,
)
from quoteyard.feed.securities import MAIN_BOARD_SHARES
from quoteyard.operators.joins import deduplicate_by
from quoteyard.schemas import (
    DICTIONARIES,
    DIVIDENDS,
    FEED_RESPONSES,
    HISTORY,
    MESSAGES,
    SECURITIES,
)
from quoteyard.settings import AS_OF, ENDPOINTS
from quoteyard.sources.answers import fetch_missing_responses
from quoteyard.sources.data_folder import DataFolder
from quoteyard.sources.warehouse import create_scratch_warehouse
from quoteyard.spec import Field, TableSpec
from quoteyard.tasks.messages import FRONT_TOPIC, decode_topic_tasks

_PROBE_RESPONSES = TableSpec(
    "probe_answers",
    (
        Field("response_id", "bigint", required=True),
        Field("seq", "bigint", required=True),
        *map(Field, ("task_id", "url", "request_date", "body", "error_message")),
    ),
    key=("response_id",),
)
_PAGES_PER_WAVE = 2


def nonqual_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shares that trade on the main board."""
    return MAIN_BOARD_SHARES.of(DataFolder(spark, data_dir).read(SECURITIES))


def security_universe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of the securities included in a dividend refresh."""
    return MAIN_BOARD_SHARES.secids(DataFolder(spark, data_dir).read(SECURITIES))


def fetch_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the success flag, end-of-feed flag, next offset and first error of each batch."""
    return summarize_batches(DataFolder(spark, data_dir).read(FEED_RESPONSES)).drop(
        "lists_securities"
    )


def offset_paged_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of each securities run in feed order, up to where the run stops."""
    return securities.concatenate_page_rows(
        DataFolder(spark, data_dir).read(FEED_RESPONSES)
    )


def cursor_page_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the offsets to fetch for each probed market day, with a page size of ten."""
    plan = history.build_page_plan(
        DataFolder(spark, data_dir).read(FEED_RESPONSES), page_size=10
    )
    return plan.select(
        "response_id", "task_id", "url", "trade_date", "total", "page_start"
    )


def json_block_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed rows of all parseable securities pages, with any rejection reason."""
    responses = (
        DataFolder(spark, data_dir)
        .read(FEED_RESPONSES)
        .filter(is_block(SECURITIES_BLOCK))
    )
    validated = validate_rows(
        deduplicate_by(responses, "response_id"), SECURITIES.data_fields
    )
    data_rows = validated.filter(F.col("row_pos").isNotNull())
    return data_rows.select(*ROW_ORDER, *SECURITIES.data_columns, "reject_reason")


def history_block_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed bars of all parseable history pages."""
    return history.extract_valid_bars(DataFolder(spark, data_dir).read(FEED_RESPONSES))


def check_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all history table constraint violations in the incoming rows."""
    responses = DataFolder(spark, data_dir).read(FEED_RESPONSES)
    return audits.find_block_violations(responses, HISTORY_BLOCK, HISTORY)


def cursor_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the received row count with the reported total for each fetched market day."""
    return audits.reconcile_totals(DataFolder(spark, data_dir).read(FEED_RESPONSES))


def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's column layouts, flagging those that positional loading would misread."""
    return audits.detect_schema_drift(DataFolder(spark, data_dir).read(FEED_RESPONSES))


def history_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored values that differ from what the feed now reports."""
    data_folder = DataFolder(spark, data_dir)
    return audits.find_restatements(
        data_folder.read(FEED_RESPONSES), data_folder.read(HISTORY)
    )


def load_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request time, failures and retained bars of each history run."""
    data_folder = DataFolder(spark, data_dir)
    requests = decode_topic_tasks(data_folder.read(MESSAGES), FRONT_TOPIC)
    return audits.trace_run_lineage(
        data_folder.read(FEED_RESPONSES), data_folder.read(HISTORY), requests
    )


def unlisted_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored securities that the feed no longer lists, with their bars and dividends."""
    data_folder = DataFolder(spark, data_dir)
    return audits.find_unlisted_securities(
        *map(data_folder.read, (FEED_RESPONSES, SECURITIES, HISTORY, DIVIDENDS))
    )
