"""Daily history: a probe reports a market day's row count, and pages then return its bars."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteyard.feed.responses import (
    BATCH_KEY,
    HISTORY_BLOCK,
    PROBE_BLOCK,
    ROW_ORDER,
    filter_valid_rows,
    parse_reported_total,
    first_failure,
    is_block,
    validate_rows,
    parse_statuses,
)
from quoteyard.functions.urls import parameters
from quoteyard.operators.grouping import (
    union_by_name,
    last_per_key,
    repartition_across_cores,
)
from quoteyard.operators.joins import broadcast_if_small, deduplicate_by
from quoteyard.schemas import HISTORY

MARKET_DAY_KEY = ["engine", "market", "trade_date"]
_PAGES_PER_CHUNK = 10_000


def build_page_plan(responses: DataFrame, page_size: Column | int) -> DataFrame:
    """Return one row per probe and ``page_start``, from 0 to the probe's ``total`` inclusive.

    Offsets are generated in chunks that are repartitioned across the cluster, so a very large
    total does not produce an oversized array or a straggler task.
    """
    page_size_col = F.lit(page_size).cast("bigint")
    rows_per_chunk = page_size_col * _PAGES_PER_CHUNK
    probes = (
        responses.filter(is_block(PROBE_BLOCK))
        .withColumn("total", parse_reported_total())
        .drop("body", "error_message")
        .dropDuplicates(["response_id"])
    )
    chunk_start = F.explode(F.sequence(F.lit(0), "total", rows_per_chunk))
    chunk_end = F.least(F.col("_first") + rows_per_chunk - 1, "total")
    offsets = F.explode(F.sequence("_first", chunk_end, page_size_col))
    chunks = repartition_across_cores(probes.withColumn("_first", chunk_start))
    return chunks.withColumn("page_start", offsets).drop("_first")


def build_page_requests(probes: DataFrame, page_size: Column | int) -> DataFrame:
    """Build a request for every page in each probe's page plan, keeping the probe's batch key."""
    params = parameters(
        date=F.col("trade_date"), limit=page_size, start=F.col("page_start")
    )
    return build_page_plan(probes, page_size).select(
        *BATCH_KEY,
        *MARKET_DAY_KEY,
        F.lit(HISTORY_BLOCK).alias("block_name"),
        "url",
        "page_start",
        F.lit(page_size).alias("page_limit"),
        params.alias("params"),
    )


def validate_pages(responses: DataFrame) -> DataFrame:
    """Validate each history page independently, ignoring failures elsewhere in its batch."""
    return validate_rows(responses.filter(is_block(HISTORY_BLOCK)), HISTORY.data_fields)


def get_batch_failures(responses: DataFrame) -> DataFrame:
    """Return each batch with its first ``failure``, if any, and whether it fetched history."""
    is_history = F.bool_or(is_block(HISTORY_BLOCK, PROBE_BLOCK))
    batches = parse_statuses(responses).groupBy(*BATCH_KEY)
    return batches.agg(first_failure().alias("failure"), is_history.alias("is_history"))


def _get_batch_rejections(batch_failures: DataFrame) -> DataFrame:
    reject_reason = F.concat(F.lit("failed batch: "), "failure").alias("refusal")
    return broadcast_if_small(batch_failures.select(*BATCH_KEY, reject_reason).dropna())


def reject_failed_batches(validated_rows: DataFrame, responses: DataFrame) -> DataFrame:
    """Convert stored ``validate_pages`` output to ``validate_batches`` output without reparsing.

    Responses other than history pages are parsed only if they belong to a history batch.
    """
    history_responses = responses.filter(is_block(HISTORY_BLOCK, PROBE_BLOCK)).select(
        "response_id", *BATCH_KEY
    )
    other_responses = responses.filter(~is_block(HISTORY_BLOCK)).join(
        history_responses, BATCH_KEY, "left_semi"
    )
    failed_pages = validated_rows.filter(F.col("row_pos").isNull()).withColumnRenamed(
        "reject_reason", "failure"
    )
    status_columns = ["response_id", *BATCH_KEY, "failure"]
    statuses = failed_pages.select(*status_columns).unionByName(
        parse_statuses(other_responses).select(*status_columns)
    )
    failed_batches = _get_batch_rejections(
        statuses.groupBy(*BATCH_KEY).agg(first_failure().alias("failure"))
    )
    rejected = history_responses.join(failed_batches, BATCH_KEY).withColumnRenamed(
        "refusal", "reject_reason"
    )
    return union_by_name(
        [validated_rows.join(failed_batches, BATCH_KEY, "left_anti"), rejected]
    )


def validate_batches(
    responses: DataFrame, batch_failures: DataFrame | None = None
) -> DataFrame:
    """Validate history pages, rejecting every page of a batch in which any response failed.

    Pass a precomputed ``get_batch_failures`` result to avoid an extra scan of the response log.
    """
    failed_batches = _get_batch_rejections(
        get_batch_failures(responses) if batch_failures is None else batch_failures
    )
    flagged = responses.filter(is_block(HISTORY_BLOCK, PROBE_BLOCK)).join(
        failed_batches, BATCH_KEY, "left"
    )
    to_validate = flagged.filter(is_block(HISTORY_BLOCK) | F.col("refusal").isNotNull())
    return validate_rows(to_validate, HISTORY.data_fields)


def extract_valid_bars(responses: DataFrame) -> DataFrame:
    """Return the valid bars from all parseable history pages, with their position in the feed."""
    pages = deduplicate_by(responses.filter(is_block(HISTORY_BLOCK)), "response_id")
    return filter_valid_rows(validate_pages(pages)).select(
        *ROW_ORDER, *BATCH_KEY, *HISTORY.data_columns
    )


def get_latest_bars(responses: DataFrame) -> DataFrame:
    """Return the latest valid bar per key from successful batches, as a backfill would store."""
    bars = filter_valid_rows(validate_batches(responses)).select(
        *ROW_ORDER, *HISTORY.data_columns
    )
    return last_per_key(bars, HISTORY.key, ROW_ORDER)
