"""Data quality audits of feed responses and the changes that loading them would make."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteyard.feed.history import get_batch_failures, validate_batches, get_latest_bars
from quoteyard.feed.responses import (
    BATCH_KEY,
    HISTORY_BLOCK,
    PROBE_BLOCK,
    ROW_ORDER,
    SECURITIES_BLOCK,
    filter_valid_rows,
    parse_reported_total,
    block_rows,
    parse_distinct_statuses,
    is_block,
    parse_block,
)
from quoteyard.feed.securities import extract_valid_securities
from quoteyard.operators.constraints import list_violations
from quoteyard.operators.grouping import last_per_key
from quoteyard.operators.mutations import with_stored_values
from quoteyard.operators.reuse import materialize, with_columns_evaluated_once
from quoteyard.schemas import DECIMAL_TYPE, HISTORY, SECURITIES
from quoteyard.spec import TableSpec

_TABLE_BY_BLOCK = {SECURITIES_BLOCK: SECURITIES, HISTORY_BLOCK: HISTORY}


def find_block_violations(
    responses: DataFrame, block: str, spec: TableSpec
) -> DataFrame:
    """Return a block's violations of the ``spec`` constraints. Keys are checked per batch."""
    exploded_rows = F.posexplode(block_rows()).alias("row_pos", "cells")
    rows = responses.filter(is_block(block)).select(
        "response_id", *BATCH_KEY, exploded_rows
    )
    return list_violations(rows, spec, position=ROW_ORDER, scope=BATCH_KEY)


def reconcile_totals(responses: DataFrame) -> DataFrame:
    """Reconcile the received row count with the reported total for each probed market day."""
    probe = F.when(
        is_block(PROBE_BLOCK),
        F.struct("response_id", "engine", "market", "trade_date", "total"),
    )
    page_row_count = F.when(is_block(HISTORY_BLOCK), F.col("row_count"))
    market_days = (
        parse_distinct_statuses(responses, total=parse_reported_total())
        .groupBy(*BATCH_KEY)
        .agg(
            F.min(probe).alias("probe"),
            F.count(page_row_count).alias("pages"),
            F.coalesce(F.sum(page_row_count), F.lit(0)).alias("received"),
            F.bool_or(F.col("row_count").isNull()).alias("failed"),
        )
        .filter(F.col("probe").isNotNull())
    )
    total = F.col("probe.total")
    received = F.col("received")
    status = (
        F.when(F.col("failed") | total.isNull(), "failed")
        .when(received < total, "short")
        .when(received > total, "excess")
        .when(total == 0, "closed")
        .otherwise("complete")
    )
    report = market_days.select(
        *BATCH_KEY, "probe.*", "pages", "received", status.alias("verdict")
    )
    return report.drop("response_id")


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Compare each column layout seen in the feed with the expected schema.

    Loads map columns by position and ignore names, so this audit is what detects reordered columns.
    """
    pages = responses.filter(is_block(*_TABLE_BY_BLOCK))
    parsed = with_columns_evaluated_once(
        pages, block=parse_block("columns:array<string>, data:array<string>")
    )
    layouts = (
        parsed.filter(F.col("block.data").isNotNull())
        .select(
            "response_id",
            "block_name",
            "fetched_at",
            F.lower(F.concat_ws(",", "block.columns")).alias("layout"),
            F.size("block.data").alias("row_count"),
        )
        .distinct()
        .groupBy("block_name", "layout")
        .agg(
            F.count("*").alias("responses"),
            F.sum("row_count").alias("row_count"),
            F.min("fetched_at").alias("first_seen"),
            F.max("fetched_at").alias("last_seen"),
        )
    )
    expected_columns = F.coalesce(
        *[
            F.when(
                is_block(block),
                F.lit([f.feed_name or f.name for f in spec.data_fields]),
            )
            for block, spec in _TABLE_BY_BLOCK.items()
        ]
    )
    actual_columns = F.split("layout", ",")
    status = (
        F.when(F.col("layout") == "", "unnamed")
        .when(actual_columns == expected_columns, "expected")
        .when(
            F.sort_array(actual_columns) == F.sort_array(expected_columns), "reordered"
        )
        .otherwise("different")
    )
    return layouts.select(
        *layouts.columns[:2], status.alias("verdict"), *layouts.columns[2:]
    )


def find_restatements(responses: DataFrame, history: DataFrame) -> DataFrame:
    """Return every stored decimal value that a backfill from ``responses`` would change."""
    decimal_columns = [
        field.name for field in HISTORY.data_fields if field.type == DECIMAL_TYPE
    ]
    old_values = F.array(*[f"stored_{name}" for name in decimal_columns])
    new_values = F.array(*decimal_columns)
    changed_bars = with_stored_values(
        get_latest_bars(responses), history, HISTORY, "inner"
    ).filter(old_values != new_values)
    value_pairs = F.arrays_zip(
        F.lit(decimal_columns).alias("column_name"),
        old_values.alias("old_value"),
        new_values.alias("new_value"),
    )
    return changed_bars.select(
        *HISTORY.key, F.inline(value_pairs), "response_id"
    ).filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def trace_run_lineage(
    responses: DataFrame, history: DataFrame, requests: DataFrame
) -> DataFrame:
    """Trace each history run from its decoded request to the bars it would insert or update."""
    batch_failures = materialize(get_batch_failures(responses))
    runs = (
        batch_failures.groupBy("run_id")
        .agg(
            F.count("*").alias("batches"),
            F.count("failure").alias("failed_batches"),
            F.bool_or("is_history").alias("is_history"),
        )
        .filter("is_history")
    )
    request_times = requests.groupBy(F.col("task_id").alias("run_id")).agg(
        F.min_by("published_at", "seq").alias("requested_at")
    )
    valid_rows = filter_valid_rows(validate_batches(responses, batch_failures)).select(
        "run_id", *ROW_ORDER, *HISTORY.key
    )
    valid_rows = materialize(valid_rows.distinct())
    existing_keys = history.select(*HISTORY.key, F.lit(True).alias("known"))
    upsert_counts = (
        last_per_key(valid_rows, HISTORY.key, ROW_ORDER)
        .join(existing_keys, list(HISTORY.key), "left")
        .groupBy("run_id")
        .agg(
            F.count_if(F.col("known").isNull()).alias("inserted"),
            F.count("known").alias("updated"),
        )
    )
    count_columns = ["accepted_rows", "inserted", "updated"]
    return (
        runs.join(request_times, "run_id", "left")
        .join(
            valid_rows.groupBy("run_id").agg(F.count("*").alias("accepted_rows")),
            "run_id",
            "left",
        )
        .join(upsert_counts, "run_id", "left")
        .fillna(0, count_columns)
        .select("run_id", "requested_at", "batches", "failed_batches", *count_columns)
        .withColumn(
            "superseded", F.col("accepted_rows") - F.col("inserted") - F.col("updated")
        )
    )


def find_unlisted_securities(
    responses: DataFrame,
    securities: DataFrame,
    history: DataFrame,
    dividends: DataFrame,
) -> DataFrame:
    """Return stored securities missing from the feed, with counts of the rows referencing them.

    Replacing the securities list would delete these securities and orphan those rows.
    """
    listed_secids = extract_valid_securities(responses).select("secid").distinct()
    bar_stats = history.groupBy("secid").agg(
        F.count("*").alias("bars"), F.max("tradedate").alias("last_tradedate")
    )
    return (
        securities.select("secid", "shortname", "is_traded")
        .join(listed_secids, "secid", "left_anti")
        .join(bar_stats, "secid", "left")
        .join(
            dividends.groupBy("secid").agg(F.count("*").alias("payments")),
            "secid",
            "left",
        )
        .fillna(0, ["bars", "payments"])
    )
