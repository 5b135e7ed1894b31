"""Parse feed responses into failure statuses, row counts and data rows.

A body is ``{"<block_name>": {"columns": [...], "data": [[...], ...]}}``. The responses fetched by
one task form a batch, which is loaded atomically.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteyard.functions.conversion import convert
from quoteyard.functions.json_text import get_json_field, quote_numbers
from quoteyard.operators.constraints import apply_schema
from quoteyard.operators.reuse import with_columns_evaluated_once
from quoteyard.spec import Field

SECURITIES_BLOCK = "securities"
HISTORY_BLOCK = "history"
PROBE_BLOCK = "history.cursor"

BATCH_KEY = ["run_id", "task_id"]
ROW_ORDER = ["response_id", "row_pos"]
UNREADABLE_BODY_ERROR = "unreadable body"


def is_block(*names: str) -> Column:
    return F.col("block_name").isin(*names)


def parse_block(schema: str, body: Column | None = None) -> Column:
    """Parse the ``block_name`` block as ``struct<schema>``; null if the fetch reported an error."""
    body = F.col("body") if body is None else body
    block = get_json_field(body, F.col("block_name"), f"struct<{schema}>")
    return F.when(F.col("error_message").isNull(), block)


@cache
def block_rows() -> Column:
    """Return the block's rows with values as raw strings; null if the response failed."""
    return parse_block("data:array<array<string>>", quote_numbers(F.col("body")))[
        "data"
    ]


def parse_reported_total() -> Column:
    """Parse the total row count that a probe reports for its day; null if missing or invalid."""
    raw_total = F.when(is_block(PROBE_BLOCK), F.get(F.get(block_rows(), 0), 1))
    parsed = F.transform(
        F.array(raw_total), lambda text: convert(text, "int").cast("bigint")
    )
    return F.get(F.filter(parsed, lambda total: total >= 0), 0)


@cache
def _row_count() -> Column:
    return F.array_size(parse_block("data:array<string>")["data"])


def parse_statuses(responses: DataFrame, **extra_columns: Column) -> DataFrame:
    """Replace each body with its ``row_count`` and any ``extra_columns`` derived from it.

    A failed response has a null row count and its error in ``failure``. Duplicates are kept.
    """
    with_counts = with_columns_evaluated_once(
        responses, row_count=_row_count(), **extra_columns
    )
    failure = F.when(
        F.col("row_count").isNull(),
        F.coalesce("error_message", F.lit(UNREADABLE_BODY_ERROR)),
    )
    return with_counts.withColumn("failure", failure).drop("body", "error_message")


def parse_distinct_statuses(responses: DataFrame, **extra_columns: Column) -> DataFrame:
    """Deduplicate ``parse_statuses`` by response ID. Parses first to avoid shuffling bodies."""
    return parse_statuses(responses, **extra_columns).dropDuplicates(["response_id"])


def first_failure() -> Column:
    """Aggregate statuses to the error of the earliest failed response; null if none failed."""
    return F.min_by(
        "failure", F.when(F.col("failure").isNotNull(), F.col("response_id"))
    )


def summarize_batches(responses: DataFrame) -> DataFrame:
    """Return each batch's success, row count, end-of-feed flag, next offset and first error."""
    is_page = ~is_block(PROBE_BLOCK)
    page_row_count = F.when(is_page, F.col("row_count"))
    return (
        parse_distinct_statuses(responses)
        .groupBy(*BATCH_KEY)
        .agg(
            F.count("*").alias("responses"),
            F.bool_and(F.col("failure").isNull()).alias("success"),
            F.coalesce(F.sum(page_row_count), F.lit(0)).alias("row_count"),
            F.bool_or(page_row_count.eqNullSafe(0)).alias("end_flag"),
            F.max(F.when(is_page, F.col("page_start") + F.col("page_limit"))).alias(
                "next_start"
            ),
            first_failure().alias("error_message"),
            F.bool_or(is_block(SECURITIES_BLOCK)).alias("lists_securities"),
        )
    )


def validate_rows(responses: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Explode responses into rows, and cast and validate them against ``fields``.

    ``reject_reason`` is null for a valid row. A rejected row keeps its raw values as JSON in
    ``content``. A response that failed, or whose optional ``refusal`` column is set, produces one
    rejected row with a null ``row_pos``.
    """
    batch_rejection = (
        F.col("refusal")
        if "refusal" in responses.columns
        else F.lit(None).cast("string")
    )
    parsed = with_columns_evaluated_once(
        responses, _rows=F.when(batch_rejection.isNull(), block_rows())
    )
    response_error = F.coalesce(
        batch_rejection, "error_message", F.lit(UNREADABLE_BODY_ERROR)
    )
    exploded = (
        parsed.withColumn("refusal", F.when(F.col("_rows").isNull(), response_error))
        .select("*", F.posexplode_outer("_rows").alias("row_pos", "cells"))
        .filter(F.col("row_pos").isNotNull() | F.col("refusal").isNotNull())
        .drop("body", "error_message", "_rows")
    )
    reason = F.coalesce("refusal", "violations")
    reject_columns = {
        "reject_reason": reason,
        "content": F.when(reason.isNotNull(), F.to_json("cells")),
    }
    return (
        apply_schema(exploded, fields)
        .withColumns(reject_columns)
        .drop("cells", "refusal", "violations")
    )


def filter_valid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation."""
    return validated.filter(F.col("reject_reason").isNull()).drop(
        "reject_reason", "content"
    )
