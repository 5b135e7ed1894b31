"""Encode, decode and route messages, which have a JSON task header and a JSON body."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteyard.functions.json_text import build_json_object, parse_json
from quoteyard.operators.reuse import with_columns_evaluated_once

FRONT_TOPIC = "front_topic"
TASKS_TOPIC = "tasks_topic"
WORKER_GROUP = "worker_1"

# Task types as they appear in message headers.
LOAD_SECURITIES = "UploadSecuritiesDictionary"
LOAD_DICTIONARIES = "UploadDictionaries"
LOAD_HISTORY = "SecuritiesHistory"
LOAD_HISTORY_DAY = "SecuritiesHistorySub"
PREPARE_DIVIDENDS = "SecPrepare"
LOAD_DIVIDEND_PAGE = "SecDiv"
RETRY_TASK = "RetryTask"

# Maps each known task type to its job family, or to None if no family handles it.
ROUTES: Mapping[str, str | None] = {
    LOAD_SECURITIES: "feed",
    LOAD_DICTIONARIES: "feed",
    LOAD_HISTORY: "feed_hist",
    LOAD_HISTORY_DAY: "feed",
    PREPARE_DIVIDENDS: "div_prepare",
    LOAD_DIVIDEND_PAGE: "div_page",
    RETRY_TASK: None,
}
UNDECODABLE_ERROR = "undecodable message"

_HEADER_KEYS = {
    "task_id": "id",
    "task_type": "type",
    "parent_task_id": "parent_task_id",
    "master_task_id": "master_task_id",
}
HEADER_COLUMNS = list(_HEADER_KEYS)


def with_header(tasks: DataFrame) -> DataFrame:
    """Add a JSON ``header`` column built from the header columns present in ``tasks``."""
    header_fields = {
        key: F.col(name) for name, key in _HEADER_KEYS.items() if name in tasks.columns
    }
    return tasks.withColumn("header", build_json_object(**header_fields))


def decode(messages: DataFrame) -> DataFrame:
    """Add ``decodable``, the header columns and ``body``, parsed as a map of strings.

    A message is decodable if its header and body are JSON objects and the header has an id and a
    type. Otherwise, the header columns and ``body`` are null.
    """
    header_schema = ", ".join(f"{key}:string" for key in _HEADER_KEYS.values())
    parsed = with_columns_evaluated_once(
        messages,
        _header=parse_json(F.col("header"), f"struct<{header_schema}>"),
        _body=parse_json(F.col("message"), "map<string,string>"),
    )
    header, body = F.col("_header"), F.col("_body")
    decodable = header["id"].isNotNull() & header["type"].isNotNull() & body.isNotNull()
    decoded_cols = {name: header[key] for name, key in _HEADER_KEYS.items()} | {
        "body": body
    }
    return parsed.withColumns(
        {
            "decodable": decodable,
            **{name: F.when(decodable, v) for name, v in decoded_cols.items()},
        }
    ).drop("_header", "_body")


def filter_by_topic(messages: DataFrame, topic: str) -> DataFrame:
    return messages.filter(F.col("topic") == topic)


def decode_topic_tasks(messages: DataFrame, topic: str) -> DataFrame:
    """Decode a topic's messages, dropping undecodable ones. Duplicates are kept."""
    return decode(filter_by_topic(messages, topic)).filter("decodable")


def route_messages(
    decoded: DataFrame, routes: Mapping[str, str | None] = ROUTES
) -> DataFrame:
    """Add the job ``family`` of each decoded message, or an ``error_message`` if it has none."""
    task_type = F.col("task_type")
    family_by_type = F.create_map(
        *[F.lit(item).cast("string") for pair in routes.items() for item in pair]
    )
    family = F.try_element_at(family_by_type.cast("map<string,string>"), task_type)
    error = (
        F.when(~F.col("decodable"), UNDECODABLE_ERROR)
        .when(
            ~task_type.isin(*routes),
            F.concat(F.lit("No task settings found for "), task_type),
        )
        .when(
            family.isNull(),
            F.concat(F.lit('No task settings["type"] found for '), task_type),
        )
    )
    return decoded.withColumns({"family": family, "error_message": error})
