"""Schemas for the market data and task tables, and for the logs they are loaded from."""

from __future__ import annotations

from dataclasses import replace

from quoteyard.spec import AUDIT_FIELDS, PartitionSpec, Field, TableSpec

DECIMAL_TYPE = "decimal(38,10)"
MONEY_TYPE = "decimal(19,2)"
TIMESTAMP_TYPE = "timestamp_ntz"

# Bucket by security so that refreshing one page rewrites only one bucket per table.
_SECID_PARTITIONING = PartitionSpec("secid", "hash")

SECURITIES = TableSpec(
    "securities_dict",
    (
        Field("secid", required=True, max_length=51),
        Field("shortname", max_length=189),
        Field("regnumber", max_length=189),
        Field("full_name", max_length=765, feed_name="name"),
        Field("isin", max_length=51),
        Field("is_traded", "int"),
        Field("emitent_id", "bigint"),
        Field("emitent_title", max_length=765),
        Field("emitent_inn", max_length=30),
        Field("emitent_okpo", max_length=24),
        Field("sec_type", max_length=93, feed_name="type"),
        Field("sec_group", max_length=93, feed_name="group"),
        Field("primary_boardid", max_length=12),
        Field("marketprice_boardid", max_length=12),
        *AUDIT_FIELDS,
    ),
    key=("secid",),
    division=_SECID_PARTITIONING,
)

HISTORY = TableSpec(
    "securities_hist",
    (
        Field("boardid", required=True, max_length=12),
        Field("tradedate", "date", required=True),
        Field("shortname", required=True, max_length=189),
        Field("secid", required=True, max_length=51),
        Field("numtrades", DECIMAL_TYPE),
        Field("trade_value", DECIMAL_TYPE, required=True, feed_name="value"),
        Field("open_price", DECIMAL_TYPE, feed_name="open"),
        Field("low_price", DECIMAL_TYPE, feed_name="low"),
        Field("high_price", DECIMAL_TYPE, feed_name="high"),
        Field("legalcloseprice", DECIMAL_TYPE),
        Field("waprice", DECIMAL_TYPE),
        Field("close_price", DECIMAL_TYPE, feed_name="close"),
        Field("volume", DECIMAL_TYPE),
        Field("marketprice2", DECIMAL_TYPE),
        Field("marketprice3", DECIMAL_TYPE),
        Field("admittedquote", DECIMAL_TYPE),
        Field("mp2valtrd", DECIMAL_TYPE),
        Field("marketprice3tradesvalue", DECIMAL_TYPE),
        Field("admittedvalue", DECIMAL_TYPE),
        Field("waval", DECIMAL_TYPE),
        Field("tradingsession", "int"),
        Field("currencyid", max_length=9),
        Field("trendclspr", DECIMAL_TYPE),
        Field("trade_session_date", "date"),
        *AUDIT_FIELDS,
        Field("source_response_id", "bigint", internal=True),
    ),
    key=("tradedate", "secid", "boardid"),
    division=PartitionSpec("tradedate", "day", in_months=True),
)

DICTIONARIES = TableSpec(
    "market_dictionaries",
    (
        Field("block_name", required=True),
        Field("engine"),
        Field("market"),
        Field("entry_id", "bigint", required=True),
        Field("entry_name"),
        Field("title"),
        Field("is_hidden", "int"),
        Field("board_group_id", "bigint"),
        Field("is_traded", "int"),
        *AUDIT_FIELDS,
    ),
    key=("block_name", "engine", "market", "entry_id"),
)

_ENTRY_ID_FIELD = Field("entry_id", "bigint", required=True, feed_name="id")
_NAMED_ENTRY_FIELDS = (
    _ENTRY_ID_FIELD,
    Field("entry_name", required=True, max_length=100, feed_name="name"),
    Field("title", max_length=800),
)

# Feed row fields for each dictionary. The dictionaries are listed in load order.
DICTIONARY_LAYOUTS = {
    "securitytypes": _NAMED_ENTRY_FIELDS,
    "securitygroups": (*_NAMED_ENTRY_FIELDS, Field("is_hidden", "int")),
    "engines": _NAMED_ENTRY_FIELDS,
    "markets": _NAMED_ENTRY_FIELDS,
    "boards": (
        _ENTRY_ID_FIELD,
        Field("board_group_id", "bigint", required=True),
        Field("entry_name", max_length=20, feed_name="boardid"),
        Field("title", max_length=500),
        Field("is_traded", "int", required=True),
    ),
}


def _build_dictionary_spec(block_name: str) -> TableSpec:
    block_field = Field("block_name", required=True, default=block_name)
    overrides = {
        field.name: field for field in (block_field, *DICTIONARY_LAYOUTS[block_name])
    }
    fields = tuple(overrides.get(field.name, field) for field in DICTIONARIES.fields)
    return replace(DICTIONARIES, name=block_name, fields=fields)


# The five dictionaries have the same columns, so they can be unioned, but different constraints.
DICTIONARY_TABLES = {
    block: _build_dictionary_spec(block) for block in DICTIONARY_LAYOUTS
}

DIVIDENDS = TableSpec(
    "security_dividends",
    (
        Field("secid", required=True),
        Field("dividend_record_date", "date", required=True),
        Field("dividend_value", MONEY_TYPE, required=True),
        Field("rate", "float"),
        *AUDIT_FIELDS,
    ),
    key=("secid", "dividend_record_date", "dividend_value"),
    division=_SECID_PARTITIONING,
)

PAGE_ARCHIVE = TableSpec(
    "page_archive",
    (
        Field("secid", required=True),
        Field("dividends_html", "binary"),
        Field("news_html", "binary"),
        Field("error_message"),
        Field("dividends_flag", "boolean", required=True, default=False),
        *AUDIT_FIELDS,
    ),
    key=("secid",),
    division=_SECID_PARTITIONING,
)

TASK_STATUS = TableSpec(
    "task_status",
    (
        Field("task_id", required=True),
        Field("parent_task_id"),
        Field("status", required=True, default="NEW"),
        Field("error_message"),
        Field("retry_count", "int"),
        *AUDIT_FIELDS,
    ),
    key=("task_id",),
    division=PartitionSpec("sys_created", "day"),
)

TASK_DETAILS = TableSpec(
    "task_details",
    (
        Field("task_id", required=True),
        Field("topic"),
        Field("message_id"),
        Field("message", required=True),
        Field("header", required=True),
        *AUDIT_FIELDS,
        Field("message_seq", "bigint", internal=True),
        Field("header_seq", "bigint", internal=True),
    ),
    key=("task_id",),
    division=PartitionSpec("sys_created", "day"),
)

TASK_REGISTRY = TableSpec(
    "task_registry",
    (*TASK_STATUS.data_fields, *TASK_DETAILS.data_fields[1:], *AUDIT_FIELDS),
    key=("task_id",),
)

FEED_RESPONSES = TableSpec(
    "feed_responses",
    (
        Field("response_id", "bigint", required=True),
        Field("run_id", required=True),
        Field("task_id", required=True),
        Field("block_name", required=True),
        Field("url", required=True),
        Field("engine"),
        Field("market"),
        Field("trade_date", "date"),
        Field("page_start", "bigint", required=True),
        Field("page_limit", "int", required=True),
        Field("fetched_at", TIMESTAMP_TYPE, required=True),
        Field("body"),
        Field("error_message"),
    ),
    key=("response_id",),
)

DICTIONARY_RESPONSES = TableSpec(
    "dictionary_responses",
    (
        Field("response_id", "bigint", required=True),
        Field("run_id", required=True),
        Field("block_name", required=True),
        Field("url", required=True),
        Field("engine"),
        Field("market"),
        Field("fetched_at", TIMESTAMP_TYPE, required=True),
        Field("body"),
        Field("error_message"),
    ),
    key=("response_id",),
)

DIVIDEND_PAGES = TableSpec(
    "dividend_pages",
    (
        Field("fetch_id", "bigint", required=True),
        Field("secid", required=True),
        Field("fetched_at", TIMESTAMP_TYPE, required=True),
        Field("html"),
        Field("error_message"),
        Field("run_id", internal=True),
    ),
    key=("fetch_id",),
)

MESSAGES = TableSpec(
    "queue_messages",
    (
        Field("seq", "bigint", required=True),
        Field("topic", required=True),
        Field("message_id", required=True),
        Field("published_at", TIMESTAMP_TYPE, required=True),
        Field("header"),
        Field("message"),
    ),
    key=("seq", "topic"),
)

DELIVERIES = TableSpec(
    "queue_deliveries",
    (
        Field("seq", "bigint", required=True),
        Field("topic", required=True),
        Field("consumer_group", required=True),
        Field("consumer", required=True),
        Field("delivered_at", TIMESTAMP_TYPE, required=True),
        Field("acked", "boolean", required=True),
    ),
    key=("seq", "topic", "consumer_group", "consumer", "delivered_at", "acked"),
)

TASK_EVENTS = TableSpec(
    "task_events",
    (
        Field("event_seq", "bigint", required=True),
        Field("task_id", required=True),
        Field("parent_task_id"),
        Field("master_task_id"),
        Field("task_type", required=True),
        Field("kind", required=True),
        Field("success", "boolean"),
        Field("end_flag", "boolean"),
        Field("error_message"),
        Field("event_at", TIMESTAMP_TYPE, required=True),
    ),
    key=("event_seq",),
)

# The nine target tables of the load jobs.
MARKET_TABLES = (
    *DICTIONARY_TABLES.values(),
    SECURITIES,
    HISTORY,
    DIVIDENDS,
    PAGE_ARCHIVE,
)

# Tables that a data directory may contain.
STORED_TABLES = (
    SECURITIES,
    HISTORY,
    DICTIONARIES,
    DIVIDENDS,
    PAGE_ARCHIVE,
    TASK_REGISTRY,
)
RESPONSE_LOGS = (FEED_RESPONSES, DICTIONARY_RESPONSES, DIVIDEND_PAGES)
LOG_TABLES = (*RESPONSE_LOGS, MESSAGES, DELIVERIES, TASK_EVENTS)
