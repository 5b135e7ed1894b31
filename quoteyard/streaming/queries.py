"""Named queries that stream a data folder's log into a scratch warehouse and read the result."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from quoteyard.operators.grouping import union_by_name
from quoteyard.schemas import (
    DELIVERIES,
    DIVIDEND_PAGES,
    FEED_RESPONSES,
    HISTORY,
    MESSAGES,
    TASK_EVENTS,
    TASK_REGISTRY,
)
from quoteyard.settings import AS_OF, ENDPOINTS
from quoteyard.sources.warehouse import Warehouse, create_scratch_warehouse
from quoteyard.spec import TableSpec
from quoteyard.streaming import market_data, queue_watch, task_tracking
from quoteyard.tasks.messages import TASKS_TOPIC, decode
