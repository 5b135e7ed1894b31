"""Named queries that run a batch job on a scratch warehouse and return its output.

The warehouse is seeded from the tables in the data folder, which are not modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteyard.feed.securities import MAIN_BOARD_SHARES
from quoteyard.plans import backtest, full_refresh
from quoteyard.schemas import (
    DELIVERIES,
    DICTIONARIES,
    DICTIONARY_RESPONSES,
    DIVIDEND_PAGES,
    DIVIDENDS,
    FEED_RESPONSES,
    HISTORY,
    MESSAGES,
    PAGE_ARCHIVE,
    SECURITIES,
    TASK_EVENTS,
    TASK_REGISTRY,
)
from quoteyard.settings import AS_OF, ENDPOINTS
from quoteyard.sources.warehouse import create_scratch_warehouse
from quoteyard.sources.writes import delete_from
from quoteyard.tasks.messages import TASKS_TOPIC, decode


def delete_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete bars with no trades dated before June 2024 and return the remaining history."""
    _, target = create_scratch_warehouse(spark, data_dir)
    delete_from(
        target.table(HISTORY), "numtrades = 0 AND tradedate < DATE '2024-06-01'"
    )
    return target.read(HISTORY)


def refresh_all_market_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all four loads and return change counts for each of the nine tables."""
    return full_refresh.refresh_all(*create_scratch_warehouse(spark, data_dir), AS_OF)


def backtest_dividend_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly growth of five dividend-yield portfolios and one of non-payers."""
    data_folder, target = create_scratch_warehouse(spark, data_dir)
    backtest.backtest_dividend_portfolios(
        *map(data_folder.read, (DIVIDENDS, HISTORY, SECURITIES)), target
    )
    return target.read(backtest.RESULTS)
