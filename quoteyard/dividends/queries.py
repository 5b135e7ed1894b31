"""Named queries over the fetched and archived pages in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from quoteyard.feed.securities import MAIN_BOARD_SHARES
from quoteyard.schemas import DIVIDEND_PAGES, DIVIDENDS, PAGE_ARCHIVE, SECURITIES
from quoteyard.sources.data_folder import DataFolder
