"""Backtest dividend-yield portfolios on stored price history and save the holdings and results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteyard.analytics.portfolios import portfolio_results, build_yield_holdings
from quoteyard.feed.securities import MAIN_BOARD_SHARES
from quoteyard.sources.warehouse import Warehouse
from quoteyard.spec import Field, TableSpec

_PERIOD_FIELDS = (
    Field("start_date", "date", required=True),
    Field("end_date", "date", required=True),
)
_PORTFOLIO_FIELD = Field("portfolio", "int", required=True)
_GROWTH_FIELD = Field("growth", "double", required=True)

HOLDINGS = TableSpec(
    "portfolio_holdings",
    (
        *_PERIOD_FIELDS,
        Field("secid", required=True),
        _PORTFOLIO_FIELD,
        Field("trailing_yield", "double"),
        _GROWTH_FIELD,
    ),
    key=("start_date", "secid"),
)
RESULTS = TableSpec(
    "portfolio_results",
    (
        *_PERIOD_FIELDS,
        _PORTFOLIO_FIELD,
        Field("holdings", "bigint"),
        _GROWTH_FIELD,
        Field("index_value", "double"),
    ),
    key=("start_date", "portfolio"),
)
NUM_PORTFOLIOS = 5


def backtest_dividend_portfolios(
    dividends: DataFrame,
    history: DataFrame,
    securities: DataFrame,
    target: Warehouse,
    num_portfolios: int = NUM_PORTFOLIOS,
) -> None:
    """Rank the shares in ``securities`` by yield each month and overwrite both output tables.

    Transaction costs, taxes and currency differences are ignored.
    """
    shares = securities.filter(F.col("sec_group") == MAIN_BOARD_SHARES.sec_group)
    holdings_table = target.table(HOLDINGS)
    holdings_table.overwrite(
        build_yield_holdings(dividends, history, shares, num_portfolios)
    )
    target.table(RESULTS).overwrite(portfolio_results(holdings_table.read()))
