"""Named reports over the tables stored in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteyard.analytics import comovement, income, prices, quality, turnover
from quoteyard.feed.securities import MAIN_BOARD_SHARES
from quoteyard.schemas import DICTIONARIES, DIVIDENDS, HISTORY, PAGE_ARCHIVE, SECURITIES
from quoteyard.sources.data_folder import DataFolder
from quoteyard.spec import TableSpec


def _read(spark: SparkSession, data_dir: str, *specs: TableSpec) -> list[DataFrame]:
    data_folder = DataFolder(spark, data_dir)
    return [data_folder.read(spec) for spec in specs]


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing trading days in each series, for planning backfills."""
    return quality.find_gaps(*_read(spark, data_dir, HISTORY))


def bar_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bars that violate consistency rules."""
    return quality.find_rule_violations(*_read(spark, data_dir, HISTORY))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier closes that are likely bad prints."""
    return quality.find_spikes(*_read(spark, data_dir, HISTORY))


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find foreign key values that reference a missing security, board, group or type."""
    specs = (HISTORY, DIVIDENDS, PAGE_ARCHIVE, SECURITIES, DICTIONARIES)
    data_folder = DataFolder(spark, data_dir)
    return quality.count_orphans({spec.name: data_folder.read(spec) for spec in specs})


def security_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group renamed and relisted securities that represent the same instrument."""
    return quality.build_identity_groups(*_read(spark, data_dir, SECURITIES))


def latest_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each traded security's latest primary-board close and its age in days."""
    return prices.get_latest_closes(*_read(spark, data_dir, HISTORY, SECURITIES))


def monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample daily bars to monthly bars."""
    return prices.resample_monthly(*_read(spark, data_dir, HISTORY))


def filled_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a forward-filled daily price panel."""
    return prices.forward_fill(*_read(spark, data_dir, HISTORY))


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' returns between consecutive positive closes."""
    return prices.compute_returns(*_read(spark, data_dir, HISTORY))


def rolling_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute moving averages and volatility over 20 closes."""
    return prices.compute_indicators(*_read(spark, data_dir, HISTORY))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' maximum drawdown and its recovery date."""
    return prices.compute_max_drawdowns(*_read(spark, data_dir, HISTORY))


def return_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily return correlations among each board's 30 most traded securities."""
    return comovement.compute_top_traded_correlations(*_read(spark, data_dir, HISTORY))


def market_model_betas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each series' beta against the daily market return."""
    return comovement.fit_market_model(*_read(spark, data_dir, HISTORY))


def turnover_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly turnover by engine, market and board."""
    return turnover.rollup_by_hierarchy(*_read(spark, data_dir, HISTORY, DICTIONARIES))


def issuer_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each issuer's monthly turnover and market share."""
    return turnover.aggregate_by_issuer(*_read(spark, data_dir, HISTORY, SECURITIES))


def top_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most traded securities per board and day."""
    return turnover.get_daily_top_traded(*_read(spark, data_dir, HISTORY))


def approx_active_securities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of traded securities by board and month, and overall."""
    return turnover.estimate_active_securities(*_read(spark, data_dir, HISTORY))


def approx_turnover_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily turnover quantiles per board, for setting liquidity thresholds."""
    return turnover.quantiles(*_read(spark, data_dir, HISTORY))


def dividend_yields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each payment's yield at the close before its record date, alongside the scraped yield."""
    return income.compute_payment_yields(
        *_read(spark, data_dir, DIVIDENDS, HISTORY, SECURITIES)
    )


def trailing_dividend_yield(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each share's trailing twelve-month yield on every day with a positive close."""
    dividends, history, securities = _read(
        spark, data_dir, DIVIDENDS, HISTORY, SECURITIES
    )
    shares = securities.filter(F.col("sec_group") == MAIN_BOARD_SHARES.sec_group)
    return income.compute_trailing_yields(dividends, history, shares)


def dividend_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute annual dividends, growth and consecutive paying years for main-board shares."""
    dividends, securities = _read(spark, data_dir, DIVIDENDS, SECURITIES)
    return income.compute_track_record(dividends, MAIN_BOARD_SHARES.of(securities))


def total_return_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each security's price index and total return index with dividends reinvested."""
    return income.compute_total_return(
        *_read(spark, data_dir, DIVIDENDS, HISTORY, SECURITIES)
    )


def holding_irr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the internal rate of return of holding each security over its full history."""
    return income.compute_holding_returns(
        *_read(spark, data_dir, DIVIDENDS, HISTORY, SECURITIES)
    )


def dividend_gap_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the price gap at each dividend record date and the time to recover."""
    return income.compute_gap_recoveries(
        *_read(spark, data_dir, DIVIDENDS, HISTORY, SECURITIES)
    )
