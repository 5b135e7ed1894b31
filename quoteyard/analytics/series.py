"""Shared helpers for price series and the trading calendar.

A series is the bars of one security on one board. The history table's key allows one bar per series
per day, so the date range bounds each window partition, regardless of table size or board skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

SERIES_KEY = ["secid", "boardid"]


def series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by trade date."""
    return Window.partitionBy(*SERIES_KEY).orderBy("tradedate")


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return ``window`` with a frame from the first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def as_double(column: Column | str) -> Column:
    """Cast to double, since 38-digit decimals lose scale in multiplication and division."""
    return (F.col(column) if isinstance(column, str) else column).cast("double")


def month_start() -> Column:
    return F.trunc("tradedate", "month").alias("month_start")


def log_turnover() -> Column:
    """Return ``log1p`` of a bar's turnover, clamping negative values to zero."""
    return F.log1p(F.greatest(as_double("trade_value"), F.lit(0.0)))


def filter_priced_bars(history: DataFrame) -> DataFrame:
    """Keep only bars with a positive close."""
    return history.filter(F.col("close_price") > 0)


def filter_primary_board(df: DataFrame, securities: DataFrame) -> DataFrame:
    """Keep only rows for each security's primary board."""
    primary_series = securities.select(
        "secid", F.col("primary_boardid").alias("boardid")
    )
    return df.join(primary_series, SERIES_KEY, "left_semi")


def build_trading_calendar(history: DataFrame) -> DataFrame:
    """Return the distinct trade dates, indexed by ``day_no``, with their previous and next dates.

    Partial aggregation deduplicates dates within each task. The result has at most one row per
    calendar day, so it carries a broadcast hint.
    """
    trade_dates = history.agg(F.sort_array(F.collect_set("tradedate")).alias("days"))
    calendar = trade_dates.select(
        "days", F.posexplode("days").alias("day_no", "tradedate")
    ).select(
        "tradedate",
        "day_no",
        F.get("days", F.col("day_no") - 1).alias("day_before"),
        F.get("days", F.col("day_no") + 1).alias("day_after"),
    )
    return F.broadcast(calendar)
