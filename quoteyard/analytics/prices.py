"""Per-series price analytics: quotes, resampling, returns, indicators and drawdowns."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteyard.analytics.series import (
    SERIES_KEY,
    as_double,
    month_start,
    filter_priced_bars,
    series_window,
    cumulative_frame,
    build_trading_calendar,
)
from quoteyard.functions.exact import compare_ratios

_TRADING_DAYS_PER_YEAR = 252
# Below this weight, a close's contribution is lost in double precision for prices up to 38 digits.
_NEGLIGIBLE_WEIGHT = 1e-100


def get_latest_closes(history: DataFrame, securities: DataFrame) -> DataFrame:
    """Return each traded security's latest primary-board close and its age in days."""
    quotes = (
        filter_priced_bars(history)
        .groupBy("secid", F.col("boardid").alias("primary_boardid"))
        .agg(
            F.max("tradedate").alias("tradedate"),
            *[
                F.max_by(name, "tradedate").alias(name)
                for name in ("close_price", "currencyid")
            ],
        )
    )
    latest_date = history.agg(F.max("tradedate")).scalar()
    return (
        securities.filter(F.col("is_traded") == 1)
        .join(quotes, ["secid", "primary_boardid"], "left")
        .select(
            "secid",
            "shortname",
            "primary_boardid",
            "tradedate",
            "close_price",
            "currencyid",
        )
        .withColumn("age_days", F.datediff(latest_date, "tradedate"))
    )


def resample_monthly(history: DataFrame) -> DataFrame:
    """Resample to one bar per series and month, ignoring null and non-positive prices."""

    def when_positive(col_name: str, value_col: str | None = None) -> Column:
        return F.when(F.col(col_name) > 0, F.col(value_col or col_name))

    has_trades = (F.col("trade_value") > 0) & (F.col("volume") > 0)
    total_value, total_volume = (
        as_double(F.sum(F.when(has_trades, F.col(c))))
        for c in ("trade_value", "volume")
    )
    return history.groupBy(*SERIES_KEY, month_start()).agg(
        F.min_by("open_price", when_positive("open_price", "tradedate")).alias(
            "open_price"
        ),
        F.max(when_positive("high_price")).alias("high_price"),
        F.min(when_positive("low_price")).alias("low_price"),
        F.max_by("close_price", when_positive("close_price", "tradedate")).alias(
            "close_price"
        ),
        F.count("*").alias("bars"),
        F.count_if(F.col("trade_value") > 0).alias("traded_days"),
        F.sum("volume").alias("volume"),
        F.sum("trade_value").alias("trade_value"),
        (total_value / total_volume).alias("mean_price"),
    )


def forward_fill(history: DataFrame) -> DataFrame:
    """Forward-fill the last positive close over every trading day in each series' date range.

    Each bar is exploded into the days until the next bar, avoiding a cross join with the calendar.
    """
    calendar = build_trading_calendar(history)
    window = series_window()
    has_price = F.col("close_price") > 0

    def last_priced_value(col_name: str) -> Column:
        return F.last(F.when(has_price, F.col(col_name)), ignorenulls=True).over(
            cumulative_frame(window)
        )

    day_ranges = history.join(calendar, "tradedate").select(
        *SERIES_KEY,
        last_priced_value("close_price").alias("close_price"),
        last_priced_value("tradedate").alias("price_date"),
        F.col("day_no").alias("first_no"),
        F.coalesce(F.lead("day_no").over(window) - 1, "day_no").alias("last_no"),
    )
    exploded_days = day_ranges.withColumn(
        "day_no", F.explode(F.sequence("first_no", "last_no"))
    )
    has_bar = (F.col("day_no") == F.col("first_no")).alias("has_bar")
    filled_prices = exploded_days.join(calendar, "day_no")
    return filled_prices.select(
        *SERIES_KEY, "tradedate", "close_price", "price_date", has_bar
    )


def compute_returns(history: DataFrame) -> DataFrame:
    """Compute each series' simple and log returns between consecutive positive closes."""
    window = series_window()
    price_ratios = filter_priced_bars(history).select(
        *SERIES_KEY,
        "tradedate",
        F.lag("tradedate").over(window).alias("previous_date"),
        "close_price",
        (as_double("close_price") / as_double(F.lag("close_price").over(window))).alias(
            "ratio"
        ),
    )
    return_cols = {"simple_return": F.col("ratio") - 1, "log_return": F.log("ratio")}
    return (
        price_ratios.filter(F.col("previous_date").isNotNull())
        .withColumns(return_cols)
        .drop("ratio")
    )


def _with_ema(closes: DataFrame, span: int) -> DataFrame:
    """Add ``ema``, the exponential moving average of ``close`` over the zero-based bar index ``n``.

    The recurrence is expressed as a running sum of closes with increasing weights. These would
    overflow in a long series, so the sum restarts in each block and carries over the final value of
    the previous block. Blocks are long enough that any earlier contribution is negligible.
    """
    alpha = 2 / (span + 1)
    decay = F.lit(1 - alpha)
    block_length = int(math.log(_NEGLIGIBLE_WEIGHT, 1 - alpha))
    offset = F.col("n") % block_length
    weighted_close = F.when(F.col("n") == 0, 1.0).otherwise(alpha) * F.col("close")
    block_window = cumulative_frame(
        Window.partitionBy(*SERIES_KEY, "block").orderBy("tradedate")
    )
    preceding_window = Window.partitionBy(*SERIES_KEY).orderBy("block", "tradedate")
    preceding_window = preceding_window.rowsBetween(Window.unboundedPreceding, -1)
    prev_block_ema = F.last(
        F.when(offset == block_length - 1, F.col("own")), ignorenulls=True
    ).over(preceding_window)
    return (
        closes.withColumns(
            {"block": F.col("n") - offset, "faded": F.pow(decay, offset)}
        )
        .withColumn(
            "own",
            F.sum(weighted_close / F.col("faded")).over(block_window) * F.col("faded"),
        )
        .withColumn(
            "ema",
            F.col("own")
            + F.coalesce(prev_block_ema, F.lit(0.0)) * F.col("faded") * decay,
        )
    )


def compute_indicators(history: DataFrame, span: int = 20) -> DataFrame:
    """Compute the simple moving average, EMA and annualised volatility over ``span`` closes."""
    window = series_window()
    rolling_window = window.rowsBetween(1 - span, 0)
    closes = filter_priced_bars(history).select(
        *SERIES_KEY, "tradedate", as_double("close_price").alias("close")
    )
    closes = closes.withColumns(
        {
            "n": F.row_number().over(window) - 1,
            "log_return": F.log(F.col("close") / F.lag("close").over(window)),
        }
    ).withColumns(
        {
            "mean": F.avg("close").over(rolling_window),
            "deviation": F.stddev_samp("log_return").over(rolling_window),
        }
    )
    volatility = F.col("deviation") * math.sqrt(_TRADING_DAYS_PER_YEAR)
    return _with_ema(closes, span).select(
        *SERIES_KEY,
        "tradedate",
        F.when(F.col("n") >= span - 1, F.col("mean")).alias(f"mean_{span}"),
        F.col("ema").alias(f"ema_{span}"),
        F.when(F.col("n") >= span, volatility).alias(f"volatility_{span}"),
    )


def _pick_deeper_drawdown(first: Column, later: Column) -> Column:
    """Return the drawdown with the lower close-to-peak ratio, preferring ``first`` on ties."""
    comparison = compare_ratios(
        later.close_price, later.peak, first.close_price, first.peak
    )
    return F.when(comparison < 0, later).otherwise(first)


def compute_max_drawdowns(history: DataFrame) -> DataFrame:
    """Compute each series' maximum drawdown with its peak, trough and recovery dates."""
    window = series_window()
    close = F.col("close_price")
    peak = F.col("peak")
    trade_date = F.col("tradedate")
    is_new_high = ~peak.eqNullSafe(F.lag("peak").over(window))
    bars = (
        filter_priced_bars(history)
        .withColumn("peak", F.max(close).over(cumulative_frame(window)))
        .withColumn("high_on", F.when(is_new_high, trade_date))
        .withColumn("peak_date", F.max("high_on").over(cumulative_frame(window)))
        .withColumn("level", as_double(close) / as_double(peak))
        .withColumn("lowest", F.min("level").over(Window.partitionBy(*SERIES_KEY)))
    )
    # Use doubles to shortlist drawdowns within rounding error of the deepest, then compare exactly.
    is_candidate = (close < peak) & (F.col("level") <= F.col("lowest") * (1 + 1e-14))
    drawdown = F.struct("tradedate", "level", "close_price", "peak", "peak_date")
    candidates = bars.groupBy(*SERIES_KEY).agg(
        F.sort_array(F.collect_list(F.when(is_candidate, drawdown))).alias("falls"),
        F.collect_list(F.when(close == peak, trade_date)).alias("days_at_peak"),
    )
    trough = F.col("trough")
    recovery_dates = F.filter(
        "days_at_peak", lambda peak_date: peak_date > trough.tradedate
    )
    return candidates.withColumn(
        "trough", F.aggregate("falls", F.get("falls", 0), _pick_deeper_drawdown)
    ).select(
        *SERIES_KEY,
        F.coalesce(1 - trough.level, F.lit(0.0)).alias("max_drawdown"),
        trough.peak_date.alias("peak_date"),
        trough.tradedate.alias("trough_date"),
        F.array_min(recovery_dates).alias("recovery_date"),
    )
