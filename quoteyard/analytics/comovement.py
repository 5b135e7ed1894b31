"""Pairwise return correlations and market model regression."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteyard.analytics.prices import compute_returns
from quoteyard.analytics.series import SERIES_KEY
from quoteyard.operators.grouping import top_n_per_key
from quoteyard.operators.ordered import exact_median
from quoteyard.operators.reuse import materialize

MIN_OBSERVATIONS = 20
# Differences between returns below this threshold are treated as rounding error.
_VARIATION_TOLERANCE = 1e-12


def _is_non_constant(col_name: str) -> Column:
    return F.max(col_name) - F.min(col_name) >= _VARIATION_TOLERANCE


def _correlation(x: str, y: str) -> Column:
    """Return the Pearson correlation coefficient, or null if either column is constant."""
    coefficient = F.covar_pop(x, y) / F.sqrt(F.var_pop(x) * F.var_pop(y))
    return F.when(_is_non_constant(x) & _is_non_constant(y), coefficient)


def compute_top_traded_correlations(history: DataFrame, top_n: int = 30) -> DataFrame:
    """Compute pairwise daily return correlations for each board's most traded securities.

    Only the ``top_n`` securities are self-joined, which bounds the pairs per board and day.
    """
    turnover = history.groupBy(*SERIES_KEY).agg(F.sum("trade_value").alias("turnover"))
    top_traded = top_n_per_key(
        turnover, ["boardid"], [F.desc("turnover"), "secid"], top_n
    )
    returns = compute_returns(history.join(top_traded, SERIES_KEY, "left_semi"))
    returns = materialize(returns.select("boardid", "tradedate", "secid", "log_return"))
    left, right = (
        returns.toDF("boardid", "tradedate", f"secid_{side}", side) for side in "ab"
    )
    return (
        left.join(right, ["boardid", "tradedate"])
        .filter(F.col("secid_a") < F.col("secid_b"))
        .groupBy("boardid", "secid_a", "secid_b")
        .agg(
            F.count("*").alias("common_days"),
            _correlation("a", "b").alias("correlation"),
        )
        .filter(F.col("common_days") >= MIN_OBSERVATIONS)
    )


def fit_market_model(history: DataFrame) -> DataFrame:
    """Regress each series' log returns on the market return, defined as the daily median."""
    return_col = "log_return"
    returns = materialize(
        compute_returns(history).select(*SERIES_KEY, "tradedate", return_col)
    )
    # Market returns have one row per trading day, so they are small enough to broadcast.
    market_returns = F.broadcast(
        exact_median(returns, ["tradedate"], return_col, SERIES_KEY)
    )
    slope = F.when(
        _is_non_constant(return_col),
        F.covar_pop("median", return_col) / F.var_pop("median"),
    ).otherwise(0.0)
    beta = F.when(_is_non_constant("median"), slope)
    return (
        returns.join(market_returns, "tradedate")
        .groupBy(*SERIES_KEY)
        .agg(
            F.count("*").alias("observations"),
            (F.avg(return_col) - beta * F.avg("median")).alias("alpha"),
            beta.alias("beta"),
            F.pow(_correlation("median", return_col), 2).alias("r_squared"),
        )
        .filter(F.col("observations") >= MIN_OBSERVATIONS)
    )
