"""Turnover aggregations by market hierarchy, issuer and rank."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteyard.analytics.series import as_double, month_start
from quoteyard.operators.grouping import top_n_per_key, with_group_stats
from quoteyard.operators.joins import broadcast_if_small, lookup_join, null_safe_join
from quoteyard.operators.ordered import OrderedGroups
from quoteyard.operators.reuse import materialize

_PERIOD_KEY = ["month_start", "currencyid"]
_HIERARCHY = ["engine", "market", "boardid"]
_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9, "p99": 0.99}
# Sketch sizes: rank error is at most 0.05%, and distinct count error is typically 0.8%.
_QUANTILE_ACCURACY = 2000
_HLL_LG_CONFIG_K = 14


def _aggregate_monthly_totals(history: DataFrame, *key_columns: str) -> DataFrame:
    """Pre-aggregate bars by month and currency so that busy boards or issuers do not skew joins."""
    return history.groupBy(month_start(), "currencyid", *key_columns).agg(
        F.count("*").alias("bars"), F.sum("trade_value").alias("turnover")
    )


def _filter_traded_bars(history: DataFrame) -> DataFrame:
    return history.filter(F.col("trade_value") > 0)


def rollup_by_hierarchy(history: DataFrame, dictionaries: DataFrame) -> DataFrame:
    """Roll up monthly turnover per currency by board, market, engine and total (``depth`` 3 to 0).

    A board listed under several markets is assigned to the first by engine and market name.
    """
    board_lookup = (
        dictionaries.filter(F.col("block_name") == "boards")
        .dropna(subset=["engine", "market"])
        .groupBy(F.col("entry_name").alias("boardid"))
        .agg(F.min(F.struct("engine", "market")).alias("place"))
        .select("boardid", "place.*")
    )
    enriched = lookup_join(
        _aggregate_monthly_totals(history, "boardid", "secid"),
        board_lookup,
        ["boardid"],
    )
    grouping_sets = [
        [*_PERIOD_KEY, *_HIERARCHY[:depth]] for depth in range(len(_HIERARCHY) + 1)
    ]
    totals = (
        enriched.fillna("unknown", ["engine", "market"])
        .groupingSets(grouping_sets, *_PERIOD_KEY, *_HIERARCHY)
        .agg(
            (len(_HIERARCHY) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("bars").alias("bars"),
            F.count_distinct("secid").alias("securities"),
            F.sum("turnover").alias("turnover"),
        )
    )
    return totals.select(
        *_PERIOD_KEY, "depth", *_HIERARCHY, "bars", "securities", "turnover"
    )


def aggregate_by_issuer(history: DataFrame, securities: DataFrame) -> DataFrame:
    """Return each issuer's monthly turnover and share of the month's total in the same currency."""
    issuer_totals = materialize(
        _aggregate_monthly_totals(history, "secid")
        .join(securities.select("secid", "emitent_id"), "secid", "left")
        .groupBy(*_PERIOD_KEY, "emitent_id")
        .agg(
            F.count("*").alias("securities"),
            F.sum("bars").alias("bars"),
            F.sum("turnover").alias("turnover"),
        )
    )
    totals = with_group_stats(
        issuer_totals, _PERIOD_KEY, ["emitent_id"], total=F.sum("turnover")
    )
    share = F.try_divide(as_double("turnover"), as_double("total"))
    return totals.withColumn("market_share", share).drop("total")


def get_daily_top_traded(history: DataFrame, count: int = 5) -> DataFrame:
    """Return the most traded securities per board and day, with their share of its turnover."""
    board_day_key = ["boardid", "tradedate"]
    bars = _filter_traded_bars(history)
    totals = bars.groupBy(*board_day_key).agg(F.sum("trade_value").alias("total"))
    top_traded = top_n_per_key(
        bars, board_day_key, [F.desc("trade_value"), "secid"], count
    )
    share = (as_double("trade_value") / as_double("total")).alias("board_share")
    return top_traded.join(totals, board_day_key).select(
        *board_day_key, "place", "secid", "trade_value", share
    )


def estimate_active_securities(history: DataFrame) -> DataFrame:
    """Estimate the distinct count of traded securities, cubed by board and month.

    One scan builds a HyperLogLog sketch per board and month; subtotals merge those sketches.
    """
    grouped = _filter_traded_bars(history).groupBy("boardid", month_start())
    sketches = grouped.agg(
        F.count("*").alias("bars"),
        F.hll_sketch_agg(F.xxhash64("secid"), _HLL_LG_CONFIG_K).alias("sketch"),
    )
    return sketches.cube("boardid", "month_start").agg(
        F.sum("bars").alias("bars"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("securities"),
    )


def quantiles(history: DataFrame) -> DataFrame:
    """Estimate daily turnover quantiles per board and currency using mergeable sketches.

    Sketches store doubles, so a second pass finds the exact decimal values that round to each
    estimate and selects the one closest to the target rank.
    """
    board_key = ["boardid", "currencyid"]
    probabilities = list(_QUANTILES.values())
    bars = _filter_traded_bars(history).select(*board_key, "trade_value")
    double_value = as_double("trade_value")
    estimates = bars.groupBy(*board_key).agg(
        F.count("*").alias("bars"),
        F.percentile_approx(double_value, probabilities, _QUANTILE_ACCURACY).alias(
            "estimates"
        ),
    )
    # Values below an estimate are grouped under a null ``figure``, which sorts first.
    exact_value = F.when(double_value == F.col("estimate"), F.col("trade_value")).alias(
        "figure"
    )
    value_counts = materialize(
        null_safe_join(bars, broadcast_if_small(estimates), board_key)
        .select(
            *board_key,
            "bars",
            "trade_value",
            F.posexplode("estimates").alias("level", "estimate"),
        )
        .filter(double_value <= F.col("estimate"))
        .groupBy(*board_key, "bars", "level", exact_value)
        .count()
    )
    ordered_groups = OrderedGroups.of(value_counts, [*board_key, "level"], ["figure"])

    def select_nearest_value(level: int) -> Column:
        candidate = F.when(F.col("level") == level, F.col("figure"))
        is_below_target_rank = F.col("below") < probabilities[level] * F.col("bars")
        return F.coalesce(
            F.max(F.when(is_below_target_rank, candidate)), F.min(candidate)
        )

    quantile_columns = [
        select_nearest_value(level).alias(name) for level, name in enumerate(_QUANTILES)
    ]
    return (
        ordered_groups.sum_before(value_counts, below=F.col("count"))
        .groupBy(*board_key, "bars")
        .agg(*quantile_columns)
    )
