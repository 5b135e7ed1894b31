"""Build monthly rebalanced portfolios ranked by dividend yield and track their performance."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteyard.analytics.income import compute_total_return, compute_trailing_yields
from quoteyard.analytics.series import month_start, cumulative_frame
from quoteyard.operators.ordered import OrderedGroups
from quoteyard.operators.reuse import materialize

UNRANKED = 0


def build_monthly_periods(history: DataFrame) -> DataFrame:
    """Build periods between consecutive month-end trading days, ``start_date`` to ``end_date``.

    The result has one row per month, so it carries a broadcast hint.
    """
    month_ends = history.groupBy(month_start()).agg(
        F.max("tradedate").alias("start_date")
    )
    end_date = F.lead("start_date").over(Window.orderBy("start_date")).alias("end_date")
    return F.broadcast(materialize(month_ends.select("start_date", end_date).dropna()))


def _compute_period_growth(indices: DataFrame, periods: DataFrame) -> DataFrame:
    """Compute each total return index's growth factor for periods with a start-date value."""
    month_end_values = indices.groupBy("secid", month_start()).agg(
        F.max("tradedate").alias("start_date"),
        F.max_by("total_index", "tradedate").alias("value"),
    )
    window = Window.partitionBy("secid").orderBy("start_date")
    next_month_end = F.lead(F.struct("start_date", "value")).over(window)
    traded_in_period = F.col("later.start_date") <= F.col("end_date")
    growth = F.when(traded_in_period, F.col("later.value") / F.col("value")).otherwise(
        1.0
    )
    period_values = month_end_values.withColumn("later", next_month_end).join(
        periods, "start_date"
    )
    return period_values.select(
        "secid", "start_date", "end_date", growth.alias("growth")
    )


def build_yield_holdings(
    dividends: DataFrame, history: DataFrame, securities: DataFrame, num_portfolios: int
) -> DataFrame:
    """Build each period's holdings with their ``portfolio``, ``trailing_yield`` and ``growth``.

    A period includes the ``securities`` that have a close on its start date. Those that paid a
    dividend in the trailing year are split into portfolios numbered from 1, by descending yield
    with ties broken by ``secid``. The rest form portfolio 0. The assignment has no look-ahead bias.
    A holding that stops trading keeps its last value.
    """
    if num_portfolios < 1:
        raise ValueError("there is at least one ranked portfolio")
    periods = build_monthly_periods(history)
    yields = compute_trailing_yields(dividends, history, securities).select(
        "secid",
        F.col("tradedate").alias("start_date"),
        "trailing_yield",
        (F.col("dividends") > 0).cast("int").alias("ranked"),
        # Compare yields to eight decimal places. Rounding to 12 first removes floating-point error
        # that could put two equal yields on opposite sides of a rounding boundary.
        (-F.round(F.round("trailing_yield", 12), 8)).alias("standing"),
    )
    growth = _compute_period_growth(
        compute_total_return(dividends, history, securities), periods
    )
    start_yields = yields.join(periods.select("start_date"), "start_date")
    holdings = materialize(start_yields.join(growth, ["secid", "start_date"]))

    ranking = OrderedGroups.of(holdings, ["start_date"], ["standing", "secid"])
    payer_counts = F.broadcast(
        holdings.groupBy("start_date").agg(F.sum("ranked").alias("payers"))
    )
    ranked_holdings = ranking.sum_before(holdings, place=F.col("ranked")).join(
        payer_counts, "start_date"
    )
    bucket = 1 + F.call_function(
        "div", num_portfolios * F.col("place"), F.col("payers")
    )
    portfolio = F.when(F.col("ranked") == 1, bucket).otherwise(UNRANKED).cast("int")
    return ranked_holdings.select(
        "start_date",
        "end_date",
        "secid",
        portfolio.alias("portfolio"),
        "trailing_yield",
        "growth",
    )


def portfolio_results(holdings: DataFrame) -> DataFrame:
    """Compute each portfolio's mean growth per period and compound it into a base-100 index."""
    period_growth = holdings.groupBy("start_date", "end_date", "portfolio").agg(
        F.count("*").alias("holdings"), F.avg("growth").alias("growth")
    )
    window = Window.partitionBy("portfolio").orderBy("start_date")
    return period_growth.withColumn(
        "index_value", 100 * F.product("growth").over(cumulative_frame(window))
    )
