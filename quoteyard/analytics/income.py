"""Dividend analytics: yields, track records, total return and internal rate of return.

Payments are aggregated by day and unioned with primary-board closes into one timeline per
security. This avoids a range join, and the date range bounds the size of each window partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quoteyard.analytics.series import (
    SERIES_KEY,
    as_double,
    month_start,
    filter_primary_board,
    filter_priced_bars,
    cumulative_frame,
)
from quoteyard.functions.exact import difference
from quoteyard.operators.grouping import union_by_name
from quoteyard.operators.joins import lookup_join
from quoteyard.schemas import DIVIDENDS

_DAYS_PER_YEAR = 365
_TOTAL_TYPE = "decimal(29,2)"
_NEWTON_ITERATIONS = 40
_RATE_TOLERANCE = 1e-10


def primary_closes(history: DataFrame, securities: DataFrame) -> DataFrame:
    """Return each security's positive closes on its primary board, at most one per day."""
    return filter_primary_board(filter_priced_bars(history), securities).select(
        "secid", "tradedate", "close_price"
    )


def _filter_positive_dividends(dividends: DataFrame) -> DataFrame:
    return dividends.filter(F.col("dividend_value") > 0)


def _aggregate_daily_payments(dividends: DataFrame) -> DataFrame:
    return dividends.groupBy(
        "secid", F.col("dividend_record_date").alias("tradedate")
    ).agg(F.count("*").alias("payments"), F.sum("dividend_value").alias("dividends"))


def _event_window() -> WindowSpec:
    """Return a per-security window by date. Payments have a null close and sort first in a day."""
    return Window.partitionBy("secid").orderBy("tradedate", "close_price")


def _running_total(col_name: str) -> Column:
    return F.coalesce(F.sum(col_name).over(cumulative_frame(_event_window())), F.lit(0))


def compute_payment_yields(
    dividends: DataFrame,
    history: DataFrame,
    securities: DataFrame,
    max_age_days: int = 14,
) -> DataFrame:
    """Compute each payment's yield at the last close before its record date, unless it is stale."""
    record_dates = _aggregate_daily_payments(dividends).select("secid", "tradedate")
    is_bar = F.col("close_price").isNotNull()
    bar = F.when(
        is_bar, F.struct(F.col("tradedate").alias("price_date"), "close_price")
    )
    prices = (
        union_by_name([primary_closes(history, securities), record_dates])
        .withColumn(
            "bar", F.last(bar, ignorenulls=True).over(cumulative_frame(_event_window()))
        )
        .filter(~is_bar & (F.datediff("tradedate", "bar.price_date") <= max_age_days))
        .select("secid", F.col("tradedate").alias("dividend_record_date"), "bar.*")
    )
    priced_dividends = lookup_join(
        dividends.select(*DIVIDENDS.data_columns), prices, DIVIDENDS.key[:2]
    )
    yield_pct = 100 * as_double("dividend_value") / as_double("close_price")
    return priced_dividends.withColumn("computed_rate", yield_pct)


def compute_trailing_yields(
    dividends: DataFrame, history: DataFrame, securities: DataFrame
) -> DataFrame:
    """Compute trailing 365-day dividends as a percentage of each daily close.

    Each payment is added to a running total on its record date and subtracted a year later.
    """
    additions = _aggregate_daily_payments(dividends)
    expirations = additions.withColumns(
        {
            "tradedate": F.date_add("tradedate", _DAYS_PER_YEAR),
            "payments": -F.col("payments"),
            "dividends": -F.col("dividends"),
        }
    )
    running_totals = {
        "payments": _running_total("payments"),
        "dividends": _running_total("dividends").cast(_TOTAL_TYPE),
    }
    return (
        union_by_name([primary_closes(history, securities), additions, expirations])
        .withColumns(running_totals)
        .filter(F.col("close_price").isNotNull())
        .withColumn(
            "trailing_yield", 100 * as_double("dividends") / as_double("close_price")
        )
    )


def compute_track_record(dividends: DataFrame, securities: DataFrame) -> DataFrame:
    """Compute annual dividends, year-over-year growth and consecutive paying years per security."""
    annual_dividends = (
        _filter_positive_dividends(dividends)
        .groupBy("secid", F.year("dividend_record_date").alias("record_year"))
        .agg(F.count("*").alias("payments"), F.sum("dividend_value").alias("dividends"))
        .join(securities.select("secid"), "secid")
    )
    window = Window.partitionBy("secid").orderBy("record_year")
    year = F.col("record_year")
    is_consecutive = F.lag(year).over(window).eqNullSafe(year - 1)
    growth = as_double("dividends") / as_double(F.lag("dividends").over(window)) - 1
    return (
        annual_dividends.withColumns(
            {
                "growth": F.when(is_consecutive, growth),
                "began": F.when(~is_consecutive, year),
            }
        )
        .withColumn(
            "streak_years", year - F.max("began").over(cumulative_frame(window)) + 1
        )
        .drop("began")
    )


def compute_total_return(
    dividends: DataFrame, history: DataFrame, securities: DataFrame
) -> DataFrame:
    """Compute base-100 price and total return indices, reinvesting dividends at the next close."""
    window = _event_window()
    close = as_double("close_price")
    dividends_received = F.coalesce(
        F.col("paid") - F.lag("paid").over(window), F.lit(0)
    ).cast(_TOTAL_TYPE)
    shares_held = F.exp(
        F.sum(F.log1p(as_double("dividends") / close)).over(cumulative_frame(window))
    )
    price_index = 100 * (close / F.first(close).over(cumulative_frame(window)))
    return (
        union_by_name(
            [
                primary_closes(history, securities),
                _aggregate_daily_payments(_filter_positive_dividends(dividends)),
            ]
        )
        .withColumn("paid", _running_total("dividends"))
        .filter(F.col("close_price").isNotNull())
        .select(
            "secid", "tradedate", "close_price", dividends_received.alias("dividends")
        )
        .withColumns(
            {"price_index": price_index, "total_index": price_index * shares_held}
        )
    )


def compute_gap_recoveries(
    dividends: DataFrame,
    history: DataFrame,
    securities: DataFrame,
    max_age_days: int = 14,
) -> DataFrame:
    """Compute the price gap at each record date and the first date the close recovered.

    Each security's closes are bucketed by month along with the monthly maximum. A search can then
    skip whole months and scan at most two, which avoids joining payments to individual bars.
    """
    bar = F.struct("tradedate", "close_price")
    monthly_buckets = (
        primary_closes(history, securities)
        .withColumn(
            "before", F.lag(bar).over(Window.partitionBy("secid").orderBy("tradedate"))
        )
        .groupBy("secid", month_start())
        .agg(
            F.max("tradedate").alias("last_day"),
            F.max("close_price").alias("highest"),
            F.sort_array(
                F.collect_list(bar.withField("before", F.col("before")))
            ).alias("bars"),
        )
        .groupBy("secid")
        .agg(
            F.sort_array(F.collect_list(F.struct("last_day", "highest", "bars"))).alias(
                "months"
            )
        )
    )
    payments_by_security = _aggregate_daily_payments(
        _filter_positive_dividends(dividends)
    ).groupBy("secid")
    events = payments_by_security.agg(
        F.collect_list(F.struct("tradedate", "dividends")).alias("events")
    )

    def find_first_bar(start_date: Column, min_close: Column) -> Column:
        candidate_months = F.filter(
            "months", lambda m: (m.last_day >= start_date) & (m.highest >= min_close)
        )
        bars = F.flatten(F.slice(candidate_months, 1, 2)["bars"])
        return F.get(
            F.filter(
                bars,
                lambda b: (b.tradedate >= start_date) & (b.close_price >= min_close),
            ),
            0,
        )

    def with_gap(event: Column) -> Column:
        return event.withField("after", find_first_bar(event.tradedate, F.lit(0)))

    def with_recovery(event: Column) -> Column:
        return event.withField(
            "back", find_first_bar(event.tradedate, event.after.before.close_price)
        )

    exploded_events = F.inline(
        F.transform(F.transform("events", with_gap), with_recovery)
    )
    gap_bar = F.col("after")
    base_bar = F.col("after.before")
    return (
        events.join(monthly_buckets, "secid")
        .select("secid", exploded_events)
        .filter(F.datediff("tradedate", base_bar.tradedate) <= max_age_days)
        .select(
            "secid",
            F.col("tradedate").alias("dividend_record_date"),
            F.col("dividends").cast(_TOTAL_TYPE),
            base_bar.tradedate.alias("base_date"),
            base_bar.close_price.alias("base_close"),
            gap_bar.tradedate.alias("gap_date"),
            difference(base_bar.close_price, gap_bar.close_price).alias("gap"),
            F.col("back.tradedate").alias("recovery_date"),
            F.datediff("back.tradedate", gap_bar.tradedate).alias("recovery_days"),
        )
    )


def _solve_log_rate(cash_flows: Column, lower_bound: Column) -> Column:
    """Solve for the continuous rate that gives ``(years, amount)`` cash flows a present value of 1.

    The log of the present value is convex and decreasing in the rate, so Newton's method converges
    from a lower bound without overshooting. The expression raises an error if it does not converge.
    """

    def newton_step(rate: Column, _: Column) -> Column:
        def accumulate(acc: Column, cash_flow: Column) -> Column:
            present_value = cash_flow.amount * F.exp(-rate * cash_flow.years)
            return F.array(
                acc[0] + present_value, acc[1] + present_value * cash_flow.years
            )

        def update_rate(acc: Column) -> Column:
            return rate + F.log(acc[0]) * acc[0] / acc[1]

        return F.aggregate(
            cash_flows, F.lit([0.0, 0.0]).cast("array<double>"), accumulate, update_rate
        )

    def check_convergence(rate: Column) -> Column:
        has_converged = F.abs(newton_step(rate, rate) - rate) <= _RATE_TOLERANCE * (
            1 + F.abs(rate)
        )
        return F.when(has_converged, rate).otherwise(
            F.raise_error("a rate has not converged")
        )

    return F.aggregate(
        F.array_repeat(F.lit(0), _NEWTON_ITERATIONS),
        lower_bound,
        newton_step,
        check_convergence,
    )


def compute_holding_returns(
    dividends: DataFrame,
    history: DataFrame,
    securities: DataFrame,
    min_holding_days: int = 30,
) -> DataFrame:
    """Compute one plus the annual IRR of holding each security from its first close to its last."""
    holding_periods = (
        filter_priced_bars(history)
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("tradedate").alias("first_date"),
            F.max("tradedate").alias("last_date"),
            as_double(F.min_by("close_price", "tradedate")).alias("cost"),
            as_double(F.max_by("close_price", "tradedate")).alias("proceeds"),
        )
        .filter(F.datediff("last_date", "first_date") >= min_holding_days)
    )
    holdings = filter_primary_board(holding_periods, securities)

    def build_cash_flow(date_col: str, amount_col: str) -> Column:
        years = F.datediff(date_col, "first_date") / _DAYS_PER_YEAR
        return F.struct(
            years.alias("years"),
            (as_double(amount_col) / F.col("cost")).alias("amount"),
        )

    in_holding_period = (F.col("tradedate") > F.col("first_date")) & (
        F.col("tradedate") <= F.col("last_date")
    )
    payment_count = F.sum(F.when(in_holding_period, F.col("payments")).otherwise(0))
    # A holding has at most one dividend cash flow per day, which bounds the array size.
    dividend_flows = F.sort_array(
        F.collect_list(
            F.when(in_holding_period, build_cash_flow("tradedate", "dividends"))
        )
    )
    holdings_with_flows = (
        holdings.join(
            _aggregate_daily_payments(_filter_positive_dividends(dividends)),
            "secid",
            "left",
        )
        .groupBy(*holdings.columns)
        .agg(payment_count.alias("payments"), dividend_flows.alias("incomes"))
    )
    sale_flow = build_cash_flow("last_date", "proceeds")
    log_rate = _solve_log_rate(
        F.array_append("incomes", sale_flow), F.log(sale_flow.amount) / sale_flow.years
    )
    annual_factor = F.exp(log_rate).alias("annual_factor")
    return holdings_with_flows.select(
        "secid", "first_date", "last_date", "payments", annual_factor
    )
