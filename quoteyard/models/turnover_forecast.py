"""Forecast each series' next daily turnover, as a baseline for validating new loads."""

from __future__ import annotations

from datetime import date

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteyard.analytics.series import SERIES_KEY, log_turnover, series_window

_MIN_PRIOR_BARS = 5
_FEATURES = ["previous_log_turnover", "last_week", "last_month", "lifetime"]
_RIDGE_PENALTY = 1e-4
# Distributed floating-point sums vary slightly between runs; round coefficients for reproducibility.
_MODEL_DECIMALS = 6


def _build_examples(history: DataFrame) -> DataFrame:
    """Return each bar's log turnover with lag and trailing-mean features from strictly earlier bars."""
    window = series_window()

    def trailing_mean(start: int) -> Column:
        return F.avg("log_turnover").over(window.rowsBetween(start, -1))

    bars = history.select(
        *SERIES_KEY, "tradedate", log_turnover().alias("log_turnover")
    )
    return bars.withColumns(
        {
            "earlier_bars": F.row_number().over(window) - 1,
            "previous_log_turnover": F.lag("log_turnover").over(window),
            "last_week": trailing_mean(-5),
            "last_month": trailing_mean(-20),
            "lifetime": trailing_mean(Window.unboundedPreceding),
        }
    ).filter(F.col("earlier_bars") >= _MIN_PRIOR_BARS)


def _fit_linear_model(history: DataFrame) -> Column:
    """Fit one linear model across all series and return its prediction expression.

    Falls back to the trailing monthly average if there are no training examples.
    """
    if (
        history.groupBy(*SERIES_KEY)
        .count()
        .filter(F.col("count") > _MIN_PRIOR_BARS)
        .isEmpty()
    ):
        return F.col("last_month")
    assembler = VectorAssembler(inputCols=_FEATURES, outputCol="features")
    regression = GeneralizedLinearRegression(
        labelCol="log_turnover", regParam=_RIDGE_PENALTY
    )
    model = regression.fit(assembler.transform(_build_examples(history)))
    terms = zip(
        [F.lit(1.0), *map(F.col, _FEATURES)], [model.intercept, *model.coefficients]
    )
    return sum(
        feature * round(float(weight), _MODEL_DECIMALS) for feature, weight in terms
    )


def forecast(history: DataFrame, start_date: date) -> DataFrame:
    """Return one-step-ahead forecasts from ``start_date`` onwards, training on the earlier bars."""
    prediction = _fit_linear_model(history.filter(F.col("tradedate") < start_date))
    return (
        _build_examples(history)
        .filter(F.col("tradedate") >= start_date)
        .withColumn("forecast", F.greatest(prediction, F.lit(0.0)))
        .select(
            *SERIES_KEY,
            "tradedate",
            "log_turnover",
            "previous_log_turnover",
            "forecast",
        )
    )
