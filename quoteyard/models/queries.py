"""Named queries that train a model on a table's earlier rows and score the remaining rows."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteyard.functions.times import timestamp_literal
from quoteyard.models import (
    liquidity,
    security_groups,
    task_failures,
    turnover_forecast,
)
from quoteyard.operators.reuse import materialize
from quoteyard.schemas import HISTORY, SECURITIES, TASK_EVENTS
from quoteyard.sources.data_folder import DataFolder

_SECURITIES_TRAINING_CUTOFF = datetime(2024, 3, 1)
_TASKS_TRAINING_CUTOFF = datetime(2024, 7, 22)
_BARS_TRAINING_CUTOFF = date(2024, 5, 1)


def liquidity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each series to one of four liquidity tiers."""
    return liquidity.assign_liquidity_tiers(DataFolder(spark, data_dir).read(HISTORY))


def predict_security_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the group of each security that has none or was listed since March 2024."""
    securities = DataFolder(spark, data_dir).read(SECURITIES)
    securities = securities.withColumn("known_group", F.lower("sec_group"))
    before_cutoff = F.col("sys_created") < timestamp_literal(
        _SECURITIES_TRAINING_CUTOFF
    )
    is_training = F.col("sec_group").isNotNull() & before_cutoff
    predictions = security_groups.predict_groups(
        securities.filter(is_training), securities.filter(~is_training)
    )
    return predictions.select("secid", "known_group", "predicted_group", "confidence")


def predict_task_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the failure risk and actual outcome of each task started since 22 July 2024."""
    events = DataFolder(spark, data_dir).read(TASK_EVENTS)
    attempts = materialize(task_failures.get_first_attempts(events))
    is_training = F.col("started_at") < timestamp_literal(_TASKS_TRAINING_CUTOFF)
    return task_failures.predict_failure_risk(
        attempts.filter(is_training), attempts.filter(~is_training)
    )


def forecast_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast and actual log turnover of each bar since May 2024."""
    return turnover_forecast.forecast(
        DataFolder(spark, data_dir).read(HISTORY), _BARS_TRAINING_CUTOFF
    )
