"""Test the ML models against simple baselines on holdout data, and on degenerate input."""

from collections import Counter
from datetime import date, datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from quoteyard.models import liquidity, queries
from quoteyard.models.liquidity import assign_liquidity_tiers
from quoteyard.models.task_failures import predict_failure_risk, get_first_attempts
from quoteyard.models.turnover_forecast import forecast
from quoteyard.schemas import HISTORY, SECURITIES, TASK_EVENTS
from quoteyard.sources.data_folder import DataFolder
from tests.support import read_rows, values


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request, data_root):
    return str(data_root / request.param)


def test_liquidity_tiers_have_lower_inertia_than_turnover_quartiles(spark, folder):
    pdf = queries.liquidity_clusters(spark, folder).toPandas()
    features = pdf[["log_turnover", "traded_share"]]
    scaled = (features - features.mean()) / features.std(ddof=0)

    def inertia(labels):
        return (
            ((scaled - scaled.groupby(labels).transform("mean")) ** 2).to_numpy().sum()
        )

    centroids = scaled.groupby(pdf.tier).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids.log_turnover.is_monotonic_decreasing
    )
    assert np.mean(distances.argmin(axis=1) + 1 == pdf.tier) >= 0.97
    assert inertia(pdf.tier) <= inertia(np.ceil(pdf.log_turnover.rank(pct=True) * 4))


def test_group_classifier_halves_majority_class_baseline_errors(spark, folder):
    pdf = queries.predict_security_group(spark, folder).toPandas()
    train_rows = [
        row
        for row in read_rows(folder, SECURITIES)
        if row["secid"] not in set(pdf.secid)
    ]
    label_counts = Counter(row["sec_group"].lower() for row in train_rows)
    labeled_pdf = pdf.dropna(subset="known_group")
    assert all(row["sys_created"] < datetime(2024, 3, 1) for row in train_rows)
    assert (
        set(pdf.predicted_group) <= set(label_counts)
        and pdf.confidence.between(0, 1).all()
    )
    baseline_errors = (
        labeled_pdf.known_group != label_counts.most_common(1)[0][0]
    ).sum()
    assert (
        labeled_pdf.known_group != labeled_pdf.predicted_group
    ).sum() <= baseline_errors / 2


def area_under_roc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_failure_risk_auc_beats_task_type_failure_rate_baseline(spark, data_root):
    folder = str(data_root / "sf0.1")
    attempts_pdf = (
        get_first_attempts(DataFolder(spark, folder).read(TASK_EVENTS))
        .dropna()
        .toPandas()
    )
    failure_rates = (
        attempts_pdf[attempts_pdf.started_at < "2024-07-22"]
        .groupby("task_type")
        .failed.mean()
    )
    scored_pdf = (
        queries.predict_task_failure(spark, folder).dropna(subset="failed").toPandas()
    )
    assert scored_pdf.risk.between(0, 1).all()
    baseline_auc = area_under_roc(
        scored_pdf.task_type.map(failure_rates), scored_pdf.failed
    )
    assert area_under_roc(scored_pdf.risk, scored_pdf.failed) > baseline_auc


def test_forecast_rmse_beats_previous_day_baseline(spark, folder):
    pdf = queries.forecast_turnover(spark, folder).toPandas()

    def rmse(predictions):
        return np.sqrt(np.mean((predictions - pdf.log_turnover) ** 2))

    assert np.isfinite(pdf.forecast).all()
    assert rmse(pdf.forecast) <= 0.9 * rmse(pdf.previous_log_turnover)


def test_forecast_has_no_lookahead_bias(spark, data_dir):
    bars_df = DataFolder(spark, data_dir).read(HISTORY)
    cutoff_date = date(2024, 5, 15)
    perturbed_value = F.when(
        F.col("tradedate") < cutoff_date, F.col("trade_value")
    ).otherwise(7)

    def collect_forecasts(history_df):
        df = forecast(history_df, date(2024, 5, 1)).where(
            F.col("tradedate") <= cutoff_date
        )
        return values(df.drop("log_turnover"))

    assert collect_forecasts(bars_df) == collect_forecasts(
        bars_df.withColumn("trade_value", perturbed_value)
    )


def test_liquidity_clustering_raises_when_not_converged(spark, data_dir, monkeypatch):
    monkeypatch.setattr(liquidity, "_MAX_STEPS", 1)
    with pytest.raises(RuntimeError, match="have not settled"):
        queries.liquidity_clusters(spark, data_dir)
