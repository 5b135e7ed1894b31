"""Cluster series into liquidity tiers by turnover and trading frequency.

Uses k-means initialised from turnover quantile buckets. Unlike random initialisation, this is
deterministic and can only improve on the buckets. Each iteration is one aggregation over the series.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from quoteyard.analytics.series import SERIES_KEY, log_turnover
from quoteyard.operators.reuse import materialize

Point = tuple[float, float]

_FEATURES = ["log_turnover", "traded_share"]
_MAX_STEPS = 1000
_CONVERGENCE_TOLERANCE = 0.01
_EPSILON = 1e-12


def _standardise_features(series: DataFrame) -> DataFrame:
    """Add the features as ``x`` and ``y``, scaled to zero mean and unit variance."""
    moments = series.agg(
        *[F.array(F.avg(name), F.stddev_pop(name)) for name in _FEATURES]
    ).first()
    return series.withColumns(
        {
            axis: (
                (F.col(name) - mean) / stddev
                if (stddev or 0) > _EPSILON
                else F.lit(0.0)
            )
            for axis, name, (mean, stddev) in zip("xy", _FEATURES, moments)
        }
    )


def _nearest_centroid(centres: Sequence[Point]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and its ``cluster`` index."""
    candidates_sql = ", ".join(
        f"named_struct('distance', pow(x - ({x}D), 2) + pow(y - ({y}D), 2), 'cluster', {index})"
        for index, (x, y) in enumerate(centres)
    )
    return F.expr(f"array_min(array({candidates_sql}))")


def _compute_cluster_means(points: DataFrame, cluster: Column) -> list[Row]:
    """Return the mean ``x`` and ``y`` of each non-empty cluster."""
    clusters = points.groupBy(cluster.alias("cluster"))
    return sorted(clusters.agg(F.avg("x").alias("x"), F.avg("y").alias("y")).collect())


def _reseed_empty_clusters(
    points: DataFrame, centres: list[Point], n_clusters: int
) -> list[Point]:
    """Reseed empty clusters with the points farthest from their nearest centroid."""
    while len(centres) < n_clusters:
        distance = _nearest_centroid(centres)["distance"].alias("distance")
        farthest = points.agg(F.max(F.struct(distance, "x", "y"))).first()[0]
        if farthest.distance <= _EPSILON**2:
            break
        centres = [*centres, (farthest.x, farthest.y)]
    return centres


def assign_liquidity_tiers(
    history: DataFrame, n_tiers: int = 4, min_bars: int = 20
) -> DataFrame:
    """Assign a ``tier`` to each series with at least ``min_bars`` bars; 1 is the highest turnover."""
    # Average as decimal: floating-point sums depend on order, so identical series could otherwise
    # become distinct points.
    mean_turnover = F.avg(log_turnover().cast("decimal(18,15)")).cast("double")
    series = materialize(
        history.groupBy(*SERIES_KEY)
        .agg(
            mean_turnover.alias("log_turnover"),
            F.avg((F.col("trade_value") > 0).cast("double")).alias("traded_share"),
            F.count("*").alias("bars"),
        )
        .filter(F.col("bars") >= min_bars)
        .drop("bars")
    )
    points = _standardise_features(series)
    quantiles = points.approxQuantile(
        "x", [i / n_tiers for i in range(1, n_tiers)], 0.0001
    )
    if not quantiles:
        return series.withColumn("tier", F.lit(1))

    means = _compute_cluster_means(
        points, sum((F.col("x") > quantile).cast("int") for quantile in quantiles)
    )
    for _ in range(_MAX_STEPS):
        centres = _reseed_empty_clusters(
            points, [(mean.x, mean.y) for mean in means], n_tiers
        )
        cluster = _nearest_centroid(centres)["cluster"]
        means = _compute_cluster_means(points, cluster)
        max_shift = max(
            math.dist(centres[mean.cluster], (mean.x, mean.y)) for mean in means
        )
        if len(means) == len(centres) and max_shift < _CONVERGENCE_TOLERANCE:
            break
    else:
        raise RuntimeError(f"the tiers have not settled in {_MAX_STEPS} steps")
    ranked_clusters = [
        mean.cluster for mean in sorted(means, key=lambda mean: (-mean.x, -mean.y))
    ]
    tier = F.array_position(F.lit(ranked_clusters), cluster).cast("int")
    return points.select(*series.columns, tier.alias("tier"))
