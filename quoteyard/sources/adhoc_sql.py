"""Run ad hoc SQL against named tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def run_sql(
    spark: SparkSession,
    query: str,
    tables: Mapping[str, DataFrame],
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Register ``tables`` as temporary views and run ``query`` on them.

    Each ``:name`` marker is bound to its parameter as a literal value, which prevents SQL
    injection through parameters.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(query, args=dict(parameters or {}))
