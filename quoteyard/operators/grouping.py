"""Per-group row selection and aggregates that reduce data map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteyard.operators.joins import null_safe_join, compute_salt


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_across_cores(rows: DataFrame) -> DataFrame:
    """Repartition to the default parallelism, ahead of work that is expensive for its input size."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)


def _pick_one_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    non_key_struct = F.struct(*[name for name in rows.columns if name not in key])
    selected = rows.groupBy(*key).agg(
        agg_func(non_key_struct, F.struct(*order)).alias("_chosen")
    )
    return selected.select(*key, "_chosen.*")


def last_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row by ``order`` for each key, preserving its null values."""
    return _pick_one_per_key(rows, key, order, F.max_by)


def first_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row by ``order`` for each key, preserving its null values."""
    return _pick_one_per_key(rows, key, order, F.min_by)


def top_n_per_key(
    rows: DataFrame, key: Sequence[str], order: Sequence[Column | str], count: int
) -> DataFrame:
    """Return the first ``count`` rows for each key, with a 1-based row number in ``place``.

    Spark also applies the limit map-side, so each task shuffles at most ``count`` rows per key.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order))
    return rows.withColumn("place", row_number).filter(F.col("place") <= count)


def with_group_stats(
    rows: DataFrame, key: Sequence[str], salt_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to every row without shuffling a whole group to one task.

    Rows are salted by ``salt_cols``. A group's aggregates are replicated only for the salts that
    occur in it, which limits the overhead for small groups. ``rows`` is read twice.
    """
    salted = rows.withColumn("_salt", compute_salt(*salt_cols))
    group_stats = salted.groupBy(*key).agg(
        *[expr.alias(name) for name, expr in aggregates.items()],
        F.expr("bit_or(shiftleft(1L, _salt))").alias("_used"),
        F.sequence(F.min("_salt"), F.max("_salt")).alias("_salt"),
    )
    replicated = group_stats.withColumn("_salt", F.explode("_salt")).filter(
        F.getbit("_used", "_salt") == 1
    )
    return null_safe_join(salted, replicated, [*key, "_salt"]).drop("_salt", "_used")


def with_increasing_id(
    rows: DataFrame, id_col: str, order: Sequence[Column | str], after: int
) -> DataFrame:
    """Add unique IDs greater than ``after`` that increase with ``order`` but may have gaps.

    The IDs depend on how the sort is partitioned, so write the result before relying on them.
    """
    return rows.orderBy(*order).withColumn(
        id_col, F.monotonically_increasing_id() + after + 1
    )
