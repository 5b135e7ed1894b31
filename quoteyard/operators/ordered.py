"""Skew-tolerant running aggregates over ordered groups.

A window function shuffles a whole group to one task. That is fastest for small groups, so the
largest group is measured first. If it exceeds an average shuffle partition, the rows are
range-partitioned instead, which splits a large group into consecutive slices. Each slice is scanned
independently and then combined with a carry, the aggregate of the preceding slices.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from quoteyard.operators.joins import null_safe_join
from quoteyard.operators.reuse import materialize

_MIN_ROWS_FOR_SLICING = 8_000


@dataclass(frozen=True)
class _Fold:
    """An associative fold, defined by a window function, a slice aggregate and a carry combiner."""

    running: Callable[[str], Column]
    of_slice: Callable[[str], Column]
    after_carry: Callable[[Column, Column], Column]


_SUM = _Fold(F.sum, F.sum, lambda carry, local: F.coalesce(carry + local, carry, local))
_LAST = _Fold(
    lambda name: F.last(name, ignorenulls=True),
    lambda name: F.max_by(name, F.when(F.col(name).isNotNull(), F.col("_position"))),
    lambda carry, local: F.coalesce(local, carry),
)


def has_large_group(df: DataFrame, key: Sequence[str]) -> bool:
    """Return whether any group exceeds both the average shuffle partition and the slicing minimum."""
    max_group_size, total_rows = (
        df.groupBy(*key).count().agg(F.max("count"), F.sum("count")).first()
    )
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return total_rows is not None and max_group_size > max(
        _MIN_ROWS_FOR_SLICING, total_rows / num_partitions
    )


def _preceding_rows_window(
    key: Sequence[str], order: Sequence[Column | str]
) -> WindowSpec:
    return (
        Window.partitionBy(*key)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``key`` and sorted by ``order``, which must be unique within each group."""

    key: tuple[str, ...]
    order: tuple[str, ...]
    sliced: bool
    descending: bool = False

    @classmethod
    def of(
        cls, df: DataFrame, key: Sequence[str], order: Sequence[str]
    ) -> OrderedGroups:
        """Choose a strategy from the group sizes in ``df``. It can be reused for any subset."""
        return cls(tuple(key), tuple(order), sliced=has_large_group(df, key))

    def reversed(self) -> OrderedGroups:
        """Return the same grouping with the sort order reversed."""
        return replace(self, descending=not self.descending)

    def sum_before(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add the running sum of each value over the group's preceding rows, defaulting to 0."""
        sums = self._fold_before(df, values, _SUM)
        return sums.withColumns({name: F.coalesce(name, F.lit(0)) for name in values})

    def last_before(self, df: DataFrame, **values: Column) -> DataFrame:
        """Add the last non-null value of each expression over the group's preceding rows."""
        return self._fold_before(df, values, _LAST)

    def _fold_before(
        self, df: DataFrame, values: Mapping[str, Column], fold: _Fold
    ) -> DataFrame:
        def apply_window(input_df: DataFrame, window: WindowSpec) -> DataFrame:
            return input_df.withColumns(
                {name: fold.running(name).over(window) for name in values}
            )

        order = [
            F.desc(name) if self.descending else F.asc(name) for name in self.order
        ]
        df = df.withColumns(dict(values))
        if not self.sliced:
            return apply_window(df, _preceding_rows_window(self.key, order))

        slice_key = [*self.key, "_slice"]
        df = materialize(
            df.orderBy(*self.key, *order).withColumns(
                {
                    "_slice": F.spark_partition_id(),
                    "_position": F.monotonically_increasing_id(),
                }
            )
        )
        preceding_slices = _preceding_rows_window(self.key, ["_slice"])
        slice_totals = df.groupBy(*slice_key).agg(
            *[fold.of_slice(name).alias(name) for name in values]
        )
        carries = (
            apply_window(
                slice_totals.withColumn("_before", F.count("*").over(preceding_slices)),
                preceding_slices,
            )
            .filter(F.col("_before") > 0)
            .select(*slice_key, F.struct(*values).alias("_carry"))
        )
        # At most one group spans each partition boundary, so there are fewer carries than partitions.
        local_results = apply_window(
            df, _preceding_rows_window(slice_key, ["_position"])
        )
        joined = null_safe_join(local_results, F.broadcast(carries), slice_key, "left")
        combined_cols = {
            name: fold.after_carry(F.col("_carry")[name], F.col(name))
            for name in values
        }
        return joined.withColumns(combined_cols).drop("_slice", "_position", "_carry")


def exact_median(
    df: DataFrame, key: Sequence[str], value: str, id_cols: Sequence[str]
) -> DataFrame:
    """Compute the exact ``median`` of the non-null column ``value`` for each key.

    ``id_cols`` must uniquely identify rows within a group. The built-in ``median`` holds all of a
    group's values in one task's memory, so this ranks them in slices and keeps only the middle
    rows. ``df`` is read several times.
    """
    df = df.select(*key, value, *id_cols)
    ranked = OrderedGroups.of(df, key, [value, *id_cols]).sum_before(df, _rank=F.lit(1))
    middle_positions = F.expr("array_distinct(array((count - 1) div 2, count div 2))")
    middle_ranks = (
        df.groupBy(*key)
        .count()
        .select(*key, F.explode(middle_positions).alias("_rank"))
    )
    middle_rows = null_safe_join(ranked, middle_ranks, [*key, "_rank"], "left_semi")
    return middle_rows.groupBy(*key).agg(F.avg(value).alias("median"))
