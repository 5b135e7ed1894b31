"""Read the stored price history by trade date, or by security and date range."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteyard.operators.joins import filter_by_date_ranges
from quoteyard.operators.reuse import materialize
from quoteyard.schemas import HISTORY
from quoteyard.sources.table import StoredTable


def filter_by_trade_dates(
    bars_df: DataFrame, dates_df: DataFrame, **partition_exprs: Column
) -> DataFrame:
    """Return the bars whose ``tradedate`` is in ``dates_df``, which may have duplicates or nulls.

    If the files are partitioned by ``tradedate``, dynamic partition pruning skips the other
    partitions. If they are partitioned by a column derived from the date, pass its expression:
    ``month=F.date_format("tradedate", "yyyy-MM")``. The broadcast is bounded by the number of
    distinct dates.
    """
    # Dynamic partition pruning needs a filter on the build side; Spark cannot optimize this one away.
    distinct_dates_df = dates_df.groupBy("tradedate").count().filter(F.col("count") > 0)
    join_keys_df = distinct_dates_df.select("tradedate").withColumns(partition_exprs)
    return bars_df.join(
        F.broadcast(join_keys_df), join_keys_df.columns, "left_semi"
    ).select(*HISTORY.data_columns)


def read_bars_for_days(
    history_table: StoredTable, dates: Collection[date] | DataFrame
) -> DataFrame:
    """Read the bars of all securities on the given dates, scanning only the matching partitions."""
    if isinstance(dates, DataFrame):
        dates = materialize(dates.select("tradedate").distinct())
        return filter_by_trade_dates(
            history_table.read(history_table.partitions_of(dates)), dates
        )
    bars_df = history_table.read({day.isoformat() for day in dates}).filter(
        F.col("tradedate").isin(*dates)
    )
    return bars_df.select(*HISTORY.data_columns)


def read_bars_in_ranges(history_df: DataFrame, ranges_df: DataFrame) -> DataFrame:
    """Return the bars within any ``(secid, first_day, last_day)`` range, each at most once."""
    return filter_by_date_ranges(
        history_df.select(*HISTORY.data_columns), ranges_df, "secid", "tradedate"
    )
