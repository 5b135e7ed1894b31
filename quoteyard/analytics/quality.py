"""Data quality checks for issues that single-table constraints do not catch."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteyard.analytics.series import (
    SERIES_KEY,
    as_double,
    filter_priced_bars,
    series_window,
    build_trading_calendar,
)
from quoteyard.functions.exact import sign_of_sum
from quoteyard.operators.graph import connected_components
from quoteyard.operators.grouping import union_by_name, with_group_stats
from quoteyard.operators.reuse import with_columns_evaluated_once
from quoteyard.schemas import DICTIONARIES, DIVIDENDS, HISTORY, PAGE_ARCHIVE, SECURITIES

_NEIGHBOURS_PER_SIDE = 5
_MIN_NEIGHBOURS = 4
_SPIKE_FACTOR = 3

# Bar consistency rules, each mapped to a SQL predicate that is true on violation.
BAR_RULES = {
    "low_above_high": "low_price > high_price",
    "outside_range": (
        "least(open_price, close_price) < low_price"
        " OR greatest(open_price, close_price) > high_price"
    ),
    "nonpositive_price": "least(open_price, low_price, high_price, close_price) <= 0",
    "negative_amount": "least(numtrades, trade_value, volume) < 0",
    "trades_without_close": "numtrades > 0 AND close_price IS NULL",
    "value_without_volume": "trade_value > 0 AND volume = 0",
}

# Each table's foreign key columns, mapped to the table or dictionary block they reference.
FOREIGN_KEYS = {
    HISTORY.name: {"secid": SECURITIES.name, "boardid": "boards"},
    DIVIDENDS.name: {"secid": SECURITIES.name},
    PAGE_ARCHIVE.name: {"secid": SECURITIES.name},
    SECURITIES.name: {
        "primary_boardid": "boards",
        "sec_group": "securitygroups",
        "sec_type": "securitytypes",
    },
}


def find_gaps(history: DataFrame) -> DataFrame:
    """Find ranges of missing trading days between each series' first and last bar."""
    bars = history.select(*SERIES_KEY, "tradedate").join(
        build_trading_calendar(history), "tradedate"
    )
    window = series_window()
    missing_days = F.col("day_no") - F.lag("day_no").over(window) - 1
    return bars.select(
        *SERIES_KEY,
        F.lag("day_after").over(window).alias("gap_start"),
        F.col("day_before").alias("gap_end"),
        missing_days.cast("bigint").alias("missing_days"),
    ).filter(F.col("missing_days") > 0)


def find_rule_violations(history: DataFrame) -> DataFrame:
    """Return one row per bar and violated rule in ``BAR_RULES``."""
    violated_rule = F.explode(
        F.array(
            *[F.when(F.expr(predicate), rule) for rule, predicate in BAR_RULES.items()]
        )
    )
    return history.select(*HISTORY.key, violated_rule.alias("rule")).filter(
        F.col("rule").isNotNull()
    )


def _is_far_from_mean(close: Column, lower: Column, upper: Column) -> Column:
    upper_limit_sign = sign_of_sum(
        (2, close), (-_SPIKE_FACTOR, lower), (-_SPIKE_FACTOR, upper)
    )
    lower_limit_sign = sign_of_sum((2 * _SPIKE_FACTOR, close), (-1, lower), (-1, upper))
    return (upper_limit_sign > 0) | (lower_limit_sign < 0)


def find_spikes(history: DataFrame) -> DataFrame:
    """Find closes above three times, or below a third of, the median of neighbouring closes."""
    offsets = [
        offset
        for offset in range(-_NEIGHBOURS_PER_SIDE, _NEIGHBOURS_PER_SIDE + 1)
        if offset
    ]
    window = series_window()
    close = as_double("close_price")
    neighbours = F.array(
        *[F.lag("close_price", offset).over(window) for offset in offsets]
    )
    bars = filter_priced_bars(history).select(
        *SERIES_KEY, "tradedate", "close_price", neighbours.alias("near")
    )

    # Prefilter on the neighbours' min and max, which rules out most closes without a median.
    neighbour_min = as_double(F.array_min("near"))
    neighbour_max = as_double(F.array_max("near"))
    prefilter_factor = _SPIKE_FACTOR * 0.99
    candidates = bars.filter(
        (close > neighbour_min * prefilter_factor)
        | (close * prefilter_factor < neighbour_max)
    )

    candidates = with_columns_evaluated_once(
        candidates, ranked=F.sort_array(F.array_compact("near"))
    )
    neighbour_count = F.size("ranked")
    lower, upper = (
        F.get("ranked", F.shiftright(n, 1))
        for n in (neighbour_count - 1, neighbour_count)
    )
    is_spike = (neighbour_count >= _MIN_NEIGHBOURS) & _is_far_from_mean(
        F.col("close_price"), lower, upper
    )
    median = (as_double(lower) + as_double(upper)) / 2
    metrics = {"neighbour_median": median, "ratio": close / median}
    return candidates.filter(is_spike).withColumns(metrics).drop("near", "ranked")


def count_orphans(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows per orphaned value for each of ``FOREIGN_KEYS``. ``tables`` is keyed by name."""
    join_keys = ["list", "missing_value"]

    def unpivot_foreign_keys(table_name: str) -> DataFrame:
        references = [
            F.struct(
                F.lit(f"{table_name}.{column}"),
                F.lit(target),
                F.col(column).alias("value"),
            )
            for column, target in FOREIGN_KEYS[table_name].items()
        ]
        return (
            tables[table_name]
            .select(F.inline(F.array(*references)))
            .toDF("link", *join_keys)
        )

    reference_counts = (
        union_by_name(map(unpivot_foreign_keys, FOREIGN_KEYS))
        .dropna(subset=["missing_value"])
        .groupBy("link", *join_keys)
        .agg(F.count("*").alias("row_count"))
    )
    entries = tables[DICTIONARIES.name].select("block_name", "entry_name")
    secids = tables[SECURITIES.name].select(F.lit(SECURITIES.name), "secid")
    orphans = reference_counts.join(
        entries.union(secids).toDF(*join_keys), join_keys, "left_anti"
    )
    return orphans.select("link", "missing_value", "row_count")


def build_identity_groups(securities: DataFrame) -> DataFrame:
    """Group securities that are transitively connected by a shared ISIN or registration number.

    Each security links only to the lowest ``secid`` per shared identifier, avoiding all-pairs edges.
    """
    identifiers = securities.unpivot(
        "secid", ["isin", "regnumber"], "kind", "identifier"
    )
    identifiers = identifiers.filter(F.col("identifier") != "")
    with_min_secid = with_group_stats(
        identifiers, ["kind", "identifier"], ["secid"], low=F.min("secid")
    )
    edges = with_min_secid.filter(F.col("secid") != F.col("low")).withColumnRenamed(
        "secid", "high"
    )
    components = connected_components(edges).withColumnRenamed("node", "secid")
    members = securities.join(components, "secid", "left").select(
        "secid", F.coalesce("component", "secid").alias("group_secid"), "is_traded"
    )
    return with_group_stats(
        members,
        ["group_secid"],
        ["secid"],
        group_size=F.count("*"),
        traded_members=F.count_if(F.col("is_traded") == 1),
    ).drop("is_traded")
