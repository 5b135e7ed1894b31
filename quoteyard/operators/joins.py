"""Join helpers that are robust to key skew."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteyard.functions.times import floor_div
from quoteyard.operators.reuse import materialize_with_size

BROADCAST_BYTES = 16 * 1024 * 1024
NUM_SALTS = 64
_MAX_PUSHDOWN_KEYS = 200
_DAYS_PER_MASK = 32


def null_safe_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null-safe key equality. Each join key column appears once in the result."""
    right_aliases = {name: f"_right_{name}" for name in on}
    conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in right_aliases.items()
    ]
    joined = left.join(right.withColumnsRenamed(right_aliases), conditions, how)
    if how == "full":
        joined = joined.withColumns(
            {name: F.coalesce(name, right_aliases[name]) for name in on}
        )
    return joined.drop(*right_aliases.values())


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a fact table to an aggregated lookup table with one row per key.

    Adaptive query execution (AQE) splits a skewed key only if both sides come directly from a
    shuffle. An aggregate would reuse its partitioning, so the rebalance hint forces a new shuffle.
    """
    return facts.join(lookup.hint("rebalance"), list(on), how)


def compute_salt(*columns: str) -> Column:
    """Hash ``columns`` to a salt in ``[0, NUM_SALTS)`` for distributing the rows of a hot key."""
    return F.pmod(F.hash(*columns), F.lit(NUM_SALTS))


def salted_lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_col: str,
    how: str = "left",
) -> DataFrame:
    """Like ``lookup_join``, but salt by ``salt_col`` to split hot keys regardless of AQE settings.

    Each ``lookup`` row is replicated only for the salts of its matching facts. ``facts`` is read
    twice.
    """
    salted = facts.withColumn("_salt", compute_salt(salt_col))
    replicated = lookup.join(salted.select(*on, "_salt").distinct(), list(on))
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt")


def prefilter_by_batch(stored: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Return a superset of the stored rows whose ``column`` value occurs in ``batch``.

    A small batch's values are pushed down to the scan. If the files are sorted by the column, only
    pages that may contain those values are read, which avoids a full table scan.
    """
    batch_values = [
        value for (value,) in batch.select(column).take(_MAX_PUSHDOWN_KEYS + 1)
    ]
    if len(batch_values) > _MAX_PUSHDOWN_KEYS or None in batch_values:
        return stored
    return stored.filter(F.col(column).isin(batch_values))


def _checkpoint_with_json_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Return ``df`` checkpointed and its byte size, measured as JSON to include nested values."""
    return materialize_with_size(df, F.octet_length(F.to_json(F.struct(*df.columns))))


def broadcast_if_small(df: DataFrame, limit: int | None = None) -> DataFrame:
    """Checkpoint ``df`` and add a broadcast hint if its measured size is at most ``limit`` bytes.

    Broadcasting avoids shuffling the large side of a join. Above the limit, no hint is added and
    a regular shuffle join is used, with AQE handling skewed keys.
    """
    df, size_bytes = _checkpoint_with_json_size(df)
    return (
        F.broadcast(df)
        if size_bytes <= (BROADCAST_BYTES if limit is None else limit)
        else df
    )


def skew_safe_lookup_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    salt_col: str,
    how: str = "left",
) -> DataFrame:
    """Broadcast ``lookup`` if its measured size is small, otherwise use ``salted_lookup_join``."""
    lookup, size_bytes = _checkpoint_with_json_size(lookup)
    if size_bytes <= BROADCAST_BYTES:
        return facts.join(F.broadcast(lookup), list(on), how)
    return salted_lookup_join(facts, lookup, on, salt_col, how)


def deduplicate_by(df: DataFrame, id_col: str) -> DataFrame:
    """Keep one row per ``id_col`` value. Optimized for wide rows with few duplicates.

    Duplicate IDs are found by reading only that column. If they can be broadcast, only the rows
    with those IDs are shuffled.
    """
    counts = df.groupBy(id_col).count()
    duplicate_ids = broadcast_if_small(counts.filter(F.col("count") > 1).select(id_col))
    deduplicated = null_safe_join(
        df, duplicate_ids, [id_col], "left_semi"
    ).dropDuplicates([id_col])
    return null_safe_join(df, duplicate_ids, [id_col], "left_anti").unionByName(
        deduplicated
    )


def filter_by_date_ranges(
    df: DataFrame, ranges: DataFrame, key: str, day: str
) -> DataFrame:
    """Keep rows whose ``day`` falls within an inclusive ``(key, first_day, last_day)`` range.

    Each key's ranges are merged into 32-day bitmasks, so a row joins to at most one mask even when
    ranges overlap.
    """
    start_day = F.unix_date("first_day")
    end_day = F.unix_date("last_day")
    blocks = F.sequence(
        floor_div(start_day, _DAYS_PER_MASK), floor_div(end_day, _DAYS_PER_MASK)
    )
    block_start = F.col("_block") * _DAYS_PER_MASK
    masks = (
        ranges.filter(start_day <= end_day)
        .withColumn("_block", F.explode(blocks))
        .withColumn("_from", F.greatest(start_day - block_start, F.lit(0)).cast("int"))
        .withColumn(
            "_until",
            F.least(end_day - block_start + 1, F.lit(_DAYS_PER_MASK)).cast("int"),
        )
        .groupBy(key, "_block")
        .agg(
            F.expr("bit_or(shiftleft(1L, _until) - shiftleft(1L, _from))").alias(
                "_mask"
            )
        )
    )
    epoch_day = F.unix_date(day)
    with_block = df.withColumn("_block", floor_div(epoch_day, _DAYS_PER_MASK))
    in_range = F.getbit("_mask", F.pmod(epoch_day, F.lit(_DAYS_PER_MASK))) == 1
    return (
        lookup_join(with_block, masks, [key, "_block"], "inner")
        .filter(in_range)
        .select(*df.columns)
    )
