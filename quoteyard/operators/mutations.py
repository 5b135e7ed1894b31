"""Insert, upsert, update and delete as pure DataFrame transformations on keyed tables.

A source must have one row per key and may supply any subset of the non-key columns. The change
timestamp is passed in, so all rows in a run share it and the run is reproducible.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteyard.functions.times import timestamp_literal
from quoteyard.operators.joins import null_safe_join
from quoteyard.spec import SYS_CREATED, SYS_UPDATED, Field, TableSpec


def join_on_key(
    left: DataFrame, right: DataFrame, spec: TableSpec, how: str
) -> DataFrame:
    """Join on the table's key, using null-safe equality if any key column is nullable."""
    if all(spec.field(name).required for name in spec.key):
        return left.join(right, list(spec.key), how)
    return null_safe_join(left, right, spec.key, how)


def get_matching_rows(
    target: DataFrame, source: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the target rows whose keys are in ``source``.

    A left or anti join from a small source would shuffle the whole table. Spark can broadcast the
    source keys for this semi join, so applying it first means only matching rows are shuffled.
    """
    return join_on_key(target, source.select(*spec.key), spec, "left_semi")


def with_stored_values(
    source: DataFrame, target: DataFrame, spec: TableSpec, how: str
) -> DataFrame:
    """Join the target's non-key columns onto ``source`` as ``stored_<column>``."""
    stored_exprs = [
        f"`{name}` AS `stored_{name}`"
        for name in target.columns
        if name not in spec.key
    ]
    if how == "left":
        target = get_matching_rows(target, source, spec)
    return join_on_key(source, target.selectExpr(*spec.key, *stored_exprs), spec, how)


def _initial_value(
    field: Field, supplied_cols: Collection[str], now: datetime
) -> Column:
    if field.name in supplied_cols:
        return F.col(field.name)
    return (
        timestamp_literal(now)
        if field == SYS_CREATED
        else F.lit(field.default).cast(field.type)
    )


def build_insert_rows(source: DataFrame, spec: TableSpec, now: datetime) -> DataFrame:
    """Build full rows to insert. Omitted columns get their defaults (``now`` for ``sys_created``)."""
    supplied_cols = source.columns
    return source.select(
        *[_initial_value(f, supplied_cols, now).alias(f.name) for f in spec.fields]
    )


def _fill_missing_columns(
    joined: DataFrame, spec: TableSpec, now: datetime, insert_only: Collection[str]
) -> DataFrame:
    """Fill omitted and insert-only columns from the stored row, or with initial values if new."""
    supplied_cols = joined.columns
    is_matched = F.col(f"stored_{SYS_CREATED.name}").isNotNull()

    def resolve_value(field: Field) -> Column:
        matched_value = (
            timestamp_literal(now)
            if field == SYS_UPDATED
            else F.col(f"stored_{field.name}")
        )
        return F.when(is_matched, matched_value).otherwise(
            _initial_value(field, supplied_cols, now)
        )

    fields_to_fill = [
        f for f in spec.fields if f.name not in supplied_cols or f.name in insert_only
    ]
    return joined.withColumns(
        {field.name: resolve_value(field) for field in fields_to_fill}
    )


def build_upsert_rows(
    target: DataFrame,
    source: DataFrame,
    spec: TableSpec,
    now: datetime,
    insert_only: Collection[str] = (),
) -> DataFrame:
    """Build the full rows to write for an upsert, one per source row.

    Existing rows take all supplied values, including nulls, except for ``insert_only`` columns.
    Their update timestamp is set even if nothing changed. New rows follow ``build_insert_rows``.
    """
    joined = with_stored_values(source, target, spec, "left")
    return _fill_missing_columns(joined, spec, now, insert_only).select(*spec.columns)


def build_update_rows(
    target: DataFrame, changes: DataFrame, spec: TableSpec, now: datetime
) -> DataFrame:
    """Build the full rows to write for an update. Changes with unmatched keys are ignored."""
    joined = with_stored_values(changes, target, spec, "inner")
    return _fill_missing_columns(joined, spec, now, ()).select(*spec.columns)


def replace_rows(
    target: DataFrame, replacements: DataFrame, spec: TableSpec
) -> DataFrame:
    """Return the table with the full rows in ``replacements`` replacing any with the same key."""
    unchanged = join_on_key(target, replacements.select(*spec.key), spec, "left_anti")
    return unchanged.unionByName(replacements).select(*spec.columns)


def upsert(
    target: DataFrame,
    source: DataFrame,
    spec: TableSpec,
    now: datetime,
    insert_only: Collection[str] = (),
) -> DataFrame:
    """Return the full table after upserting ``source`` into ``target``.

    Uses a left join and an anti join instead of a full outer join, so Spark can broadcast the keys
    of a small source and avoid shuffling the wide target rows.
    """
    unchanged = join_on_key(target, source.select(*spec.key), spec, "left_anti")
    return build_upsert_rows(target, source, spec, now, insert_only).unionByName(
        unchanged
    )


def merge(
    target: DataFrame,
    source: DataFrame,
    spec: TableSpec,
    now: datetime,
    insert_only: Collection[str] = (),
) -> DataFrame:
    """Like ``upsert``, but use one full outer join. Suits a source about as large as the target."""
    joined = with_stored_values(
        source.withColumn("_supplied", F.lit(True)), target, spec, "full"
    )
    select_exprs = [
        (
            f"`{name}`"
            if name in spec.key
            else f"if(_supplied, `{name}`, `stored_{name}`) AS `{name}`"
        )
        for name in spec.columns
    ]
    return _fill_missing_columns(joined, spec, now, insert_only).selectExpr(
        *select_exprs
    )


def delete_where(target: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is true. Rows where it evaluates to null are kept."""
    return target.filter(~condition.eqNullSafe(True))
