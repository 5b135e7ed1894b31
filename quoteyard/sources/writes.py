"""Apply mutations to stored tables, enforcing constraints and rewriting as little as possible.

All writes except ``replace_rows`` evaluate their input more than once, so stage expensive inputs.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteyard.operators import mutations
from quoteyard.operators.constraints import WriteValidator, enforce
from quoteyard.operators.grouping import last_per_key
from quoteyard.operators.joins import prefilter_by_batch
from quoteyard.operators.reuse import staged
from quoteyard.session import run_together
from quoteyard.sources.table import Partitions, StoredTable
from quoteyard.spec import SYS_CREATED, TableSpec

Action = Callable[[], object]


@dataclass(frozen=True)
class TableChange:
    """The number of keys that a write inserted and updated in a table."""

    table_name: str
    inserted: int
    updated: int


def _with_check_columns(df: DataFrame, value: bool | None) -> DataFrame:
    return df.withColumns(
        {field.name: F.lit(value).cast(field.type) for field in WriteValidator.MARKS}
    )


def _extend_spec_with_check_columns(spec: TableSpec) -> TableSpec:
    return replace(spec, fields=(*spec.fields, *WriteValidator.MARKS))


def _with_unique_key_check(df: DataFrame, spec: TableSpec, action: Action) -> Action:
    """Wrap ``action`` to run concurrently with the unique key check, the only one that shuffles."""
    check_unique_keys = partial(enforce, df.select(*spec.key), spec)
    return partial(run_together, df.sparkSession, check_unique_keys, action)


def upsert_into(
    table: StoredTable,
    source: DataFrame,
    now: datetime,
    truncate: bool = False,
    insert_only: Collection[str] = (),
    order_by: Sequence[str] = (),
    first: Action = lambda: None,
) -> TableChange:
    """Upsert ``source``, or atomically overwrite the whole table with it if ``truncate`` is set.

    With ``order_by``, the source is deduplicated to the last row per key. ``first`` is a pre-commit
    hook. Column validation and key counts are computed during the write itself.

    The source must include the table's partition column. If only the stored rows have it, use
    ``replace_rows`` with ``build_upsert_rows``.
    """
    spec = table.spec
    extended_spec = _extend_spec_with_check_columns(table.spec)
    partitions = None if truncate else table.partitions_of(source)
    if order_by:
        source = last_per_key(source, spec.key, order_by)
    else:
        first = _with_unique_key_check(source, spec, first)
    validator, source = WriteValidator(spec, source.columns), _with_check_columns(
        source, True
    )
    # The affected daily partitions are about the size of the source; a hash bucket may be far larger.
    partitioned_by_day = spec.division is not None and spec.division.unit == "day"
    upsert_fn = mutations.merge if partitioned_by_day else mutations.upsert

    def apply_changes(stored: DataFrame) -> DataFrame:
        if truncate:
            return mutations.build_insert_rows(source, extended_spec, now)
        return upsert_fn(
            _with_check_columns(stored, None),
            source,
            extended_spec,
            now,
            [*insert_only, "_new"],
        )

    table.rewrite(apply_changes, partitions, first, validator)
    return TableChange(spec.name, validator.inserted, validator.updated)


def replace_staged_rows(
    table: StoredTable,
    df: DataFrame,
    partitions: Partitions = None,
    first: Action = lambda: None,
) -> None:
    """Write complete rows, replacing any stored rows with the same keys.

    Pass ``partitions`` if the partitions holding the rows to replace are known. Rows for any other
    partition are then appended without reading that partition.
    """
    spec = table.spec
    source = _with_check_columns(df.select(*spec.columns), True)
    table.rewrite(
        lambda stored: mutations.replace_rows(
            _with_check_columns(stored, None),
            source,
            _extend_spec_with_check_columns(spec),
        ),
        table.partitions_of(df) if partitions is None else partitions,
        _with_unique_key_check(df, spec, first),
        WriteValidator(spec, spec.columns),
    )


def replace_rows(
    table: StoredTable, df: DataFrame, partitions: Partitions = None
) -> None:
    """Stage complete rows so they are computed once, then call ``replace_staged_rows``."""
    with staged(df.select(*table.spec.columns)) as staged_df:
        replace_staged_rows(table, staged_df, partitions)


def find_new_rows(table: StoredTable, df: DataFrame) -> DataFrame:
    """Return one row for each key in ``df`` that is not already in the table.

    The scan is pruned to partitions that could contain a duplicate, then filtered to the incoming
    keys or their numeric range. This keeps micro-batch cost from growing with the log's history.
    """
    spec = table.spec
    deduplicated = df.dropDuplicates(list(spec.key))
    if table.is_blank:
        return deduplicated
    leading_key = spec.field(spec.key[0])
    can_prune_partitions = (
        spec.division is not None and spec.division.column != SYS_CREATED.name
    )
    stored = table.read(table.partitions_of(df) if can_prune_partitions else None)
    if leading_key.required and leading_key.type == "bigint":
        min_key, max_key = df.agg(
            F.min(leading_key.name), F.max(leading_key.name)
        ).first()
        stored = stored.filter(F.col(leading_key.name).between(min_key, max_key))
    else:
        stored = prefilter_by_batch(stored, df, leading_key.name)
    existing_keys = mutations.get_matching_rows(
        stored.select(*spec.key), deduplicated, spec
    )
    return mutations.join_on_key(deduplicated, existing_keys, spec, "left_anti")


def append_new_rows(table: StoredTable, df: DataFrame) -> None:
    """Idempotently append rows with new keys, ignoring duplicates and replays."""
    table.rewrite(lambda _: find_new_rows(table, df), partitions=())


def delete_from(table: StoredTable, condition: Column | str) -> None:
    """Delete the rows matching ``condition``, rewriting only the affected partitions."""
    condition = F.expr(condition) if isinstance(condition, str) else condition
    partitions = table.partitions_of(table.read().filter(condition))
    table.rewrite(partial(mutations.delete_where, condition=condition), partitions)
