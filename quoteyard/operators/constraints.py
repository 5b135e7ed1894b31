"""Apply a schema to positional rows and validate relational constraints."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from functools import cache

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from quoteyard.functions.conversion import convert
from quoteyard.operators.joins import lookup_join
from quoteyard.operators.reuse import materialize, with_columns_evaluated_once
from quoteyard.spec import Field, TableSpec

WHOLE_ROW = "*"
_MAX_EXAMPLES = 5


class ConstraintError(ValueError):
    """Raised when rows violate a constraint. Nothing has been written."""


def raise_on_violations(invalid_rows: DataFrame, message: str) -> None:
    """Raise ``ConstraintError`` with a few examples unless ``invalid_rows`` is empty."""
    examples = invalid_rows.take(_MAX_EXAMPLES)
    if examples:
        raise ConstraintError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )


def _check_field(field: Field, raw_value: Column) -> Column:
    """Return ``column:rule`` if the column cast from ``raw_value`` violates a rule, else null."""
    value = F.col(field.name)
    violation = F.when(
        raw_value.isNull(), F.lit(f"{field.name}:not_null" if field.required else None)
    )
    if field.max_length is not None:
        return violation.when(
            F.length(value) > field.max_length, f"{field.name}:length"
        )
    return violation.when(value.isNull(), f"{field.name}:type")


@cache
def _build_cast_expressions(
    fields: tuple[Field, ...],
) -> tuple[dict[str, Column], Column]:
    """Build the cast and validation expressions for ``apply_schema``.

    Cached because building them takes longer than processing a small batch.
    """
    cells = [F.get("cells", position) for position in range(len(fields))]
    typed_columns = {
        field.name: convert(cell, field.type) for field, cell in zip(fields, cells)
    }
    violations = F.concat_ws(
        ",", *[_check_field(field, cell) for field, cell in zip(fields, cells)]
    )
    return typed_columns, F.when(F.size("cells") == len(fields), violations).otherwise(
        f"{WHOLE_ROW}:width"
    )


def apply_schema(rows: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Cast the string array ``cells`` by position into one typed column per field.

    ``violations`` lists the failed checks as comma-separated ``column:rule`` pairs, and is null for
    a valid row. The rules are ``width``, ``not_null``, ``length`` and ``type``.
    """
    typed_columns, violations = _build_cast_expressions(tuple(fields))
    checked = with_columns_evaluated_once(
        with_columns_evaluated_once(rows, **typed_columns), violations=violations
    )
    return checked.withColumn("violations", F.nullif("violations", F.lit("")))


def list_violations(
    rows: DataFrame, spec: TableSpec, position: Sequence[str], scope: Sequence[str] = ()
) -> DataFrame:
    """Return a row ``(*position, column_name, rule)`` per ``spec`` constraint that ``cells`` violates.

    An otherwise valid row violates ``duplicate_key`` if a later valid row in the same ``scope`` has
    the same key. Rows at the same position are treated as copies and count once.
    """
    key = [*scope, *spec.key]
    checked = materialize(
        apply_schema(rows, spec.data_fields).select(*position, *key, "violations")
    )
    valid_rows = checked.filter(F.col("violations").isNull()).withColumn(
        "_at", F.struct(*position)
    )
    duplicate_keys = (
        valid_rows.groupBy(*key)
        .agg(F.min("_at").alias("_first"), F.max("_at").alias("_last"))
        .filter(F.col("_first") != F.col("_last"))
    )
    key_violations = (
        lookup_join(valid_rows, duplicate_keys, key, "inner")
        .filter(F.col("_at") != F.col("_last"))
        .select(*position, F.lit(f"{WHOLE_ROW}:duplicate_key").alias("pair"))
    )
    schema_violations = checked.select(
        *position, F.explode(F.split("violations", ",")).alias("pair")
    )
    violations = schema_violations.unionByName(key_violations).distinct()
    return violations.select(
        *position,
        F.substring_index("pair", ":", 1).alias("column_name"),
        F.substring_index("pair", ":", -1).alias("rule"),
    )


def _check_constraints(spec: TableSpec, columns: Collection[str]) -> Column:
    """Return the comma-separated ``column:rule`` violations of typed ``columns``; empty if none."""
    checks = []
    for field in spec.fields:
        if field.name in columns and field.required:
            checks.append(F.when(F.isnull(field.name), f"{field.name}:not_null"))
        if field.name in columns and field.max_length is not None:
            checks.append(
                F.when(F.length(field.name) > field.max_length, f"{field.name}:length")
            )
    return F.concat_ws(",", *checks)


def enforce(rows: DataFrame, spec: TableSpec) -> None:
    """Raise ``ConstraintError`` on duplicate keys or on violations in the columns present in ``rows``."""
    key_violation = F.when(F.count("*") > 1, f"{WHOLE_ROW}:duplicate_key")
    column_violations = F.max(
        F.nullif(_check_constraints(spec, rows.columns), F.lit(""))
    )
    violations_by_key = rows.groupBy(*spec.key).agg(
        F.concat_ws(",", column_violations, key_violation).alias("violations")
    )
    raise_on_violations(
        violations_by_key.filter(F.col("violations") != ""),
        f"rows do not fit {spec.name}",
    )


class WriteValidator:
    """Validates and counts rows as they are written, avoiding extra passes over the data.

    Rows must have the marker columns in ``MARKS``: ``_sent`` is set on incoming rows, whose
    ``supplied_columns`` are validated, and ``_new`` on rows whose key was not already stored.
    """

    MARKS = (Field("_sent", "boolean"), Field("_new", "boolean"))

    def __init__(self, spec: TableSpec, supplied_columns: Collection[str]):
        self._spec = spec
        self._violations = _check_constraints(spec, supplied_columns)
        self.inserted = self.updated = 0

    @contextmanager
    def watching(self, rows: DataFrame) -> Iterator[DataFrame]:
        """Yield observed ``rows`` to be written, then raise ``ConstraintError`` if any were invalid.

        The yielded DataFrame must not be shuffled. Spark counts metrics once per task in the final
        stage, but double-counts earlier tasks that are rerun after an executor is lost.
        """
        violation_json = F.to_json(
            F.struct(*self._spec.key, self._violations.alias("violations"))
        )
        observation = Observation()
        yield rows.observe(
            observation,
            F.count("_sent").alias("sent"),
            F.count("_new").alias("new"),
            F.min(
                F.when(F.col("_sent") & (self._violations != ""), violation_json)
            ).alias("offender"),
        )
        metrics = observation.get
        if example := metrics["offender"]:
            raise ConstraintError(
                f"rows do not fit {self._spec.name}, for example {example}"
            )
        self.inserted, self.updated = metrics["new"], metrics["sent"] - metrics["new"]
