"""Table specifications: fields, constraints, keys and partitioning."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_OF_SEPARATOR = "-of-"


@dataclass(frozen=True)
class Field:
    """A column definition and its constraints.

    ``feed_name`` is the column's name in the feed, if different. An ``internal`` field holds job
    metadata, such as a row's source log offset, and is excluded from reports.
    """

    name: str
    type: str = "string"
    required: bool = False
    max_length: int | None = None
    default: object = None
    feed_name: str | None = None
    internal: bool = False


SYS_CREATED = Field("sys_created", "timestamp_ntz", required=True)
SYS_UPDATED = Field("sys_updated", "timestamp_ntz")
AUDIT_FIELDS = (SYS_CREATED, SYS_UPDATED)


@dataclass(frozen=True)
class PartitionSpec:
    """Partitions a table by a non-null, immutable column.

    With ``in_months``, daily directories are nested under monthly ones. The ``hash`` unit
    distributes values across ``buckets`` partitions, for keys that have no natural grouping.
    """

    column: str
    unit: Literal["day", "value", "hash"]
    in_months: bool = False
    buckets: int = 16

    def label(self, value: Column | None = None) -> Column:
        """Return the partition label for ``value``, which defaults to the partition column."""
        value = F.col(self.column) if value is None else value
        if self.unit == "hash":
            bucket = F.pmod(F.xxhash64(value), F.lit(self.buckets))
            return F.concat(
                bucket.cast("string"), F.lit(f"{_OF_SEPARATOR}{self.buckets}")
            )
        return (value.cast("date") if self.unit == "day" else value).cast("string")

    def spans(self, label: str, partitions: Collection[str]) -> bool:
        """Return whether ``label``, from a coarser or older layout, may overlap ``partitions``."""
        if self.unit == "hash":
            return buckets_named_by(label) != self.buckets
        return self.in_months and any(day.startswith(label) for day in partitions)


def buckets_named_by(label: str) -> int:
    """Parse the bucket count from a partition label such as ``3-of-16``; return 0 if absent."""
    return int(label.partition(_OF_SEPARATOR)[2] or 0)


@dataclass(frozen=True)
class TableSpec:
    """A table definition. The key is unique in a stored table and identifies duplicates in a log."""

    name: str
    fields: tuple[Field, ...]
    key: tuple[str, ...]
    division: PartitionSpec | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def public_columns(self) -> list[str]:
        return [field.name for field in self.fields if not field.internal]

    @property
    def data_fields(self) -> tuple[Field, ...]:
        """The fields supplied by the source, in feed column order."""
        return tuple(f for f in self.fields if not f.internal and f not in AUDIT_FIELDS)

    @property
    def data_columns(self) -> list[str]:
        return [field.name for field in self.data_fields]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{field.name}` {field.type}" for field in self.fields)

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return an empty DataFrame that the optimizer can prune from joins and unions."""
        null_exprs = [
            f"CAST(NULL AS {field.type}) AS `{field.name}`" for field in self.fields
        ]
        return spark.range(1).selectExpr(*null_exprs).limit(0)
