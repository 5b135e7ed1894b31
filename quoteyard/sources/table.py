"""A versioned Parquet table with atomic commits that a job can overwrite while reading it.

Every write goes to a new directory under ``data`` and is committed by publishing a numbered
manifest of the live directories under ``versions``. Until then readers see the previous manifest,
and data referenced by a manifest is never modified or deleted. If two writes overlap, the later
one fails.

A table with daily partitions nested in months imports its seed data as monthly partitions. The
first write to a day in such a month splits it into daily partitions, and later writes replace only
the days they affect.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Collection
from contextlib import nullcontext
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteyard.filesystem import Folder
from quoteyard.operators.constraints import WriteValidator
from quoteyard.session import run_together
from quoteyard.spec import TableSpec

Partitions = Collection[str] | None
_PARTITION_COLUMN = "part"
_MONTH_COLUMN = "month"
_MONTH_LENGTH = len("yyyy-MM")


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.partition(f"/{_PARTITION_COLUMN}=")[2])


class StoredTable:
    """A versioned table at ``path``. Before the first write it contains ``seed``, or is empty.

    In all methods, ``partitions`` are partition values as defined by ``spec.division``, and
    ``None`` means the whole table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        seed: DataFrame | None = None,
    ):
        self.spark = spark
        self.spec = spec
        self._folder = Folder(spark, path)
        self._seed = seed

    @property
    def version(self) -> int:
        """The number of committed writes."""
        return self._folder.count_numbered("versions")

    @property
    def is_blank(self) -> bool:
        """Whether the table has neither been written nor seeded."""
        return self._seed is None and self.version == 0

    def read(self, partitions: Partitions = None) -> DataFrame:
        """Read the current version. Files in other partitions are pruned without being listed."""
        return self._read(self.version, partitions)

    def read_version(self, version: int) -> DataFrame:
        """Read the table as of ``version``."""
        return self._read(version, None)

    def last_number(self) -> int:
        """Return the maximum leading key of a log appended in key order, or 0 if it is empty."""
        latest_df = self._read_folders(self._live_folders(self.version)[-1:])
        return latest_df.agg(F.max(self.spec.key[0])).first()[0] or 0

    def partitions(self) -> set[str]:
        """Return the values of the partitions that have been written."""
        return set(map(_parse_partition_value, self._live_folders(self.version)))

    def partitions_of(self, df: DataFrame) -> Partitions:
        """Return the distinct partition values in ``df``, or None for an unpartitioned table."""
        if self.spec.division is None:
            return None
        return set(df.agg(F.collect_set(self.spec.division.label())).first()[0])

    def rewrite(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Partitions = None,
        pre_commit: Callable[[], object] = lambda: None,
        validator: WriteValidator | None = None,
    ) -> None:
        """Overwrite partitions with ``transform`` applied to their rows, dropping any left empty.

        ``pre_commit`` runs concurrently with the file write. The write is committed only if both
        ``pre_commit`` and ``validator`` succeed.
        """
        version = self.version
        df = transform(self._read(version, partitions))
        live_folders = self._live_folders(version)
        unchanged_folders = [
            name for name in live_folders if not self._overlaps(name, partitions)
        ]
        source_df, has_other_partitions = self._holding(version, partitions)
        if has_other_partitions:
            unchanged_df = source_df.filter(~self._lies_in(partitions))
            df = df.unionByName(unchanged_df, allowMissingColumns=True)
        write = partial(self._write_data, df, partitions, validator)
        folders = unchanged_folders + run_together(self.spark, write, pre_commit)[0]
        if version == 0 or folders != live_folders:
            staging_dir = self._folder.new_draft()
            self._folder.write_text(f"{staging_dir}/folders", "\n".join(folders))
            self._folder.publish(staging_dir, f"versions/{version + 1}")

    def overwrite(self, df: DataFrame) -> None:
        """Replace the whole table."""
        self.rewrite(lambda _: df)

    def append(self, df: DataFrame) -> None:
        """Append rows without reading or rewriting existing data."""
        self.rewrite(lambda _: df, partitions=())

    def compact(self) -> None:
        """Compact the table into a few evenly sized files. Run this after many small appends."""
        self.rewrite(lambda df: df)

    def superseded_folders(self) -> list[str]:
        """Return the directories referenced by earlier versions but not by the current one.

        They can be deleted once all jobs that may still be reading those versions have finished.
        """
        version = self.version
        previous_folders = {
            folder for v in range(version) for folder in self._live_folders(v)
        }
        stale_folders = sorted(previous_folders - set(self._live_folders(version)))
        return [
            f"{self._folder.path}/{folder}"
            for folder in stale_folders
            if self._folder.has(folder)
        ]

    def _read(self, version: int, partitions: Partitions) -> DataFrame:
        source_df, has_other_partitions = self._holding(version, partitions)
        return (
            source_df.filter(self._lies_in(partitions))
            if has_other_partitions
            else source_df
        )

    def _holding(self, version: int, partitions: Partitions) -> tuple[DataFrame, bool]:
        """Return the seed or stored rows covering ``partitions``, and whether they span others."""
        if version == 0 and self._seed is not None:
            return self._seed, partitions is not None
        folders = [
            f for f in self._live_folders(version) if self._overlaps(f, partitions)
        ]
        has_other_partitions = partitions is not None and any(
            _parse_partition_value(f) not in partitions for f in folders
        )
        return self._read_folders(folders), has_other_partitions

    def _overlaps(self, folder: str, partitions: Partitions) -> bool:
        if partitions is None or _parse_partition_value(folder) in partitions:
            return True
        return bool(partitions) and self.spec.division.spans(
            _parse_partition_value(folder), partitions
        )

    def _read_folders(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spec.empty(self.spark)
        paths = [f"{self._folder.path}/{folder}" for folder in folders]
        return self.spark.read.schema(self.spec.ddl).parquet(*paths)

    def _lies_in(self, partitions: Collection[str]) -> Column:
        return (
            self.spec.division.label().isin(*partitions) if partitions else F.lit(False)
        )

    def _live_folders(self, version: int) -> list[str]:
        return (
            self._folder.read_text(f"versions/{version}/folders").splitlines()
            if version
            else []
        )

    def _write_data(
        self, df: DataFrame, partitions: Partitions, validator: WriteValidator | None
    ) -> list[str]:
        """Write evenly sized files, sorted so that filters on the leading key skip row groups.

        Rows are shuffled by key or partition value, never round-robin, so their placement is
        deterministic across task retries.
        """
        partition_spec = self.spec.division
        write_dir = f"data/{uuid.uuid4().hex}"
        partition_columns = {
            _PARTITION_COLUMN: (
                partition_spec.label() if partition_spec else F.lit("all")
            )
        }
        if partition_spec and partition_spec.in_months:
            day = partition_spec.label()
            month = F.substring(partition_spec.label(), 1, _MONTH_LENGTH)
            affected_months = {value[:_MONTH_LENGTH] for value in partitions or ()}
            is_daily = month.isin(*affected_months) if affected_months else F.lit(True)
            partition_columns = {
                _MONTH_COLUMN: month,
                _PARTITION_COLUMN: F.when(is_daily, day).otherwise(month),
            }
        shuffle_keys = [_PARTITION_COLUMN] if partition_spec else self.spec.key
        df = df.withColumns(partition_columns).hint("rebalance", *shuffle_keys)
        with validator.watching(df) if validator else nullcontext(df) as df:
            df = df.select(*self.spec.columns, *partition_columns)
            writer = df.sortWithinPartitions(*partition_columns, self.spec.key[0]).write
            writer.partitionBy(*partition_columns).parquet(
                f"{self._folder.path}/{write_dir}"
            )
        folders = [write_dir]
        for column in partition_columns:
            children = [
                (parent, name)
                for parent in folders
                for name in self._folder.names_in(parent)
            ]
            folders = [
                f"{parent}/{name}"
                for parent, name in children
                if name.startswith(column)
            ]
        return folders
