"""The warehouse directory, which stores tables, response logs, topics and stream checkpoints."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteyard.filesystem import Folder
from quoteyard.operators.grouping import union_by_name
from quoteyard.schemas import (
    RESPONSE_LOGS,
    DICTIONARIES,
    DICTIONARY_TABLES,
    MESSAGES,
    STORED_TABLES,
    TASK_DETAILS,
    TASK_REGISTRY,
    TASK_STATUS,
)
from quoteyard.session import new_work_dir
from quoteyard.sources.answers import ResponseLog
from quoteyard.sources.data_folder import DataFolder
from quoteyard.sources.table import StoredTable
from quoteyard.sources.topic import Topic
from quoteyard.spec import TableSpec, buckets_named_by

# Maps a table to the combined table that contains its rows in a data folder.
_PARENT_TABLES = {
    **dict.fromkeys(DICTIONARY_TABLES.values(), DICTIONARIES),
    **dict.fromkeys((TASK_STATUS, TASK_DETAILS), TASK_REGISTRY),
}


class Warehouse:
    """The storage target for all jobs.

    A market data or task table that has not been written yet is initialized from the ``seed``
    folder, or starts empty if there are no seed rows. The seed data is never modified.
    """

    def __init__(self, spark: SparkSession, path: str, seed: DataFolder | None = None):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._seed = seed

    def table(self, spec: TableSpec, num_buckets: int | None = None) -> StoredTable:
        """Return the stored table for ``spec``. The table is created on first write.

        A hash-partitioned table keeps its current bucket count unless ``num_buckets`` overrides
        it, in which case the next write repartitions all rows.
        """
        path = f"{self._folder.path}/tables/{spec.name}"
        seed = self._seed_rows(spec)
        table = StoredTable(self.spark, path, spec, seed)
        if spec.division is None or spec.division.unit != "hash":
            return table
        stored_buckets = max(map(buckets_named_by, table.partitions()), default=0)
        partition_spec = replace(
            spec.division,
            buckets=num_buckets or stored_buckets or spec.division.buckets,
        )
        return StoredTable(
            self.spark, path, replace(spec, division=partition_spec), seed
        )

    def table_names(self) -> list[str]:
        """Return the names of the tables and response logs that have been written."""
        log_names = [spec.name for spec in RESPONSE_LOGS if not self.log(spec).is_blank]
        return self._folder.names_in("tables") + log_names

    def written_rows(self, specs: Sequence[TableSpec], schema_ddl: str) -> DataFrame:
        """Stream every row written to the given tables, reading the columns in ``schema_ddl``.

        Includes rows from interrupted writes and rows that have since been overwritten.
        """
        names = ",".join(spec.name for spec in specs)
        options = {"recursiveFileLookup": True, "ignoreMissingFiles": True}
        reader = self.spark.readStream.schema(schema_ddl).options(**options)
        return reader.parquet(f"{self._folder.path}/tables/{{{names}}}/data")

    def log(self, spec: TableSpec) -> ResponseLog:
        """Return the response log for ``spec``. The logs directory is a valid data folder."""
        return ResponseLog(self.spark, f"{self._folder.path}/logs", spec)

    def topic(self, name: str) -> Topic:
        """Return the named topic, creating it if it does not exist."""
        return Topic(self.spark, f"{self._folder.path}/topics/{name}", name)

    def progress(self, name: str) -> str:
        """Return the checkpoint location for the named stream."""
        return f"{self._folder.path}/progress/{name}"

    def read(self, spec: TableSpec) -> DataFrame:
        """Return the current rows, excluding internal columns.

        The combined dictionaries, the task registry and the messages of all topics are views.
        """
        if spec == DICTIONARIES:
            df = union_by_name(
                self.table(dict_spec).read() for dict_spec in DICTIONARY_TABLES.values()
            )
        elif spec == TASK_REGISTRY:
            df = self._task_registry()
        elif spec == MESSAGES:
            topic_dfs = [
                self.topic(name).read() for name in self._folder.names_in("topics")
            ]
            df = union_by_name([spec.empty(self.spark), *topic_dfs])
        elif spec in RESPONSE_LOGS:
            df = self.log(spec).read()
        else:
            df = self.table(spec).read()
        return df.select(*spec.public_columns)

    def _task_registry(self) -> DataFrame:
        status = self.read(TASK_STATUS).drop("sys_created")
        status = status.withColumnRenamed("sys_updated", "status_updated")
        joined = self.read(TASK_DETAILS).join(status, "task_id")
        return joined.withColumn(
            "sys_updated", F.greatest("sys_updated", "status_updated")
        )

    def _seed_rows(self, spec: TableSpec) -> DataFrame | None:
        source_spec = _PARENT_TABLES.get(spec, spec)
        if (
            self._seed is None
            or source_spec not in STORED_TABLES
            or not self._seed.has(source_spec)
        ):
            return None
        df = self._seed.read(replace(spec, name=source_spec.name))
        return (
            df.filter(F.col("block_name") == spec.name)
            if source_spec == DICTIONARIES
            else df
        )


def create_scratch_warehouse(
    spark: SparkSession, data_dir: str
) -> tuple[DataFolder, Warehouse]:
    """Return the data folder and a new warehouse seeded from it, in the shared work directory."""
    data = DataFolder(spark, data_dir)
    return data, Warehouse(spark, new_work_dir(spark, "warehouse"), seed=data)
