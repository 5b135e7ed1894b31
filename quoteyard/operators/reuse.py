"""Materialize intermediate results for reuse in ways that tolerate executor loss."""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

from quoteyard.filesystem import scratch_folder
from quoteyard.session import ensure_checkpoint_dir

TASK_BYTES = 8 * 1024 * 1024
_VALUE_BYTES = 8
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to shared storage. Use this for results that are returned lazily."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_size(rows: DataFrame, row_bytes: Column) -> tuple[DataFrame, int]:
    """Checkpoint ``rows`` and return it with the sum of ``row_bytes``, computed in the same job.

    A checkpoint keeps its upstream partitioning even if few rows remain, so the result is coalesced
    to one partition per ``TASK_BYTES`` or one per core, whichever gives more partitions.
    """
    observation = Observation()
    checkpointed = materialize(
        rows.observe(observation, F.sum(row_bytes).alias("bytes"))
    )
    size_bytes = observation.get["bytes"] or 0
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return (
        checkpointed.coalesce(max(math.ceil(size_bytes / TASK_BYTES), num_cores)),
        size_bytes,
    )


def _estimate_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, (StringType, BinaryType)):
        content_bytes = F.octet_length(field.name)
    elif isinstance(field.dataType, ArrayType):
        content_bytes = F.array_size(field.name).cast("bigint") * _VALUE_BYTES
    else:
        content_bytes = F.lit(0)
    return F.zeroifnull(content_bytes).cast("bigint") + _VALUE_BYTES


def materialize_compacted(rows: DataFrame) -> DataFrame:
    """Checkpoint and coalesce unordered ``rows`` that may be much smaller than their input."""
    return materialize_with_size(rows, sum(map(_estimate_bytes, rows.schema)))[0]


@contextmanager
def staged(rows: DataFrame, reader: SparkSession | None = None) -> Iterator[DataFrame]:
    """Stage ``rows`` as Parquet in shared storage for the duration of a ``with`` block.

    Unlike a checkpoint, the staged copy supports column pruning and gives the join planner accurate
    size statistics. Pass ``reader`` to read a micro-batch outside its stream's private session.
    """
    spark = reader or rows.sparkSession
    with scratch_folder(spark) as staging_dir:
        rows.write.parquet(staging_dir)
        yield spark.read.schema(rows.schema).parquet(staging_dir)


@contextmanager
def shuffles_freed_early(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle file cleanup after each action within a ``with`` block.

    Shuffle files otherwise remain until garbage collection runs on the driver. If each step of a
    job starts from a checkpoint, this limits peak disk usage to that of the largest step.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, True)
    try:
        yield
    finally:
        # Blocks may overlap across threads, and the last to exit must not re-enable cleanup.
        if previous_value != "true":
            spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are evaluated once per row, however often they are referenced downstream.

    The optimizer inlines a projected expression into every filter that uses it, which would parse
    the same document repeatedly. Wrapping the expressions in a generator prevents this.
    """
    columns_struct = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return rows.select("*", F.inline(F.array(columns_struct)))
