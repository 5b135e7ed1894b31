"""Run Python functions over Arrow batches that are bounded by byte size rather than row count."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quoteyard.filesystem import Folder
from quoteyard.session import new_work_dir

Batches = Iterable[pa.RecordBatch]

TEXT_BATCH_BYTES = 1024 * 1024
_MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_PACKAGE_DIR = Path(__file__).resolve().parents[1]
_ARCHIVE_NAME = f"{_PACKAGE_DIR.name}-code.zip"
_DISTRIBUTION_LOCK = Lock()


def _distribute_package(spark: SparkSession) -> None:
    """Ship this package to the executors, unless they already have it as an archive."""
    context = spark.sparkContext
    if not _PACKAGE_DIR.is_dir() or any(
        name.endswith(_ARCHIVE_NAME) for name in context.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in _PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    folder = Folder(spark, new_work_dir(spark, "code"))
    folder.write_bytes(_ARCHIVE_NAME, buffer.getvalue())
    context.addPyFile(f"{folder.uri}/{_ARCHIVE_NAME}")


def prepare_session(spark: SparkSession) -> None:
    """Configure a session to run this package's Python code on its executors.

    Unless a limit is already set, Arrow batches are capped at a few megabytes, because each
    executor core holds several copies of a batch off-heap.
    """
    if spark.conf.get(_MAX_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_MAX_BATCH_BYTES_CONF, 4 * TEXT_BATCH_BYTES)
    with _DISTRIBUTION_LOCK:
        _distribute_package(spark)


def sizes_to_offsets(sizes: Sequence[int] | np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and sizes."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def chunk_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous chunks, each exceeding ``limit`` by at most its last item."""
    chunk_ids = sizes_to_offsets(sizes)[:-1] // limit
    bounds = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(chunk_ids)]
    return (slice(start, end) for start, end in pairwise(bounds))


def estimate_text_bytes(texts: pa.Array) -> np.ndarray:
    """Estimate each text's size in bytes. A fixed overhead caps the rows in tiny-text batches."""
    return pc.binary_length(texts).fill_null(0).to_numpy() + 64


def rebatch_by_text_size(
    batches: Batches, limit: int = TEXT_BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows to about ``limit`` bytes of ``text`` each, regardless of Spark's batching."""
    pending, remaining_bytes = [], limit
    for batch in batches:
        offsets = sizes_to_offsets(estimate_text_bytes(batch["text"]))
        start = 0
        while (
            end := int(np.searchsorted(offsets, offsets[start] + remaining_bytes))
        ) <= len(batch):
            yield pa.concat_batches([*pending, batch[start:end]])
            pending, remaining_bytes, start = [], limit, end
        if start < len(batch):
            pending.append(batch[start:])
            remaining_bytes -= offsets[-1] - offsets[start]
    if pending:
        yield pa.concat_batches(pending)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, after making this package available on the executors."""
    prepare_session(df.sparkSession)
    return df.mapInArrow(lambda batches: iter(func(batches)), schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` to batches bounded by the size of their ``text`` column."""
    return map_batches(
        df, lambda batches: map(func, rebatch_by_text_size(batches)), schema
    )


def find_group_bounds(batch: pa.RecordBatch, key_cols: Sequence[str]) -> np.ndarray:
    """Return the start of each run of equal keys, then the batch length. Nulls compare equal."""
    is_group_start = np.zeros(len(batch), bool)
    for name in key_cols:
        codes = pc.dictionary_encode(
            batch[name], null_encoding="encode"
        ).indices.to_numpy()
        is_group_start |= np.diff(codes, prepend=-1) != 0
    return np.append(np.flatnonzero(is_group_start), len(batch))


def rebatch_by_group(
    batches: Batches, key_cols: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows into small batches without splitting any group."""
    pending = []
    for batch in filter(len, batches):
        bounds = find_group_bounds(batch, key_cols)
        if pending and not pending[-1].select(key_cols)[-1:].equals(
            batch.select(key_cols)[:1]
        ):
            yield pa.concat_batches(pending)
            pending = []
        rows_per_chunk = max(1, TEXT_BATCH_BYTES * len(batch) // batch.nbytes)
        # Buffer the last group because it may continue in the next batch.
        for groups in chunk_slices(np.diff(bounds[:-1]), rows_per_chunk):
            yield pa.concat_batches(
                [*pending, batch[bounds[groups.start] : bounds[groups.stop]]]
            )
            pending = []
        pending.append(batch[bounds[-2] :])
    if pending:
        yield pa.concat_batches(pending)


def map_groups(
    df: DataFrame,
    key_cols: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Batches],
    schema: StructType | str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to batches of complete groups and their ``find_group_bounds`` offsets.

    Unlike ``applyInArrow``, a single call processes many small groups. The caller is responsible
    for limiting the size of large groups.
    """

    def process_partition(batches: Batches) -> Batches:
        for batch in rebatch_by_group(batches, key_cols):
            yield from func(batch, find_group_bounds(batch, key_cols))

    return map_batches(
        df.repartition(*key_cols).sortWithinPartitions(*key_cols, *order),
        process_partition,
        schema,
    )
