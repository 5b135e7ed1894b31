"""Vectors as matrices of doubles inside a task, and bounded samples of them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteyard.llm.batches import Batches, sizes_to_offsets

NEIGHBOURS_TYPE = "array<struct<cosine: float, node: bigint>>"
_ROW_BATCH_SIZE = 1024


def group_by_dimension(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The positions of the vectors of each length, and those vectors as rows of doubles.

    Rows are scaled by powers of two, which changes no cosine and keeps their squares finite.
    """
    lengths = pc.list_value_length(vectors).to_numpy()
    for length in np.unique(lengths):
        rows = np.flatnonzero(lengths == length)
        matrix = (
            vectors.take(rows)
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(-1, length)
        )
        yield rows, np.ldexp(
            matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1]
        )


def iter_matrices(batches: Batches) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Nodes and their vectors, a bounded number at a time and all of one length."""
    for batch in batches:
        for start in range(0, len(batch), _ROW_BATCH_SIZE):
            part = batch.slice(start, _ROW_BATCH_SIZE)
            for rows, matrix in group_by_dimension(part["vector"]):
                yield part["node"].to_numpy()[rows], matrix


def cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    products = left @ right.T
    products /= np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    return products


def top_k_neighbours(cosines: np.ndarray, nodes: np.ndarray, count: int) -> pa.Array:
    """As ``NEAR``, the ``count`` greatest finite cosines of each row with their columns' nodes."""
    count = min(count, len(nodes))
    columns = (
        np.argpartition(cosines, -count)[:, -count:] if count else cosines.astype(int)
    )
    values = np.take_along_axis(cosines, columns, axis=1)
    found = np.isfinite(values)
    fields = [values[found].astype(np.float32), nodes[columns[found]]]
    entries = pa.StructArray.from_arrays(fields, ["cosine", "node"])
    return pa.ListArray.from_arrays(sizes_to_offsets(found.sum(axis=1)), entries)


def collect_matrices(nodes: DataFrame) -> list[tuple[np.ndarray, np.ndarray]]:
    """The ``matrices`` of nodes that are few enough for one process."""
    return list(
        iter_matrices(
            nodes.select("node", "vector").toArrow().combine_chunks().to_batches()
        )
    )


def sampled(
    nodes: DataFrame, size: int, seed: int
) -> list[tuple[np.ndarray, np.ndarray]]:
    """The ``matrices`` of at most ``size`` nodes, drawn by hash."""
    return collect_matrices(
        nodes.orderBy(F.xxhash64("fingerprint", F.lit(seed))).limit(size)
    )
