"""Measure the recall of a neighbour graph with a probe count that is independent of table size.

Sampled probes are compared with all vectors by brute force to get their ground-truth links. When
near-duplicates are rare, few probes have any links. In that case, synthetic near-duplicates of some
probes are injected just inside the similarity threshold, where they are hardest to find, and go
through the same search as all other vectors.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteyard.llm.batches import Batches, map_batches
from quoteyard.llm.expressions import fingerprint
from quoteyard.llm.vectors import cosine_similarities, iter_matrices, sampled

Probes = list[tuple[np.ndarray, np.ndarray]]

_MIN_LINKED_PROBES = 50
_SYNTHETIC_ANGLE_FACTOR = 0.98


def exclude_synthetic_links() -> Column:
    """Return ``links`` without synthetic nodes. The synthetic copy of node n has id -1 - n."""
    return F.filter("links", lambda neighbour: neighbour >= 0)


def _count_exact_links(
    probes: Probes, nodes: DataFrame, threshold: float
) -> dict[int, int]:
    """Return the exact link count of each probe, omitting probes with no links."""
    broadcast_probes = nodes.sparkSession.sparkContext.broadcast(probes)

    def count_partition_links(batches: Batches) -> Batches:
        counts = [np.zeros(len(ids), np.int64) for ids, _ in broadcast_probes.value]
        for candidate_ids, matrix in iter_matrices(batches):
            for total, (ids, vectors) in zip(counts, broadcast_probes.value):
                if vectors.shape[1] == matrix.shape[1]:
                    is_linked = cosine_similarities(vectors, matrix) >= threshold
                    total += (is_linked & (ids[:, None] != candidate_ids)).sum(axis=1)
        for total, (ids, _) in zip(counts, broadcast_probes.value):
            yield pa.record_batch({"node": ids, "due": total}).filter(total > 0)

    counts = map_batches(
        nodes.select("node", "vector"), count_partition_links, "node bigint, due bigint"
    )
    expected_counts = dict(counts.groupBy("node").sum("due").collect())
    broadcast_probes.destroy()
    return expected_counts


def _rotate_randomly(matrix: np.ndarray, angle: float) -> np.ndarray:
    """Normalize each row and rotate it by ``angle`` in a random direction."""

    def normalize(rows: np.ndarray) -> np.ndarray:
        return rows / np.linalg.norm(rows, axis=1, keepdims=True).clip(min=1e-9)

    unit_vectors = normalize(matrix)
    noise = np.random.default_rng(0).standard_normal(matrix.shape)
    orthogonal = normalize(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return math.cos(angle) * unit_vectors + math.sin(angle) * orthogonal


class RecallAudit:
    """Estimate recall from up to ``size`` sampled nodes and ``max_synthetic`` synthetic nodes.

    Run the search on ``self.nodes``, which includes the synthetic nodes.
    """

    def __init__(
        self, nodes: DataFrame, threshold: float, size: int, max_synthetic: int
    ):
        probes = sampled(nodes, size, seed=-2)
        self.due = _count_exact_links(probes, nodes, threshold)
        self.nodes, self.planted = nodes, set()
        if probes and max_synthetic and len(self.due) < _MIN_LINKED_PROBES:
            angle = _SYNTHETIC_ANGLE_FACTOR * math.acos(threshold)
            synthetic_rows = [
                {"node": -1 - node, "vector": vector}
                for ids, matrix in probes
                for node, vector in zip(
                    ids.tolist(), _rotate_randomly(matrix, angle).tolist()
                )
            ][:max_synthetic]
            self.planted = {row["node"] for row in synthetic_rows}
            synthetic_df = nodes.sparkSession.createDataFrame(
                pa.Table.from_pylist(synthetic_rows)
            ).select(
                "node",
                F.col("vector").cast(nodes.schema["vector"].dataType.simpleString()),
                fingerprint(F.col("vector").cast("string")).alias("fingerprint"),
            )
            self.nodes = nodes.select(*synthetic_df.columns).union(synthetic_df)

    def recall(self, graph: DataFrame) -> float | None:
        """Return the mean recall of linked probes and synthetic nodes, or None if there are none."""
        if not (self.due or self.planted):
            return None
        node = F.col("node")
        found_source = F.array_contains("links", -1 - node).cast("int")
        found_count = F.when(node < 0, found_source).otherwise(
            F.size(exclude_synthetic_links())
        )
        probe_counts = (
            graph.filter(node.isin(*self.due, *self.planted))
            .select(node, found_count)
            .collect()
        )
        recall_sum = sum(
            n_links / self.due.get(probe, 1) for probe, n_links in probe_counts
        )
        return recall_sum / (len(self.due) + len(self.planted))
