"""Count the links within very large near-duplicate clusters without pairwise comparisons.

Vectors within half the threshold angle of a cluster centre form a clique. They can link only to
non-members within 1.5 times that angle of the centre, so they are compared with just those.
"""

from __future__ import annotations

import math
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteyard.llm.batches import Batches, map_batches, map_groups
from quoteyard.llm.linking import (
    LINK_SUMMARY_SCHEMA,
    summarize_links,
    in_tiles,
    summarize_clique_links,
)
from quoteyard.llm.vectors import (
    group_by_dimension,
    cosine_similarities,
    iter_matrices,
    sampled,
)
from quoteyard.operators.reuse import materialize_compacted

_SAMPLE_SIZE = 1024
_MIN_SAMPLED_NODES = 3
_BLOCK_SIZE = 512
_ROUNDING_TOLERANCE = 1e-9


def find_cluster_centres(
    nodes_df: DataFrame, threshold: float, min_cluster_size: int
) -> list[np.ndarray]:
    """Return the centres of clusters estimated to have at least ``min_cluster_size`` nodes.

    Sizes are estimated from a bounded sample. Which clusters are detected affects only
    performance, not the result.
    """
    num_nodes, centres = nodes_df.count(), []
    min_sample_count = max(
        _MIN_SAMPLED_NODES,
        min_cluster_size * _SAMPLE_SIZE / max(num_nodes, _SAMPLE_SIZE),
    )
    for _, matrix in sampled(nodes_df, _SAMPLE_SIZE, seed=-1):
        unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
        # Any member can serve as the centre of a tight cluster, but a wide one needs the mean.
        candidates = np.vstack(
            [unit_vectors, (unit_vectors @ unit_vectors.T >= threshold) @ unit_vectors]
        )
        in_cluster = cosine_similarities(candidates, unit_vectors) >= math.cos(
            math.acos(threshold) / 2
        )
        while (counts := in_cluster.sum(axis=1)).max() >= min_sample_count:
            members = np.flatnonzero(in_cluster[counts.argmax()])
            centres.append(unit_vectors[members].mean(axis=0))
            in_cluster[:, members] = False
    return centres


def _assign_to_clusters(
    batches: Batches, centres: list[np.ndarray], threshold: float
) -> Batches:
    """Assign each node to the first cluster that contains it, if any.

    The node is also emitted as a non-member (``settled`` is false) for each earlier cluster within
    linking range, or for every cluster in range if none contains it.
    """
    angle = math.acos(threshold)
    centres_by_dim = {
        matrix.shape[1]: (ids, matrix)
        for ids, matrix in group_by_dimension(pa.array(centres))
    }
    for node_ids, matrix in iter_matrices(batches):
        if matrix.shape[1] in centres_by_dim:
            cluster_ids, centre_matrix = centres_by_dim[matrix.shape[1]]
            cosines = cosine_similarities(matrix, centre_matrix)
            in_cluster = cosines >= math.cos(angle / 2) + _ROUNDING_TOLERANCE
            in_range = cosines >= math.cos(3 * angle / 2) - _ROUNDING_TOLERANCE
            rows, columns = np.nonzero(
                in_range & (in_cluster.cumsum(axis=1) == in_cluster)
            )
            yield pa.record_batch(
                {
                    "node": node_ids[rows],
                    "crowd": cluster_ids[columns],
                    "settled": in_cluster[rows, columns],
                }
            )


def _link_non_members(
    batch: pa.RecordBatch, bounds: np.ndarray, threshold: float
) -> Batches:
    for start, end in pairwise(bounds):
        tile = batch[start:end]
        ((_, matrix),) = group_by_dimension(tile["vector"])
        is_member = tile["settled"].to_numpy(zero_copy_only=False)
        left, right = np.nonzero(
            cosine_similarities(matrix[is_member], matrix[~is_member]) >= threshold
        )
        yield summarize_links(
            tile, np.flatnonzero(is_member)[left], np.flatnonzero(~is_member)[right]
        )


def collapse_dense_clusters(
    nodes_df: DataFrame, centres: list[np.ndarray], threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Return summaries of all links that involve a cluster member, and the unclustered nodes."""
    assign = partial(_assign_to_clusters, centres=centres, threshold=threshold)
    schema = "node bigint, crowd bigint, settled boolean"
    assignments_df = materialize_compacted(
        map_batches(nodes_df.select("node", "vector"), assign, schema)
    )
    tiles_df = in_tiles(
        assignments_df, ["crowd"], F.lit(1 / _BLOCK_SIZE), F.col("settled")
    )
    external_links_df = map_groups(
        tiles_df.join(nodes_df.select("node", "copies", "vector"), "node"),
        ["crowd", "tile"],
        partial(_link_non_members, threshold=threshold),
        LINK_SUMMARY_SCHEMA,
    )
    summaries_df = summarize_clique_links(
        assignments_df.filter("settled"), nodes_df
    ).unionByName(external_links_df)
    return summaries_df, materialize_compacted(
        nodes_df.join(assignments_df.filter("settled"), "node", "left_anti")
    )
