"""Find near-duplicate embeddings with NN-descent.

The method is that of Dong, Charikar and Li, "Efficient K-Nearest Neighbor Graph Construction for
Generic Similarity Measures" (2011): a neighbour of a neighbour is likely to be a neighbour.

1. Identical vectors are deduplicated. Each vector is seeded with its nearest few pivots from a
   random sample; see ``pivots``.
2. In each pass, every vector is assigned to the buckets of a few of its neighbours, and vectors in
   the same bucket are compared. Neighbours are sampled with a shared hash, so overlapping lists map
   to the same buckets and the shuffle cost per vector does not grow with the length of its list.
3. A neighbour list keeps the nearest vectors seen so far, at any cosine similarity. Its capacity
   doubles when it fills up with links, so links are never evicted.
4. Once the link count converges, recall is audited; see ``recall_audit``. If it is too low, the
   descent continues with new pivots.

All pairs in a bucket are compared, in tiles of bounded size. The lists of n near-duplicates hold
n**2 ids in total, so very large clusters are collapsed as soon as saturated lists reveal them; see
``crowds``.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteyard.llm.batches import (
    Batches,
    chunk_slices,
    map_batches,
    map_groups,
    sizes_to_offsets,
)
from quoteyard.llm.crowds import find_cluster_centres, collapse_dense_clusters
from quoteyard.llm.expressions import fingerprint
from quoteyard.llm.linking import (
    LINK_SUMMARY_SCHEMA,
    assign_duplicate_classes,
    deduplicate_to_nodes,
    in_tiles,
    compute_component_roots,
)
from quoteyard.llm.pivots import (
    merge_nearest_neighbours,
    find_nearest_pivots,
    assign_pivot_buckets,
)
from quoteyard.llm.recall_audit import RecallAudit, exclude_synthetic_links
from quoteyard.llm.vectors import (
    NEIGHBOURS_TYPE,
    group_by_dimension,
    cosine_similarities,
    top_k_neighbours,
)
from quoteyard.operators.grouping import union_by_name
from quoteyard.operators.reuse import materialize_compacted

VECTORS_PER_BLOCK = 1024
# Small buckets are pooled into tiles of about this many vectors, which are as cheap to compare.
_POOLED_VISITORS = 128
_LINK_BATCH_SIZE = 1_000_000
_NEIGHBOUR_LIST_SCHEMA = f"node bigint, links array<bigint>, near {NEIGHBOURS_TYPE}"
_LOG = logging.getLogger(__name__)


@dataclass(frozen=True)
class NNDescentConfig:
    """NN-descent settings. Vectors are linked at a cosine similarity of at least ``threshold``.

    Neighbour lists have an initial capacity of ``list_size``, and each vector is assigned to up to
    ``visits`` buckets per pass. A pivot's bucket holds about ``pivot_visitors`` vectors. A descent
    converges when a pass adds at most the fraction ``settled`` of all links. Regardless of table
    size, the audit uses ``audit_size`` probes and up to ``audit_plants`` synthetic duplicates, and
    requires ``min_recall`` within ``attempts`` descents. Clusters of about ``crowd_size`` or more
    near-duplicates are collapsed; this should be a few times ``pivot_visitors``.
    """

    threshold: float = 0.9
    list_size: int = 8
    visits: int = 4
    pivot_visitors: int = 512
    settled: float = 1e-4
    audit_size: int = 1024
    audit_plants: int = 300
    min_recall: float = 0.99
    attempts: int = 8
    crowd_size: int = 2048

    def __post_init__(self):
        if not (
            0 < self.threshold < 1
            and min(self.list_size, self.visits, self.attempts) > 0
        ):
            raise ValueError(
                "threshold lies between 0 and 1, and the sizes are positive"
            )


def _build_neighbour_lists(
    nodes: np.ndarray, cosines: np.ndarray, descent: NNDescentConfig
) -> pa.RecordBatch:
    """Return each node's links and its nearest unlinked neighbours."""
    is_linked = cosines >= descent.threshold
    is_linked |= is_linked.T
    cosines[is_linked] = -np.inf
    links = pa.ListArray.from_arrays(
        sizes_to_offsets(is_linked.sum(axis=1)), nodes[is_linked.nonzero()[1]]
    )
    nearest = top_k_neighbours(cosines, nodes, descent.list_size)
    return pa.record_batch({"node": nodes, "links": links, "near": nearest})


def _compare_bucket_vectors(
    batch: pa.RecordBatch, bounds: np.ndarray, descent: NNDescentConfig
) -> Batches:
    neighbour_lists = []
    for start, end in pairwise(bounds):
        tile = batch[start:end]
        for rows, matrix in group_by_dimension(tile["vector"]):
            sides = tile["side"].to_numpy()[rows]
            cosines = cosine_similarities(matrix, matrix)
            for side in (-1, 1):
                cosines[np.ix_(sides == side, sides == side)] = -np.inf
            np.fill_diagonal(cosines, -np.inf)
            neighbour_lists.append(
                _build_neighbour_lists(tile["node"].to_numpy()[rows], cosines, descent)
            )
    yield pa.concat_batches(neighbour_lists)


def _refine_graph(
    graph: DataFrame | None,
    assignments: DataFrame,
    nodes: DataFrame,
    descent: NNDescentConfig,
) -> DataFrame:
    """Run one pass: compare the vectors in each bucket and merge the results into the graph."""
    tiles = in_tiles(assignments, ["bucket"], F.lit(1 / VECTORS_PER_BLOCK))
    new_lists = map_groups(
        tiles.join(nodes.select("node", "vector"), "node"),
        ["bucket", "tile"],
        partial(_compare_bucket_vectors, descent=descent),
        _NEIGHBOUR_LIST_SCHEMA,
    )
    candidates = new_lists if graph is None else new_lists.unionByName(graph)
    links = F.array_distinct(F.flatten(F.collect_list("links")))
    doublings = F.greatest(
        F.ceil(F.log2((F.size(links) + 1) / descent.list_size)), F.lit(0)
    )
    free_slots = (descent.list_size * F.pow(2, doublings)).cast("int") - F.size(links)
    return materialize_compacted(
        candidates.groupBy("node").agg(
            links.alias("links"), merge_nearest_neighbours(free_slots)
        )
    )


def _assign_buckets(
    graph: DataFrame, n_nodes: int, descent: NNDescentConfig, salt: str
) -> DataFrame:
    """Return ``(node, bucket)`` rows for a hash-based sample of each node and its neighbours."""
    candidates = F.concat(F.array("node"), "links", F.col("near.node"))
    sorted_hashes = F.sort_array(
        F.transform(candidates, lambda node: F.xxhash64(node, F.lit(salt)))
    )
    n_buckets = F.lit(n_nodes * descent.visits // _POOLED_VISITORS + 1)
    buckets = F.transform(
        F.slice(sorted_hashes, 1, descent.visits),
        lambda node_hash: F.pmod(node_hash, n_buckets),
    )
    return graph.select("node", F.explode(F.array_distinct(buckets)).alias("bucket"))


def _run_nn_descent(
    graph: DataFrame | None,
    seeds: DataFrame,
    nodes: DataFrame,
    descent: NNDescentConfig,
    attempt: int,
) -> DataFrame:
    assignments = assign_pivot_buckets(seeds)
    n_links = -math.inf
    for step in count():
        graph = _refine_graph(graph, assignments, nodes, descent)
        prev_n_links = n_links
        n_nodes, n_links = graph.agg(
            F.count("*"), F.ifnull(F.sum(F.size("links")), F.lit(0))
        ).first()
        _LOG.info("after pass %d the lists hold %d links", step + 1, n_links)
        if n_links - prev_n_links <= descent.settled * n_links:
            return graph
        assignments = _assign_buckets(graph, n_nodes, descent, f"{attempt}/{step}")


def _get_seed_neighbours(
    nodes: DataFrame, descent: NNDescentConfig, attempt: int = 0
) -> DataFrame:
    return find_nearest_pivots(
        nodes, descent.visits, descent.visits / descent.pivot_visitors, attempt
    )


def _split_dense_clusters(
    nodes: DataFrame, descent: NNDescentConfig
) -> tuple[list[DataFrame], DataFrame, DataFrame]:
    """Return link summaries for very large clusters, the remaining nodes, and their seeds.

    Such a cluster contains many pivots, so its members' seed lists are saturated with links.
    """
    link_summaries, n_nodes = [], nodes.count()
    while True:
        seeds = _get_seed_neighbours(nodes, descent)
        saturated = seeds.filter(
            F.get("near.cosine", descent.visits - 1) >= descent.threshold
        )
        if saturated.count() < descent.crowd_size:
            return link_summaries, nodes, seeds
        candidates = nodes.join(saturated, "node", "left_semi")
        if not (
            centres := find_cluster_centres(
                candidates, descent.threshold, descent.crowd_size
            )
        ):
            return link_summaries, nodes, seeds
        cluster_summary, remaining_nodes = collapse_dense_clusters(
            nodes, centres, descent.threshold
        )
        n_nodes, prev_n_nodes = remaining_nodes.count(), n_nodes
        if n_nodes == prev_n_nodes:
            return link_summaries, nodes, seeds
        link_summaries = [*link_summaries, cluster_summary]
        nodes = remaining_nodes


def _build_audited_graph(
    nodes: DataFrame, seeds: DataFrame, descent: NNDescentConfig
) -> tuple[DataFrame, dict[str, Column]]:
    """Return the neighbour graph and its recall audit metrics."""
    graph = None
    audit = RecallAudit(
        nodes, descent.threshold, descent.audit_size, descent.audit_plants
    )
    for attempt in range(descent.attempts):
        if attempt or audit.planted:
            seeds = _get_seed_neighbours(audit.nodes, descent, attempt)
        graph = _run_nn_descent(graph, seeds, audit.nodes, descent, attempt)
        recall = audit.recall(graph)
        _LOG.info("descent %d has reached an audited recall of %s", attempt + 1, recall)
        if recall is None or recall >= descent.min_recall:
            return graph, {
                "audited_recall": F.lit(recall).cast("double"),
                "audited_links": F.lit(sum(audit.due.values())).cast("bigint"),
                "planted_links": F.lit(len(audit.planted)).cast("bigint"),
            }
    raise RuntimeError(f"recall is {recall:.4f} after {descent.attempts} descents")


def _findings(batches: Batches) -> Batches:
    """Reduce neighbour lists to link counts and spanning edges.

    Links are symmetric, so each one is counted for its destination node.
    """
    for batch in batches:
        for rows in chunk_slices(
            pc.list_value_length(batch["links"]).to_numpy(), _LINK_BATCH_SIZE
        ):
            chunk = batch[rows]
            parent_indices = pc.list_parent_indices(chunk["links"]).to_numpy()
            endpoints = [
                chunk["node"].to_numpy()[parent_indices],
                chunk["links"].flatten().to_numpy(),
            ]
            nodes, (left, right) = np.unique(endpoints, return_inverse=True)
            link_counts = np.zeros(len(nodes), np.int64)
            np.add.at(link_counts, right, chunk["copies"].to_numpy()[parent_indices])
            roots = nodes[compute_component_roots(left, right, len(nodes))]
            yield pa.record_batch({"node": nodes, "root": roots, "linked": link_counts})


def _is_finite_nonzero(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return is_finite & F.exists(vector, lambda value: value != 0)


def find_near_duplicate_vectors(
    embeddings: DataFrame, descent: NNDescentConfig = NNDescentConfig()
) -> DataFrame:
    """Link vectors by double-precision cosine similarity and return one row per input row.

    ``n_links`` is the number of other rows directly linked to the row; no link is below the
    threshold. ``component_id`` is the minimum ``vec_id`` in its connected component, and ``kept``
    is true if that is the row's own id. ``audited_recall`` is the recall from the last audit,
    measured on ``audited_links`` real links and ``planted_links`` synthetic ones. Raises
    ``RuntimeError`` if the required recall is not reached.

    Vectors that are null, empty or zero, or have a null or non-finite component, are never linked,
    nor are vectors of different dimensions. Duplicate rows are linked to each other and get
    identical results. A null id is kept only if its component has no non-null id. Columns other
    than ``vec_id`` and ``embedding`` are ignored, and empty input produces empty output.
    """
    is_float32 = dict(embeddings.dtypes)["embedding"] == "array<float>"
    vectors = materialize_compacted(
        embeddings.select(
            F.col("vec_id").cast("bigint").alias("id"),
            fingerprint(F.col("embedding").cast("string")).alias("fingerprint"),
            F.col("embedding")
            .cast(f"array<{'float' if is_float32 else 'double'}>")
            .alias("vector"),
        )
    )
    nodes = deduplicate_to_nodes(
        vectors.filter(_is_finite_nonzero(F.col("vector"))), "vector"
    )
    link_summaries, remaining_nodes, seeds = _split_dense_clusters(nodes, descent)
    graph, audit_metrics = _build_audited_graph(remaining_nodes, seeds, descent)
    adjacency = graph.select("node", exclude_synthetic_links().alias("links")).filter(
        F.size("links") > 0
    )
    adjacency = adjacency.join(nodes.select("node", "copies"), "node")
    link_summaries.append(map_batches(adjacency, _findings, LINK_SUMMARY_SCHEMA))
    return assign_duplicate_classes(
        vectors, nodes, materialize_compacted(union_by_name(link_summaries))
    ).select(
        F.col("id").alias("vec_id"),
        "n_links",
        F.col("class_id").alias("component_id"),
        F.col("id").eqNullSafe(F.col("class_id")).alias("kept"),
        *[metric.alias(name) for name, metric in audit_metrics.items()],
    )
