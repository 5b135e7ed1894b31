"""Initialise each vector's neighbours with its nearest pivots, a random sample of all vectors.

The search runs from coarse to fine. Vectors start in a single bucket per dimension. The members of
a bucket are compared with a bounded sample of that bucket and reassigned to the buckets of their
nearest sampled vectors, until the sample includes every pivot. All samples use the same hash, so
nearby vectors see the same candidates.

No edges are recorded here. The descent stage does that by comparing nodes that share a neighbour.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteyard.llm.batches import Batches, map_groups
from quoteyard.llm.expressions import span
from quoteyard.llm.linking import assign_blocks
from quoteyard.llm.vectors import (
    NEIGHBOURS_TYPE,
    group_by_dimension,
    cosine_similarities,
    top_k_neighbours,
)
from quoteyard.operators.reuse import materialize_compacted

SAMPLE_PER_HOST = 512
_VISITORS_PER_BLOCK = 4096


def merge_nearest_neighbours(count: Column | int) -> Column:
    """Aggregate the ``near`` lists into their ``count`` nearest distinct entries."""
    candidates = F.array_distinct(F.flatten(F.collect_list("near")))
    return F.slice(F.sort_array(candidates, False), 1, count).alias("near")


def _find_nearest_in_sample(
    batch: pa.RecordBatch, bounds: np.ndarray, count: int
) -> Batches:
    for start, end in pairwise(bounds):
        block = batch[start:end]
        for rows, matrix in group_by_dimension(block["vector"]):
            nodes = block["node"].to_numpy()[rows]
            is_sampled = block["sampled"].to_numpy(zero_copy_only=False)[rows]
            neighbours = top_k_neighbours(
                cosine_similarities(matrix, matrix[is_sampled]),
                nodes[is_sampled],
                count,
            )
            yield pa.record_batch({"node": nodes, "near": neighbours})


def assign_pivot_buckets(neighbour_lists: DataFrame) -> DataFrame:
    """Return ``(node, bucket)`` for each pivot found by ``find_nearest_pivots``.

    Nodes without a pivot share one bucket.
    """
    assignments = neighbour_lists.select(
        "node", F.explode_outer("near.node").alias("bucket")
    )
    return assignments.withColumn("bucket", F.xxhash64("bucket"))


def find_nearest_pivots(
    nodes: DataFrame, count: int, pivot_fraction: float, seed: int
) -> DataFrame:
    """Return ``(node, near)`` with each node's approximate ``count`` nearest pivots.

    The pivots are a ``pivot_fraction`` sample of all nodes.
    """
    uniform_hash = (
        F.shiftrightunsigned(F.xxhash64("fingerprint", F.lit(seed)), 11) / 2**53
    )
    assignments = nodes.select("node", F.size("vector").alias("bucket"))
    sample_fraction = SAMPLE_PER_HOST / max(nodes.count(), 1)
    while True:
        blocks = assign_blocks(assignments, ["bucket"], F.lit(1 / _VISITORS_PER_BLOCK))
        # Sample skewed buckets at a lower rate.
        max_fraction = F.try_divide(
            F.lit(2 * SAMPLE_PER_HOST / _VISITORS_PER_BLOCK), F.col("blocks") - 1
        )
        is_sampled = uniform_hash < F.least(
            F.lit(min(sample_fraction, pivot_fraction)), max_fraction
        )
        target_blocks = F.when(is_sampled, span(F.lit(0), F.col("blocks"))).otherwise(
            F.array("block")
        )
        rows = blocks.join(nodes, "node").select(
            "node",
            "vector",
            "bucket",
            F.explode(target_blocks).alias("block"),
            is_sampled.alias("sampled"),
        )
        find_nearest = partial(_find_nearest_in_sample, count=count)
        candidates = map_groups(
            rows,
            ["bucket", "block"],
            find_nearest,
            f"node bigint, near {NEIGHBOURS_TYPE}",
        )
        neighbour_lists = materialize_compacted(
            candidates.groupBy("node").agg(merge_nearest_neighbours(count))
        )
        if sample_fraction >= pivot_fraction:
            return neighbour_lists
        assignments = assign_pivot_buckets(neighbour_lists)
        sample_fraction = sample_fraction * max(SAMPLE_PER_HOST / count, 2)
