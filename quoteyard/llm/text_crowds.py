"""Find near-duplicate links among texts in hot buckets without an all-pairs comparison.

Texts connected through hot buckets form a dense cluster (the ``crowd`` column). Its centre is the
set of shingles found in the majority of a small sample of members, and each member is encoded as
its differences from that centre. The symmetric difference of two members' shingle sets equals the
symmetric difference of their encodings. This enables three optimizations:

- For differences unique to one member, only the count matters. Members that are otherwise identical
  form an equivalence class (the ``kind`` column), and only one representative is compared.
- A member with too many unique differences cannot link to any other and is pruned. This is the
  usual case when texts share only a passage.
- Central members, so close to the centre that any two must be linked, are not compared pairwise.

The choice of centre affects only performance, not the result.
"""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteyard.llm.batches import Batches, map_groups, map_texts
from quoteyard.llm.expressions import fingerprint
from quoteyard.llm.linking import LINK_SUMMARY_SCHEMA, summarize_links, in_tiles
from quoteyard.llm.minhash import (
    SimilarityConfig,
    build_shingle_sets,
    find_candidate_pairs,
    compute_intersection_sizes,
    sign,
)
from quoteyard.llm.words import hash_shingles
from quoteyard.operators.graph import connected_components
from quoteyard.operators.grouping import union_by_name, top_n_per_key, with_group_stats
from quoteyard.operators.joins import broadcast_if_small, skew_safe_lookup_join
from quoteyard.operators.reuse import materialize_compacted

_CENTRE_SAMPLE_SIZE = 15
_DIFFERENCES_PER_BLOCK = 500_000
_ROUNDING_TOLERANCE = 1e-6
_HASH_LIST_TYPE = pa.list_(pa.int64())
_TEXT_SUMMARY_SCHEMA = (
    "crowd bigint, node bigint, copies bigint, signature array<bigint>, size bigint,"
    " differences array<bigint>"
)


def assign_dense_clusters(members: DataFrame) -> DataFrame:
    """Return ``(node, crowd)`` for hot bucket rows, whose ``anchor`` is the bucket's lowest node."""
    anchor_aggs = F.min("anchor").alias("low"), F.collect_set("anchor").alias("anchors")
    nodes = materialize_compacted(members.groupBy("node").agg(*anchor_aggs))
    edges = nodes.withColumn("high", F.explode("anchors")).filter("high > low")
    components = connected_components(edges).withColumnRenamed("node", "low")
    assignments = skew_safe_lookup_join(nodes, components, ["low"], "node")
    return broadcast_if_small(
        assignments.select("node", F.coalesce("component", "low").alias("crowd"))
    )


def _build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    row_indices, hashes = hash_shingles(texts, width)
    starts = np.searchsorted(row_indices, np.arange(1, len(texts)))
    return [
        np.unique(row_hashes) for row_hashes in np.split(hashes.view(np.int64), starts)
    ]


def _compute_centres(batch: pa.RecordBatch, bounds: np.ndarray, width: int) -> Batches:
    shingle_sets = _build_shingle_sets(batch["text"], width)
    centres = []
    for start, end in pairwise(bounds):
        hashes, counts = np.unique(
            np.concatenate(shingle_sets[start:end]), return_counts=True
        )
        centres.append(hashes[2 * counts > end - start])
    cluster_ids = batch["crowd"].take(bounds[:-1])
    yield pa.record_batch(
        {"crowd": cluster_ids, "centre": pa.array(centres, _HASH_LIST_TYPE)}
    )


def _summarize_texts(
    batch: pa.RecordBatch, similarity: SimilarityConfig
) -> pa.RecordBatch:
    shingle_sets = _build_shingle_sets(batch["text"], similarity.width)
    centres = (centre.values.to_numpy() for centre in batch["centre"])
    differences = [
        np.setxor1d(shingles, centre, assume_unique=True)
        for shingles, centre in zip(shingle_sets, centres)
    ]
    with_signatures = sign(batch.drop_columns("centre"), similarity)
    with_sizes = with_signatures.append_column(
        "size", pa.array(map(len, shingle_sets), pa.int64())
    )
    return with_sizes.append_column(
        "differences", pa.array(differences, _HASH_LIST_TYPE)
    )


def _members(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Replace each text with its ``signature``, shingle count (``size``) and ``n_differences``.

    ``shared`` lists its differences from the centre that also occur in another cluster member.
    """
    centre_sample = top_n_per_key(
        texts, ["crowd"], [F.xxhash64("node")], _CENTRE_SAMPLE_SIZE
    )
    compute_centres = partial(_compute_centres, width=similarity.width)
    centres = map_groups(
        centre_sample, ["crowd"], compute_centres, "crowd bigint, centre array<bigint>"
    )
    with_centres = skew_safe_lookup_join(texts, centres, ["crowd"], "node", "inner")
    with_centres = with_centres.select("crowd", "node", "copies", "text", "centre")
    members = materialize_compacted(
        map_texts(
            with_centres,
            partial(_summarize_texts, similarity=similarity),
            _TEXT_SUMMARY_SCHEMA,
        )
    )

    differences = members.select(
        "crowd", "node", F.explode("differences").alias("difference")
    )
    differences = with_group_stats(
        differences, ["crowd", "difference"], ["node"], owners=F.count("*")
    )
    shared_by_node = (
        differences.filter("owners > 1")
        .groupBy("node")
        .agg(F.collect_list("difference"))
    )
    shared = F.sort_array(F.coalesce("shared", F.array()))
    with_shared = members.join(shared_by_node.toDF("node", "shared"), "node", "left")
    return with_shared.withColumns(
        {"shared": shared, "n_differences": F.size("differences")}
    )


def _verify_pairs(
    batch: pa.RecordBatch, bounds: np.ndarray, similarity: SimilarityConfig
) -> Batches:
    """Prune pairs of equivalence classes by signature, then verify the rest by their differences."""
    left, right = find_candidate_pairs(batch, bounds, similarity)
    row_indices = pc.list_parent_indices(batch["shared"]).to_numpy()
    shared_sets = build_shingle_sets(
        row_indices, batch["shared"].flatten().to_numpy(), len(batch)
    )
    sizes = batch["size"].to_numpy()
    n_differences = batch["n_differences"].to_numpy()
    distances = (
        n_differences[left]
        + n_differences[right]
        - 2 * compute_intersection_sizes(shared_sets, left, right)
    )
    size_sums = sizes[left] + sizes[right]
    is_similar = similarity.links((size_sums - distances) // 2, size_sums)
    yield summarize_links(batch, left[is_similar], right[is_similar])


def _is_central(similarity: SimilarityConfig) -> Column:
    """Check whether a member is close enough to the centre to link to all other central members.

    Two texts are linked if they differ in at most a fixed fraction of their combined shingle count.
    """
    max_difference_ratio = (1 - similarity.threshold) / (1 + similarity.threshold)
    return (
        F.col("n_differences")
        <= max_difference_ratio * F.col("size") - _ROUNDING_TOLERANCE
    )


def _find_non_central_links(
    classes: DataFrame, classes_per_block: int, similarity: SimilarityConfig
) -> DataFrame:
    """Summarize the links between distinct equivalence classes that are not both central."""
    block_fraction = F.greatest(
        F.size("shared") / _DIFFERENCES_PER_BLOCK, F.lit(1 / classes_per_block)
    )
    tiles = in_tiles(
        classes, ["crowd"], F.least(block_fraction, F.lit(1)), _is_central(similarity)
    )
    tiles = tiles.withColumnRenamed("crowd", "bucket").withColumn(
        "earlier_bands", F.lit(0)
    )
    verify = partial(_verify_pairs, similarity=similarity)
    return materialize_compacted(
        map_groups(
            tiles, ["bucket", "tile"], verify, LINK_SUMMARY_SCHEMA, order=["side"]
        )
    )


def find_links_in_clusters(
    texts: DataFrame, classes_per_block: int, similarity: SimilarityConfig
) -> DataFrame:
    """Summarize all links within dense clusters, given ``(crowd, node, copies, text)`` rows."""
    size = F.col("size")
    n_unique = F.col("n_differences") - F.size("shared")
    class_columns = ["crowd", "size", "n_differences", "shared"]
    is_central = _is_central(similarity)
    members = _members(texts, similarity).filter(
        similarity.links(size, 2 * size + n_unique)
    )
    class_id = fingerprint(F.to_json(F.struct(*class_columns)))
    members = materialize_compacted(
        members.drop("differences").withColumn("kind", class_id)
    )
    representative_aggs = [
        F.min_by(name, "node").alias(name)
        for name in ("node", "signature", *class_columns)
    ]
    classes = materialize_compacted(
        members.groupBy("kind").agg(
            *representative_aggs, F.sum("copies").alias("copies")
        )
    )

    non_central_links = _find_non_central_links(classes, classes_per_block, similarity)
    by_class = union_by_name([non_central_links, classes]).groupBy(
        F.col("node").alias("first_of_kind")
    )
    class_stats = by_class.agg(
        F.max("kind").alias("kind"),
        F.max("copies").alias("in_kind"),
        F.coalesce(F.sum("linked"), F.lit(0)).alias("found"),
    )
    central_by_cluster = classes.filter(is_central).groupBy("crowd")
    cluster_stats = central_by_cluster.agg(
        F.min("node").alias("first_central"), F.sum("copies").alias("centrals")
    )
    with_stats = skew_safe_lookup_join(members, class_stats, ["kind"], "node")
    with_stats = skew_safe_lookup_join(with_stats, cluster_stats, ["crowd"], "node")

    is_class_clique = similarity.links(size - n_unique, 2 * size)
    clique_size = F.when(is_central, F.col("centrals")).when(
        is_class_clique, F.col("in_kind")
    )
    n_links = F.col("found") + F.coalesce(clique_size - F.col("copies"), F.lit(0))
    root = F.when(is_central, F.col("first_central")).otherwise(F.col("first_of_kind"))
    link_counts = with_stats.select(
        "node", root.alias("root"), n_links.alias("linked")
    ).filter("linked > 0")
    return link_counts.union(non_central_links.withColumn("linked", F.lit(0)))
