"""Shared helpers for near-duplicate detection: exact deduplication, tiling and class assignment."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteyard.llm.expressions import span
from quoteyard.operators.graph import connected_components
from quoteyard.operators.grouping import with_group_stats
from quoteyard.operators.joins import salted_lookup_join
from quoteyard.operators.reuse import materialize_compacted

LINK_SUMMARY_SCHEMA = "node bigint, root bigint, linked bigint"


def deduplicate_to_nodes(items: DataFrame, *payload_cols: str) -> DataFrame:
    """Deduplicate ``(id, fingerprint)`` rows into one numbered ``node`` per fingerprint.

    Exact duplicates are aggregated before the shuffle and never compared. Each node has their count
    in ``copies``, their smallest id in ``first_id``, and the ``payload_cols`` that they share.
    """
    nodes = items.groupBy("fingerprint").agg(
        F.min("id").alias("first_id"),
        F.count("*").alias("copies"),
        *[F.first(name).alias(name) for name in payload_cols],
    )
    return materialize_compacted(
        nodes.withColumn("node", F.monotonically_increasing_id())
    )


def assign_blocks(
    members: DataFrame,
    key: Sequence[str],
    load: Column,
    is_resolved: Column | bool = False,
) -> DataFrame:
    """Hash-partition each group's nodes into blocks with a total ``load`` of about 1 at most.

    Adds ``block``, ``blocks`` (the block count) and ``open_blocks`` (the number of blocks for
    unresolved nodes). Nodes flagged by ``is_resolved`` go into the blocks after those. Singleton
    groups are dropped.
    """

    def count_blocks(condition: Column) -> Column:
        return F.ceil(F.sum(F.when(condition, load).otherwise(0))).cast("int")

    is_resolved = F.lit(is_resolved)
    with_stats = with_group_stats(
        members,
        key,
        ["node"],
        accompanied=F.count("*") > 1,
        open_blocks=count_blocks(~is_resolved),
        blocks=count_blocks(~is_resolved) + count_blocks(is_resolved),
    )
    node_hash = F.xxhash64("node", *key)
    n_open_blocks = F.col("open_blocks")
    resolved_block = n_open_blocks + F.pmod(node_hash, F.col("blocks") - n_open_blocks)
    block = (
        F.when(is_resolved, resolved_block)
        .otherwise(F.pmod(node_hash, n_open_blocks))
        .cast("int")
    )
    return (
        with_stats.filter("accompanied").drop("accompanied").withColumn("block", block)
    )


def build_intra_block_tiles(blocks: DataFrame) -> DataFrame:
    """Make each block a tile, so nodes are compared only within a block and the work stays linear."""
    return blocks.withColumns({"tile": F.col("block").cast("bigint"), "side": F.lit(0)})


def in_tiles(
    members: DataFrame,
    key: Sequence[str],
    load: Column,
    is_resolved: Column | bool = False,
) -> DataFrame:
    """Replicate nodes into tiles (block pairs) to spread a hot group over many bounded tasks.

    Adds ``tile`` and ``side``. Two nodes in a group are paired exactly once, unless ``is_resolved``
    holds for both: either on opposite sides (-1 and 1) of a two-block tile, or both on side 0 of
    their own block's tile.
    """
    n_partner_blocks = F.when(F.lit(is_resolved), F.col("open_blocks")).otherwise(
        F.col("blocks")
    )
    rows = assign_blocks(members, key, load, is_resolved)
    rows = rows.withColumn("other", F.explode(span(F.lit(0), n_partner_blocks)))
    low = F.least("block", "other")
    high = F.greatest("block", "other")
    return rows.select(
        *members.columns,
        (low.cast("bigint") * F.col("blocks") + high).alias("tile"),
        F.signum(F.col("block") - F.col("other")).cast("int").alias("side"),
    )


def compute_component_roots(
    left: np.ndarray, right: np.ndarray, n_nodes: int
) -> np.ndarray:
    """Return the smallest node index in each node's connected component, given an edge list."""
    roots = np.arange(n_nodes)
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def summarize_links(
    batch: pa.RecordBatch, left: np.ndarray, right: np.ndarray
) -> pa.RecordBatch:
    """Aggregate links between ``(node, copies)`` rows into a link count and one edge per node."""
    nodes, inverse = np.unique(batch["node"].to_numpy(), return_inverse=True)
    link_counts = np.zeros(len(nodes), np.int64)
    copies = batch["copies"].to_numpy()
    np.add.at(link_counts, inverse[left], copies[right])
    np.add.at(link_counts, inverse[right], copies[left])
    roots = nodes[compute_component_roots(inverse[left], inverse[right], len(nodes))]
    return pa.record_batch(
        {"node": nodes, "root": roots, "linked": link_counts}
    ).filter(link_counts > 0)


def summarize_clique_links(members: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return link summaries for ``(node, crowd)`` rows, where each ``crowd`` is a clique."""
    members = members.join(nodes.select("node", "copies"), "node")
    stats = {"root": F.min("node"), "size": F.sum("copies")}
    with_stats = with_group_stats(members, ["crowd"], ["node"], **stats)
    return with_stats.selectExpr("node", "root", "size - copies AS linked")


def find_connected_components(link_summaries: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node connected to a lower-numbered node."""
    edges = link_summaries.filter(F.col("root") < F.col("node"))
    return connected_components(edges.selectExpr("node AS high", "root AS low"))


def assign_duplicate_classes(
    items: DataFrame, nodes: DataFrame, link_summaries: DataFrame
) -> DataFrame:
    """Compute ``n_links``, ``class_id`` and ``leads`` for every item.

    ``link_summaries`` has any number of ``(node, root, linked)`` rows per node, where ``root`` is a
    node in the same class with ``root <= node`` and ``linked`` is a count of linked items.
    ``class_id`` is the smallest id in the class, and ``leads`` flags that item, with ties broken by
    the smallest fingerprint. An item without a node forms a singleton class.
    """
    degrees = link_summaries.groupBy("node").agg(F.sum("linked").alias("linked"))
    node_components = materialize_compacted(
        nodes.join(find_connected_components(link_summaries), "node", "left")
        .join(degrees, "node", "left")
        .select(
            "fingerprint",
            "first_id",
            F.coalesce("component", "node").alias("component"),
            (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links"),
        )
    )
    sort_key = F.struct(F.col("first_id").isNull(), "first_id", "fingerprint")
    with_leaders = materialize_compacted(
        with_group_stats(
            node_components, ["component"], ["fingerprint"], leader=F.min(sort_key)
        )
    )
    joined = salted_lookup_join(
        items.select("id", "fingerprint"), with_leaders, ["fingerprint"], "id"
    )
    is_leader = F.col("leader.first_id").eqNullSafe(F.col("id")) & (
        F.col("leader.fingerprint") == F.col("fingerprint")
    )
    return joined.select(
        "id",
        "fingerprint",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("leader.first_id", "id").alias("class_id"),
        (F.col("leader").isNull() | is_leader).alias("leads"),
    )
