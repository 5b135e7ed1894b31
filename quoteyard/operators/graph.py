"""Find tree roots and connected components in a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteyard.operators.grouping import with_group_stats
from quoteyard.operators.joins import salted_lookup_join
from quoteyard.operators.reuse import materialize_compacted, materialize

_DIRECTIONS = (("high", "low"), ("low", "high"))


def _jump_pointers(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Extend each unresolved path with the known path that starts at its last node."""
    next_paths = known_paths.select(
        F.col("node").alias("top"), F.struct("top", "depth", "dangling").alias("onward")
    )
    return salted_lookup_join(paths, next_paths, ["top"], "node", "inner").select(
        "node",
        "onward.top",
        (F.col("depth") + F.col("onward.depth")).alias("depth"),
        "onward.dangling",
    )


def find_tree_roots(edges: DataFrame) -> DataFrame:
    """Resolve ``(node, parent)`` edges to ``(node, root, depth, broken)`` rows.

    The root is the last node on the path; ``broken`` is true if it references a missing parent.
    A path that enters a cycle is also broken and has a null root and depth.

    Pointer jumping doubles the path length on each iteration. Only internal nodes are iterated
    over. Leaves, which make up most of a task tree, are resolved by a single final join.
    """
    existing_nodes = edges.select(
        F.col("node").alias("parent"), F.lit(True).alias("linked")
    )
    is_root = F.col("linked").isNull()
    # ``dangling`` is null until the path reaches its root.
    paths = materialize(
        salted_lookup_join(edges, existing_nodes, ["parent"], "node").select(
            "node",
            F.when(is_root, F.col("node")).otherwise(F.col("parent")).alias("top"),
            F.when(is_root, 0).otherwise(1).cast("bigint").alias("depth"),
            F.when(is_root, F.col("parent").isNotNull()).alias("dangling"),
        )
    )
    is_unresolved = F.col("dangling").isNull()
    parents = paths.filter(is_unresolved).select(F.col("top").alias("node")).distinct()
    internal = materialize(paths.join(parents, "node", "left_semi"))
    prev_unresolved = None
    num_unresolved = internal.filter(is_unresolved).count()
    while num_unresolved not in (0, prev_unresolved):
        internal = materialize(
            internal.filter(~is_unresolved).unionByName(
                _jump_pointers(internal.filter(is_unresolved), internal)
            )
        )
        prev_unresolved = num_unresolved
        num_unresolved = internal.filter(is_unresolved).count()

    final_paths = paths.filter(~is_unresolved).unionByName(
        _jump_pointers(paths.filter(is_unresolved), internal)
    )
    return final_paths.select(
        "node",
        F.when(~is_unresolved, F.col("top")).alias("root"),
        F.when(~is_unresolved, F.col("depth")).cast("int").alias("depth"),
        F.coalesce("dangling", F.lit(True)).alias("broken"),
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    directed_edges = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("other"))
        for src, dst in _DIRECTIONS
    ]
    return edges.select(F.inline(F.array(*directed_edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    neighbours = with_group_stats(
        _symmetrize_edges(edges), ["node"], ["other"], least=F.min("other")
    )
    return neighbours.filter(F.col("other") > F.col("node")).select(
        F.col("other").alias("high"), F.least("least", "node").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of those neighbours."""
    neighbours = with_group_stats(edges, ["high"], ["low"], least=F.min("low"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    return neighbours.select(new_high.alias("high"), F.col("least").alias("low"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    neighbours = _symmetrize_edges(edges).groupBy("node")
    node_stats = neighbours.agg(
        F.min("other").alias("least"), F.count("*").alias("degree")
    )
    return node_stats.filter(
        (F.col("least") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` rows for ``(high, low)`` edges, where ``high > low``.

    The component ID is its smallest node, which is omitted from the output. Uses the alternating
    star algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    """
    edges = materialize_compacted(edges.select("high", "low").distinct())
    while not _is_star_forest(edges):
        edges = materialize_compacted(
            _small_star(materialize_compacted(_large_star(edges))).distinct()
        )
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
