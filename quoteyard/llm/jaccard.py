"""Jaccard similarity self-join and near-duplicate removal over word shingles.

1. Exact duplicates are collapsed, and each distinct text gets a MinHash signature.
2. Texts that collide in an LSH band of the signature become candidates. A pair is evaluated only
   in its first matching band, so candidate pairs never need to be deduplicated.
3. Candidate signatures are compared a few values at a time. A pair is pruned as soon as the
   posterior probability that it reaches the threshold is below the tolerance (Satuluri and
   Parthasarathy, "Bayesian Locality Sensitive Hashing for Fast Similarity Search", 2012).
4. Only the texts of the remaining pairs are shuffled, and their similarity is computed exactly.

Pairs are never shuffled: each task emits a link count and one edge per text. Buckets are split into
tiles to bound the work per task. Texts in hot buckets are compared once rather than in every band
(see ``text_crowds``). When only duplicate classes are needed, comparisons between texts already
known to be in the same class are skipped.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteyard.llm.batches import Batches, map_groups, map_texts
from quoteyard.llm.expressions import fingerprint, unwrap_documents, wrap_documents
from quoteyard.llm.linking import (
    LINK_SUMMARY_SCHEMA,
    assign_duplicate_classes,
    find_connected_components,
    deduplicate_to_nodes,
    summarize_links,
    assign_blocks,
    in_tiles,
    build_intra_block_tiles,
)
from quoteyard.llm.minhash import (
    SimilarityConfig,
    build_shingle_sets,
    find_candidate_pairs,
    compute_intersection_sizes,
    sign,
)
from quoteyard.llm.text_crowds import assign_dense_clusters, find_links_in_clusters
from quoteyard.llm.words import hash_shingles
from quoteyard.operators.grouping import union_by_name, with_group_stats
from quoteyard.operators.joins import (
    broadcast_if_small,
    null_safe_join,
    salted_lookup_join,
)
from quoteyard.operators.reuse import (
    materialize_compacted,
    shuffles_freed_early,
    staged,
)

BLOCK_TEXTS = 1024
_BLOCK_BYTES = 4 * 1024 * 1024
_BUCKET_KEY = ("band", "bucket")
_TILE_KEY = (*_BUCKET_KEY, "tile")
_PLACEMENT_COLUMNS = (*_TILE_KEY, "side", "earlier_bands", "node")


def _prune_candidates(
    batch: pa.RecordBatch, bounds: np.ndarray, similarity: SimilarityConfig
) -> Batches:
    has_candidate = np.zeros(len(batch), bool)
    for row_indices in find_candidate_pairs(batch, bounds, similarity):
        has_candidate[row_indices] = True
    yield batch.select(_PLACEMENT_COLUMNS).filter(has_candidate)


def _verify_candidates(
    batch: pa.RecordBatch, bounds: np.ndarray, similarity: SimilarityConfig
) -> Batches:
    """Recompute the candidate pairs (cheaper than storing them) and check their exact similarity."""
    pairs = find_candidate_pairs(batch, bounds, similarity)
    _, unique_rows, inverse = np.unique(
        batch["node"].to_numpy(), return_index=True, return_inverse=True
    )
    shingle_sets = build_shingle_sets(
        *hash_shingles(batch["text"].take(unique_rows), similarity.width),
        len(unique_rows),
    )
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    left, right = (inverse[row_indices] for row_indices in pairs)
    is_similar = similarity.links(
        compute_intersection_sizes(shingle_sets, left, right),
        sizes[left] + sizes[right],
    )
    yield summarize_links(batch, *[row_indices[is_similar] for row_indices in pairs])


def _select_node_details(nodes: DataFrame, *extra_cols: str) -> DataFrame:
    return nodes.select(
        "node", "signature", *extra_cols, *{"crowd"} & set(nodes.columns)
    )


def pruned(
    tiles: DataFrame, nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the rows of ``tiles`` that are in a candidate pair after signature-based pruning."""
    tiles = tiles.select(*_PLACEMENT_COLUMNS)
    with_signatures = tiles.join(_select_node_details(nodes), "node")
    prune = partial(_prune_candidates, similarity=similarity)
    return map_groups(
        with_signatures, _TILE_KEY, prune, tiles.schema.toNullable(), order=["side"]
    )


class _SimilaritySearch:
    """MinHash LSH search over a corpus that finds duplicate classes, with or without link counts."""

    def __init__(self, docs: DataFrame, similarity: SimilarityConfig):
        self._similarity = similarity
        self._docs = docs.select(
            F.col("doc_id").cast("bigint").alias("id"),
            fingerprint().alias("fingerprint"),
            F.octet_length("text").alias("bytes"),
            "text",
        )
        schema = "id bigint, fingerprint binary, bytes int, signature array<bigint>"
        compute_signatures = partial(sign, similarity=similarity)
        self._signed = materialize_compacted(
            map_texts(self._docs, compute_signatures, schema)
        )
        non_empty_docs = self._signed.filter(F.size("signature") > 0)
        self._nodes = deduplicate_to_nodes(non_empty_docs, "bytes", "signature")
        buckets = F.posexplode("signature").alias(*_BUCKET_KEY)
        self._members = self._nodes.select("node", "bytes", buckets)
        load = F.greatest(F.col("bytes") / _BLOCK_BYTES, F.lit(1 / BLOCK_TEXTS))
        self._load = F.least(load, F.lit(1))

    def _texts(self, nodes: DataFrame, *extra_cols: str) -> DataFrame:
        """Return ``(node, text)`` and ``extra_cols`` for the given nodes."""
        lookup_keys = nodes.selectExpr(
            "first_id AS id", "fingerprint", "node", *extra_cols
        )
        texts = null_safe_join(
            self._docs, broadcast_if_small(lookup_keys), ["id", "fingerprint"]
        )
        return texts.select("node", "text", *extra_cols).dropDuplicates(["node"])

    def _findings(self, tiles: DataFrame, nodes: DataFrame) -> DataFrame:
        with staged(pruned(tiles, nodes, self._similarity)) as candidates:
            texts = self._texts(nodes.join(candidates, "node", "left_semi"))
            rows = texts.join(_select_node_details(nodes, "copies"), "node").join(
                candidates, "node"
            )
            verify = partial(_verify_candidates, similarity=self._similarity)
            return materialize_compacted(
                map_groups(rows, _TILE_KEY, verify, LINK_SUMMARY_SCHEMA, order=["side"])
            )

    def all_links(self) -> DataFrame:
        """Return the result of ``assign_duplicate_classes`` with every link counted.

        Most texts fall only into singleton buckets. The first step drops those rows, so it is the
        only one that processes the full band table.
        """
        stats = {"size": F.count("*"), "anchor": F.min("node")}
        with_stats = with_group_stats(self._members, _BUCKET_KEY, ["node"], **stats)
        nodes = self._nodes
        link_summaries = []
        is_hot = F.col("size") > BLOCK_TEXTS
        with staged(with_stats.filter(F.col("size") > 1)) as members:
            if not members.filter(is_hot).isEmpty():
                clusters = assign_dense_clusters(members.filter(is_hot))
                texts = self._texts(nodes.join(clusters, "node"), "crowd", "copies")
                link_summaries.append(
                    find_links_in_clusters(
                        materialize_compacted(texts), BLOCK_TEXTS, self._similarity
                    )
                )
                # Give each unclustered node its own negative cluster id.
                cluster_id = F.coalesce("crowd", -1 - F.col("node"))
                nodes = nodes.join(clusters, "node", "left").withColumn(
                    "crowd", cluster_id
                )
            cold_members = members.filter(~is_hot).withColumn(
                "earlier_bands", F.col("band")
            )
            link_summaries.append(
                self._findings(in_tiles(cold_members, _BUCKET_KEY, self._load), nodes)
            )
        return assign_duplicate_classes(
            self._signed, self._nodes, union_by_name(link_summaries)
        )

    def classes(self) -> DataFrame:
        """Return the same duplicate classes as ``all_links``, without the link counts.

        Takes linear time on a hot group of near-duplicates. Texts are first compared only within
        their own block. In multi-block buckets, texts outside the largest class found so far are
        then compared with all others.
        """
        # The first two bands may evaluate the same pair, so texts with identical signatures
        # connect their blocks.
        earlier_bands = F.when(F.col("band") > 1, F.col("band")).otherwise(0)
        members = self._members.withColumn("earlier_bands", earlier_bands)
        blocks = materialize_compacted(assign_blocks(members, _BUCKET_KEY, self._load))
        link_summaries = self._findings(build_intra_block_tiles(blocks), self._nodes)
        multi_block = blocks.filter(F.col("blocks") > 1).select(*members.columns)
        if not multi_block.isEmpty():
            components = find_connected_components(link_summaries)
            known_links = components.selectExpr(
                "node", "component AS root", "0L AS linked"
            )
            multi_block = multi_block.join(components, "node", "left")
            multi_block = materialize_compacted(
                multi_block.withColumn("component", F.coalesce("component", "node"))
            )
            tiles = self._open_tiles(multi_block, "component")
            link_summaries = known_links.unionByName(self._findings(tiles, self._nodes))
        return assign_duplicate_classes(self._signed, self._nodes, link_summaries).drop(
            "n_links"
        )

    def _open_tiles(self, members: DataFrame, group: str) -> DataFrame:
        """Build tiles that skip comparisons within the largest ``group`` of each bucket."""
        group_sizes = members.groupBy(*_BUCKET_KEY, group).count()
        largest_group = F.max(F.struct("count", group))[group].alias("largest")
        buckets = group_sizes.groupBy(*_BUCKET_KEY).agg(
            largest_group, F.count("*").alias("groups")
        )
        multi_group_buckets = buckets.filter(F.col("groups") > 1).drop("groups")
        members = salted_lookup_join(
            members, multi_group_buckets, _BUCKET_KEY, "node", "inner"
        )
        return in_tiles(
            members, _BUCKET_KEY, self._load, F.col(group) == F.col("largest")
        )


def jaccard_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Link similar documents and return one row per row of ``docs``.

    ``n_links`` is the number of other rows directly linked to the row. ``class_id`` is the smallest
    ``doc_id`` in its connected component, and ``kept`` flags that document. ``fingerprint``
    distinguishes rows that share an id but have different texts.

    A text shorter than the shingle width forms a single shingle, and long texts are not truncated.
    Null, empty and blank texts are never linked. Null ids sort last, and ties are broken by the
    smallest fingerprint. Duplicate rows are linked to each other and get identical results. Columns
    other than ``doc_id`` and ``text`` are ignored, and empty input gives empty output.
    """
    with shuffles_freed_early(docs.sparkSession):
        linked = _SimilaritySearch(docs, similarity).all_links()
    return linked.selectExpr(
        "id AS doc_id", "class_id", "n_links", "leads AS kept", "fingerprint"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the document that ``jaccard_join`` keeps for each class, with all its columns.

    Rows with the same id and text are deduplicated.
    """
    join_key = ["id", "fingerprint"]
    with shuffles_freed_early(docs.sparkSession):
        key_counts = (
            _SimilaritySearch(docs, similarity)
            .classes()
            .groupBy(*join_key, "leads")
            .count()
        )
        duplicate_keys = key_counts.filter(~F.col("leads") | (F.col("count") > 1)).drop(
            "count"
        )
        duplicate_keys = broadcast_if_small(duplicate_keys)
    rows = wrap_documents(docs).withColumns(
        {"id": F.col("document.doc_id"), "fingerprint": fingerprint("document.text")}
    )
    result = null_safe_join(rows, duplicate_keys, join_key, "left_anti")
    # Join the texts a second time only if a retained document has duplicate rows.
    if not (repeated_keys := duplicate_keys.filter("leads")).isEmpty():
        repeated_rows = null_safe_join(
            rows, broadcast_if_small(repeated_keys), join_key, "left_semi"
        )
        result = result.unionByName(repeated_rows.dropDuplicates(join_key))
    return unwrap_documents(result)
