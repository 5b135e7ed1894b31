import math

import numpy as np
import pytest

from quoteyard.llm import jaccard, text_crowds
from quoteyard.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    jaccard_join,
    pruned,
)
from quoteyard.llm.linking import in_tiles
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    mutate_text,
    make_document_rows,
    prose,
    split_words,
)
from tests.support import assert_same_rows, frame, values


def brute_force_clusters(rows, threshold=0.8):
    words = [split_words((row["text"] or "").lower()) for row in rows]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))} for w in words
    ]
    adjacency = [
        [
            j
            for j, b in enumerate(shingle_sets)
            if i != j and a & b and len(a & b) / len(a | b) >= threshold
        ]
        for i, a in enumerate(shingle_sets)
    ]
    cluster_ids = [math.inf if row["doc_id"] is None else row["doc_id"] for row in rows]
    for _ in rows:
        cluster_ids = [
            min([current, *[cluster_ids[j] for j in adjacency[i]]])
            for i, current in enumerate(cluster_ids)
        ]
    return [
        {
            "doc_id": row["doc_id"],
            "class_id": None if c == math.inf else c,
            "n_links": len(neighbors),
        }
        for row, c, neighbors in zip(rows, cluster_ids, adjacency)
    ]


def make_near_duplicate_groups():
    """Build borderline and exact duplicates, a transitive chain, and texts sharing a passage."""
    chain = [prose("chain", 200)]
    for step in range(25):
        chain.append(mutate_text(chain[-1], step, 3))
    near_duplicates = [mutate_text(prose(n % 2, 150), n, n % 5) for n in range(120)]
    overlapping_texts = [f"{prose('passage', 60)} {prose(n, 60)}" for n in range(30)]
    return make_document_rows(
        [
            *chain[::-1],
            *near_duplicates,
            *overlapping_texts,
            "Too short",
            "too  SHORT\n",
            "too short too",
        ]
    )


@pytest.mark.parametrize(("block", "threshold"), [(1024, 0.8), (8, 0.8), (1024, 0.6)])
def test_links_and_clusters_match_brute_force(monkeypatch, block, threshold):
    monkeypatch.setattr(jaccard, "BLOCK_TEXTS", block)
    rows = make_near_duplicate_groups() + EDGE_CASE_ROWS
    joined = jaccard_join(documents(rows), SimilarityConfig(threshold))
    assert_same_rows(
        joined.select("doc_id", "class_id", "n_links"),
        brute_force_clusters(rows, threshold),
    )


def test_similarity_threshold_is_inclusive():
    words = [f"w{n}" for n in range(105)]
    texts = [" ".join(words[:104]), " ".join(words[:84]), " ".join(words[21:104])]
    assert values(
        jaccard_join(documents(make_document_rows(texts))), "doc_id", "n_links", "kept"
    ) == [
        (0, 1, True),
        (1, 1, False),
        (2, 0, True),
    ]


def test_pruning_cutoff_is_where_posterior_crosses_tolerance():
    grid = np.linspace(0, 1, 100_001)

    def posterior(matches):
        density = grid**matches * (1 - grid) ** (64 - matches)
        return density[grid >= 0.8].sum() / density.sum()

    min_matches = SimilarityConfig().least_matches(64)
    assert posterior(min_matches - 1) < 1e-7 <= posterior(min_matches)


def test_single_band_match_is_pruned_and_similar_pair_is_compared_once():
    base, other = np.random.default_rng(1).integers(2**63, size=(2, 32)).tolist()
    signatures = [base, base[:28] + other[:4], base[:1] + other[1:]]
    rows = [
        {"node": n, "signature": signature} for n, signature in enumerate(signatures)
    ]
    nodes = frame("node bigint, signature array<bigint>", rows)
    tiles = nodes.selectExpr(
        "node", "posexplode(signature) AS (band, bucket)"
    ).selectExpr("*", "0L AS tile", "0 AS side", "band AS earlier_bands")
    assert values(pruned(tiles, nodes, SimilarityConfig()), "node", "band") == [
        (0, 0),
        (1, 0),
    ]


def test_deduplication_matches_brute_force_without_all_pairs_join_on_hot_group(
    monkeypatch,
):
    words, row_counts = prose("hot").split(), []
    hot_texts = [" ".join(words) + " " * n for n in range(200)]
    rows = make_document_rows(
        [*[row["text"] for row in make_near_duplicate_groups()], *hot_texts]
    )

    def pruned_spy(tiles, nodes, config):
        row_counts.append(
            tiles.join(nodes.filter(f"first_id >= {len(rows) - 200}"), "node").count()
        )
        return pruned(tiles, nodes, config)

    monkeypatch.setattr(jaccard, "BLOCK_TEXTS", 8)
    monkeypatch.setattr(jaccard, "pruned", pruned_spy)
    retained_ids = values(drop_near_duplicates(documents(rows)), "doc_id")
    assert retained_ids == sorted(
        {row["class_id"] for row in brute_force_clusters(rows)}
    )
    # An all-pairs join of the 25 blocks in each of the 32 bands would need 25 * 32 * 200 rows.
    assert len(row_counts) == 2 and sum(row_counts) <= 3 * 32 * 200


@pytest.fixture
def crowd_tiles(monkeypatch):
    """Record the output row count of each ``in_tiles`` call made by ``text_crowds``."""
    row_counts = []

    def in_tiles_spy(*args):
        row_counts.append(in_tiles(*args).count())
        return in_tiles(*args)

    monkeypatch.setattr(text_crowds, "in_tiles", in_tiles_spy)
    return row_counts


def test_near_duplicates_and_shared_passage_need_at_most_two_tile_rows_per_variant(
    monkeypatch, crowd_tiles
):
    near_duplicates = [
        mutate_text(" ".join(prose("loose", 60).split()), n, 1) for n in range(300)
    ]
    overlapping_texts = [f"{prose('passage', 60)} {prose(n, 25)}" for n in range(200)]
    rows = make_document_rows(
        [
            *near_duplicates,
            *overlapping_texts,
            *near_duplicates[:3],
            overlapping_texts[0].upper(),
        ]
    )
    monkeypatch.setattr(jaccard, "BLOCK_TEXTS", 64)
    joined = jaccard_join(documents(rows))
    assert_same_rows(
        joined.select("doc_id", "class_id", "n_links"), brute_force_clusters(rows)
    )
    # There is one variant per position of the mutated word, regardless of the number of copies.
    assert 0 < sum(crowd_tiles) <= 2 * 60


def test_hot_group_links_are_counted_without_all_pairs_join(monkeypatch, crowd_tiles):
    """Cover two dense clusters with exact duplicates and texts on both sides of the threshold."""
    hot_texts = [mutate_text(prose(f"hot {n % 2}", 150), n, 1) for n in range(300)]
    borderline_texts = [
        mutate_text(prose(f"hot {n % 2}", 150), -n, 2 + n % 3) for n in range(6)
    ]
    rows = make_document_rows(
        [*hot_texts, *borderline_texts, *hot_texts[:5], *borderline_texts[:2]]
    )
    row_counts = []
    rows += [rows[0], rows[1] | {"doc_id": None}]

    def pruned_spy(tiles, nodes, config):
        row_counts.append(tiles.count())
        return pruned(tiles, nodes, config)

    monkeypatch.setattr(jaccard, "BLOCK_TEXTS", 8)
    monkeypatch.setattr(jaccard, "pruned", pruned_spy)
    joined = jaccard_join(documents(rows))
    assert_same_rows(
        joined.select("doc_id", "class_id", "n_links"), brute_force_clusters(rows)
    )
    # An all-pairs join of about 16 blocks per cluster in 32 bands would need 16 * 32 * 300 rows.
    assert sum(row_counts + crowd_tiles) <= 2 * 32 * 300


def test_keeps_one_document_per_cluster_and_preserves_schema():
    duplicates = make_document_rows(
        [mutate_text(prose(1, 200), n, n % 2) for n in range(6)]
    )
    tied_row = {"doc_id": 0, "text": mutate_text(prose(1, 200), "tie", 1)}
    docs = documents(
        [*duplicates, tied_row, duplicates[1] | {"doc_id": None}, *EDGE_CASE_ROWS]
    )
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert values(deduplicated.filter("doc_id BETWEEN 0 AND 5"), "doc_id") == [0]
    assert_same_rows(
        deduplicated.filter("doc_id IS DISTINCT FROM 0"),
        documents(EDGE_CASE_ROWS).distinct(),
    )


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_input_and_empty_texts(texts):
    assert values(jaccard_join(documents(make_document_rows(texts))), "kept") == [
        True
    ] * len(texts)
