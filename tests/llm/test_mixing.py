import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from quoteyard.llm import mixing
from quoteyard.llm.mixing import (
    assign_cyclic_weights,
    run_flight_phase,
    mix_documents,
    plan_mix,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, split_words
from tests.support import as_dicts, assert_same_rows, frame, values


def make_sized_documents(**sizes_by_source):
    pairs = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    return [
        {"doc_id": n, "text": "w " * size, "source": s}
        for n, (s, size) in enumerate(pairs)
    ]


def weights(*pairs):
    return frame(
        "source string, weight double", [{"source": s, "weight": w} for s, w in pairs]
    )


@given(st.lists(st.integers(0, 30_000), max_size=60), st.floats(0, 1), st.integers())
def test_flight_phase_preserves_totals_and_leaves_few_fractional_probabilities(
    sizes, probability, seed
):
    sizes, probabilities = sorted(sizes), [probability] * len(sizes)
    fractional_indices = run_flight_phase(probabilities, sizes, seed)
    assert sorted(fractional_indices) == [
        n for n, p in enumerate(probabilities) if p not in (0, 1)
    ]
    assert len(fractional_indices) <= 8 and all(0 <= p <= 1 for p in probabilities)
    assert sum(probabilities) == pytest.approx(probability * len(sizes), abs=1e-6)
    assert np.dot(probabilities, sizes) == pytest.approx(
        probability * sum(sizes), abs=1e-3
    )


def test_flight_phase_is_unbiased():
    sizes = [n * n for n in range(30)]
    trials = [[0.3] * 30 for _ in range(4000)]
    for seed, probabilities in enumerate(trials):
        run_flight_phase(probabilities, sizes, seed)
    assert np.mean(trials, axis=0) == pytest.approx(0.3, abs=0.03)


def test_cyclic_weights_are_assigned_in_code_point_order_with_nulls_last():
    weight_by_source = dict(
        values(assign_cyclic_weights(documents(EDGE_CASE_ROWS), (3, 1, 2)))
    )
    assert weight_by_source == {"": 3, "B": 1, "a": 2, "b": 3, "É": 1, None: 2}


def reference_targets(totals, source_weights, budget):
    targets = {
        source: budget * weight / sum(source_weights.values())
        for source, weight in source_weights.items()
    }
    capped_targets = {
        source: 2 * totals[source]
        for source in source_weights
        if targets[source] > 2 * totals[source]
    }
    if not capped_targets:
        return targets
    uncapped_weights = {
        source: weight
        for source, weight in source_weights.items()
        if source not in capped_targets
    }
    return capped_targets | reference_targets(
        totals, uncapped_weights, budget - sum(capped_targets.values())
    )


def test_small_sources_get_optimal_mix_with_balanced_document_count():
    rng = random.Random(1)
    sizes = {
        source: rng.choices(range(1, 50 * n), k=7)
        for n, source in enumerate("abcdef", 1)
    }
    totals = {source: sum(doc_sizes) for source, doc_sizes in sizes.items()}
    source_weights = dict(zip(sizes, (3.0, 1.0, 2.0) * 2))
    plan = plan_mix(
        documents(make_sized_documents(**sizes)),
        weights(*source_weights.items()),
        1.5,
        2,
    )
    targets = reference_targets(totals, source_weights, 1.5 * sum(totals.values()))
    for source, target, sampled_words in values(
        plan.groupBy("source", "target").sum("taken")
    ):
        epochs = targets[source] / totals[source]
        mixes = product({int(np.floor(epochs)), int(np.ceil(epochs))}, repeat=7)
        balanced_totals = [
            np.dot(mix, sizes[source])
            for mix in mixes
            if abs(sum(mix) - 7 * epochs) <= 1
        ]
        assert target == pytest.approx(targets[source])
        assert abs(sampled_words - target) == pytest.approx(
            min(abs(total - target) for total in balanced_totals)
        )


def test_excess_budget_is_redistributed_until_no_target_exceeds_its_cap():
    # Of 1500 words, a would get 750 but is capped at 200. Then b would get 433 but is capped at 400.
    docs = documents(make_sized_documents(a=[100], b=[200], c=[350, 350]))
    plan = plan_mix(docs, assign_cyclic_weights(docs, (3, 1, 2)), 1.5, 2)
    assert set(values(plan, "source", "source_size", "target")) == {
        ("a", 100, 200),
        ("b", 200, 400),
        ("c", 700, 900),
    }


def test_unweighted_sources_are_excluded_even_if_budget_is_not_met():
    docs = documents(make_sized_documents(a=[5, 7], b=[100], c=[100], d=[100]))
    plan = plan_mix(
        docs, weights(("a", 1), ("a", 1), ("b", 0), ("c", None), ("x", 9)), 1, 3
    )
    assert values(plan, "doc_id", "copies") == [(0, 3), (1, 3), (2, 0), (3, 0), (4, 0)]


@pytest.mark.parametrize("block", [4096, 64])
def test_sources_meet_word_and_document_targets_regardless_of_partitioning(
    monkeypatch, block
):
    monkeypatch.setattr(mixing, "BLOCK_DOCUMENTS", block)
    sizes = np.random.default_rng(5).lognormal(4, 1, 2500).astype(int).tolist()
    docs = documents(
        make_sized_documents(a=sizes[:1500], b=sizes[1500:2300], c=sizes[2300:])
    )
    source_weights = weights(("a", 1), ("b", 2), ("c", 2))
    plan = as_dicts(plan_mix(docs, source_weights, 1.0, 2))
    for source in "abc":
        rows = [row for row in plan if row["source"] == source]
        epochs = rows[0]["target"] / rows[0]["source_size"]
        assert abs(sum(row["taken"] for row in rows) - rows[0]["target"]) < 0.002 * sum(
            sizes
        )
        assert abs(sum(row["copies"] for row in rows) - epochs * len(rows)) <= 1
        assert {row["copies"] for row in rows} <= {np.floor(epochs), np.ceil(epochs)}
    assert_same_rows(plan_mix(docs.repartition(5), source_weights, 1.0, 2), plan)


def test_mix_repeats_edge_case_rows_as_planned():
    docs = documents(EDGE_CASE_ROWS)
    source_weights = assign_cyclic_weights(docs, (3, 1, 2))
    plan = as_dicts(plan_mix(docs, source_weights, 1.5, 2))
    mixed = mix_documents(docs, source_weights, 1.5, 2)
    assert sorted(row["size"] for row in plan) == sorted(
        len(split_words(r["text"])) for r in EDGE_CASE_ROWS
    )
    assert mixed.dtypes == docs.dtypes
    expected = [
        (row["doc_id"], row["size"]) for row in plan for _ in range(row["copies"])
    ]
    actual = [(row["doc_id"], len(split_words(row["text"]))) for row in as_dicts(mixed)]
    assert Counter(actual) == Counter(expected)


def test_empty_input():
    docs = documents([])
    assert mix_documents(docs, assign_cyclic_weights(docs, [1])).count() == 0
