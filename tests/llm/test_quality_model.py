import math
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from xxhash import xxh3_64_intdigest

from quoteyard.llm.quality_model import (
    ABSTAIN,
    BAD,
    GOOD,
    LabelModel,
    fit_quality_model,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_document_rows, prose
from tests.support import as_dicts, values

# Synthetic text corruptions used to generate low-quality documents.
TEXT_CORRUPTIONS = (
    lambda words: [f"{word}$$$" for word in words],
    lambda words: [f"{word.upper()}!!" for word in words],
    lambda words: [f"{word} |" for word in words if len(word) > 4],
    lambda words: words[:4] + words[4:5] * 70,
)


def corpus(seeds):
    """Build rows where every fifth text is corrupted and ends in a word no heuristic checks for."""
    return make_document_rows(
        (
            prose(n)
            if n % 5
            else " ".join([*TEXT_CORRUPTIONS[n // 5 % 4](prose(n).split()), "jackpot"])
        )
        for n in seeds
    )


@pytest.fixture(scope="module")
def model():
    return fit_quality_model(
        documents(corpus(range(600)) + EDGE_CASE_ROWS), max_examples=400
    )


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(3)
    accuracies = np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    is_good = rng.random((40_000, 1)) < 0.7
    votes = np.where((rng.random((40_000, 5)) < accuracies) == is_good, GOOD, BAD)
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN
    fitted = LabelModel.estimate(*np.unique(votes, axis=0, return_counts=True))
    assert fitted.accuracies == pytest.approx(accuracies, abs=0.015)
    assert fitted.prior == pytest.approx(0.7, abs=0.015)
    majority_vote = votes.mean(axis=1) >= ABSTAIN
    assert ((fitted.posterior(votes) > 0.5) == is_good.T).mean() > (
        majority_vote == is_good.T
    ).mean()


def reference_posterior(votes, prior, right_on_bad, right_on_good):
    def likelihood(accuracies, label):
        cast_votes = [
            (vote, p) for vote, p in zip(votes, accuracies) if vote != ABSTAIN
        ]
        return math.prod(p if vote == label else 1 - p for vote, p in cast_votes)

    joint_good = prior * likelihood(right_on_good, GOOD)
    return joint_good / (joint_good + (1 - prior) * likelihood(right_on_bad, BAD))


def test_label_model_matches_per_document_expectation_maximisation():
    rng = np.random.default_rng(5)
    votes = np.where(
        (rng.random((300, 4)) < 0.85) == (rng.random((300, 1)) < 0.7), GOOD, BAD
    )
    votes[rng.random(votes.shape) < 0.2] = ABSTAIN

    def estimate_accuracy(column, weights, label):
        cast_votes = [
            (vote, weight) for vote, weight in zip(column, weights) if vote != ABSTAIN
        ]
        return (sum(w for vote, w in cast_votes if vote == label) + 2) / (
            sum(w for _, w in cast_votes) + 3
        )

    rows, columns = votes.tolist(), votes.T.tolist()
    p_good = [float(BAD not in row) for row in rows]
    for _ in range(100):
        accuracy_on_bad = [
            estimate_accuracy(column, [1 - p for p in p_good], BAD)
            for column in columns
        ]
        accuracy_on_good, prior = [
            estimate_accuracy(column, p_good, GOOD) for column in columns
        ], (sum(p_good) + 1) / 302
        p_good = [
            reference_posterior(row, prior, accuracy_on_bad, accuracy_on_good)
            for row in rows
        ]
    fitted = LabelModel.estimate(*np.unique(votes, axis=0, return_counts=True))
    assert fitted.posterior(votes) == pytest.approx(p_good, abs=1e-4)


def reference_signals(words, stop_words):
    stop_word_matches = [
        word for word in words if word.rstrip(".,").lower() in stop_words
    ]
    ngrams = [words[i : i + 5] for i in range(len(words) - 4)]
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngrams.count(ngram) > 1
        for k in range(5)
    }
    counts = {
        "plain_words": sum(
            bool(re.fullmatch("[A-Za-z][a-z]*[.!]?", word)) for word in words
        ),
        "symbol_words": sum(bool(re.search("[$|]|!!", word)) for word in words),
        "capital_words": sum(map(str.isupper, words)),
        "stop_words": len(stop_word_matches),
        "commonest_word": max(Counter(words).values()),
        "distinct_words": len(set(words)),
        "echoed_words": sum(a == b for a, b in pairwise(words)),
        "repeated_windows": len(repeated_positions),
    }
    variety = {"stop_word_variety": min(len(set(stop_word_matches)) / 10, 1)}
    return {name: count / len(words) for name, count in counts.items()} | variety


def test_weak_labels_and_scores_match_python_reference(model):
    def apply_labeller(labeller, signal):
        scaled = (signal - labeller.bad) / (labeller.good - labeller.bad)
        return BAD if scaled <= 0 else GOOD if scaled >= 1 else ABSTAIN

    rows = corpus(range(2000, 2040))
    for row, scored in zip(
        rows, as_dicts(model.score(documents(rows)).orderBy("doc_id"))
    ):
        words = row["text"].split()
        signals = reference_signals(words, model.stop_words)
        votes = [
            (
                apply_labeller(labeller, signals[labeller.signal])
                if len(words) >= labeller.min_words
                else ABSTAIN
            )
            for labeller in model.labellers
        ]
        features = {
            word: math.sqrt(n / len(words)) for word, n in Counter(words).items()
        }
        features |= {
            f"{name} {int(10 * signal)}": 1 for name, signal in signals.items()
        }
        feature_indices = [
            xxh3_64_intdigest(name.encode()) % len(model.weights) for name in features
        ]
        log_odds = model.intercept + model.weights[feature_indices] @ list(
            features.values()
        )
        assert scored["weak_label"] == pytest.approx(
            reference_posterior(votes, **vars(model.labels))
        )
        assert scored["score"] == pytest.approx(1 / (1 + math.exp(-log_odds)))


def test_classifies_held_out_documents(model):
    predictions = values(
        model.score(documents(corpus(range(1000, 1400)))), "doc_id", "kept"
    )
    assert np.mean([kept == bool(n % 5) for n, kept in predictions]) >= 0.99


def test_classifier_learns_words_ignored_by_labellers(model):
    texts = [f"{prose(1)} harmless", f"{prose(1)} jackpot"]
    clean, spam = as_dicts(
        model.score(documents(make_document_rows(texts))).orderBy("doc_id")
    )
    assert spam["weak_label"] == clean["weak_label"] and spam["score"] < clean["score"]


def test_scores_edge_case_rows(model):
    scored = values(model.score(documents(EDGE_CASE_ROWS)), "doc_id", "score", "kept")
    assert len(scored) == len(EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score, _ in scored
    )
    assert {(9001, 0, False), (9002, 0, False), (9003, 0, False)} <= set(scored)
    assert [kept for doc_id, _, kept in scored if doc_id in (-7, 9004)] == [True] * 4


@pytest.mark.parametrize("size", [0, 1, 300])
def test_keeps_all_documents_in_clean_corpus(size):
    docs_df = documents(make_document_rows(prose(n, 5 + n) for n in range(size)))
    assert values(fit_quality_model(docs_df).score(docs_df), "kept") == [True] * size
