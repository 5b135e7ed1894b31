"""A weakly supervised quality classifier that needs no manual labels.

1. Overlapping heuristic labellers vote on every document: good, bad or abstain.
2. Expectation-maximisation estimates from their agreement alone how accurate each labeller is on
   good and on bad documents (Dawid and Skene, "Maximum Likelihood Estimation of Observer
   Error-Rates Using the EM Algorithm", 1979). It needs only the count of each vote pattern.
3. A document's soft label is the posterior of its vote pattern. These labels train a logistic
   regression on hashed features, which also learns from words that no heuristic covers.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from quoteyard.llm.batches import map_texts, sizes_to_offsets
from quoteyard.llm.words import WordBatch
from quoteyard.operators.reuse import materialize, staged

# The most common function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the of and to a in is that it was for on are as with be at by this from or an have not
    der die das und ist ein eine nicht mit von den zu im für auf sich des dem
    le la les de des du et un une est en que qui dans pour sur pas au
    el los las y un una es por con para del se no
    """.split())

BAD, ABSTAIN, GOOD = range(3)
# Vote patterns are collected to the driver, so cap their number at 3**12.
_MAX_LABELLERS = 12
_NUM_FEATURES = 2**17
_NUM_BINS = 10
_MAX_EM_STEPS = 10_000
_ROWS_PER_TASK = 4_000


@dataclass(frozen=True)
class Labeller:
    """A labelling function that applies two thresholds to a ``signal``.

    It votes bad at or beyond ``bad`` and good at or beyond ``good``. It abstains between the
    thresholds and on texts with fewer than ``min_words`` words.
    """

    signal: str
    bad: float
    good: float
    min_words: int

    def votes(
        self, signals: Mapping[str, np.ndarray], n_words: np.ndarray
    ) -> np.ndarray:
        scaled_signal = (signals[self.signal] - self.bad) / (self.good - self.bad)
        conditions = [n_words < self.min_words, scaled_signal <= 0, scaled_signal >= 1]
        return np.select(conditions, [ABSTAIN, BAD, GOOD], ABSTAIN)


# One labeller for each signal.
LABELLERS = (
    Labeller("plain_words", bad=0.6, good=0.8, min_words=3),
    Labeller("symbol_words", bad=0.25, good=0.05, min_words=3),
    Labeller("capital_words", bad=0.5, good=0.1, min_words=3),
    Labeller("stop_words", bad=0.03, good=0.1, min_words=30),
    Labeller("stop_word_variety", bad=0.15, good=0.5, min_words=50),
    Labeller("commonest_word", bad=0.3, good=0.15, min_words=20),
    Labeller("distinct_words", bad=0.15, good=0.3, min_words=10),
    Labeller("echoed_words", bad=0.4, good=0.1, min_words=5),
    Labeller("repeated_windows", bad=0.4, good=0.1, min_words=10),
)


class _TextFeatures:
    """Labeller signals and classifier features for a batch of texts."""

    def __init__(self, texts: pa.Array, stop_words: frozenset[str]):
        self.words = words = WordBatch(texts)
        vocab_size = max(len(words.vocabulary), 1)
        terms, self.term_counts = np.unique(
            words.owners * vocab_size + words.codes, return_counts=True
        )
        self.term_owners, self.term_codes = np.divmod(terms, vocab_size)
        self.signals = self._signals(stop_words)

    def _signals(self, stop_words: frozenset[str]) -> dict[str, np.ndarray]:
        """Compute signals in [0, 1]. All but ``stop_word_variety`` are fractions of a text's words."""
        words = self.words
        vocabulary = self.words.vocabulary
        n_texts = len(self.words.counts)
        plain_word_pattern = r"""^["'(]?\pL[\p{Ll}\p{Lo}\pM'-]*["')]?[.,;:!?]?$"""
        symbol_pattern = "[#*$%&|<>]|[!?]{2}"
        normalized = pc.utf8_lower(pc.ascii_rtrim(vocabulary, ".,"))
        is_stop_word = pc.is_in(
            normalized, pa.array(sorted(stop_words), vocabulary.type)
        )
        max_term_counts = np.zeros(n_texts, np.int64)
        np.maximum.at(max_term_counts, self.term_owners, self.term_counts)
        repeats_previous = (np.diff(words.codes, prepend=-1) == 0) & (
            np.diff(words.owners, prepend=-1) == 0
        )
        counts = {
            "plain_words": words.total_of(
                pc.match_substring_regex(vocabulary, plain_word_pattern)
            ),
            "symbol_words": words.total_of(
                pc.match_substring_regex(vocabulary, symbol_pattern)
            ),
            "capital_words": words.total_of(pc.utf8_is_upper(vocabulary)),
            "stop_words": words.total_of(is_stop_word),
            "commonest_word": max_term_counts,
            "distinct_words": np.bincount(self.term_owners, minlength=n_texts),
            "echoed_words": words.total(repeats_previous),
            "repeated_windows": words.in_repeated_windows(5),
        }
        stop_text_indices = self.term_owners[
            is_stop_word.to_numpy(zero_copy_only=False)[self.term_codes]
        ]
        variety = np.minimum(np.bincount(stop_text_indices, minlength=n_texts) / 10, 1)
        fractions = {
            name: count / np.maximum(words.counts, 1) for name, count in counts.items()
        }
        return fractions | {"stop_word_variety": variety}

    def votes(self, labellers: Sequence[Labeller]) -> np.ndarray:
        """Return the vote matrix, with one row per text and one column per labeller."""
        return np.column_stack(
            [labeller.votes(self.signals, self.words.counts) for labeller in labellers]
        )

    def features(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text index, hashed feature index and value of each word and binned signal."""
        text_indices = np.arange(len(self.words.counts))
        row_indices = [self.term_owners]
        hashes = [self.words.hashes[self.term_codes]]
        values = [np.sqrt(self.term_counts / self.words.counts[self.term_owners])]
        for name, signal in self.signals.items():
            bin_hashes = [
                xxh3_64_intdigest(f"{name} {bin_index}".encode())
                for bin_index in range(_NUM_BINS + 1)
            ]
            row_indices.append(text_indices)
            hashes.append(
                np.array(bin_hashes, np.uint64)[(signal * _NUM_BINS).astype(int)]
            )
            values.append(np.ones(len(text_indices)))
        feature_indices = (np.concatenate(hashes) % np.uint64(_NUM_FEATURES)).astype(
            np.int64
        )
        return np.concatenate(row_indices), feature_indices, np.concatenate(values)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


@dataclass(frozen=True, eq=False)
class LabelModel:
    """The prior probability of a good document, and each labeller's accuracy on each class.

    Abstentions carry no evidence; otherwise short texts would form a class of their own.
    """

    prior: float
    right_on_bad: np.ndarray
    right_on_good: np.ndarray

    @classmethod
    def estimate(cls, votes: np.ndarray, counts: np.ndarray) -> LabelModel:
        """Fit the model to the vote patterns in ``votes`` and their ``counts``.

        EM is initialised by labelling a document bad if any labeller votes bad, which also
        determines which of the two latent classes is the good one.
        """

        def estimate_accuracy(weights: np.ndarray, true_label: int) -> np.ndarray:
            # Three pseudo-counts keep a labeller better than chance when a class is absent.
            return (weights @ (votes == true_label) + 2) / (
                weights @ (votes != ABSTAIN) + 3
            )

        p_good = (votes != BAD).all(axis=1).astype(float)
        for _ in range(_MAX_EM_STEPS):
            model = cls(
                prior=(counts @ p_good + 1) / (counts.sum() + 2),
                right_on_bad=estimate_accuracy(counts * (1 - p_good), BAD),
                right_on_good=estimate_accuracy(counts * p_good, GOOD),
            )
            prev_p_good = p_good
            p_good = model.posterior(votes)
            if counts @ np.abs(p_good - prev_p_good) <= 1e-7 * counts.sum():
                return model
        raise RuntimeError(
            f"the label model has not converged in {_MAX_EM_STEPS} steps"
        )

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability that the document is good for each row of ``votes``."""
        good_evidence = (votes == GOOD) @ np.log(
            self.right_on_good / (1 - self.right_on_bad)
        )
        bad_evidence = (votes == BAD) @ np.log(
            self.right_on_bad / (1 - self.right_on_good)
        )
        return _sigmoid(
            math.log(self.prior / (1 - self.prior)) + good_evidence - bad_evidence
        )

    @property
    def accuracies(self) -> np.ndarray:
        """The accuracy of each labeller when it does not abstain."""
        return self.prior * self.right_on_good + (1 - self.prior) * self.right_on_bad


@dataclass(frozen=True, eq=False)
class QualityModel:
    """A fitted classifier whose size is independent of the corpus."""

    labellers: Sequence[Labeller]
    stop_words: frozenset[str]
    labels: LabelModel
    weights: np.ndarray
    intercept: float

    def _score(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = _TextFeatures(batch["text"], self.stop_words)
        row_indices, feature_indices, values = texts.features()
        scores = _sigmoid(
            np.bincount(row_indices, values * self.weights[feature_indices])
            + self.intercept
        )
        has_words = texts.words.counts > 0
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "weak_label": self.labels.posterior(texts.votes(self.labellers))
                * has_words,
                "score": scores * has_words,
            }
        )

    def score(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return ``doc_id``, ``weak_label``, ``score`` and ``kept`` for each row of ``docs``.

        ``weak_label`` is the label model's posterior and ``score`` the classifier's probability
        that the document is good. ``kept`` is true if ``score`` is at least ``threshold``. Null,
        empty or blank texts get 0 for both values, and long texts are not truncated. Ids are passed
        through, duplicate rows get identical results, other columns are ignored, and empty input
        returns an empty DataFrame.
        """
        rows = docs.select(F.col("doc_id").cast("bigint"), "text")
        scored = map_texts(
            rows, self._score, "doc_id bigint, weak_label double, score double"
        )
        return scored.withColumn("kept", F.col("score") >= threshold)


def _compute_votes(
    batch: pa.RecordBatch, labellers: Sequence[Labeller], stop_words: frozenset[str]
) -> pa.RecordBatch:
    """Encode the votes on each non-blank text as a single base-3 integer."""
    texts = _TextFeatures(batch["text"], stop_words)
    patterns = texts.votes(labellers) @ 3 ** np.arange(len(labellers))
    vote_batch = pa.record_batch({"draw": batch["draw"], "pattern": patterns})
    return vote_batch.filter(texts.words.counts > 0)


def _build_training_examples(
    batch: pa.RecordBatch,
    labellers: Sequence[Labeller],
    stop_words: frozenset[str],
    labels: LabelModel,
) -> pa.RecordBatch:
    """Build the sparse feature vector and soft label of each non-blank text."""
    texts = _TextFeatures(batch["text"], stop_words)
    row_indices, feature_indices, values = texts.features()
    flat_indices, inverse = np.unique(
        row_indices * _NUM_FEATURES + feature_indices, return_inverse=True
    )
    offsets = sizes_to_offsets(np.bincount(flat_indices // _NUM_FEATURES))
    vector_fields = [
        np.zeros(len(batch), np.int8),
        np.full(len(batch), _NUM_FEATURES, np.int32),
        pa.ListArray.from_arrays(
            offsets, (flat_indices % _NUM_FEATURES).astype(np.int32)
        ),
        pa.ListArray.from_arrays(offsets, np.bincount(inverse, values)),
    ]
    vectors = pa.StructArray.from_arrays(vector_fields, VectorUDT.sqlType().names)
    examples = {
        "features": vectors.cast(to_arrow_type(VectorUDT.sqlType())),
        "good": labels.posterior(texts.votes(labellers)),
    }
    return pa.record_batch(examples).filter(texts.words.counts > 0)


def _fit_logistic_regression(examples: DataFrame) -> tuple[np.ndarray, float]:
    """Fit a logistic regression to soft labels, using one weighted row per example and class."""
    p_good = 0.001 + 0.998 * F.col("good")
    weighted_labels = F.posexplode(F.array(1 - p_good, p_good)).alias("label", "weight")
    regression = LogisticRegression(
        weightCol="weight", regParam=1e-4, standardization=False, tol=1e-4
    )
    model = regression.fit(materialize(examples).select("features", weighted_labels))
    return model.coefficients.toArray(), model.intercept


def fit_quality_model(
    docs: DataFrame,
    labellers: Sequence[Labeller] = LABELLERS,
    stop_words: frozenset[str] = STOP_WORDS,
    max_examples: int = 20_000,
) -> QualityModel:
    """Fit the label model on all non-blank texts, then train the classifier on its soft labels.

    The classifier is trained on at most ``max_examples`` distinct texts, sampled by hash. With no
    training texts it predicts 0.5. Pass ``stop_words`` for languages not covered by ``STOP_WORDS``.
    """
    if not 0 < len(labellers) <= _MAX_LABELLERS:
        raise ValueError(f"give between 1 and {_MAX_LABELLERS} labellers")
    labeller_kwargs = {"labellers": labellers, "stop_words": stop_words}
    texts = docs.select(F.xxhash64("text").alias("draw"), "text")
    votes_df = map_texts(
        texts, partial(_compute_votes, **labeller_kwargs), "draw bigint, pattern bigint"
    )
    with staged(votes_df) as staged_votes:
        pattern_counts = staged_votes.groupBy("pattern").count().toArrow()
        sampled_hashes = (
            staged_votes.select("draw").distinct().orderBy("draw").limit(max_examples)
        )
        max_hash, sample_size = sampled_hashes.agg(F.max("draw"), F.count("*")).first()
    votes = (
        pattern_counts["pattern"].to_numpy()[:, None]
        // 3 ** np.arange(len(labellers))
        % 3
    )
    labels = LabelModel.estimate(votes, pattern_counts["count"].to_numpy())
    if not sample_size:
        return QualityModel(labellers, stop_words, labels, np.zeros(_NUM_FEATURES), 0.0)

    sample = texts.where(F.col("draw") <= max_hash).dropDuplicates(["draw"])
    examples = map_texts(
        sample.repartition(math.ceil(sample_size / _ROWS_PER_TASK)),
        partial(_build_training_examples, labels=labels, **labeller_kwargs),
        StructType().add("features", VectorUDT()).add("good", "double"),
    )
    return QualityModel(
        labellers, stop_words, labels, *_fit_logistic_regression(examples)
    )
