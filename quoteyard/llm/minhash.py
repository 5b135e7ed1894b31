"""Per-task steps of the Jaccard join: MinHash signatures, candidate pruning and set intersection."""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from quoteyard.llm.batches import chunk_slices, concat_ranges, sizes_to_offsets
from quoteyard.llm.words import hash_shingles

# Four 16-bit MinHash values are packed into one bigint, which doubles as the band's bucket key.
_VALUES_PER_BAND = 4
_SIGNATURE_VALUES_PER_STEP = 32
_PAIR_BATCH_SIZE = 200_000
_ELEMENT_BATCH_SIZE = 500_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts are linked if their shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle is ``width`` consecutive words, lower-cased and compared by a 64-bit hash. The false
    negative rate is on the order of ``tolerance`` at the threshold, and far lower above it.
    """

    threshold: float = 0.8
    width: int = 5
    tolerance: float = 1e-7

    def __post_init__(self):
        if not (0 < self.threshold < 1 and 0 < self.tolerance < 1 and self.width > 0):
            raise ValueError(
                "threshold and tolerance lie between 0 and 1, and width is positive"
            )

    @property
    def values(self) -> int:
        """The signature length that keeps the LSH false negative rate within ``tolerance``."""
        n_bands = math.log(self.tolerance) / math.log1p(
            -(self.threshold**_VALUES_PER_BAND)
        )
        return (
            math.ceil(n_bands * _VALUES_PER_BAND / _SIGNATURE_VALUES_PER_STEP)
            * _SIGNATURE_VALUES_PER_STEP
        )

    def links(
        self, intersection_size: np.ndarray | Column, total_size: np.ndarray | Column
    ):
        """Return whether two shingle sets whose sizes sum to ``total_size`` meet the threshold."""
        return intersection_size / (total_size - intersection_size) >= self.threshold

    def least_matches(self, n_compared: int) -> int:
        """Return the minimum matches among ``n_compared`` values for a pair to stay a candidate.

        Under a uniform prior, m matches out of n give the similarity a Beta(m + 1, n - m + 1)
        posterior. Its mass above the threshold equals the probability of at most m successes in
        n + 1 trials, with the threshold as the success probability.
        """
        trials = n_compared + 1
        log_p = math.log(self.threshold)
        log_q = math.log1p(-self.threshold)
        posteriors = accumulate(
            math.exp(math.log(math.comb(trials, m)) + m * log_p + (trials - m) * log_q)
            for m in range(n_compared)
        )
        return sum(posterior < self.tolerance for posterior in posteriors)


def sign(batch: pa.RecordBatch, similarity: SimilarityConfig) -> pa.RecordBatch:
    """Replace each text with its MinHash signature, which is empty if the text has no words."""
    row_indices, hashes = hash_shingles(batch["text"], similarity.width)
    starts = np.flatnonzero(np.diff(row_indices, prepend=-1))
    keys = (hashes >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
    multipliers = np.random.default_rng(0).integers(
        2**32, size=similarity.values, dtype=np.uint32
    )
    min_hashes = np.empty((len(starts), similarity.values), np.uint32)
    for i, multiplier in enumerate(multipliers | np.uint32(1)):
        min_hashes[:, i] = np.minimum.reduceat(keys * multiplier, starts)
    bands = ((min_hashes >> 1) ^ (min_hashes >> 17)).astype(np.uint16).view(np.int64)
    sizes = np.zeros(len(batch), np.int64)
    sizes[row_indices[starts]] = bands.shape[1]
    signatures = pa.ListArray.from_arrays(sizes_to_offsets(sizes), bands.ravel())
    return batch.drop_columns("text").append_column("signature", signatures)


def _get_pair_ranges(
    sides: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and count of the later rows each row pairs with, in tiles sorted by side."""
    tile_sizes = np.diff(bounds)
    tile_ends = np.repeat(bounds[1:], tile_sizes)
    right_starts = tile_ends - np.repeat(
        np.add.reduceat(sides > 0, bounds[:-1], dtype=np.int64), tile_sizes
    )
    starts = np.select(
        [sides == 0, sides < 0], [np.arange(len(sides)) + 1, right_starts], tile_ends
    )
    return starts, tile_ends - starts


def find_candidate_pairs(
    batch: pa.RecordBatch, bounds: np.ndarray, similarity: SimilarityConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs within each tile that pass signature-based pruning.

    A pair that collides in one of the first ``earlier_bands`` bands is handled by that band. If the
    ``crowd`` column is present, pairs within one cluster are known to be linked and are skipped.
    """
    bands = batch["signature"].flatten().to_numpy().reshape(len(batch), -1)
    signature_chunks = bands.view(np.uint16).reshape(
        len(batch), -1, _SIGNATURE_VALUES_PER_STEP
    )
    earlier_bands = batch["earlier_bands"].to_numpy()
    cluster_ids = batch["crowd" if "crowd" in batch.schema.names else "node"].to_numpy()

    def drop_redundant_pairs(
        left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        is_cross_cluster = cluster_ids[left] != cluster_ids[right]
        left = left[is_cross_cluster]
        right = right[is_cross_cluster]
        for band in range(earlier_bands[left].max(initial=0)):
            is_new = (earlier_bands[left] <= band) | (
                bands[left, band] != bands[right, band]
            )
            left, right = left[is_new], right[is_new]
        return left, right

    def prune_by_signature(
        left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        matches = np.zeros(len(left), np.int64)
        for step in range(signature_chunks.shape[1]):
            matches += (
                signature_chunks[left, step] == signature_chunks[right, step]
            ).sum(axis=1)
            is_candidate = matches >= similarity.least_matches(
                (step + 1) * _SIGNATURE_VALUES_PER_STEP
            )
            left = left[is_candidate]
            right = right[is_candidate]
            matches = matches[is_candidate]
        return left, right

    starts, counts = _get_pair_ranges(batch["side"].to_numpy(), bounds)
    candidates = []
    for chunk in chunk_slices(counts, _PAIR_BATCH_SIZE):
        left = np.repeat(np.arange(chunk.start, chunk.stop), counts[chunk])
        candidates.append(
            prune_by_signature(
                *drop_redundant_pairs(left, concat_ranges(starts[chunk], counts[chunk]))
            )
        )
    return tuple(map(np.concatenate, zip(*candidates)))


def build_shingle_sets(
    row_indices: np.ndarray, hashes: np.ndarray, count: int
) -> list[np.ndarray]:
    """Return the distinct shingle hashes of each of ``count`` rows, dictionary-encoded."""
    encoded = pc.dictionary_encode(pa.array(hashes))
    n_distinct = len(encoded.dictionary)
    packed_keys = np.sort(row_indices * n_distinct + encoded.indices.to_numpy())
    row_indices, codes = np.divmod(
        packed_keys[np.diff(packed_keys, prepend=-1) > 0], n_distinct
    )
    offsets = sizes_to_offsets(np.bincount(row_indices, minlength=count))
    return [codes[start:end] for start, end in pairwise(offsets.tolist())]


def compute_intersection_sizes(
    shingle_sets: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the intersection size of each pair of sets from ``build_shingle_sets``.

    Pairs with the same ``left`` index are expected to be adjacent.
    """
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    intersection_sizes = np.empty(len(left), np.int64)
    in_left_set = np.zeros(sizes.sum(), bool)
    for start, end in pairwise([*np.flatnonzero(np.diff(left, prepend=-1)), len(left)]):
        left_set, right_indices = shingle_sets[left[start]], right[start:end]
        in_left_set[left_set] = True
        for chunk in chunk_slices(sizes[right_indices], _ELEMENT_BATCH_SIZE):
            hits = in_left_set[
                np.concatenate([shingle_sets[i] for i in right_indices[chunk].tolist()])
            ]
            intersection_sizes[start:end][chunk] = np.diff(
                sizes_to_offsets(hits)[sizes_to_offsets(sizes[right_indices[chunk]])]
            )
        in_left_set[left_set] = False
    return intersection_sizes
