"""The words of a portion of texts as flat arrays, for counting and hashing inside a task."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from quoteyard.llm.batches import concat_ranges, sizes_to_offsets

# An odd multiplier with well-mixed bits: 2**64 divided by the golden ratio.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class WordBatch:
    """Texts cut at ASCII white space. A null text has no words.

    ``codes`` holds each word's place in ``vocabulary``, ``owners`` the number of its text, and
    ``counts`` the number of words in each text.
    """

    def __init__(self, texts: pa.Array):
        pieces = pc.ascii_split_whitespace(texts.fill_null(""))
        encoded = pc.dictionary_encode(pieces.flatten())
        codes = encoded.indices.to_numpy()
        is_word = codes != pc.index(encoded.dictionary, "").as_py()
        self.vocabulary = encoded.dictionary
        self.codes = codes[is_word]
        self.owners = pc.list_parent_indices(pieces).to_numpy()[is_word]
        self.counts = np.bincount(self.owners, minlength=len(texts))

    @cached_property
    def hashes(self) -> np.ndarray:
        """64 bits for each entry of the vocabulary, the same in every task."""
        entries = self.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxh3_64_intdigest, entries), np.uint64, len(entries))

    def total(self, per_word: np.ndarray) -> np.ndarray:
        """Sum a whole number or truth value of every word by text."""
        return np.diff(sizes_to_offsets(per_word)[sizes_to_offsets(self.counts)])

    def total_of(self, per_entry: pa.Array) -> np.ndarray:
        """Like ``total``, for a value that was computed on the vocabulary."""
        return self.total(per_entry.to_numpy(zero_copy_only=False)[self.codes])

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """The first word and the 64-bit hash of every run of ``width`` words within a text.

        A text with fewer words, but at least one, is a single window.
        """
        padded_starts = sizes_to_offsets(self.counts + width)
        padded = np.zeros(padded_starts[-1] + width, np.uint64)
        padded[concat_ranges(padded_starts[:-1], self.counts)] = self.hashes[self.codes]
        hashes = padded[:-width].copy()
        for shift in range(1, width):
            hashes *= HASH_MULTIPLIER
            hashes += padded[shift : shift - width]
        per_text = np.maximum(self.counts - width + 1, self.counts > 0)
        firsts = concat_ranges(sizes_to_offsets(self.counts)[:-1], per_text)
        return firsts, hashes[firsts + width * self.owners[firsts]]

    def in_repeated_windows(self, width: int) -> np.ndarray:
        """How many words of each text lie in a window that the text has more than once."""
        firsts, hashes = self.windows(width)
        keys = hashes * HASH_MULTIPLIER + self.owners[firsts].astype(np.uint64)
        kinds = pc.dictionary_encode(pa.array(keys)).indices.to_numpy()
        repeated = firsts[np.bincount(kinds)[kinds] > 1]
        covered = np.zeros(len(self.codes), bool)
        for shift in range(width):
            covered[repeated + shift] = True
        return self.total(covered)


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The number of the text and the hash of every window of ``width`` lower-cased words."""
    words = WordBatch(pc.utf8_lower(texts))
    firsts, hashes = words.windows(width)
    return words.owners[firsts], hashes
