"""Single-pass counting of the phrases whose subphrases are in a given set.

The subphrases of a phrase are the two obtained by dropping its first or last word. A phrase set
grows with the corpus, so tasks receive a bounded-size Bloom filter instead. A false positive passes
in every task and is counted like any other phrase, so the filter affects only the number of rows
shuffled, never a count.
"""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from quoteyard.llm.batches import (
    TEXT_BATCH_BYTES,
    Batches,
    map_batches,
    map_texts,
    rebatch_by_text_size,
)
from quoteyard.llm.packed_counts import (
    COUNTS_SCHEMA,
    PACKED_SCHEMA,
    RANGE_COLUMNS,
    CountBuffer,
    build_phrase_counts,
    frequent_counts,
)
from quoteyard.llm.words import HASH_MULTIPLIER, WordBatch

# Maximum number of 64-bit cells per filter: 32 MB, enough for about 30 million phrases.
FILTER_CELLS = 2**22
# A phrase's bit positions come from the middle bits of a product that fits in 63 bits.
_MODULUS = 2**31 - 1
_FACTOR = 2_654_435_761
_BIT_SHIFTS = (14, 20, 26, 32)
_COUNT_BATCH_BYTES = 4 * TEXT_BATCH_BYTES
_FLUSH_THRESHOLD = 4_000_000

_SEGMENT_DELIMITERS = ".,;:!?\n\x0b\x0c\r"
_NORMALIZATION_TABLE = bytes.maketrans(
    f"{string.ascii_uppercase}\t{_SEGMENT_DELIMITERS}".encode(),
    f"{string.ascii_lowercase} ".encode() + b"\n" * len(_SEGMENT_DELIMITERS),
)


class PhraseBloomFilter:
    """A blocked Bloom filter over phrase ``key`` values. All bits of a phrase are in one cell."""

    def __init__(self):
        self._cells = np.zeros(FILTER_CELLS, np.uint64)

    def __bool__(self) -> bool:
        return bool(self._cells.any())

    def __ior__(self, other: PhraseBloomFilter) -> PhraseBloomFilter:
        self._cells |= other._cells
        return self

    @classmethod
    def of(cls, phrases: DataFrame) -> PhraseBloomFilter:
        """Build a filter on the executors, so the driver collects at most one row per cell."""
        hash_sql = f"(key % {_MODULUS} * {_FACTOR})"
        mask_sql = " | ".join(
            f"shiftleft(1L, int(({hash_sql} >> {shift}) & 63))" for shift in _BIT_SHIFTS
        )
        cell = (F.col("key") % FILTER_CELLS).alias("cell")
        cell_masks = (
            phrases.groupBy(cell)
            .agg(F.bit_or(F.expr(mask_sql)).alias("bits"))
            .toArrow()
        )
        bloom_filter = cls()
        bloom_filter._cells[cell_masks["cell"].to_numpy()] = (
            cell_masks["bits"].to_numpy().view(np.uint64)
        )
        return bloom_filter

    @contextmanager
    def lent(self, spark: SparkSession) -> Iterator[Broadcast]:
        """Broadcast the filter for a ``with`` block, shrinking it until it is about half full."""
        size = min(
            2 ** (3 * int(np.count_nonzero(self._cells)) // 2).bit_length(),
            FILTER_CELLS,
        )
        broadcast = spark.sparkContext.broadcast(
            np.bitwise_or.reduce(self._cells.reshape(-1, size))
        )
        try:
            yield broadcast
        finally:
            broadcast.destroy()


class _NGrams(NamedTuple):
    """N-grams of ``size`` words: each one's start offset and phrase index, and the phrase keys."""

    size: int
    starts: np.ndarray
    kinds: np.ndarray
    keys: np.ndarray

    def kinds_in(self, phrases: Broadcast) -> np.ndarray:
        masks = np.zeros(len(self.keys), np.uint64)
        hashes = self.keys % _MODULUS * _FACTOR
        for shift in _BIT_SHIFTS:
            masks |= np.uint64(1) << ((hashes >> shift) & 63)
        cells = self.keys.view(np.int64) & (len(phrases.value) - 1)
        return phrases.value[cells] & masks == masks


def _extend_hashes(hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    mixed = (hashes + word_hashes) * HASH_MULTIPLIER
    return mixed ^ (mixed >> 32)


class _TextSegments:
    """A batch of ``(lang, text)`` rows, lower-cased and split on punctuation and line breaks."""

    def __init__(self, batch: pa.RecordBatch):
        texts = batch["text"]
        *layout_buffers, data = texts.buffers()
        data = pa.py_buffer(bytes(data or b"").translate(_NORMALIZATION_TABLE))
        texts = pa.Array.from_buffers(
            texts.type, len(texts), [*layout_buffers, data], -1, texts.offset
        )
        segments = pc.split_pattern(texts, "\n")
        self.texts = segments.flatten()
        self.langs = batch["lang"].take(pc.list_parent_indices(segments))
        self.words = WordBatch(self.texts)

    def windows(
        self, max_size: int, subphrase_filter: Broadcast, key_bits: int
    ) -> Iterator[_NGrams]:
        """Yield, by length, the n-grams whose subphrases were yielded and pass ``subphrase_filter``.

        Every unigram is included, as is the empty phrase preceding it.
        """
        words = self.words
        vocab_size = max(len(self.words.vocabulary), 1)
        langs = pc.dictionary_encode(self.langs)
        lang_names = langs.dictionary.to_pylist()
        hashes = np.array(
            [xxh3_64_intdigest(name.encode(), seed=1) for name in lang_names], np.uint64
        )
        starts = np.arange(len(words.codes))
        phrase_ids = langs.indices.to_numpy()[words.owners]
        yield _NGrams(0, starts, phrase_ids, hashes >> (64 - key_bits))
        for size in range(1, max_size + 1):
            pairs = (
                phrase_ids.astype(np.int64) * vocab_size
                + words.codes[starts + size - 1]
            )
            encoded = pc.dictionary_encode(pa.array(pairs))
            prefix_ids, last_word_codes = np.divmod(
                encoded.dictionary.to_numpy(), vocab_size
            )
            hashes = _extend_hashes(hashes[prefix_ids], words.hashes[last_word_codes])
            level = _NGrams(
                size, starts, encoded.indices.to_numpy(), hashes >> (64 - key_bits)
            )
            yield level
            in_filter = level.kinds_in(subphrase_filter)[level.kinds]
            is_adjacent = (np.diff(starts) == 1) & (np.diff(words.owners[starts]) == 0)
            extendable = np.flatnonzero(is_adjacent & in_filter[:-1] & in_filter[1:])
            starts = starts[extendable]
            phrase_ids = level.kinds[extendable]

    def note(
        self, buffer: CountBuffer, level: _NGrams, named: np.ndarray, others: bool
    ) -> None:
        """Count the ``named`` distinct phrases by text and, if ``others`` is set, the rest by key."""
        words = self.words
        counts = np.bincount(level.kinds, minlength=len(level.keys))
        keys = level.keys.view(np.int64)
        if others:
            buffer.add_unnamed(keys[~named], counts[~named])
        if not (named := named & (counts > 0)).any():
            return
        example_starts = np.empty(len(counts), np.int64)
        example_starts[level.kinds] = level.starts
        positions = (example_starts[named, None] + np.arange(level.size)).ravel()
        offsets = level.size * np.arange(named.sum() + 1)
        word_lists = pa.ListArray.from_arrays(
            offsets, words.vocabulary.take(words.codes[positions])
        )
        phrases = pc.binary_join(word_lists, pa.scalar(" ", words.vocabulary.type))
        langs = self.langs.take(words.owners[example_starts[named]])
        buffer.add_named(
            build_phrase_counts(keys[named], langs, phrases, counts[named])
        )


class PhraseScanner(NamedTuple):
    """Scans ``(lang, text)`` rows, keying each phrase by a hash of ``key_bits`` bits.

    Counting returns ``(key, lang, phrase, count)`` for phrases that occur ``least`` times or more.
    """

    key_bits: int
    least: int

    def count(
        self,
        texts: DataFrame,
        sizes: range,
        subphrase_filter: Broadcast,
        named: Broadcast | None = None,
        others: bool = True,
    ) -> DataFrame:
        """Count the phrases of ``sizes`` words whose subphrases pass ``subphrase_filter``.

        Most phrases are rare, so only those in ``named`` carry their language and text. If
        ``others`` is set, the rest are counted by key alone, which can overcount but not undercount.
        """

        def accumulate(segments: _TextSegments, buffer: CountBuffer) -> None:
            for level in segments.windows(sizes[-1], subphrase_filter, self.key_bits):
                if level.size in sizes:
                    is_named = (
                        level.kinds_in(named)
                        if named
                        else np.zeros(len(level.keys), bool)
                    )
                    segments.note(buffer, level, is_named, others)

        return _count_frequent_phrases(texts, accumulate, self.least)

    def count_extensions(
        self,
        texts: DataFrame,
        sizes: range,
        subphrase_filter: Broadcast,
        seed_filter: Broadcast,
    ) -> DataFrame:
        """Like ``count``, but by text and only for phrases with a subphrase in ``seed_filter``."""

        def accumulate(segments: _TextSegments, buffer: CountBuffer) -> None:
            is_seed_start = np.zeros(len(segments.words.codes) + 1, bool)
            for level in segments.windows(sizes[-1], subphrase_filter, self.key_bits):
                if level.size in sizes:
                    is_extension = np.zeros(len(level.keys), bool)
                    is_extension[level.kinds] = (
                        is_seed_start[level.starts] | is_seed_start[level.starts + 1]
                    )
                    segments.note(buffer, level, is_extension, others=False)
                is_seed_start[level.starts] = level.kinds_in(seed_filter)[level.kinds]

        return _count_frequent_phrases(texts, accumulate, self.least)

    def pieces_holding(
        self,
        texts: DataFrame,
        max_size: int,
        subphrase_filter: Broadcast,
        target_filter: Broadcast,
    ) -> DataFrame:
        """Return the ``(lang, text)`` segments that contain a phrase in ``target_filter``.

        Only phrases whose subphrases pass ``subphrase_filter`` are considered.
        """

        def filter_segments(batch: pa.RecordBatch) -> pa.RecordBatch:
            segments = _TextSegments(batch)
            has_match = np.zeros(len(segments.texts), bool)
            for level in segments.windows(max_size, subphrase_filter, self.key_bits):
                has_match[
                    segments.words.owners[
                        level.starts[level.kinds_in(target_filter)[level.kinds]]
                    ]
                ] = True
            return pa.record_batch(
                {"lang": segments.langs, "text": segments.texts}
            ).filter(has_match)

        return map_texts(texts, filter_segments, "lang string, text string")


def _count_frequent_phrases(
    texts: DataFrame,
    accumulate: Callable[[_TextSegments, CountBuffer], None],
    least: int,
) -> DataFrame:
    """Count phrases, pre-aggregating in each task so a common phrase does not become a hot key."""

    def count_partition(batches: Batches) -> Batches:
        buffer = CountBuffer()
        for batch in rebatch_by_text_size(batches, _COUNT_BATCH_BYTES):
            accumulate(_TextSegments(batch), buffer)
            if len(buffer) >= _FLUSH_THRESHOLD:
                yield from buffer.packed()
                buffer = CountBuffer()
        yield from buffer.packed()

    packed = (
        map_batches(texts, count_partition, PACKED_SCHEMA)
        .repartition(*RANGE_COLUMNS)
        .sortWithinPartitions(*RANGE_COLUMNS)
    )
    return map_batches(packed, partial(frequent_counts, least=least), COUNTS_SCHEMA)
