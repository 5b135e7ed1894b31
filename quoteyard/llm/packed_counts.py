"""Aggregate counts for many mostly rare phrases without shuffling one row per phrase.

Each task pre-aggregates its counts and emits one packed row per key range and language. Keys are
sorted and delta-encoded as varints, at about one byte each. Only keys whose total reaches the
minimum count are unpacked into rows again. All counts are exact.

Counts are ``(key, lang, phrase, count)`` rows. Those with a null language and phrase are identified
by key alone.
"""

from __future__ import annotations

from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quoteyard.llm.batches import Batches, find_group_bounds, sizes_to_offsets

COUNTS_SCHEMA = "key bigint, lang string, phrase string, count bigint"
PACKED_SCHEMA = (
    "first_key bigint, lang string, steps binary, counts binary, phrases string"
)
RANGE_COLUMNS = ["first_key", "lang"]
_KEYS_PER_RANGE = 2**18
_PHRASE_COLUMNS = ["key", "lang", "phrase"]
_COUNTS_ARROW_SCHEMA = pa.schema(
    {"key": "int64", "lang": "string", "phrase": "string", "count": "int64"}
)


def build_phrase_counts(
    keys: np.ndarray, langs: pa.Array, texts: pa.Array, counts: np.ndarray
) -> pa.Table:
    """Build a counts table for phrases identified by their text, which must not contain newlines."""
    return pa.table([keys, langs, texts, counts], schema=_COUNTS_ARROW_SCHEMA)


def build_key_counts(keys: np.ndarray, counts: np.ndarray) -> pa.Table:
    """Build a counts table for phrases identified by key alone."""
    nulls = pa.nulls(len(keys), pa.string())
    return build_phrase_counts(keys, nulls, nulls, counts)


def _encode_varints(numbers: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Varint-encode ``numbers`` into one binary value per pair of consecutive bounds.

    Each byte holds seven data bits and a continuation bit.
    """
    sizes = np.ones(len(numbers), np.int8)
    for bits in range(7, int(numbers.max()).bit_length(), 7):
        sizes += numbers >= 1 << bits
    offsets = sizes_to_offsets(sizes)
    data = np.empty(offsets[-1], np.uint8)
    positions = offsets[:-1]
    while len(numbers):
        has_more = numbers > 127
        data[positions] = numbers.astype(np.uint8) | has_more.view(np.uint8) << 7
        positions = positions[has_more] + 1
        numbers = numbers[has_more] >> 7
    buffers = [None, pa.py_buffer(offsets[bounds].astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def _decode_varints(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``_encode_varints``, returning the original numbers and bounds."""
    data = np.frombuffer(b"".join(values.to_pylist()), np.uint8)
    positions = np.flatnonzero(data < 128)
    bounds = np.searchsorted(
        positions, sizes_to_offsets(pc.binary_length(values).to_numpy())
    )
    numbers = data[positions].astype(np.int64)
    pending = np.arange(len(positions))
    while (has_more := data[positions - 1] > 127).any():
        positions = positions[has_more] - 1
        pending = pending[has_more]
        numbers[pending] = numbers[pending] << 7 | data[positions] & 127
    return numbers, bounds


def _delta_encode(keys: np.ndarray, bounds: np.ndarray) -> pa.Array:
    deltas = np.diff(keys, prepend=0)
    deltas[bounds[:-1]] = keys[bounds[:-1]] % _KEYS_PER_RANGE
    return _encode_varints(deltas, bounds)


def _decode_key_offsets(batch: pa.RecordBatch) -> np.ndarray:
    """Decode the keys of packed rows as offsets from the start of their range."""
    deltas, bounds = _decode_varints(batch["steps"])
    prefix_sums = sizes_to_offsets(deltas)
    return prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds))


def _sum_counts(counts: pa.Table) -> pa.Table:
    sums = counts.group_by(_PHRASE_COLUMNS, use_threads=False).aggregate(
        [("count", "sum")]
    )
    return sums.select([*_PHRASE_COLUMNS, "count_sum"]).rename_columns(
        _COUNTS_ARROW_SCHEMA.names
    )


def _pack_phrase_counts(counts: pa.Table) -> pa.RecordBatch:
    counts = _sum_counts(counts).sort_by([("lang", "ascending"), ("key", "ascending")])
    keys, langs, texts, sums = (column.combine_chunks() for column in counts.columns)
    ranges = pa.record_batch([keys.to_numpy() & -_KEYS_PER_RANGE, langs], RANGE_COLUMNS)
    bounds = find_group_bounds(ranges, RANGE_COLUMNS)
    return (
        ranges.take(bounds[:-1])
        .append_column("steps", _delta_encode(keys.to_numpy(), bounds))
        .append_column("counts", _encode_varints(sums.to_numpy(), bounds))
        .append_column(
            "phrases", pc.binary_join(pa.ListArray.from_arrays(bounds, texts), "\n")
        )
    )


def _pack_key_counts(keys: np.ndarray) -> pa.RecordBatch:
    """Pack keys without counts. Nearly all occur once, so repeats are stored as zero deltas."""
    keys.sort()
    range_starts = keys & -_KEYS_PER_RANGE
    bounds = np.concatenate(
        [[0], np.flatnonzero(range_starts[1:] != range_starts[:-1]) + 1, [len(keys)]]
    )
    nulls = pa.nulls(len(bounds) - 1, pa.string())
    columns = [
        range_starts[bounds[:-1]],
        nulls,
        _delta_encode(keys, bounds),
        nulls.cast("binary"),
        nulls,
    ]
    return pa.record_batch(columns, [*RANGE_COLUMNS, "steps", "counts", "phrases"])


class CountBuffer:
    """Buffer for the counts that a task has not yet emitted."""

    def __init__(self):
        self._named = [_COUNTS_ARROW_SCHEMA.empty_table()]
        self._unnamed = []
        self._size = 0

    def __len__(self) -> int:
        return self._size

    def add_named(self, counts: pa.Table) -> None:
        self._named.append(counts)
        self._size += len(counts)

    def add_unnamed(self, keys: np.ndarray, counts: np.ndarray) -> None:
        self._unnamed.append(np.repeat(keys, counts))
        self._size += len(self._unnamed[-1])

    def packed(self) -> Batches:
        """Yield batches with one ``PACKED_SCHEMA`` row per non-empty ``RANGE_COLUMNS`` group."""
        if any(map(len, self._named)):
            yield _pack_phrase_counts(pa.concat_tables(self._named))
        if any(map(len, self._unnamed)):
            yield _pack_key_counts(np.concatenate(self._unnamed))


def _get_frequent_phrases(
    first_key: int, lang: str, batches: Batches, least: int
) -> pa.Table:
    sums = _COUNTS_ARROW_SCHEMA.empty_table()
    for batch in batches:
        texts, (counts, _) = pc.split_pattern(batch["phrases"], "\n"), _decode_varints(
            batch["counts"]
        )
        langs = pa.repeat(lang, len(counts))
        unpacked = build_phrase_counts(
            first_key + _decode_key_offsets(batch), langs, texts.flatten(), counts
        )
        sums = _sum_counts(pa.concat_tables([sums, unpacked]))
    return sums.filter(pc.greater_equal(sums["count"], least))


def _get_frequent_keys(first_key: int, batches: Batches, least: int) -> pa.Table:
    sums = sum(
        np.bincount(_decode_key_offsets(batch), minlength=_KEYS_PER_RANGE)
        for batch in batches
    )
    frequent_offsets = np.flatnonzero(sums >= least)
    return build_key_counts(first_key + frequent_offsets, sums[frequent_offsets])


def frequent_counts(packed: Batches, least: int) -> Batches:
    """Sum packed rows sorted by ``RANGE_COLUMNS`` and yield the totals of ``least`` or more.

    Only one range's running totals are held in memory, however many tasks emitted a row for it.
    """
    slices = (
        batch[start:end]
        for batch in packed
        for start, end in pairwise(find_group_bounds(batch, RANGE_COLUMNS))
    )
    by_range = groupby(
        slices, lambda batch: [batch[name][0].as_py() for name in RANGE_COLUMNS]
    )
    for (first_key, lang), range_batches in by_range:
        if lang is None:
            yield from _get_frequent_keys(first_key, range_batches, least).to_batches()
        else:
            yield from _get_frequent_phrases(
                first_key, lang, range_batches, least
            ).to_batches()
