"""Pack documents into fixed-length training sequences, ordered by document id.

A sequence may end at a document boundary or, for a penalty, at a sentence boundary. Dynamic
programming chooses the cuts that minimise padding plus penalties. The best cut before a position
is a sliding-window minimum, which a monotonic queue provides in amortised constant time.

Texts are shuffled once, into shards. Each shard is tokenized and packed in batches of about a
million tokens, and the cuts are optimal within a batch.
"""

from __future__ import annotations

from collections import deque
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteyard.llm.batches import (
    Batches,
    concat_ranges,
    map_batches,
    rebatch_by_text_size,
)
from quoteyard.llm.shards import shard_by_doc_id
from quoteyard.llm.tokenization import (
    TOKEN_ID_DTYPE,
    RUN_BYTES,
    TokenBatch,
    Vocabulary,
    to_binary_slices,
    encoder_for,
)

_PIECES_SCHEMA = (
    "doc_id bigint, repeat int, start bigint, length bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint, ids binary"
)


@dataclass(frozen=True)
class PackingConfig:
    """Settings for packing sequences of at most ``length`` tokens.

    Penalties are measured in padding tokens. A cut between two sentences of a document costs
    ``sentence_penalty``. A sentence longer than a quarter of ``length`` may also be split, which
    costs ``forced_penalty``.
    """

    length: int = 4096
    sentence_penalty: int = 32
    forced_penalty: int = 256
    shard_bytes: int = 16 * 1024 * 1024

    def __post_init__(self):
        if self.length < 1 or min(self.sentence_penalty, self.forced_penalty) < 0:
            raise ValueError("length is positive and penalties are not negative")


def find_candidate_cuts(
    tokens: TokenBatch, packing: PackingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the allowed cut positions, ascending from 0, and their penalties."""
    penalties = np.full(len(tokens.ids) + 1, -1, np.int32)
    penalties[tokens.sentence_ends] = packing.sentence_penalty
    penalties[tokens.bounds] = 0
    boundaries = np.flatnonzero(penalties >= 0)
    lengths = np.diff(boundaries)
    stride = max(packing.length // 128, 1)
    n_forced = np.where(lengths > packing.length // 4, (lengths - 1) // stride, 0)
    forced_cuts = np.repeat(boundaries[:-1], n_forced) + stride * concat_ranges(
        np.ones_like(n_forced), n_forced
    )
    penalties[forced_cuts] = packing.forced_penalty
    positions = np.flatnonzero(penalties >= 0)
    return positions, penalties[positions]


def find_optimal_cuts(
    positions: list[int], penalties: list[int], length: int
) -> list[int]:
    """Return the cuts that minimise padding plus penalties, including the first and last position.

    Total padding is ``length`` per sequence minus the token count, which is constant. Each sequence
    therefore costs ``length`` plus the penalty at its end, and its best start is the lowest-cost
    position in the window.
    """
    predecessors = [0] * len(positions)
    min_queue = deque([(0, 0)])
    for end in range(1, len(positions)):
        while positions[min_queue[0][1]] < positions[end] - length:
            min_queue.popleft()
        cost, predecessors[end] = min_queue[0]
        cost += length + penalties[end]
        while min_queue and min_queue[-1][0] >= cost:
            min_queue.pop()
        min_queue.append((cost, end))

    cut_indices = [len(positions) - 1]
    while cut_indices[-1]:
        cut_indices.append(predecessors[cut_indices[-1]])
    return [positions[idx] for idx in reversed(cut_indices)]


def _pack_shard(
    batches: Batches, vocabulary: Vocabulary, packing: PackingConfig
) -> Batches:
    n_sequences = 0
    for batch in rebatch_by_text_size(batches, RUN_BYTES):
        tokens = encoder_for(vocabulary).encode(batch["text"])
        positions, penalties = find_candidate_cuts(tokens, packing)
        cuts = np.array(
            find_optimal_cuts(positions.tolist(), penalties.tolist(), packing.length)
        )
        piece_bounds = np.union1d(cuts, tokens.bounds)
        starts = piece_bounds[:-1]
        doc_indices = np.searchsorted(tokens.bounds, starts, side="right") - 1
        sequence_indices = np.searchsorted(cuts, starts, side="right") - 1
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "repeat": batch["repeat"].take(doc_indices),
                "start": starts - tokens.bounds[doc_indices],
                "length": np.diff(piece_bounds),
                "doc_tokens": np.diff(tokens.bounds)[doc_indices],
                "sequence_id": (batch["shard"][0].as_py() << 32)
                + n_sequences
                + sequence_indices,
                "offset": starts - cuts[sequence_indices],
                "ids": to_binary_slices(tokens.ids, piece_bounds),
            }
        )
        n_sequences += len(cuts) - 1


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize and pack ``docs``, returning one row per piece of a document in a sequence.

    ``ids`` holds the piece's ``length`` token ids as little-endian unsigned 32-bit integers. The
    piece begins at ``start`` within the ``doc_tokens`` tokens of document ``doc_id``, and at
    ``offset`` within sequence ``sequence_id``. Sequence ids increase in packing order but are not
    consecutive. The output is deterministic for the same rows.

    Null or empty text is encoded as just the end-of-document token. Null ids sort last, and rows
    with the same id are ordered by text hash. Rows with the same id and text are numbered from 0 in
    ``repeat``, and the duplicates go at the end of their shard so that a model does not see a text
    next to its own copy. Long texts span as many sequences as needed. Other columns are ignored,
    and empty input produces empty output.
    """
    repeat_index = (
        F.row_number().over(Window.partitionBy("key", "shard").orderBy("key")) - 1
    )
    sharded = shard_by_doc_id(docs, packing.shard_bytes).withColumn(
        "repeat", repeat_index
    )
    sharded = sharded.sortWithinPartitions("repeat", "key").drop("key")
    return map_batches(
        sharded,
        partial(_pack_shard, vocabulary=vocabulary, packing=packing),
        _PIECES_SCHEMA,
    )


def build_padded_sequences(
    pieces: DataFrame, pad_id: int, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Concatenate pieces into ``(sequence_id, n_tokens, piece_offsets, ids)`` rows.

    ``ids`` is padded to the full length unless ``n_tokens`` is a power of two. Expects the output
    of ``pack_documents``, with no nulls in the columns used and unique ``(sequence_id, offset)``
    pairs. Other columns are ignored, and empty input produces empty output.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        F.sort_array(F.collect_list(F.struct("offset", "ids"))).alias("pieces"),
    )
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    padded_length = F.when(F.bit_count("n_tokens") == 1, F.col("n_tokens")).otherwise(
        packing.length
    )
    pad_bytes = F.lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        F.col("pieces.offset").alias("piece_offsets"),
        F.rpad(
            ids, (padded_length * TOKEN_ID_DTYPE.itemsize).cast("int"), pad_bytes
        ).alias("ids"),
    )
