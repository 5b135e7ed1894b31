"""Deterministically range-partition documents by id into shards of roughly equal byte size.

``repartitionByRange`` balances rows rather than bytes, and its boundaries vary between runs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteyard.llm.batches import chunk_slices
from quoteyard.llm.expressions import text_or_empty
from quoteyard.operators.reuse import staged

# Cap the shard count to keep the boundary list bounded. Past this limit, shards get larger instead.
MAX_SHARDS = 2**16
_MAX_SAMPLES = 2**20
_SAMPLES_PER_SHARD = 256


def _sort_key() -> Column:
    """Build a string key that sorts by id (nulls last), then by a hash of the text."""
    unsigned_id = F.col("doc_id").bitwiseXOR(F.lit(-(2**63)))
    id_prefix = F.coalesce(F.lpad(F.hex(unsigned_id), 16, "0"), F.lit("null"))
    return F.concat(id_prefix, F.hex(F.xxhash64("text")))


def _compute_shard_boundaries(keyed_df: DataFrame, shard_bytes: int) -> list[str]:
    """Return the start key of each shard after the first, using a byte-weighted sample of keys."""
    with staged(
        keyed_df.select("key", (F.octet_length("text") + 1).alias("bytes"))
    ) as sizes:
        total_bytes = sizes.agg(F.sum("bytes")).first()[0] or 0
        n_shards = min(math.ceil(total_bytes / shard_bytes), MAX_SHARDS)
        if n_shards <= 1:
            return []
        n_samples = min(n_shards * _SAMPLES_PER_SHARD, _MAX_SAMPLES)
        bytes_per_sample = F.lit(math.ceil(total_bytes / n_samples))
        sampled_by_key = sizes.filter(
            F.pmod(F.xxhash64("key"), bytes_per_sample) < F.col("bytes")
        ).groupBy("key")
        sample = (
            sampled_by_key.agg(
                F.sum(F.greatest("bytes", bytes_per_sample)).alias("bytes")
            )
            .toArrow()
            .sort_by("key")
        )
    shard_slices = chunk_slices(
        sample["bytes"].to_numpy(), sample["bytes"].to_numpy().sum() // n_shards + 1
    )
    return [sample["key"][shard_slice.start].as_py() for shard_slice in shard_slices][
        1:
    ]


def _bisect_right(boundaries: list[str], key: Column) -> Column:
    """Return the number of sorted ``boundaries`` at or below ``key``, using binary search."""
    boundary_array = F.split(F.lit(",".join(["", *boundaries])), ",")
    strides = F.array(
        *[F.lit(2**power) for power in range(len(boundaries).bit_length(), -1, -1)]
    )
    return F.aggregate(
        strides,
        F.lit(0),
        lambda index, stride: F.when(
            F.get(boundary_array, index + stride) <= key, index + stride
        ).otherwise(index),
    )


def shard_by_doc_id(docs: DataFrame, shard_bytes: int) -> DataFrame:
    """Return ``(doc_id, text, key, shard)`` with one shard per partition, sorted by ``key``.

    Null text becomes an empty string. Null ids sort last, and rows with the same id are ordered by
    a hash of their text. Keys are equal only for rows with the same id and text.
    """
    normalized_df = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().alias("text")
    )
    keyed_df = normalized_df.withColumn("key", _sort_key())
    boundaries = _compute_shard_boundaries(keyed_df, shard_bytes)
    sharded_df = keyed_df.withColumn("shard", _bisect_right(boundaries, F.col("key")))
    return sharded_df.repartitionById(
        len(boundaries) + 1, "shard"
    ).sortWithinPartitions("key", "shard")
