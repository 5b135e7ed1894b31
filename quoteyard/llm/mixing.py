"""Mix sources to target weights by balanced sampling.

Each source gets a target word count. The integer part of target / source size is the number of
copies of every document, and the fractional part is the probability of one more copy. The cube
method (Deville and Tillé, "Efficient Balanced Sampling: The Cube Method", 2004) rounds these
inclusion probabilities to 0 or 1:

- The flight phase moves the probabilities of three documents at a time along the null space of two
  constraints, the expected word and document counts, until one probability is 0 or 1. Each step is
  unbiased, so it preserves both totals and every document's inclusion probability.
- The landing phase jointly rounds the last few documents of a source.

The flight phase runs on bounded blocks of each source. Documents left undecided are regrouped into
fewer blocks and processed again.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteyard.llm.batches import Batches, map_groups
from quoteyard.llm.expressions import (
    count_words,
    fingerprint,
    span,
    unwrap_documents,
    wrap_documents,
)
from quoteyard.operators.grouping import union_by_name
from quoteyard.operators.joins import broadcast_if_small, null_safe_join
from quoteyard.operators.ordered import OrderedGroups
from quoteyard.operators.reuse import materialize

BLOCK_DOCUMENTS = 4096
_LANDING_PHASE_SIZE = 8


def assign_cyclic_weights(docs: DataFrame, weight_cycle: Sequence[float]) -> DataFrame:
    """Assign ``weight_cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources = materialize(
        docs.select("source", F.isnull("source").alias("unnamed")).distinct()
    )
    ranked = OrderedGroups.of(sources, [], ["unnamed", "source"]).sum_before(
        sources, rank=F.lit(1)
    )
    weights = F.array(*[F.lit(float(weight)) for weight in weight_cycle])
    return ranked.select(
        "source", weights[F.col("rank") % len(weight_cycle)].alias("weight")
    )


def _with_target_sizes(
    sources: DataFrame, volume: float, max_epochs: float
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's cap."""
    cap = max_epochs * F.col("source_size").cast("double")
    weight = F.col("weight")
    scale, prev_n_capped = 0.0, None
    while True:
        is_capped = (weight > 0) & (cap <= scale * weight)
        total_size, n_capped, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return sources.withColumn("target", F.least(cap, scale * weight))
        scale = max(scale, (volume * total_size - capped_size) / uncapped_weight)
        prev_n_capped = n_capped


def _update_probabilities(
    probs: list[float], active: list[int], sizes: list[int], draw: float
) -> None:
    """Move at least one of three probabilities to 0 or 1, preserving both expected totals."""
    a, b, c = (sizes[idx] for idx in active)
    # The cross product of (1, 1, 1) and the sizes, or any zero-sum direction if they are parallel.
    direction = (1, -1, 0) if a == b == c else (b - c, c - a, a - b)
    nonzero_slopes = [(idx, slope) for idx, slope in zip(active, direction) if slope]
    max_forward = min(
        ((slope > 0) - probs[idx]) / slope for idx, slope in nonzero_slopes
    )
    max_backward = min(
        (probs[idx] - (slope < 0)) / slope for idx, slope in nonzero_slopes
    )
    step = (
        max_forward
        if draw * (max_forward + max_backward) < max_backward
        else -max_backward
    )
    for idx, slope in nonzero_slopes:
        prob = probs[idx] + step * slope
        probs[idx] = prob if 1e-12 < prob < 1 - 1e-12 else float(round(prob))


def run_flight_phase(probs: list[float], sizes: list[int], seed: int) -> list[int]:
    """Round all but a few probabilities in place and return the indices still undecided.

    Documents must be sorted by size. The largest and smallest are processed alternately, which
    decides large documents early, as the landing phase could not offset their rounding error.
    """
    pending = [idx for idx, prob in enumerate(probs) if 0 < prob < 1]
    pending.sort(key=lambda idx: abs(2 * idx - len(sizes) + 1))
    rng, active = random.Random(seed), []
    while len(pending) + len(active) > _LANDING_PHASE_SIZE:
        while len(active) < 3:
            active.append(pending.pop())
        _update_probabilities(probs, active, sizes, rng.random())
        active = [idx for idx in active if 0 < probs[idx] < 1]
    return active + pending


def _run_landing_phase(
    probs: list[float], sizes: list[int], undecided: list[int]
) -> None:
    """Round the remaining probabilities to minimise word error, with a document error of at most 1."""
    outcomes = np.array(list(product((0.0, 1.0), repeat=len(undecided))))
    errors = outcomes - [probs[idx] for idx in undecided]
    doc_count_errors = np.abs(errors.sum(axis=1)).round(6)
    word_count_errors = np.abs(errors @ [sizes[idx] for idx in undecided]).round(6)
    best = outcomes[
        np.lexsort((doc_count_errors, word_count_errors, doc_count_errors > 1))[0]
    ]
    for idx, outcome in zip(undecided, best.tolist()):
        probs[idx] = outcome


def _run_flight_phase_per_block(batch: pa.RecordBatch, bounds: np.ndarray) -> Batches:
    updated_probs = []
    for start, end in pairwise(bounds):
        block = batch[start:end]
        probs, sizes = (block[name].to_numpy().tolist() for name in ("chance", "size"))
        n_blocks = block["blocks"][0].as_py()
        undecided = run_flight_phase(
            probs, sizes, seed=sum(block["draw"].to_numpy().tolist()) + n_blocks
        )
        if n_blocks == 1:
            _run_landing_phase(probs, sizes, undecided)
        updated_probs += probs
    yield batch.set_column(
        batch.schema.get_field_index("chance"), "chance", pa.array(updated_probs)
    )


def _draw_balanced_sample(df: DataFrame, max_undecided: int) -> DataFrame:
    """Round each ``chance`` to 0 or 1. ``undecided`` is an upper bound on the source's row count."""
    df = df.withColumn("blocks", F.ceil(F.col("undecided") / BLOCK_DOCUMENTS))
    df = df.withColumn("block", F.pmod(F.xxhash64("draw", "blocks"), F.col("blocks")))
    sort_columns = ["size", "draw", "chance"]
    sampled = map_groups(
        df,
        ["source", "block"],
        _run_flight_phase_per_block,
        df.schema.toNullable(),
        sort_columns,
    )
    if max_undecided <= BLOCK_DOCUMENTS:
        return sampled
    sampled = materialize(sampled)
    is_decided = F.col("chance").isin(0, 1)
    remaining = sampled.filter(~is_decided).withColumn(
        "undecided", F.col("blocks") * _LANDING_PHASE_SIZE
    )
    max_remaining = math.ceil(max_undecided / BLOCK_DOCUMENTS) * _LANDING_PHASE_SIZE
    return sampled.filter(is_decided).unionByName(
        _draw_balanced_sample(remaining, max_remaining)
    )


def plan_mix(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Compute how many copies of each row of ``docs`` the mix contains.

    A budget of ``volume`` times the total word count is split according to the ``(source, weight)``
    rows of ``weights``, with each source capped at ``max_epochs`` epochs. The result has
    ``doc_id``, ``source``, the text's ``fingerprint`` and ``size`` in words, the source's
    ``source_size`` and ``target``, the number of ``copies`` and their total word count, ``taken``.
    A source deviates from its target by at most the size of its largest document. The result is
    deterministic for the same rows and ``seed``, regardless of partitioning.

    Null text counts as zero words, and long texts are never split. A null source is treated like
    any other. Sources without a positive weight are excluded, and multiple weights for one source
    are summed. Rows with null ids and duplicate rows count as separate documents. Other columns are
    ignored, and empty input produces empty output.
    """
    doc_sizes = materialize(
        docs.select(
            "doc_id",
            "source",
            fingerprint().alias("fingerprint"),
            count_words().alias("size"),
        )
    )
    sizes_and_weights = union_by_name(
        [doc_sizes, weights.select("source", "weight").filter(F.col("weight") > 0)]
    )
    sources = sizes_and_weights.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        F.count("size").alias("undecided"),
        F.coalesce(F.sum("weight"), F.lit(0)).cast("double").alias("weight"),
    )
    sources = materialize(sources.filter(F.col("undecided") > 0))
    targets = broadcast_if_small(
        _with_target_sizes(sources, volume, max_epochs).drop("weight")
    )

    epochs = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    candidates = null_safe_join(doc_sizes, targets, ["source"]).withColumns(
        {"chance": epochs % 1, "draw": F.xxhash64("doc_id", "fingerprint", F.lit(seed))}
    )
    copies = (F.floor(epochs) + F.col("chance")).cast("bigint")
    return _draw_balanced_sample(
        candidates, sources.agg(F.max("undecided")).first()[0] or 0
    ).select(
        *doc_sizes.columns,
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def mix_documents(
    docs: DataFrame,
    weights: DataFrame,
    volume: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row of ``docs`` according to ``plan_mix``, preserving its id and all columns.

    Rows with the same id, source and text are deduplicated, and the surviving row is emitted for
    all of their planned copies.
    """
    join_keys = ["doc_id", "source", "fingerprint"]
    plan = plan_mix(docs, weights, volume, max_epochs, seed).groupBy(*join_keys)
    plan = plan.agg(
        F.sum("copies").alias("copies"), (F.count("*") > 1).alias("repeated")
    )
    plan = materialize(plan.filter(F.col("copies") > 0))
    keyed_docs = wrap_documents(docs).select(
        "document",
        "document.doc_id",
        "document.source",
        fingerprint("document.text").alias("fingerprint"),
    )

    def join_plan(has_duplicates: bool) -> DataFrame:
        plan_subset = plan.filter(F.col("repeated") == has_duplicates).drop("repeated")
        return null_safe_join(keyed_docs, broadcast_if_small(plan_subset), join_keys)

    selected = join_plan(has_duplicates=False)
    # Skip the second join against the texts when there are no duplicate rows.
    if not plan.filter("repeated").isEmpty():
        selected = selected.unionByName(
            join_plan(has_duplicates=True).dropDuplicates(join_keys)
        )
    return unwrap_documents(
        selected.select("document", F.explode(span(F.lit(0), F.col("copies"))))
    )
