"""Quality rules: reject short and repetitive documents, and strip the boilerplate of each host.

Menus, footers and banners are lines shared by many documents from one host. Lines are normalised
and hashed, so only hashes are counted and shuffled. A document with too little text left after
removing those lines is rejected. Near-duplicates also share lines, so one canonical copy keeps them.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteyard.llm.batches import (
    TEXT_BATCH_BYTES,
    chunk_slices,
    prepare_session,
    estimate_text_bytes,
)
from quoteyard.llm.expressions import (
    WORD_PATTERN,
    count_words,
    fingerprint,
    let,
    text_or_empty,
    unwrap_documents,
    wrap_documents,
)
from quoteyard.llm.words import WordBatch
from quoteyard.operators.joins import salted_lookup_join
from quoteyard.operators.reuse import (
    materialize,
    shuffles_freed_early,
    with_columns_evaluated_once,
)

_WINDOW_SIZE = 5
# Inline up to this many frequent line hashes in the query to avoid shuffling the texts.
INLINE_LINES = 20_000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for filtering lines and documents.

    A document fails the base rules if it has fewer than ``min_words`` words, or if more than
    ``max_repeat_percent`` percent of them are in repeated five-word windows.

    A line is boilerplate if it occurs in more than ``max_line_documents`` of a host's distinct
    texts, regardless of host size. Exact duplicates therefore do not make their own lines frequent.
    If ``max_line_share`` is set, the line must also occur in more than that fraction of those texts.
    A document is rejected if fewer than ``min_words`` words, or less than the fraction
    ``min_left_share`` of its words, remain after boilerplate removal.

    A text is a near-duplicate if frequent lines make up most of its characters. A line is
    near-duplicate content if most texts containing it are near-duplicates and the rest do not exceed
    ``max_line_documents``. Such a line is retained in the near-duplicate with the lowest id.
    """

    min_words: int = 10
    max_repeat_percent: int = 20
    max_line_documents: int = 10
    max_line_share: float = 0.0
    min_left_share: float = 0.25


def _count_words(texts: pa.Array) -> pa.Array:
    chunks = []
    for rows in chunk_slices(estimate_text_bytes(texts), TEXT_BATCH_BYTES):
        words = WordBatch(texts[rows])
        counts = {
            "n_words": words.counts,
            "word_chars": words.total_of(pc.utf8_length(words.vocabulary)),
            "n_repeat_words": words.in_repeated_windows(_WINDOW_SIZE),
        }
        chunks.append(pa.record_batch(counts).to_struct_array())
    return pa.concat_arrays(chunks)


def _split_lines() -> Column:
    return F.split(text_or_empty("document.text"), "\n")


def _hash_lines(lines: Column, host: Column) -> Column:
    """Hash each line with its host, normalising case, whitespace and numbers.

    Blank lines get a null hash.
    """

    def hash_line(line: Column) -> Column:
        collapsed = F.regexp_replace(line, r"[\x09-\x0D]\s*|\x20\s+", " ")
        normalized = F.regexp_replace(F.lower(F.trim(collapsed)), "[0-9]+", "0")
        return F.when(line.rlike(WORD_PATTERN), F.xxhash64(host, normalized))

    return F.transform(lines, hash_line)


def _find_frequent_lines(texts: DataFrame, rules: QualityRules) -> DataFrame:
    """Return the ``key`` of each line exceeding both ``max_line_documents`` and ``max_line_share``."""
    line_counts = (
        texts.select(
            "host", F.explode(F.array_distinct(F.array_compact("keys"))).alias("key")
        )
        .groupBy("host", "key")
        .count()
        .filter(F.col("count") > rules.max_line_documents)
    )
    if not rules.max_line_share:
        return line_counts.select("key").distinct()
    host_counts = texts.groupBy("host").agg(F.count("*").alias("texts"))
    exceeds_share = F.col("count") > rules.max_line_share * F.col("texts")
    joined = salted_lookup_join(line_counts, host_counts, ["host"], "key", "inner")
    return joined.filter(exceeds_share).select("key").distinct()


def _select_canonical_texts(occurrences: DataFrame, rules: QualityRules) -> DataFrame:
    """Return ``(key, keeper)`` for each frequent line that is near-duplicate content.

    ``keeper`` is the fingerprint of the canonical text. Every line ranks its texts in the same
    order, so the first text of a group stays intact.
    """
    texts = occurrences.groupBy("host", "fingerprint", "first_id", "text_chars").agg(
        F.sum("chars").alias("shared"), F.collect_set("key").alias("keys")
    )
    is_near_duplicate = 2 * F.col("shared") > F.col("text_chars")
    n_duplicates = F.count_if(is_near_duplicate)
    n_others = F.count_if(~is_near_duplicate)
    sort_key = F.struct(F.isnull("first_id"), "first_id", "fingerprint")
    is_content = (n_duplicates > n_others) & (n_others <= rules.max_line_documents)
    canonical = F.when(
        is_content, F.min(F.when(is_near_duplicate, sort_key))["fingerprint"]
    ).alias("keeper")
    return (
        texts.withColumn("key", F.explode("keys"))
        .groupBy("key")
        .agg(canonical)
        .dropna()
    )


def _collect_as_sql_list(hashes: DataFrame) -> str:
    return ", ".join(["NULL", *[f"{value}L" for (value,) in hashes.collect()]])


def _build_boolean_mask(positions: Column, size: Column) -> Column:
    """Build ``size`` booleans that are true at the ascending ``positions``, in linear time."""

    def expand_runs(ends: Column) -> Column:
        def build_run(end: Column, i: Column) -> Column:
            gap = end - F.coalesce(F.get(ends, i - 1) + 1, F.lit(0))
            return F.concat(F.array_repeat(F.lit(False), gap), F.array(F.lit(True)))

        return F.flatten(F.transform(ends, build_run))

    return F.slice(
        let(F.concat(F.coalesce(positions, F.array()), F.array(size)), expand_runs),
        1,
        size,
    )


def _with_boilerplate_flags(rows: DataFrame, rules: QualityRules) -> DataFrame:
    """Add ``boilerplate``, a boolean array with one flag per element of ``lines``.

    With more than ``INLINE_LINES`` frequent lines, texts are shuffled once, without ``lines``, to
    join their flags. To avoid skew, frequent lines are salted by text fingerprint and duplicate
    texts by document id.
    """
    line_hashes = _hash_lines(F.col("lines"), F.col("host"))
    text_key_cols = ["host", "fingerprint"]
    line_lengths = F.transform(
        "lines",
        lambda line: F.when(line.rlike(WORD_PATTERN), F.length(line)).otherwise(0),
    )
    rows = with_columns_evaluated_once(rows, fingerprint=fingerprint("document.text"))
    texts = rows.select(
        *text_key_cols,
        "document.doc_id",
        line_hashes.alias("keys"),
        line_lengths.alias("chars"),
    )
    first_values = [F.first(name).alias(name) for name in ("keys", "chars")]
    texts = materialize(
        texts.groupBy(*text_key_cols).agg(
            F.min("doc_id").alias("first_id"), *first_values
        )
    )
    frequent_lines = materialize(_find_frequent_lines(texts, rules))
    text_cols = [*text_key_cols, "first_id", "text_chars"]
    lines = (
        texts.withColumn(
            "text_chars", F.aggregate("chars", F.lit(0), lambda acc, x: acc + x)
        )
        .select(*text_cols, F.posexplode(F.arrays_zip("keys", "chars")))
        .selectExpr(*text_cols, "pos AS place", "col.keys AS key", "col.chars")
    )
    if frequent_lines.count() <= INLINE_LINES:
        exempt_lines = _select_canonical_texts(
            lines.join(F.broadcast(frequent_lines), "key"), rules
        )
        exempt_lines = _collect_as_sql_list(
            exempt_lines.select(F.xxhash64("key", "keeper"))
        )
        flags = F.expr(
            f"transform(keys, key -> (key IN ({_collect_as_sql_list(frequent_lines)})) IS TRUE"
            f" AND (xxhash64(key, fingerprint) IN ({exempt_lines})) IS NOT TRUE)"
        )
        return with_columns_evaluated_once(
            rows.withColumn("keys", line_hashes), boilerplate=flags
        )

    occurrences = materialize(
        salted_lookup_join(lines, frequent_lines, ["key"], "fingerprint", "inner")
    )
    occurrences = salted_lookup_join(
        occurrences, _select_canonical_texts(occurrences, rules), ["key"], "fingerprint"
    )
    occurrences = occurrences.filter(
        ~F.col("keeper").eqNullSafe(F.col("fingerprint"))
    ).groupBy(*text_key_cols)
    positions = occurrences.agg(F.sort_array(F.collect_list("place")).alias("places"))
    joined = salted_lookup_join(
        rows.drop("lines"), positions, text_key_cols, "document.doc_id"
    )
    joined = joined.withColumn("lines", _split_lines())
    return with_columns_evaluated_once(
        joined, boilerplate=_build_boolean_mask(F.col("places"), F.size("lines"))
    )


def evaluate_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Compute quality metrics and apply ``rules`` to each document. ``host`` names the site column.

    The result contains the input row as the struct ``document``, its ``clean_text`` without
    boilerplate, ``base_failed``, ``kept``, and these counts:

    - ``n_words``, split on ASCII whitespace, and ``word_chars``, the code points in those words;
    - ``n_symbols``, the occurrences of any character in ``#*$%&|<>``;
    - ``n_dup_lines``, the non-blank lines that duplicate an earlier line;
    - ``n_repeat_words``, the words in five-word windows that occur more than once;
    - ``n_removed_lines``, the boilerplate lines, and ``n_left_words``, the words remaining.

    Null texts are treated as empty and rejected, and long texts are not truncated. Null hosts are
    grouped as one host. Blank lines are never removed. Among near-duplicates, null ids rank last and
    the lowest fingerprint breaks ties. Duplicate rows get identical results, and empty input returns
    an empty DataFrame.
    """
    prepare_session(docs.sparkSession)
    text = text_or_empty("document.text")
    host_hash = F.xxhash64(F.col("document")[host])
    rows = wrap_documents(docs).withColumns(
        {"host": host_hash, "lines": _split_lines()}
    )
    removed_lines = F.filter("lines", lambda _, i: F.col("boilerplate")[i])
    remaining_lines = F.filter("lines", lambda _, i: ~F.col("boilerplate")[i])
    non_blank_lines = F.filter("lines", lambda line: line.rlike(WORD_PATTERN))
    counts = {
        "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
        "n_dup_lines": let(
            non_blank_lines,
            lambda lines: F.size(lines) - F.size(F.array_distinct(lines)),
        ),
        "n_removed_lines": F.size(removed_lines),
        "n_removed_words": count_words(F.array_join(removed_lines, "\n")),
    }
    word_counts_udf = F.arrow_udf(
        _count_words, "n_words bigint, word_chars bigint, n_repeat_words bigint"
    )
    with shuffles_freed_early(docs.sparkSession):
        flagged = _with_boilerplate_flags(rows, rules)
    metrics = flagged.select(
        "document",
        F.array_join(remaining_lines, "\n").alias("clean_text"),
        F.inline(F.array(word_counts_udf(text))),
        *[value.cast("bigint").alias(name) for name, value in counts.items()],
    )

    n_words = F.col("n_words")
    n_remaining = F.col("n_words") - F.col("n_removed_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    lacks_content = (n_remaining < rules.min_words) | (
        n_remaining < rules.min_left_share * n_words
    )
    return metrics.withColumns(
        {
            "n_left_words": n_remaining,
            "base_failed": base_failed,
            "kept": ~base_failed & ~lacks_content,
        }
    ).drop("n_removed_words")


def filter_documents(
    docs: DataFrame, rules: QualityRules = QualityRules(), host: str = "source"
) -> DataFrame:
    """Return documents that pass ``evaluate_documents``, with all columns and no boilerplate."""
    return unwrap_documents(
        evaluate_documents(docs, rules, host).filter("kept"), F.col("clean_text")
    )
