"""Detect and redact credentials using known patterns and entropy.

Every long run of one character class is a candidate. A sliding window moves along it, incrementally
updating the character counts and the Shannon entropy sum for the incoming and outgoing characters.
Allow-listed substrings are removed first, and a candidate is a secret if any window of the remainder
has high entropy. Everything is implemented as row-level column expressions, so no shuffle is
needed.
"""

from __future__ import annotations

import math
import operator
import re
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteyard.llm.expressions import (
    let,
    running,
    span,
    text_or_empty,
    unwrap_documents,
    wrap_documents,
)
from quoteyard.operators.reuse import with_columns_evaluated_once

# Entropy sums use fixed-point integers so that the sliding window accumulates no rounding error.
_UNITS_PER_BIT = 2**30
_SCAN_CHUNK_SIZE = 256


@dataclass(frozen=True)
class SecretPattern:
    """A rule that flags ``pattern`` matches whose ``group`` has at least ``min_length`` characters.

    Matching is leftmost and non-overlapping; short matches are filtered out afterwards.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 0


@dataclass(frozen=True)
class CharacterClass:
    """A rule that flags runs of ``alphabet`` with a ``window`` of at least ``min_entropy`` bits."""

    kind: str
    alphabet: str
    window: int
    min_entropy: float


SECRET_PATTERNS = (
    SecretPattern(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=8,
    ),
    SecretPattern("access", "AKIA[A-Z0-9]{12,}"),
    SecretPattern("hex", "[0-9a-f]{32,}"),
)

# Each threshold is about two standard deviations below the entropy of a random window.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", string.hexdigits, 24, 3.1),
    CharacterClass("entropy_upper", string.ascii_uppercase + string.digits, 20, 3.5),
    CharacterClass("entropy_lower", string.ascii_lowercase + string.digits, 28, 3.6),
    CharacterClass(
        "entropy_mixed", string.ascii_letters + string.digits + "+/_-", 20, 3.75
    ),
)

# Known false positives: high-entropy strings that are not secrets.
ALLOW_LIST = (
    # Words of up to 24 letters, numbers, and the paths and identifiers made of them.
    r"^(?:(?:[a-z]{0,24}+(?:[A-Z][a-z]{2,23}+)*+|[A-Z]{1,24}+)[0-9]*+(?:[-_/+]++|$))++$",
    # UUIDs.
    r"\p{XDigit}{8}(?:-\p{XDigit}{4}){3}-\p{XDigit}{12}",
    # Integrity hashes in web pages and lock files.
    r"^sha(?:1|256|384|512)-[A-Za-z0-9+/]*+",
    # Example keys from documentation, which end in EXAMPLE or EXAMPLEKEY.
    r"(?<![A-Za-z0-9])[A-Za-z0-9]*EXAMPLE(?:KEY)?$",
    # Placeholders, alphabets and keyboard rows.
    r"(?i)example|placeholder|changeme",
    r"(?i)abcdefghij(?:klmnopqrstuvwxyz)?|0123456789|qwertyuiop(?:asdfghjkl(?:zxcvbnm)?)?",
)


@dataclass(frozen=True)
class SecretRules:
    """Detection rules. ``allow_list`` exempts only matched substrings, only from entropy checks."""

    known: Sequence[SecretPattern] = SECRET_PATTERNS
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES
    allow_list: Sequence[str] = ALLOW_LIST


def max_window_entropy(candidate: Column, char_class: CharacterClass) -> Column:
    """Return the maximum Shannon entropy, in bits, of any window in a run of ``char_class``.

    For character counts c in a window of size w, the entropy is log2(w) - sum(c * log2(c)) / w.
    """
    window = char_class.window
    terms = [round(c * math.log2(c or 1) * _UNITS_PER_BIT) for c in range(window + 1)]
    deltas = F.array(
        *[F.lit(after - before).cast("bigint") for before, after in pairwise(terms)]
    )

    def make_state(counts: Column, total: Column, min_total: Column) -> Column:
        return F.struct(
            counts.alias("counts"), total.alias("total"), min_total.alias("least")
        )

    def find_min_total(codes: Column) -> Column:
        def advance_window(acc: Column, position: Column) -> Column:
            counts = acc["counts"]
            incoming = codes[position]
            outgoing = F.get(codes, position - window)
            decrement = F.when(
                position >= window, deltas[counts[outgoing] - 1]
            ).otherwise(0)
            total = acc["total"] + deltas[counts[incoming]] - decrement
            new_counts = F.transform(
                counts,
                lambda count, code: (
                    F.when(code == incoming, count + 1)
                    .when(code == outgoing, count - 1)
                    .otherwise(count)
                ),
            )
            min_total = F.least(acc["least"], F.when(position >= window - 1, total))
            return F.when(incoming == outgoing, acc).otherwise(
                make_state(new_counts, total, min_total)
            )

        zero_counts = F.array_repeat(F.lit(0), len(char_class.alphabet))
        initial_state = make_state(
            zero_counts, F.lit(0).cast("bigint"), F.lit(None).cast("bigint")
        )
        return F.aggregate(
            span(F.lit(0), F.size(codes)), initial_state, advance_window
        )["least"]

    codes = F.transform(
        F.split(candidate, ""),
        lambda char: F.instr(F.lit(char_class.alphabet), char) - 1,
    )
    return math.log2(window) - let(codes, find_min_total) / (window * _UNITS_PER_BIT)


def _has_high_entropy_window(candidate: Column, char_class: CharacterClass) -> Column:
    """Scan a candidate in overlapping chunks, short-circuiting at the first high-entropy chunk."""
    window = char_class.window
    chunk_pattern = (
        f"(?=(.{{{window},{_SCAN_CHUNK_SIZE + window - 1}}})).{{1,{_SCAN_CHUNK_SIZE}}}"
    )
    return F.exists(
        F.regexp_extract_all(candidate, F.lit(f"(?s){chunk_pattern}"), 1),
        lambda chunk: max_window_entropy(chunk, char_class) >= char_class.min_entropy,
    )


def _find_match_spans(
    text: Column, pattern: str, rank: int, predicate: Callable[[Column], Column]
) -> Column:
    """Return ``(start, rank, end)`` for each match that satisfies ``predicate``.

    Offsets are the cumulative lengths of the preceding matches and the gaps between them.
    """

    def build_spans(matches: Column, ends: Column) -> Column:
        accepted_indices = F.filter(
            span(F.lit(0), F.size(matches)), lambda i: predicate(matches[i])
        )
        return F.transform(
            accepted_indices,
            lambda i: F.struct(
                (ends[i] - F.length(matches[i])).alias("start"),
                F.lit(rank).alias("rank"),
                ends[i].alias("end"),
            ),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.split(text, pattern)
        lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = let(
            running(lengths, operator.add), lambda ends: build_spans(matches, ends)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def _find_pattern_spans(text: Column, rule: SecretPattern, rank: int) -> Column:
    def meets_min_length(match: Column) -> Column:
        return (
            F.length(F.regexp_extract(match, rule.pattern, rule.group))
            >= rule.min_length
        )

    return _find_match_spans(text, rule.pattern, rank, meets_min_length)


def _find_high_entropy_spans(
    text: Column, char_class: CharacterClass, allow_list: Sequence[str], rank: int
) -> Column:
    allow_pattern = "|".join(f"(?:{pattern})" for pattern in allow_list) or "(?!)"

    def has_high_entropy(candidate: Column) -> Column:
        # Anchored patterns also apply to each remaining part, such as the path around a UUID.
        parts = F.transform(
            F.split(candidate, allow_pattern),
            lambda part: F.regexp_replace(part, allow_pattern, ""),
        )
        return _has_high_entropy_window(F.array_join(parts, ""), char_class)

    candidate_pattern = f"[{re.escape(char_class.alphabet)}]{{{char_class.window},}}"
    return _find_match_spans(text, candidate_pattern, rank, has_high_entropy)


def _with_running_max_end(
    spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Return ``func(spans, max_ends)``; ``max_ends[i]`` is the maximum end of the first i spans."""

    def apply_func(spans: Column) -> Column:
        ends = F.concat(F.array(F.lit(0)), spans["end"])
        return let(running(ends, F.greatest), lambda max_ends: func(spans, max_ends))

    return let(spans, apply_func)


def find_secret_spans(text: Column, rules: SecretRules = SecretRules()) -> Column:
    """Return the secrets in ``text`` as ``(kind, start, end)``, sorted by start, then rule order.

    Offsets are zero-based code point positions, and ``end`` is exclusive. A span covers the whole
    match or run. Spans of different kinds may overlap, but an entropy span is dropped if earlier
    spans already cover it. Null or empty text has no spans, and long text is scanned in full.
    """
    text, n_patterns = text_or_empty(text), len(rules.known)
    kinds = F.array(*[F.lit(rule.kind) for rule in (*rules.known, *rules.classes)])
    spans_by_rule = [
        _find_pattern_spans(text, rule, rank) for rank, rule in enumerate(rules.known)
    ] + [
        _find_high_entropy_spans(text, char_class, rules.allow_list, rank)
        for rank, char_class in enumerate(rules.classes, n_patterns)
    ]

    def drop_covered_entropy_spans(spans: Column, max_ends: Column) -> Column:
        return F.filter(
            spans,
            lambda match, i: (match["rank"] < n_patterns)
            | (match["end"] > max_ends[i]),
        )

    return F.transform(
        _with_running_max_end(
            F.sort_array(F.concat(*spans_by_rule)), drop_covered_entropy_spans
        ),
        lambda match: F.struct(
            kinds[match["rank"]].alias("kind"),
            match["start"].alias("start"),
            match["end"].alias("end"),
        ),
    )


def redact_spans(text: Column, spans: Column, mask: str) -> Column:
    """Replace each span in ``text`` with ``mask``, merging overlapping spans."""

    def build_redacted_text(chars: Column, spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            # ``substring`` would rescan the text from the beginning for every segment.
            return F.array_join(F.transform(span(start, end), lambda i: chars[i]), "")

        segments = F.transform(
            spans["start"],
            lambda start, i: F.when(
                start >= max_ends[i],
                F.concat(slice_text(max_ends[i], start), F.lit(mask)),
            ),
        )
        suffix = slice_text(F.element_at(max_ends, -1), F.size(chars))
        return F.concat(F.array_join(segments, ""), suffix)

    redacted = let(
        F.split(text, ""),
        lambda chars: _with_running_max_end(
            spans, lambda *args: build_redacted_text(chars, *args)
        ),
    )
    return F.when(F.size(spans) > 0, redacted).otherwise(text)


def scan_secrets(docs: DataFrame, rules: SecretRules = SecretRules()) -> DataFrame:
    """Return ``doc_id`` and the ``spans`` from ``find_secret_spans`` for each row of ``docs``.

    Ids are passed through, duplicate rows get identical results, and other columns are ignored.
    Empty input produces empty output.
    """
    spans = find_secret_spans(F.col("text"), rules)
    return with_columns_evaluated_once(docs.select("doc_id", "text"), spans=spans).drop(
        "text"
    )


def redact_secrets(
    docs: DataFrame, rules: SecretRules = SecretRules(), mask: str = "[REDACTED]"
) -> DataFrame:
    """Mask the secrets in ``docs``, preserving all rows and columns. Null text stays null."""
    text = F.col("document.text")
    df = with_columns_evaluated_once(
        wrap_documents(docs), spans=find_secret_spans(text, rules)
    )
    df = with_columns_evaluated_once(
        df, masked=redact_spans(text, F.col("spans"), mask)
    )
    return unwrap_documents(df, F.col("masked"))
