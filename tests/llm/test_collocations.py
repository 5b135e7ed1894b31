import logging
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from quoteyard.llm import phrase_scan
from quoteyard.llm.collocations import (
    PhraseMiningConfig,
    mine_frequent_phrases,
    score_phrases,
    get_top_phrases,
)
from quoteyard.llm.packed_counts import (
    RANGE_COLUMNS,
    CountBuffer,
    build_phrase_counts,
    frequent_counts,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents
from tests.support import frame, values


def count_frequent_phrases(rows, least):
    counts = Counter()
    for row in rows:
        lang = "und" if row.get("lang") is None else row["lang"]
        for segment in re.split(
            r"[.,;:!?\x0A-\x0D]", (row["text"] or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", segment)
            spans = [
                (i, i + n)
                for i in range(len(words))
                for n in range(6)
                if i + n <= len(words)
            ]
            counts.update((lang, " ".join(words[start:end])) for start, end in spans)
    return {key: count for key, count in counts.items() if count >= least}


def reference_ranking(counts, top_n):
    def score_phrase(lang, phrase):
        count = counts[lang, phrase]
        total = counts[lang, ""]
        words = phrase.split(" ")
        splits = [(words[:k], words[k:]) for k in range(1, len(words))]
        split_counts = [
            [counts[lang, " ".join(part)] for part in split] for split in splits
        ]
        left, right = min(
            split_counts, key=lambda pair: 1000 * count * total // (pair[0] * pair[1])
        )
        return phrase, count, left, right, total, 1000 * count * total // (left * right)

    def is_subsumed(lang, phrase):
        containing_keys = (
            key for key in counts if key[0] == lang and f" {phrase} " in f" {key[1]} "
        )
        return sum(counts[key] >= counts[lang, phrase] for key in containing_keys) > 1

    for lang in sorted({lang for lang, _ in counts}):
        keys = [
            key
            for key in counts
            if key[0] == lang and " " in key[1] and not is_subsumed(*key)
        ]
        rows = sorted(
            (score_phrase(*key) for key in keys),
            key=lambda r: (-r[5], -r[1], r[0].encode()),
        )
        yield from (
            (lang, rank, *row) for rank, row in enumerate(rows[:top_n], start=1)
        )


def corpus():
    rng = random.Random(1)
    fragments = [
        *"abcdeÉéZ😀ｚ",
        "New\tYork",
        "ice  cream cone",
        "x\xa0y",
        ".",
        ",\r",
        "?!",
        "a:b",
    ]
    texts = [" ".join(rng.choices(fragments, k=40)) for _ in range(300)]
    rows = [{"text": text, "lang": rng.choice(["en", "", None])} for text in texts]
    repetitive_rows = [
        {"text": "la " * 30, "lang": "rare"},
        *[{"text": "u v w x y z", "lang": "en"}] * 20,
    ]
    return rows + repetitive_rows + EDGE_CASE_ROWS


@pytest.mark.parametrize(
    ("share", "cells", "passes"), [(0.3, 4096, None), (0, 4096, 4), (1, 4, 0)]
)
def test_phrase_counts_match_brute_force_for_any_sample_and_filter_size(
    monkeypatch, caplog, share, cells, passes
):
    monkeypatch.setattr(phrase_scan, "FILTER_CELLS", cells)
    with caplog.at_level(logging.INFO, "quoteyard"):
        actual = mine_frequent_phrases(
            documents(corpus()), PhraseMiningConfig(20, sample_share=share)
        )
    assert values(actual) == sorted(
        (*key, n) for key, n in count_frequent_phrases(corpus(), 20).items()
    )
    assert passes in (None, caplog.text.count("border failures"))


@pytest.mark.parametrize("scale", [1, 10**12 + 1])
def test_scores_and_ranks_match_exact_arithmetic(scale):
    counts = {key: scale * n for key, n in count_frequent_phrases(corpus(), 20).items()}
    rows = [
        {"lang": lang, "phrase": phrase, "count": n}
        for (lang, phrase), n in counts.items()
    ]
    scored = score_phrases(frame("lang string, phrase string, count bigint", rows))
    assert values(get_top_phrases(scored, 90)) == list(reference_ranking(counts, 90))


@pytest.mark.parametrize("rows_per_batch", [1, 5, 1000])
@pytest.mark.parametrize("size", [0, 1, 400])
def test_packed_counts_sum_exactly_at_range_byte_and_batch_boundaries(
    size, rows_per_batch
):
    rng, expected_counts, batches = np.random.default_rng(size), Counter(), []
    for _ in range(3):
        keys = rng.choice([0, 1, 128, 2**18 - 1, 2**18, 2**40 + 7, 2**62 - 1], size)
        counts = rng.choice(
            [0, 1, 2, 127, 128, 2**14 - 1, 2**14, 2**14 + 1, 10**6, 2**40], size
        )
        unnamed_counts = counts % (2**14 + 2)
        langs = rng.choice(["", "en"], size)
        texts = rng.choice(["", "a b", "é"], size)
        buffer = CountBuffer()
        buffer.add_named(
            build_phrase_counts(keys, pa.array(langs), pa.array(texts), counts)
        )
        buffer.add_unnamed(keys, unnamed_counts)
        batches += buffer.packed()
        for key, lang, text, count, unnamed_count in zip(
            keys, langs, texts, counts, unnamed_counts
        ):
            expected_counts.update(
                {(key, lang, text): count, (key, None, None): unnamed_count}
            )
    if batches:
        table = pa.Table.from_batches(batches).sort_by(
            [(name, "ascending") for name in RANGE_COLUMNS]
        )
        batches = table.to_batches(rows_per_batch)
    for min_count in {
        1,
        max(expected_counts[0, None, None], 1),
        max(expected_counts[1, "en", "a b"], 1),
    }:
        actual = [
            row
            for batch in frequent_counts(batches, min_count)
            for row in batch.to_pylist()
        ]
        expected = Counter(
            (*phrase, n) for phrase, n in expected_counts.items() if n >= min_count
        )
        assert Counter(tuple(row.values()) for row in actual) == expected


def test_empty_input():
    assert (
        get_top_phrases(score_phrases(mine_frequent_phrases(documents([]))), 5).count()
        == 0
    )
