import math
import random
import re

import pytest

from quoteyard.llm import queries
from quoteyard.llm.license_scan import compute_idf, scan_licenses
from quoteyard.llm.license_templates import NOTICE_TEMPLATES, LicenseTemplate
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_document_rows, prose
from tests.support import as_dicts, assert_same_rows

PHRASES = {
    "gpl": ["gnu", "general", "public", "license"],
    "apache": ["apache", "license"],
    "cc-by": ["cc", "by"],
    "mit": ["mit", "license"],
}


def scan_license_notices(texts, **options):
    scanned = (
        scan_licenses(documents(make_document_rows(texts)), **options)
        .orderBy("doc_id")
        .collect()
    )
    return [
        {match.label: match.score for match in row.matches if not match.is_name}
        for row in scanned
    ]


def test_license_names_match_brute_force_scan(spark, tmp_path):
    fragments = [
        "GNU General",
        "public",
        "License",
        "LICENSE,",
        "mit",
        "MİT",
        "cc",
        "BY-NC",
        "by",
    ]
    fragments += ["Apache_", "é", "\xa0", "\n", "2.0", "public\x7flicense"]
    rng = random.Random(1)
    rows = (
        make_document_rows(
            " ".join(rng.choices(fragments, k=n % 60)) for n in range(400)
        )
        + EDGE_CASE_ROWS
    )
    rows.append({"doc_id": 777, "text": "CC BY " * 30_000})
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")

    def build_expected_row(row):
        lowercased = (row["text"] or "").encode().lower().decode()
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)
        matches = [
            (start, label)
            for start in range(len(words))
            for label, phrase in PHRASES.items()
            if words[start : start + len(phrase)] == phrase
        ]
        return {
            "doc_id": row["doc_id"],
            "n_words": len(words),
            "n_base": len(matches),
            "first_word": matches[0][0] if matches else None,
            "last_word": matches[-1][0] if matches else None,
            "base_labels": ",".join(sorted({label for _, label in matches})),
        }

    actual = as_dicts(queries.license_labels(spark, str(tmp_path)))
    for row in actual:
        labels = row.pop("labels")
        score = row.pop("score")
        assert set(row["base_labels"].split(",")) - {""} <= set(labels.split(","))
        assert 0 < score <= 1 if labels else score == 0
    assert_same_rows(actual, map(build_expected_row, rows))


def test_detects_every_notice_embedded_in_text():
    results = scan_license_notices(
        [f"{prose(1)} {notice.text.upper()}. {prose(2)}" for notice in NOTICE_TEMPLATES]
    )
    assert [
        scores.get(notice.label) for scores, notice in zip(results, NOTICE_TEMPLATES)
    ] == [1] * len(NOTICE_TEMPLATES)


def test_fuzzy_match_allows_only_small_edits_outside_key_phrases():
    reworded, with_insertions, other_version, scattered, key_phrases_only = (
        scan_license_notices(
            [
                "Provided under the Apache License, Version 2.0",
                "Licensed to you under the Apache License (ASF), Version 2.0",
                "Licensed under the Apache License, Version 1.0",
                f"Licensed under the Apache License {prose(1, 9)} Version 2.0",
                "Apache License costs 2.0",
            ]
        )
    )
    assert 0.7 < reworded["apache-2.0"] < 1 and with_insertions == {"apache-2.0": 1}
    assert other_version == scattered == key_phrases_only == {}


def test_idf_uses_document_frequency_not_term_frequency():
    docs = documents(make_document_rows(["free free free", "Free beer", None]))
    idf = compute_idf(docs, [LicenseTemplate("beerware", "free beer ware")])
    expected_ratios = {"free": 4 / 3, "beer": 2, "ware": 4}
    assert idf == pytest.approx(
        {word: 1 + math.log(ratio) for word, ratio in expected_ratios.items()}
    )


def test_custom_templates():
    templates = [LicenseTemplate("beerware", "the beerware terms", ("beerware",))]
    assert scan_license_notices(
        ["The BEERWARE terms", "terms"], templates=templates
    ) == [{"beerware": 1}, {}]
    with pytest.raises(ValueError, match="key phrase"):
        scan_license_notices(
            [], templates=[LicenseTemplate("odd", "some text", ("other words",))]
        )


def test_empty_input():
    assert scan_license_notices([]) == []
