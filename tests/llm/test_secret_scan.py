"""Tests for secret scanning. All passwords, keys and tokens in this file are fake."""

import base64
import hashlib
import math
import random
import re
import string
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quoteyard.llm import queries
from quoteyard.llm.secret_scan import (
    CHARACTER_CLASSES,
    SecretRules,
    max_window_entropy,
    redact_secrets,
    scan_secrets,
)
from tests.llm.corpus import EDGE_CASE_ROWS, documents, make_document_rows, prose
from tests.support import assert_same_rows, values

HEX_SECRET = hashlib.sha1(b"made up").hexdigest()
RANDOM_SECRET = "q7Zp2Lx9Vb4Nw8Kd3Rt6Ym1Hs5Gc"
ASSIGNMENT_PATTERN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""


def reference_spans(text):
    assignments = [
        m for m in re.finditer(ASSIGNMENT_PATTERN, text, re.I | re.A) if len(m[2]) >= 8
    ]
    access_keys = [m for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    hex_strings = [m for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    matches_by_kind = {"assign": assignments, "access": access_keys, "hex": hex_strings}
    spans = [
        (kind, *match.span())
        for kind, matches in matches_by_kind.items()
        for match in matches
    ]
    return sorted(spans, key=lambda span: span[1])


def scan_secret_spans(texts, rules=SecretRules()):
    scanned = (
        scan_secrets(documents(make_document_rows(texts)), rules)
        .orderBy("doc_id")
        .collect()
    )
    return [list(map(tuple, row.spans)) for row in scanned]


def test_pattern_findings_match_python_reference(spark, tmp_path):
    fragments = [
        *":= \"'\n😀é",
        "token=",
        "ToKeN",
        "ſecret",
        "secret:",
        "API_key = ",
        "passwd=abc",
    ]
    fragments += [
        "AKIA",
        "ABCDEF123456",
        "ABCDEF12345",
        HEX_SECRET,
        HEX_SECRET[:31],
        "12345678",
    ]
    rng = random.Random(1)
    rows = (
        make_document_rows(
            "".join(rng.choices(fragments, k=n % 40)) for n in range(500)
        )
        + EDGE_CASE_ROWS
    )
    rows.append({"doc_id": 777, "text": "é token=12345678 " * 20_000})
    documents(rows).write.parquet(f"{tmp_path}/documents.parquet")

    def build_expected_row(row):
        spans = reference_spans(row["text"] or "")
        counts = Counter(kind for kind, _, _ in spans)
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        return {
            "doc_id": row["doc_id"],
            **{f"n_{kind}": counts[kind] for kind in ("assign", "access", "hex")},
            "base_sha256": hashlib.sha256(serialized_spans.encode()).hexdigest(),
            "spans": serialized_spans,
        }

    findings_df = queries.secret_findings(spark, str(tmp_path))
    pattern_spans = F.filter(
        F.split("spans", ","), lambda span: ~span.startswith("entropy")
    )
    assert_same_rows(
        findings_df.withColumn("spans", F.array_join(pattern_spans, ",")),
        map(build_expected_row, rows),
    )


@pytest.mark.parametrize(
    "characters", CHARACTER_CLASSES, ids=lambda char_class: char_class.kind
)
def test_sliding_window_entropy_matches_brute_force(characters):
    rng, width = random.Random(2), characters.window
    runs = [
        "".join(rng.choices(characters.alphabet[-n:], k=width + n - 1))
        for n in range(1, 60)
    ]

    def entropy(window):
        return -sum(
            count / width * math.log2(count / width)
            for count in Counter(window).values()
        )

    expected = [
        max(entropy(r[i : i + width]) for i in range(len(r) - width + 1)) for r in runs
    ]
    entropy_df = documents(make_document_rows(runs)).withColumn(
        "bits", max_window_entropy(F.col("text"), characters)
    )
    assert [bits for _, bits in values(entropy_df, "doc_id", "bits")] == pytest.approx(
        expected, abs=1e-8
    )


def test_entropy_detects_secrets_missed_by_patterns():
    embedded_secret = "z1" * 200 + RANDOM_SECRET + "z1" * 200
    assert scan_secret_spans(
        [
            f"😀 {RANDOM_SECRET}.",
            HEX_SECRET.upper(),
            "X7Q2M9K4T8W3Z6R1P5N0",
            embedded_secret,
            HEX_SECRET,
        ]
    ) == [
        [("entropy_mixed", 2, 30)],
        [("entropy_hex", 0, 40)],
        [("entropy_upper", 0, 20)],
        [("entropy_mixed", 0, 828)],
        [("hex", 0, 40)],
    ]


@pytest.mark.parametrize(
    "alphabet",
    [
        string.ascii_letters + string.digits,
        string.ascii_lowercase,
        string.ascii_uppercase,
    ],
)
def test_detects_random_keys_with_high_recall(alphabet):
    rng = random.Random(3)
    keys = ["".join(rng.choices(alphabet, k=32)) for _ in range(300)]
    assert sum(map(bool, scan_secret_spans(keys))) >= 297


def test_no_false_positives_on_prose_or_long_words():
    long_words = "uncharacteristically ELECTROENCEPHALOGRAPHIC Kraftfahrzeughaftpflicht"
    assert not any(
        scan_secret_spans([long_words, *[prose(n, 300) for n in range(100)]])
    )


def test_detects_secret_across_chunk_boundary_and_reports_long_run_as_one_span():
    runs = ["z1" * n + RANDOM_SECRET[:20] + "z1" * 200 for n in range(115, 135)]
    runs.append(base64.b64encode(random.Random(4).randbytes(1_500_000)).decode())
    assert scan_secret_spans(runs) == [[("entropy_mixed", 0, len(run))] for run in runs]


def test_allow_list_suppresses_entropy_findings_but_not_pattern_findings():
    benign_texts = [
        "src/main/java/org/quickly/BrownFoxJumpsOver2",
        "3f2b8c1e-9a4d-4e7b-b6c5-0d1f8a7e2c94",
        f"sha256-{RANDOM_SECRET}",
        f"{RANDOM_SECRET}EXAMPLE",
    ]
    assert all(scan_secret_spans(benign_texts, SecretRules(allow_list=())))
    assert not any(scan_secret_spans([*benign_texts, "ab/" * 50_000]))
    assert scan_secret_spans(["password=changeme"]) == [[("assign", 0, 17)]]


def test_allow_list_suppresses_only_matched_substring():
    uuid = "3f2b8c1e-9a4d-4e7b-b6c5-0d1f8a7e2c94"
    runs = [
        f"hooks/{uuid}/{RANDOM_SECRET}",
        f"example_{RANDOM_SECRET}",
        f"{RANDOM_SECRET}-{uuid}",
        f"{RANDOM_SECRET}/EXAMPLE",
    ]
    assert scan_secret_spans(runs) == [[("entropy_mixed", 0, len(run))] for run in runs]
    benign_texts = [
        f"src/main/java/org/quickly/BrownFoxJumpsOver2/{uuid}",
        f"{uuid}/{uuid}",
    ]
    assert not any(
        scan_secret_spans([*benign_texts, string.ascii_letters + string.digits + "+/"])
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_text():
    texts = [
        f'é😀 token = "{HEX_SECRET}" and {RANDOM_SECRET}',
        f"{HEX_SECRET}\n\ufeffend",
    ]
    expected_texts = ['é😀 [REDACTED]" and [REDACTED]', "[REDACTED]\n\ufeffend"]
    redacted_df = redact_secrets(documents(make_document_rows(texts) + EDGE_CASE_ROWS))
    assert_same_rows(
        redacted_df, documents(make_document_rows(expected_texts) + EDGE_CASE_ROWS)
    )


def test_empty_input():
    assert scan_secret_spans([]) == [] and redact_secrets(documents([])).count() == 0
