import random
import re
from collections import Counter

import duckdb
import pytest

from quoteyard.llm import quality_rules, queries
from quoteyard.llm.quality_rules import (
    QualityRules,
    filter_documents,
    evaluate_documents,
)
from quoteyard.llm.sql import read_statement
from quoteyard.operators.reuse import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_document_rows,
    prose,
    split_words,
)
from tests.support import as_dicts, assert_same_rows, get_physical_plan, values

FOOTER = "Page {} of the example site, where every page ends in these very same words"


@pytest.fixture(params=["inline", "joined"])
def either_plan(request, monkeypatch):
    if request.param == "joined":
        monkeypatch.setattr(quality_rules, "INLINE_LINES", -1)


def site():
    footers = [FOOTER.format(n) for n in range(9)] + [
        f"  {FOOTER.format(123).upper()}\t\r"
    ]
    pages = [f"{prose(n)}\n\n{footer}" for n, footer in enumerate(footers)]
    return make_document_rows([*pages, f"Nearly nothing\n{FOOTER.format(7)}"])


def make_near_duplicates(seed, size):
    return [
        f"{prose(seed)}\nSeen by {'x' * n}\n{FOOTER.format(n)}" for n in range(size)
    ]


def test_metrics_match_hand_computed_values():
    text = "a b c d e f\n\n#é& <x>\n\na b c d e f\n a b c d"
    (row,) = as_dicts(
        evaluate_documents(documents(make_document_rows([text]))).drop("document")
    )
    assert row == {
        "clean_text": text,
        "n_words": 18,
        "word_chars": 22,
        "n_repeat_words": 12,
        "n_symbols": 4,
        "n_dup_lines": 1,
        "n_removed_lines": 0,
        "n_left_words": 18,
        "base_failed": True,
        "kept": False,
    }


def test_removes_boilerplate_lines_and_drops_mostly_boilerplate_documents(either_plan):
    other_source_row = {
        "doc_id": 50,
        "text": f"{prose(50)}\n{FOOTER.format(1)}",
        "source": "b",
    }
    docs_df = documents([*site(), other_source_row])
    expected = [
        *make_document_rows(f"{prose(n)}\n" for n in range(10)),
        other_source_row,
    ]
    assert_same_rows(filter_documents(docs_df), documents(expected))


def test_line_removal_requires_exceeding_both_thresholds():
    def count_removed_lines(rows, **thresholds):
        evaluated_df = evaluate_documents(documents(rows), QualityRules(**thresholds))
        return sum(values(evaluated_df, "n_removed_lines"))

    assert count_removed_lines(site()) == 11
    assert count_removed_lines(site()[:10]) == 0
    assert count_removed_lines(site(), max_line_share=1) == 0


def test_removes_footer_regardless_of_host_size(either_plan):
    large_host_rows = make_document_rows(
        [row["text"] for row in site()] + [prose(n, 12) for n in range(3000)], "b"
    )
    evaluated_df = evaluate_documents(documents(site() + large_host_rows)).filter(
        "n_removed_lines > 0"
    )
    assert values(evaluated_df, "document.source", "document.doc_id", "kept") == [
        (source, n, n < 10) for source in "ab" for n in range(11)
    ]


def test_keeps_one_intact_document_per_near_duplicate_group(either_plan):
    pages = [f"{prose(n)}\n{FOOTER.format(n)}" for n in range(60)]
    docs_df = documents(
        make_document_rows(
            pages + make_near_duplicates("one", 30) + make_near_duplicates("other", 12)
        )
    )
    bodies = [
        text.split("\nSeen by")[0] for text in values(filter_documents(docs_df), "text")
    ]
    assert sorted(bodies) == sorted(map(prose, [*range(60), "one", "other"]))


def test_drops_boilerplate_only_pages_and_keeps_near_duplicate_with_lowest_id():
    boilerplate_pages = [f"{FOOTER.format(n)}\n{'x' * n}y" for n in range(40)]
    content_pages = [f"{FOOTER.format(n)}\n{prose(n)}" for n in range(20)]
    near_duplicates = [f"{prose('copy')}\nSeen {'x' * n}" for n in range(40)]
    filtered_df = filter_documents(
        documents(
            make_document_rows(boilerplate_pages + content_pages + near_duplicates)
        )
    )
    assert values(filtered_df, "doc_id") == [*range(40, 61)]


def reference_filter_results(texts):
    """Yield the expected ``(doc_id, clean_text, kept)`` for distinct texts from a single host."""

    def normalize_line(line):
        return re.sub("[0-9]+", "0", " ".join(split_words(line)).lower())

    pages = [text.split("\n") for text in texts]
    doc_ids_by_line = {}
    for n, lines in enumerate(pages):
        for key in set(map(normalize_line, lines)) - {""}:
            doc_ids_by_line.setdefault(key, []).append(n)
    frequent_lines = {
        key for key, doc_ids in doc_ids_by_line.items() if len(doc_ids) > 10
    }

    def is_near_duplicate(n):
        non_blank_lines = filter(normalize_line, pages[n])
        return (
            sum(
                len(line) if normalize_line(line) in frequent_lines else -len(line)
                for line in non_blank_lines
            )
            > 0
        )

    def find_canonical_doc_id(key):
        duplicates = list(filter(is_near_duplicate, doc_ids_by_line[key]))
        return (
            duplicates[0]
            if len(doc_ids_by_line[key]) - len(duplicates)
            <= min(len(duplicates) - 1, 10)
            else None
        )

    canonical_doc_ids = {key: find_canonical_doc_id(key) for key in frequent_lines}
    for n, lines in enumerate(pages):
        clean_text = "\n".join(
            line
            for line in lines
            if canonical_doc_ids.get(normalize_line(line), n) == n
        )
        words, n_remaining = split_words(texts[n]), len(split_words(clean_text))
        ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        counts = Counter(ngrams)
        repeated_positions = {
            i + k
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for k in range(5)
        }
        yield n, clean_text, 5 * len(repeated_positions) <= len(
            words
        ) <= 4 * n_remaining and n_remaining >= 10


def test_filter_results_match_python_reference(either_plan):
    rng = random.Random(1)
    line_templates = [prose(n, rng.randint(1, 25)) + " {}" for n in range(60)] + [
        "",
        " ",
    ]

    def make_text(n):
        lines = [
            line.format(n) for line in rng.choices(line_templates, k=rng.randint(1, 6))
        ]
        return "\n".join([*lines, prose(-n, rng.choice([2, 9, 60]))])

    texts = list(map(make_text, range(200)))
    evaluated_df = evaluate_documents(documents(make_document_rows(texts)))
    assert values(evaluated_df, "document.doc_id", "clean_text", "kept") == list(
        reference_filter_results(texts)
    )


def test_line_frequency_ignores_exact_duplicates_and_repeats_within_document():
    texts = [prose(1)] * 40 + [prose(2, 900) + "\nagain" * 20]
    assert (
        filter_documents(documents(make_document_rows(texts)))
        .filter("n_chars > 400")
        .count()
        == 41
    )


def test_edge_case_rows_match_reference_sql(spark, tmp_path, either_plan):
    near_duplicates = make_document_rows(make_near_duplicates("one", 15), "c")
    docs_df = documents(
        [row | {"source": None} for row in site()] + EDGE_CASE_ROWS + near_duplicates
    )
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    connection = duckdb.connect()
    connection.read_parquet(f"{tmp_path}/documents.parquet/*.parquet").select(
        "doc_id, text, source"
    ).create_view("documents")
    expected = connection.sql(read_statement("quality_verdicts")).to_arrow_table()
    assert_same_rows(queries.quality_verdicts(spark, str(tmp_path)), expected)


def test_plan_has_no_shuffle_and_single_udf_evaluation():
    plan = get_physical_plan(filter_documents(materialize(documents(site()))))
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_empty_input(either_plan):
    assert filter_documents(documents([])).count() == 0
