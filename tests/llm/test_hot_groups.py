"""Tests that hot keys are spread across tasks even with AQE and automatic broadcasts disabled."""

import pytest
from pyspark.sql import functions as F

from quoteyard.llm import quality_rules
from quoteyard.llm.linking import assign_blocks
from quoteyard.llm.quality_rules import evaluate_documents
from tests.llm.corpus import documents, make_document_rows, prose
from tests.support import values


@pytest.fixture(autouse=True)
def plain_session(configure, monkeypatch):
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(quality_rules, "INLINE_LINES", -1)


def max_partition_fraction(df):
    partition_sizes = values(df.groupBy(F.spark_partition_id()).count(), "count")
    return max(partition_sizes) / sum(partition_sizes)


def test_hot_bucket_is_split_into_blocks_without_skew(spark):
    members = spark.range(6000).selectExpr(
        "id AS node", "if(id < 4096, -1, id) AS bucket"
    )
    blocks = assign_blocks(members, ["bucket"], F.lit(1 / 512))
    assert values(blocks.groupBy("bucket", "blocks").count()) == [(-1, 8, 4096)]
    assert max_partition_fraction(blocks) < 0.3


def test_boilerplate_is_removed_from_duplicates_without_skew():
    bodies = [prose(n) for n in range(12)] + [prose(0)] * 600
    evaluated = evaluate_documents(
        documents(make_document_rows(f"Menu\n{body}\nImprint" for body in bodies))
    )
    assert values(evaluated, "clean_text") == sorted(bodies)
    assert max_partition_fraction(evaluated) < 0.3


def test_boilerplate_is_removed_at_any_position_in_long_text():
    body_lines = prose("long", 60_000).split("\n")
    lines = [
        line
        for n, body_line in enumerate(body_lines)
        for line in ["Menu"] * (n % 3) + [body_line]
    ]
    other_texts = [f"{prose(n)}\nMenu" for n in range(12)]
    evaluated = evaluate_documents(
        documents(make_document_rows(["\n".join(lines), *other_texts]))
    )
    long_doc = evaluated.filter("document.doc_id = 0").first()
    assert long_doc.clean_text == "\n".join(body_lines)
    assert long_doc.n_removed_lines == len(lines) - len(body_lines)
