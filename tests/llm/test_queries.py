"""Tests for the named corpus queries, run against the sample tables."""

import duckdb
import pytest
from pyspark.sql import functions as F

from quoteyard.llm import queries
from quoteyard.llm.__main__ import main
from quoteyard.llm.sql import read_statement
from tests.support import assert_same_rows, get_physical_plan


def run_reference_sql(data_dir, name):
    connection = duckdb.connect()
    connection.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
    return connection.sql(read_statement(name)).to_arrow_table()


@pytest.mark.parametrize(
    "name", ["similar_documents", "quality_verdicts", "collocations"]
)
def test_query_matches_reference_sql_after_shuffle_output_loss(
    spark, data_dir, losses, name
):
    actual = getattr(queries, name)(spark, data_dir).toArrow()
    assert losses
    assert_same_rows(actual, run_reference_sql(data_dir, name))


def test_quality_scores_agree_with_held_out_labels(spark, data_dir):
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    scored_df = queries.quality_scores(spark, data_dir).join(labels_df, "doc_id")
    keep_rates = dict(
        scored_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert keep_rates[1] >= 0.98 and keep_rates[0] <= 0.1


@pytest.mark.parametrize("name", ["url_verdicts", "license_labels", "secret_findings"])
def test_scan_queries_use_no_python_udfs(spark, data_dir, name):
    result_df = getattr(queries, name)(spark, data_dir)
    assert not any(
        keyword in get_physical_plan(result_df)
        for keyword in ("Python", "Arrow", "Pandas")
    )
    assert result_df.count() > 0


@pytest.mark.parametrize("name", ["source_mix", "stored_tokens", "packed_pieces"])
def test_cli_writes_output_for_every_document(spark, data_dir, tmp_path, name):
    main([name, "--data", data_dir, "--output", f"{tmp_path}/result"])
    output_df = spark.read.parquet(f"{tmp_path}/result").select("doc_id").distinct()
    assert_same_rows(
        output_df, spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id")
    )
