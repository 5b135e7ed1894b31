"""Test that results stay exact when shuffle output is lost mid-query, simulating executor loss."""

import pytest

from quoteyard.catalog import discover_queries, load_reference_sql
from tests.support import assert_same_rows, connect_duckdb


@pytest.mark.parametrize("name", ["task_tree_roots", "offset_paged_scan"])
def test_query_recovers_from_lost_shuffle_output(
    spark, data_dir, large_groups, losses, name
):
    actual = discover_queries()[name](spark, data_dir).toArrow()
    assert losses
    assert_same_rows(
        actual, connect_duckdb(data_dir).sql(load_reference_sql(name)).to_arrow_table()
    )
