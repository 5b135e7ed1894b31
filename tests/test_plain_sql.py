"""Test that every named query with reference SQL matches DuckDB's result for that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from quoteyard.catalog import has_reference_sql, discover_queries, load_reference_sql
from quoteyard.schemas import LOG_TABLES, STORED_TABLES
from tests.support import assert_same_rows, connect_duckdb, append_parquet_file

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if has_reference_sql(name)]
QUERIES_WITH_ORDERED_GROUPS = [
    "offset_paged_scan",
    "consumer_lag",
    "market_model_betas",
]


def assert_matches_sql(actual, query_name, folder):
    expected = (
        connect_duckdb(folder).sql(load_reference_sql(query_name)).to_arrow_table()
    )
    assert expected.num_rows > 0
    assert_same_rows(actual, expected)


@pytest.fixture(scope="module")
def running():
    with ThreadPoolExecutor(4) as pool:
        yield pool, {}
        pool.shutdown(cancel_futures=True)


@pytest.fixture
def result_on(spark, request, running):
    """Return a function that gets the result of the current test's query for a data folder.

    Queries on small tables leave most cores idle, so the first parametrized case submits the
    queries for all cases of the test to a thread pool.
    """
    pool, futures = running
    cases = [item for item in request.session.items if item.obj is request.function]

    def run_query(name, folder):
        return QUERIES[name](spark, folder).toArrow()

    def get_result(folder):
        for name in (case.callspec.params["name"] for case in cases):
            if (name, folder) not in futures:
                futures[name, folder] = pool.submit(run_query, name, folder)
        return futures[request.node.callspec.params["name"], folder].result()

    return get_result


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    folder = tmp_path_factory.mktemp("empty")
    for spec in (*STORED_TABLES, *LOG_TABLES):
        append_parquet_file(folder, spec, [])
    return str(folder)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_reference_sql_on_dirty_data(result_on, rough_dir, name):
    assert_matches_sql(result_on(rough_dir), name, rough_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_ORDERED_GROUPS)
def test_matches_reference_sql_when_large_groups_are_split(
    spark, rough_dir, large_groups, name
):
    assert_matches_sql(QUERIES[name](spark, rough_dir), name, rough_dir)
