"""Test that every query with a reference SQL statement matches DuckDB's result for it."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from claimbook.plans.catalog import get_all_queries
from tests.support import assert_same_rows

QUERIES = get_all_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (statement := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}

# Queries that switch join or ranking strategy on large inputs.
SIZE_DEPENDENT = (
    "apply_refilings",
    "consistent_companies",
    "consolidate_ledger",
    "expense_facts",
    "expense_outliers",
    "market_concentration",
    "peer_comparison",
    "ranked_spenders",
)


def run(name, spark, data_dir):
    result_df = QUERIES[name](spark, data_dir)
    return result_df.columns, result_df.collect()


def assert_matches_duckdb(name, connection, columns, rows):
    expected = connection.sql(STATEMENTS[name])
    assert rows and columns == expected.columns
    assert_same_rows(rows, expected.fetchall())


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Run the selected queries concurrently, since each mostly waits on small Spark jobs."""
    tests = [test for test in request.session.items if "results" in test.fixturenames]
    query_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run, name, spark, data_dir) for name in query_names}


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(name, duck, results):
    assert_matches_duckdb(name, duck, *results[name].result())


@pytest.mark.parametrize("name", SIZE_DEPENDENT)
def test_large_input_strategy_matches_reference_sql(
    name, spark, data_dir, duck, as_at_scale
):
    assert_matches_duckdb(name, duck, *run(name, spark, data_dir))
