"""Check that every query with an equivalent SQL statement returns the same rows as that statement.

Query planning dominates runtime on small tables, so the selected queries are checked concurrently
and each test then reports its own result.
"""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from stopclock.plans.catalog import discover_queries
from stopclock.plans.statements import build_query_statements
from tests.comparison import assert_matches_sql
from tests.conftest import large_input_paths

QUERIES = discover_queries()
STATEMENTS = build_query_statements(QUERIES)


def submit_selected_checks(
    request: pytest.FixtureRequest, spark, data_dir: str
) -> dict[str, Future]:
    def check_query(name: str) -> None:
        assert_matches_sql(QUERIES[name](spark, data_dir), STATEMENTS[name], data_dir)

    selected_tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    query_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {name: pool.submit(check_query, name) for name in query_names}


@pytest.fixture(scope="module")
def sample_checks(request, spark, small_dir):
    return submit_selected_checks(request, spark, small_dir)


@pytest.fixture(scope="module")
def messy_checks(request, spark, messy_dir):
    with large_input_paths(spark):
        return submit_selected_checks(request, spark, messy_dir)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_sample_data(sample_checks, name):
    sample_checks[name].result()


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_sql_on_messy_data_with_large_input_paths(messy_checks, name):
    messy_checks[name].result()
