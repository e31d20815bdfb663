"""Compare each query's output with its reference SQL, executed in DuckDB."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from emberscope.queries import all_queries, has_reference_sql, load_reference_sql
from tests.limits import shrunk_limits
from tests.results import assert_matches_sql

QUERIES = {
    name: query for name, query in all_queries().items() if has_reference_sql(name)
}


def compare_selected(request, spark, input_dir) -> dict[str, Future]:
    """Run the selected comparisons concurrently, since small Spark jobs leave most cores idle."""

    def compare_query(name):
        return assert_matches_sql(
            QUERIES[name](spark, str(input_dir)), load_reference_sql(name), input_dir
        )

    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(compare_query, name) for name in query_names}


@pytest.fixture(scope="module")
def sample_comparisons(request, spark, data_dir):
    return compare_selected(request, spark, data_dir / "sf0.01")


@pytest.fixture(scope="module")
def odd_comparisons(request, spark, odd_dir):
    with shrunk_limits(spark):
        return compare_selected(request, spark, odd_dir)


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_on_sample_tables(sample_comparisons, name):
    assert sample_comparisons[name].result() > 0


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_on_edge_cases_with_forced_group_splits(
    odd_comparisons, name
):
    assert odd_comparisons[name].result() > 0
