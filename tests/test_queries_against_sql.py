"""Every query with reference SQL returns exactly the same result as running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_table
from wordatlas.queries.catalog import all_queries, get_reference_sql

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}


@pytest.fixture(scope="module")
def runs(spark, tables, request):
    """Run the selected queries concurrently in one session; return (rows, plan) futures by name."""

    def run_query(name: str):
        result = QUERIES_WITH_SQL[name](spark, tables.folder)
        return result.toArrow(), result._jdf.queryExecution().executedPlan().toString()

    selected_tests = (
        item for item in request.session.items if "runs" in item.fixturenames
    )
    names = [item.callspec.params["name"] for item in selected_tests]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_query, name) for name in names}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(tables, runs, name):
    result, plan = runs[name].result()
    expected = tables.sql(get_reference_sql(QUERIES_WITH_SQL[name]))
    assert expected.num_rows > 0
    assert_same_table(result, expected)
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert forbidden_operator not in plan


@pytest.mark.parametrize(
    "name", ["distinct_location_counts", "totals_as_of_request", "lookup_cell_activity"]
)
def test_query_matches_reference_sql_without_broadcasts(
    spark, tables, no_broadcasts, name
):
    result = QUERIES_WITH_SQL[name](spark, tables.folder)
    assert_same_table(
        result.toArrow(), tables.sql(get_reference_sql(QUERIES_WITH_SQL[name]))
    )
