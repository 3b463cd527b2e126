"""Test that queries with a SQL equivalent match DuckDB and avoid cross joins and row-wise UDFs."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from phasorlake.queries import all_queries, equivalent_sql, queries_with_sql
from tests.support import assert_same_rows, get_physical_plan


@pytest.fixture(scope="module")
def results(request, spark, duck, data_dir):
    """Run the selected queries on Spark and DuckDB, several at a time as small queries mostly wait."""

    def run_query(name):
        result_df = all_queries()[name](spark, data_dir)
        expected = duck.cursor().sql(equivalent_sql(name)).to_arrow_table()
        return result_df.toArrow(), expected, result_df

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_query, name)
        for item in selected_tests
        for name in item.callspec.params.values()
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", queries_with_sql())
def test_query_matches_equivalent_sql(results, name):
    actual, expected, result_df = results[name].result()
    assert actual.column_names == expected.column_names
    assert len(expected) > 0
    assert_same_rows(actual, expected, tolerance=1e-9)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_physical_plan(result_df)
    )
