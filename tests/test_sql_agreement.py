"""Check that every query with a DuckDB reference statement returns the same result as that SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

import pytest

from tests import tangled_forum
from tests.helpers import assert_rows, run_sql
from threadmill.plans.catalog import QUERIES

STATEMENTS = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module", params=["sample", "tangled"])
def run(request, spark, strained_spark, tables_dir, tmp_path_factory):
    """Yield the table directory and futures for the selected queries, run concurrently for speed."""
    session, data_dir = spark, tables_dir
    if request.param == "tangled":
        session, data_dir = strained_spark, tangled_forum.write_tables(
            tmp_path_factory.mktemp("t")
        )

    def run_query(name):
        result_df = QUERIES[name](session, data_dir)
        return result_df.columns, result_df.collect()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    query_names = [case["name"] for case in cases if case["run"] == request.param]
    pool = ThreadPoolExecutor(4)
    yield data_dir, {
        name: pool.submit(copy_context().run, run_query, name) for name in query_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(run, name):
    data_dir, futures = run
    columns, rows = futures[name].result()
    expected_columns, expected_rows = run_sql(data_dir, STATEMENTS[name])
    assert expected_rows, "the tables do not exercise this query"
    assert columns == expected_columns
    assert_rows(rows, expected_rows)
