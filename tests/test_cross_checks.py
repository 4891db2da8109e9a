"""Tests that every query with a reference SQL statement exactly matches the DuckDB result."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from fragledger.plans.catalog import QUERIES
from tests.support import collect_row_counts, connect_duckdb

SQL_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def _discover_sql_statements():
    for name, query in QUERIES.items():
        module = f"{query.__module__}_sql"
        if find_spec(module) and hasattr(import_module(module), name.upper()):
            yield name, getattr(import_module(module), name.upper())


STATEMENTS = dict(_discover_sql_statements())


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield futures for the dtypes and rows of the selected queries.

    Queries run concurrently because a single query leaves cores idle.
    """

    def run_query(name, data_dir):
        result_df = QUERIES[name](spark, data_dir)
        return result_df.dtypes, collect_row_counts(result_df)

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (name, data): pool.submit(run_query, name, request.getfixturevalue(data))
        for name, data in ((case["name"], case["data"]) for case in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("data", ["awkward_dir", "small_dir", "empty_dir"])
def test_query_matches_reference_sql(results, request, name, data):
    connection = connect_duckdb(request.getfixturevalue(data))
    expected = connection.sql(STATEMENTS[name])
    expected_types = [
        SQL_TYPES.get(str(sql_type), str(sql_type).lower())
        for sql_type in expected.types
    ]

    dtypes, row_counts = results[name, data].result()

    assert dtypes == list(zip(expected.columns, expected_types))
    assert row_counts == Counter(expected.fetchall())


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in STATEMENTS])
@pytest.mark.parametrize("data", ["empty_dir"])
def test_query_without_reference_sql_returns_no_rows_for_empty_feed(
    results, name, data
):
    _, row_counts = results[name, data].result()
    assert not row_counts
