"""Tests comparing each built-in query with its SQL equivalent, where one exists."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql, create_duckdb_views
from weirline.queries import (
    analyses,
    cleaning,
    first_generation,
    reconciliation,
    reports,
)
from weirline.queries.sql import SqlRegistry
from weirline.scaling.execution import materialise

SQL = SqlRegistry()
QUERIES = {
    name: query
    for module in (cleaning, reconciliation, reports, first_generation, analyses)
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if name in SQL and query.__module__ == module.__name__
}


@pytest.fixture(scope="module")
def database(medium_dir):
    return create_duckdb_views(medium_dir)


@pytest.fixture(scope="module")
def results(request, spark, medium_dir):
    """Run the selected queries concurrently, since planning dominates their runtime on small tables."""
    tests = (
        item
        for item in request.session.items
        if item.originalname == "test_query_matches_sql"
    )
    query_names = [test.callspec.params["name"] for test in tests]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        name: pool.submit(
            lambda query: materialise(query(spark, medium_dir)), QUERIES[name]
        )
        for name in query_names
    }
    pool.shutdown(cancel_futures=True)


def test_conflicting_fields_match_sql(spark, medium_dir, database):
    counts_df = reconciliation.conflict_diff(spark, medium_dir).drop("examples")
    assert_matches_sql(counts_df, database, SQL["conflicting_fields"])
