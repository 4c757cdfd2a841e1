"""Test that every query with a SQL definition returns exactly the same result as that definition."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from sheafwork.definitions import has_sql_definition
from sheafwork.queries import QUERIES
from tests.helpers import assert_same_rows, run_sql_definition

QUERIES_WITH_SQL = [name for name in QUERIES if has_sql_definition(name)]


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward):
    """Yield a future of (actual, expected) results for each selected test, run concurrently to save time."""
    source_dirs = {"awkward": awkward}
    if "TEST_DATA_DIR" in os.environ:
        source_dirs["sample"] = str(request.getfixturevalue("data_root") / "sf0.001")

    def run_case(name, tables):
        return QUERIES[name](spark, source_dirs[tables]).toArrow(), run_sql_definition(
            name, source_dirs[tables]
        )

    selected = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    selected = [case for case in selected if case["tables"] in source_dirs]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_case, **case)
        for case in selected
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["awkward", "sample"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_definition(request, outcomes, name, tables):
    if tables == "sample":
        request.getfixturevalue("data_root")
    actual, expected = outcomes[name, tables].result()
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected)
    assert (
        tables == "sample" or expected.num_rows
    ), "the awkward tables should give every query something to find"
