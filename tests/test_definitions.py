"""Check every exact query against its reference SQL definition."""

from __future__ import annotations

import inspect
from pathlib import Path

import pytest

from eventlens.definitions import definition
from eventlens.plans.index import discover_queries
from tests.support import (
    FEED_COLUMNS,
    assert_same_rows,
    run_reference_sql,
    force_key_splitting,
    write_feeds,
)

QUERIES = discover_queries()
EXACT_QUERIES = [
    name
    for name, query in QUERIES.items()
    if Path(inspect.getfile(query)).with_name(f"{name}.sql").exists()
]


@pytest.fixture(scope="module")
def stored_results(spark, stored_dir, side_by_side):
    return side_by_side(
        "stored_results", lambda name: QUERIES[name](spark, stored_dir).toArrow()
    )


@pytest.fixture(scope="module")
def odd_results(spark, odd_dir, side_by_side):
    with force_key_splitting():
        return side_by_side(
            "odd_results", lambda name: QUERIES[name](spark, odd_dir).toArrow()
        )


@pytest.fixture(scope="module")
def empty_results(spark, tmp_path_factory, side_by_side):
    empty_dir = write_feeds(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(FEED_COLUMNS, ())
    )
    return side_by_side(
        "empty_results", lambda name: QUERIES[name](spark, empty_dir).collect()
    )


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql_on_stored_feeds(stored_dir, stored_results, name):
    expected = run_reference_sql(name, stored_dir)
    assert expected.num_rows > 0
    assert_same_rows(stored_results[name].result(), expected)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql_on_edge_cases_with_split_keys(
    odd_dir, odd_results, name
):
    expected = run_reference_sql(name, odd_dir)
    assert expected.num_rows > 0
    assert_same_rows(odd_results[name].result(), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_for_empty_feeds(empty_results, name):
    assert empty_results[name].result() == []


def test_unknown_definition_raises_lookup_error():
    with pytest.raises(LookupError, match="no_such_query"):
        definition("no_such_query")
