"""Tests that each query with a SQL equivalent matches its results, including on edge cases."""

import pytest

from hailfare.catalogue import get_query_registry
from hailfare.plain_sql import get_query_sql
from tests.compare import assert_matches_sql

QUERIES_WITH_SQL = {
    name: query for name, query in get_query_registry().items() if get_query_sql(query)
}


@pytest.mark.parametrize("query", QUERIES_WITH_SQL.values(), ids=QUERIES_WITH_SQL)
def test_query_matches_equivalent_sql(odd_data, query):
    assert_matches_sql(odd_data.spark, query, odd_data.folder)
