"""Tests that compare named queries with their reference SQL on recorded, edge-case and empty data."""

import re

import pytest

from fleetgauge.plans import plain_sql
from fleetgauge.plans.catalog import discover_queries
from tests.support import assert_equals_plain_sql, get_plan_text, write_dataset

QUERIES = discover_queries()
QUERIES_WITHOUT_SQL = sorted(set(QUERIES) - set(plain_sql.names()))


@pytest.fixture(scope="module")
def empty(spark, tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("empty"))


@pytest.mark.parametrize("tables", ["recording", "awkward", "empty"])
@pytest.mark.parametrize("name", plain_sql.names())
def test_query_matches_reference_sql(spark, request, name, tables):
    data_dir = request.getfixturevalue(tables)
    result = QUERIES[name](spark, data_dir)
    assert_equals_plain_sql(result, name, data_dir)
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", get_plan_text(result))


@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_returns_no_rows_for_empty_input(spark, empty, name):
    assert QUERIES[name](spark, empty).collect() == []


def test_every_query_has_a_docstring():
    assert all(query.__doc__ for query in QUERIES.values())
