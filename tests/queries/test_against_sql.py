"""Tests that every query with a reference SQL statement matches the DuckDB result."""

import pytest

from tests.comparing import assert_matches_sql
from wardline.queries.catalog import QUERIES

parametrize_sql_queries = pytest.mark.parametrize(
    "name", [name for name, query in QUERIES.items() if query.sql]
)


def check(spark, name, data_dir):
    query = QUERIES[name]
    assert_matches_sql(query.run(spark, data_dir), query.sql, data_dir)


@parametrize_sql_queries
def test_matches_sql_on_typical_data(spark, name, small_data):
    check(spark, name, small_data)


@parametrize_sql_queries
def test_matches_sql_on_edge_cases_with_large_table_code_paths(
    spark, name, awkward_data, as_if_large
):
    check(spark, name, awkward_data)


@parametrize_sql_queries
def test_matches_sql_on_empty_tables(spark, name, empty_data):
    check(spark, name, empty_data)
