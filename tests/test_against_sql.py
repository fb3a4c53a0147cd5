"""Tests that each query with a SQL equivalent returns exactly the same rows as the SQL."""

from __future__ import annotations

import pytest

from tests.builders import append_to_table
from tests.comparison import assert_same_rows, run_sql
from touchline.operators.ordering import SLICE_ROWS_SETTING
from touchline.queries.catalog import get_all_queries, get_equivalent_sql
from touchline.sources.tables import SCHEMAS

QUERIES = get_all_queries()
SQL = get_equivalent_sql()


def assert_query_matches_sql(spark, name, data_dir):
    assert_same_rows(QUERIES[name](spark, str(data_dir)), run_sql(SQL[name], data_dir))


@pytest.mark.parametrize("name", SQL)
def test_query_matches_sql_on_messy_tables(spark, messy_dir, name):
    assert_query_matches_sql(spark, name, messy_dir)


@pytest.mark.thorough
@pytest.mark.parametrize("name", SQL)
def test_query_matches_sql_on_sample_tables(spark, data_root, name):
    assert_query_matches_sql(spark, name, data_root / "sf0.01")


@pytest.mark.thorough
@pytest.mark.parametrize("name", QUERIES)
def test_query_returns_no_rows_on_empty_tables(spark, tmp_path, name):
    for table_name in SCHEMAS:
        append_to_table(tmp_path, table_name, [])
    assert QUERIES[name](spark, str(tmp_path)).collect() == []
