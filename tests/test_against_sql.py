"""Check that each query with a DuckDB reference statement returns the same rows as that statement."""

import inspect

import pytest

from tests import tables
from tests.comparing import assert_matches_sql, assert_rows_equal, collect_rows
from tickmark.cli import QUERIES

SQL_STATEMENTS = {
    name: getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None)
    for name, query in QUERIES.items()
}
WITH_SQL = [name for name, statement in SQL_STATEMENTS.items() if statement]
WITHOUT_SQL = [
    name for name in QUERIES if name not in WITH_SQL and name != "schema_check"
]


def assert_query_matches_sql(spark, name, input_dir):
    assert_matches_sql(
        QUERIES[name](spark, str(input_dir)), input_dir, SQL_STATEMENTS[name]
    )


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_sample_data(spark, data_dir, name):
    assert_query_matches_sql(spark, name, data_dir / "sf0.001")


@pytest.mark.parametrize("name", WITH_SQL)
def test_large_data_code_paths_match_sql_on_dirty_data(
    spark, odd_books, as_if_large, name
):
    assert_query_matches_sql(spark, name, odd_books)


@pytest.mark.parametrize("name", WITH_SQL)
def test_matches_sql_on_empty_input(spark, empty_books, name):
    assert_query_matches_sql(spark, name, empty_books)


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_estimates_and_scores_are_empty_for_empty_input(spark, empty_books, name):
    assert QUERIES[name](spark, empty_books).collect() == []


@pytest.mark.parametrize("name", WITHOUT_SQL)
def test_estimates_and_scores_are_independent_of_row_order(
    spark, odd_books, tmp_path, name
):
    reversed_tables = {
        table: rows[::-1]
        for table, rows in tables.generate_dirty_tables(seed=1).items()
    }
    reversed_dir = tables.write_tables(tmp_path, reversed_tables)
    assert_rows_equal(
        QUERIES[name](spark, reversed_dir),
        collect_rows(QUERIES[name](spark, odd_books)),
    )
