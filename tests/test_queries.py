"""Compare each built-in query with its reference SQL in DuckDB, where SQL can express it."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from ebbtide.plans.catalog import QUERIES
from tests.support import (
    NON_DEFAULT_SETTINGS,
    assert_matches_sql,
    get_physical_plan,
    run_sql,
    session_settings,
)


def get_query_sql(name):
    module = f"{QUERIES[name].__module__}_sql"
    return find_spec(module) and getattr(import_module(module), name.upper(), None)


parametrize_sql_queries = pytest.mark.parametrize(
    "name", [name for name in QUERIES if get_query_sql(name)]
)


@parametrize_sql_queries
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    result_df = QUERIES[name](spark, sample_dir)
    assert "Cartesian" not in get_physical_plan(
        result_df
    ) and "NestedLoop" not in get_physical_plan(result_df)
    assert run_sql(get_query_sql(name), sample_dir)[
        1
    ], "an empty result would prove nothing"
    assert_matches_sql(result_df, get_query_sql(name), sample_dir)


@parametrize_sql_queries
def test_matches_sql_on_edge_case_data_with_non_default_settings(spark, odd_dir, name):
    with session_settings(spark, NON_DEFAULT_SETTINGS):
        assert_matches_sql(QUERIES[name](spark, odd_dir), get_query_sql(name), odd_dir)


@parametrize_sql_queries
def test_matches_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(QUERIES[name](spark, empty_dir), get_query_sql(name), empty_dir)
