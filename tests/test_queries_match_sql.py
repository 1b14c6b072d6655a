"""Check that every query with an exact result matches its reference SQL."""

import pytest

from blotter.catalog import QUERIES
from tests.comparison import SQL_BY_QUERY, assert_same_table, run_sql
from tests.plans import executed_plans

UNSCALABLE_OPERATORS = {
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
}

parametrize_exact_queries = pytest.mark.parametrize("name", SQL_BY_QUERY)


def run_query(spark, query_name, data_dir):
    """Return the query result, asserting no Cartesian or nested loop join or row-wise Python UDF."""
    with executed_plans() as plans:
        result = QUERIES[query_name](spark, data_dir).toArrow()
    assert not [
        operator for operator in UNSCALABLE_OPERATORS if operator in "".join(plans)
    ]
    return result


def assert_query_matches_sql(spark, query_name, data_dir):
    assert_same_table(
        run_query(spark, query_name, data_dir),
        run_sql(SQL_BY_QUERY[query_name], data_dir),
    )


@parametrize_exact_queries
def test_matches_sql_on_typical_data(spark, name, small_data):
    assert_query_matches_sql(spark, name, small_data)


@parametrize_exact_queries
def test_matches_sql_on_edge_case_data_across_many_tasks(
    spark, name, odd_data, as_on_a_cluster
):
    assert_query_matches_sql(spark, name, odd_data)


@parametrize_exact_queries
def test_matches_sql_on_single_day_without_ansi_mode(
    spark, name, one_day_data, settings
):
    settings({"spark.sql.ansi.enabled": "false"})
    assert_query_matches_sql(spark, name, one_day_data)


@parametrize_exact_queries
def test_matches_sql_on_empty_tables(spark, name, empty_data):
    assert_query_matches_sql(spark, name, empty_data)


@pytest.mark.parametrize("name", [name for name in QUERIES if name not in SQL_BY_QUERY])
def test_queries_without_reference_sql_have_stable_schema(
    spark, name, odd_data, one_day_data, empty_data
):
    results = [
        run_query(spark, name, data_dir)
        for data_dir in (odd_data, one_day_data, empty_data)
    ]
    assert results[0].num_rows > 0
    assert len({tuple(zip(r.schema.names, r.schema.types)) for r in results}) == 1
