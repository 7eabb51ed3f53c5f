"""Check that queries match their SQL definitions and avoid physical operators that scale poorly."""

import pytest

from medlattice.plans.catalog import all_queries, sql_definition
from tests.support import assert_matches_sql_definition, capture_executed_plans

QUERIES_WITH_SQL = {
    name: query for name, query in all_queries().items() if sql_definition(name)
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_with_scalable_plan_on_sample_data(spark, sample_dir, name):
    plans, result = capture_executed_plans(
        lambda: QUERIES_WITH_SQL[name](spark, sample_dir)
    )
    assert not [
        operator
        for operator in ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")
        if operator in plans
    ]
    assert_matches_sql_definition(result, name, sample_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_case_data(spark, awkward_dir, many_partitions, name):
    assert_matches_sql_definition(
        QUERIES_WITH_SQL[name](spark, awkward_dir), name, awkward_dir
    )
