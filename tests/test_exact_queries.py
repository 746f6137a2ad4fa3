"""Tests that every query with a reference SQL definition returns the same result as that SQL."""

import pytest

from tests.support import assert_same_rows
from tillcast.plans.catalog import queries
from tillcast.plans.sql import definitions, build_statement


@pytest.mark.parametrize("name", [name for name in queries() if name in definitions()])
def test_query_matches_reference_sql(spark, chain, name):
    expected = chain.table(name)
    assert expected.num_rows > 0
    assert_same_rows(queries()[name](spark, chain.folder), expected)


def test_statement_includes_dependencies_in_order(tiny):
    assert_same_rows(
        tiny.query(build_statement("time_split")), tiny.table("time_split")
    )
    assert build_statement("time_split").index("sales_panel AS") < build_statement(
        "time_split"
    ).index("feature_table AS")
