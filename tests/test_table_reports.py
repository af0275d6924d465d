"""Every table report against its expected-result SQL, on the small and the odd tables."""

from __future__ import annotations

import pytest

from shoplens.plans import sql, tables
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("name", sql.names())
def test_matches_expected_sql(spark, small_tables, name):
    df = getattr(tables, name)(spark, small_tables)
    assert_same_rows(df, small_tables, sql.load(name))


@pytest.mark.parametrize("name", sql.names())
def test_matches_expected_sql_on_odd_rows(spark, odd_tables, name):
    df = getattr(tables, name)(spark, odd_tables)
    assert_same_rows(df, odd_tables, sql.load(name))
