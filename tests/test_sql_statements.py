"""Each job with a DuckDB statement beside it returns exactly that statement's rows."""

from __future__ import annotations

import pytest

from hearth.plans import sql_statement, sql_statement_names
from hearth.plans.catalog import JOBS
from tests.compare import assert_same


@pytest.mark.parametrize("name", sql_statement_names())
def test_matches_sql_statement(spark, sf_small, name):
    df = JOBS[name](spark, sf_small)
    assert_same(df, sf_small, sql_statement(name))


@pytest.mark.parametrize("name", sql_statement_names())
def test_matches_sql_statement_on_odd_rows(spark, odd_dir, name):
    df = JOBS[name](spark, odd_dir)
    assert_same(df, odd_dir, sql_statement(name))
