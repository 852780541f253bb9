"""Each job with an independent DuckDB statement returns the same rows, at sf0.01 and on the
small tables with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from kassa import jobs
from kassa.plans.duckdb_queries import BY_QUERY

from compare import assert_same, duckdb_over


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_duckdb(spark, sf_medium, name):
    con = duckdb_over(sf_medium)
    assert_same(getattr(jobs, name)(spark, sf_medium), con, BY_QUERY[name])


@pytest.mark.parametrize("name", sorted(BY_QUERY))
def test_matches_duckdb_on_odd_rows(spark, name):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables")
    assert_same(getattr(jobs, name)(spark, odd), duckdb_over(odd), BY_QUERY[name])
