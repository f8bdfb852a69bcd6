"""Every report with reference SQL equals that SQL run by DuckDB on the same tables."""

from __future__ import annotations

import pytest

from shopsight.plans import jobs
from tests.oracle import SQL_DIR, assert_same, reference_sql

BATCH_QUERIES = sorted(p.stem for p in SQL_DIR.glob("*.sql") if hasattr(jobs, p.stem))


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_matches_reference_sql(spark, sf001, name):
    df = getattr(jobs, name)(spark, sf001)
    assert_same(df, reference_sql(name), sf001)


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_matches_reference_sql_on_odd_rows(spark, odd, name):
    df = getattr(jobs, name)(spark, odd)
    assert_same(df, reference_sql(name), odd)
