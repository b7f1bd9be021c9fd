"""Every job that reference SQL can state equals that SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from civicmart import jobs
from civicmart.plans.reference_sql import all_query_sql
from tests.conftest import assert_same_rows, duck_for, rows_of_duck, rows_of_spark

ORDERED = {"daily_totals", "top_complaints", "resolution_by_type", "health_30d", "latest_health", "anomaly_days"}

SQL = all_query_sql()


@pytest.fixture(scope="module")
def duck(sf001):
    return duck_for(sf001)


@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_sql(spark, sf001, duck, name):
    df = getattr(jobs, name)(spark, sf001)
    got = rows_of_spark(df)
    want = rows_of_duck(duck, SQL[name])
    assert_same_rows(got, want, ordered=name in ORDERED)
    assert [c.lower() for c in df.columns] == [d[0] for d in duck.execute(SQL[name]).description]
