"""Core jobs equal their reference SQL on the odd tables: NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import pytest

from civicmart import jobs
from civicmart.plans.reference_sql import all_query_sql
from tests.conftest import assert_same_rows, duck_for, rows_of_duck, rows_of_spark

NAMES = [
    "merge_upsert",
    "merge_rejects",
    "late_versions",
    "load_summary",
    "stage_requests",
    "complaints_daily",
    "resolution_time",
    "open_requests",
    "feed_health",
    "typed_ingest",
    "fetch_summary",
    "dimension_anomalies",
    "intake_outages",
    "affected_addresses",
    "returning_problems",
    "nearby_open_requests",
]


@pytest.fixture(scope="module")
def duck_odd(odd):
    return duck_for(odd)


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql_on_odd_tables(spark, odd, duck_odd, name):
    got = rows_of_spark(getattr(jobs, name)(spark, odd))
    assert_same_rows(got, rows_of_duck(duck_odd, all_query_sql()[name]))
