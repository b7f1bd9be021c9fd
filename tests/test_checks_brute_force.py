"""The check suite against a brute-force evaluation: models from the reference SQL,
each configured check computed in plain Python over their rows."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from civicmart import jobs
from civicmart.operators.checks import load_specs
from civicmart.plans.reference_sql import model_sql
from civicmart.sources.tables import read_check_specs
from tests.conftest import duck_for

AS_OF = "2025-05-21 05:00:00"


def typed_bound(text, sample):
    if text is None:
        return None
    if text == "now":
        return dt.datetime.fromisoformat(AS_OF)
    if isinstance(sample, dt.datetime):
        return dt.datetime.fromisoformat(text if "T" in text or " " in text else text + " 00:00:00")
    return float(text)


def brute_force(spec, rows: list[dict]):
    col = spec.column_name
    if spec.check_type == "not_null":
        failures = sum(1 for r in rows if r[col] is None)
        return failures, "fail" if failures else "pass"
    if spec.check_type == "unique":
        counts = Counter(r[col] for r in rows if r[col] is not None)
        failures = sum(1 for n in counts.values() if n > 1)
        return failures, "fail" if failures else "pass"
    if spec.check_type == "accepted_values":
        failures = len({r[col] for r in rows if r[col] is not None and r[col] not in spec.accepted_values})
        return failures, "fail" if failures else "pass"
    if spec.check_type == "between":
        values = [r[col] for r in rows if r[col] is not None]
        sample = values[0] if values else None
        lo, hi = typed_bound(spec.min_value, sample), typed_bound(spec.max_value, sample)
        bad = sum(1 for v in values if (lo is not None and v < lo) or (hi is not None and v > hi))
        share = 1.0 if not values else (len(values) - bad) / len(values)
        return bad, "pass" if share >= (spec.mostly if spec.mostly is not None else 1.0) else "fail"
    if spec.check_type == "row_count":
        n = len(rows)
        lo = None if spec.min_value is None else int(spec.min_value)
        hi = None if spec.max_value is None else int(spec.max_value)
        failures = int((lo is not None and n < lo) or (hi is not None and n > hi))
        return failures, "fail" if failures else "pass"
    return None


@pytest.fixture(scope="module")
def model_rows(sf001):
    con = duck_for(sf001)
    out = {}
    for name, sql in model_sql(AS_OF).items():
        cur = con.execute(sql)
        names = [d[0] for d in cur.description]
        out[name] = [dict(zip(names, r)) for r in cur.fetchall()]
    return out


def test_suite_matches_brute_force(spark, sf001, model_rows):
    specs = load_specs(read_check_specs(spark, sf001))
    got = {r["test_name"]: (r["failures"], r["status"]) for r in jobs.check_results(spark, sf001).collect()}
    assert len(got) == len(specs)
    checked = 0
    for spec in specs:
        want = brute_force(spec, model_rows[spec.model])
        if want is None:
            continue
        assert got[spec.test_name] == want, spec.test_name
        checked += 1
    assert checked == sum(1 for s in specs if s.check_type in ("not_null", "unique", "accepted_values", "between", "row_count"))


def test_gate_counts_outcomes(spark, sf001):
    results = jobs.check_results(spark, sf001).collect()
    (gate,) = jobs.quality_gate(spark, sf001).collect()
    statuses = Counter(r["status"] for r in results)
    assert (gate["checks"], gate["failed"], gate["warned"], gate["errored"]) == (
        len(results), statuses["fail"], statuses["warn"], statuses["error"],
    )
    assert gate["publish"] == (statuses["fail"] == 0 and statuses["error"] == 0)
    alerts = {r["test_name"] for r in jobs.monitor_alerts(spark, sf001).collect()}
    assert alerts == {r["test_name"] for r in results if r["status"] != "pass"}


def test_stored_failures_equal_failures(spark, sf001):
    results = {r["test_name"]: r["failures"] for r in jobs.check_results(spark, sf001).collect()}
    stored = {r["test_name"]: r["stored_rows"] for r in jobs.store_failures(spark, sf001).collect()}
    assert stored and all(stored[name] == results[name] for name in stored)
