"""What is kept from one run to the next: stores, cursor, failures and exports."""

from __future__ import annotations

import tempfile

import pytest

from civicmart.functions import elapsed_micros, timestamp_literal, whole_hours
from civicmart.jobs import log_landed_loads
from civicmart.operators.checks import CheckSpec
from civicmart.operators.merge import merge_versions
from civicmart.plans import ingest, merge_on_read, publish, suite
from civicmart.plans.lake import Lake
from civicmart.sinks.snapshots import read_current, read_partitions, replace_partitions
from tests.helpers import request_rows


@pytest.fixture
def lake():
    return Lake(tempfile.mkdtemp(prefix="lake-"))


def test_a_write_empties_the_values_it_owns(spark, lake):
    rows = spark.createDataFrame([("a:1", 1), ("b", 2)], "k string, n int")
    replace_partitions(rows, lake.backup, "k")
    replace_partitions(rows.limit(0), lake.backup, "k", ["a:1"])
    got = read_partitions(spark, lake.backup, "k")
    assert [tuple(r) for r in got.collect()] == [("b", 2)]
    assert all("k=b" in name for name in got.inputFiles())  # nothing else is opened
    replace_partitions(rows.limit(0), lake.backup, "k", ["b"])
    assert read_partitions(spark, lake.backup, "k").count() == 0


def test_full_refresh_resets_the_cursor(spark, lake):
    def feed(*times):
        return request_rows(spark, [{"unique_key": t, "updated_date": t, "_load_id": "1", "_row_id": t} for t in times])

    ingest.full_refresh(feed("2025-01-02 11:00:00", "2025-01-02 13:00:00"), lake, "1")
    assert ingest.current_cursor(spark, lake) == "2025-01-02 13:00:00"
    ingest.full_refresh(feed("2025-01-02 11:00:00"), lake, "2")
    assert ingest.current_cursor(spark, lake) == "2025-01-02 11:00:00"


def test_added_batches_equal_a_full_merge_before_and_after_compaction(spark, lake):
    def load(number, *keys):
        return request_rows(
            spark, [{"unique_key": k, "updated_date": f"2025-01-{d:02d} 00:00:00", "_load_id": str(number), "_row_id": f"{number}{k}"} for k, d in keys]
        )

    landed = load(0, ("a", 5), ("b", 5), ("c", 5))
    ingest.write_requests(lake, merge_versions(landed))
    compacted = []
    for number in range(1, merge_on_read.COMPACT_EVERY + 2):
        batch = load(number, ("a", 5 + number), ("b", 5 - number % 5), (f"new{number}", 1), (None, 9))
        landed = landed.unionByName(batch)
        for _ in range(2 if number == 1 else 1):  # adding a batch again changes nothing
            merge_on_read.add_batches(lake, batch)
        compacted.append(merge_on_read.compact(spark, lake))
        table = merge_on_read.read(spark, lake)
        assert sorted(map(tuple, table.collect())) == sorted(map(tuple, merge_versions(landed).collect()))
    assert compacted.count(True) == 1 and merge_on_read.waiting_batches(spark, lake) == 1


def test_the_next_run_continues_from_logged_loads(spark, lake):
    times = {"9": "02 10", "10": "02 12", "11": "02 11"}
    rows = [{"unique_key": k, "updated_date": f"2025-01-{t}:00:00", "_load_id": k, "_row_id": k} for k, t in times.items()]
    log = log_landed_loads(lake, request_rows(spark, rows))
    assert sorted((r["load_id"], r["kind"]) for r in log.collect()) == [("10", "incremental"), ("11", "backfill"), ("9", "incremental")]
    assert ingest.current_cursor(spark, lake) == "2025-01-02 12:00:00"


def test_failures_of_a_check_that_passes_now_are_gone(spark, lake):
    spec = CheckSpec(1, "has_key", "requests", "unique_key", "not_null", None, None, None, None, None, None, None, None, "fail")
    for key, stored in ((None, 1), ("a", 0)):
        models = {"requests": request_rows(spark, [{"unique_key": key}])}
        outcomes = suite.check_outcomes(models, [spec])
        assert len(suite.store_failures(lake, models, [spec], outcomes).collect()) == stored
        assert read_current(spark, lake.failures("has_key")).count() == stored


def test_a_blocked_export_leaves_the_previous_one(spark, lake):
    publish.export_reports(lake, {"days": spark.range(2), "types": spark.range(1)}, True)
    counts = publish.export_reports(lake, {"days": spark.range(5), "types": spark.range(5)}, False)
    assert {r["rows_written"] for r in counts.collect()} == {5}
    assert publish.read_export(spark, lake, "days").count() == 2


def test_hours_do_not_depend_on_the_session_zone(spark):
    start, end = timestamp_literal("2025-03-09 01:30:00"), timestamp_literal("2025-03-09 05:29:59.5")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        for name in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", name)
            row = spark.range(1).select(whole_hours(start, end), whole_hours(end, start), elapsed_micros(start, end)).first()
            assert tuple(row) == (3, -3, 14_399_500_000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
