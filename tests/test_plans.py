"""Plan properties: pruning reaches the files, no Python runs in models or reports,
and the marts agree with staging and with each other."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from civicmart import jobs
from civicmart.operators.merge import put_rows, upsert, winning_rows
from civicmart.plans import ingest, marts, publish, reports
from civicmart.plans.lake import Lake
from civicmart.sinks.snapshots import read_current, replace_table
from tests.helpers import request_versions


def executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_mart_scan_reads_only_its_columns(spark, sf001):
    plan = jobs.complaints_daily(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scan = next(line for line in plan.split("\n") if "FileScan parquet" in line)
    for unused in ("resolution_description", "incident_address", "bbl", "latitude"):
        assert unused not in scan
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_stored_daily_mart_prunes_day_partitions(spark, sf001):
    path = tempfile.mkdtemp(prefix="mart-") + "/complaints_daily"
    replace_table(jobs.complaints_daily(spark, sf001), path, partition_by="complaint_date", cluster_by=["borough"])
    recent = reports.daily_totals(read_current(spark, path), "2025-05-21 05:00:00")
    plan = executed_plan(recent)
    scan = next(line for line in plan.split("\n") if "FileScan parquet" in line)
    assert "PartitionFilters: [isnotnull(complaint_date" in scan and ">= 2025-04-21" in scan


def test_no_python_in_models_or_reports(spark, sf001):
    for name in ["complaints_daily", "resolution_time", "open_requests", "feed_health", "top_complaints",
                 "channel_mix", "resolution_by_type", "open_by_age", "anomaly_days", "late_versions", "typed_ingest"]:
        plan = getattr(jobs, name)(spark, sf001)._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "PythonUDF" not in plan, name


def test_daily_mart_totals_equal_filtered_staging(spark, sf001):
    stg = jobs.staged_requests(spark, sf001)
    cd = marts.complaints_daily(stg)
    total = cd.agg(F.sum("total_requests")).first()[0]
    assert total == stg.filter(F.col("created_at") >= F.lit("2025-01-01 00:00:00").cast("timestamp_ntz")).count()
    per_day_cd = {r[0]: r[1] for r in cd.groupBy("complaint_date").agg(F.sum("total_requests")).collect()}
    per_day_fh = {r["complaint_date"]: r["row_count"] for r in marts.feed_health(stg).collect()}
    assert per_day_cd == per_day_fh


def test_build_marts_reports_written_rows(spark, sf001):
    lake = Lake(tempfile.mkdtemp(prefix="lake-"))
    stg = jobs.staged_requests(spark, sf001)
    defined = publish.define_marts(stg)
    stored = publish.materialize_marts(lake, defined)
    summary = {r["model"]: r["rows_written"] for r in publish.build_summary(stored).collect()}
    assert summary == {name: df.count() for name, df in defined.items()}


def test_upsert_of_many_keys_shuffles_the_target_once(spark):
    root = tempfile.mkdtemp(prefix="upsert-")
    request_versions(spark, 300).write.parquet(root + "/rows")
    rows = spark.read.parquet(root + "/rows")
    kept = {name: spark.conf.get(name) for name in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = upsert(rows, rows.filter("_load_id > '1'"))._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)
    # one exchange of the target, one of the keys and one of the merged rows; the second join takes the first two again
    assert plan.count("ReusedExchange") == 2 and plan.count("- Exchange hashpartitioning(unique_key") == 3


def test_past_rows_merge_like_others_without_a_shuffle_of_the_table(spark):
    rows = request_versions(spark, 90)
    # of the first 20 requests the newest versions, of the next ten the oldest
    newest, oldest = rows.filter("_load_id = '2'"), rows.filter("_load_id = '0'")
    target = newest.filter("cast(unique_key as int) < 20").unionByName(oldest.filter("cast(unique_key as int) between 20 and 24"))
    without_key = rows.limit(1).withColumn("unique_key", F.lit(None).cast("string"))
    batch = rows.filter("_load_id < '2'").unionByName(rows.limit(3)).unionByName(without_key)
    root = tempfile.mkdtemp(prefix="past-")
    target.write.parquet(root + "/target")
    target = spark.read.parquet(root + "/target")
    winning_rows(target, batch).write.parquet(root + "/winning")
    winning = spark.read.parquet(root + "/winning")
    assert {(row["unique_key"], row["replaces"]) for row in winning.collect()} == {(str(key), key < 25) for key in range(20, 30)}
    merged = put_rows(target, winning)
    assert sorted(map(repr, merged.collect())) == sorted(map(repr, upsert(target, batch).select(*target.columns).collect()))
    kept = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = put_rows(target, winning)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", kept)
    assert "Exchange hashpartitioning" not in plan


def test_backfill_stores_only_the_rows_that_win(spark):
    lake = Lake(tempfile.mkdtemp(prefix="lake-"))
    rows = request_versions(spark, 30)
    ingest.full_refresh(rows.filter("_load_id = '2' and unique_key < '8'"), lake)
    table = ingest.backfill(rows, lake, "2024-12-31 00:00:00", "2025-01-02 00:00:00")
    assert {(row["unique_key"], row["_load_id"]) for row in table.collect()} == {(str(key), "2") for key in range(10)}
    assert {row["unique_key"] for row in read_current(spark, lake.merged_rows).collect()} == {"8", "9"}
