"""Versioned replacement, per-load backup folders and the streaming upsert."""

from __future__ import annotations

import glob
import os
import tempfile

from pyspark.sql import functions as F

from civicmart.operators.merge import merge_versions
from civicmart.plans import ingest, publish
from civicmart.plans.lake import Lake
from civicmart.sinks.snapshots import read_current, read_partitions, replace_partitions, replace_table
from civicmart.sources.tables import read_request_loads
from civicmart.streaming.upsert_stream import run_upsert_stream
from tests.conftest import assert_same_rows, rows_of_spark
from tests.helpers import request_versions


def test_replace_table_keeps_only_the_new_rows(spark):
    path = tempfile.mkdtemp(prefix="snap-") + "/t"
    replace_table(spark.createDataFrame([(1, "a"), (2, "b")], "id int, v string"), path)
    replace_table(spark.createDataFrame([(3, "c")], "id int, v string"), path)
    assert [tuple(r) for r in read_current(spark, path).collect()] == [(3, "c")]


def test_partitioned_mart_round_trip_and_rerun(spark):
    path = tempfile.mkdtemp(prefix="snap-") + "/m"
    df = spark.createDataFrame(
        [("2025-01-01", "BRONX", "X", 1), ("2025-01-02", None, "Y", 2), (None, "QUEENS", "Z", 3)],
        "d string, borough string, complaint_type string, n bigint",
    ).withColumn("complaint_date", F.to_date("d")).drop("d")
    replace_table(df, path, partition_by="complaint_date", cluster_by=["borough", "complaint_type"])
    back = read_current(spark, path)
    assert back.columns == df.columns
    assert_same_rows(rows_of_spark(back), rows_of_spark(df))
    replace_table(df.filter("n = 1"), path, partition_by="complaint_date", cluster_by=["borough"])
    assert [r["n"] for r in read_current(spark, path).collect()] == [1]


def test_rewriting_one_load_leaves_the_others(spark, odd):
    lake = Lake(tempfile.mkdtemp(prefix="lake-"))
    rows = read_request_loads(spark, odd)
    backup = ingest.backup_loads(lake, rows)
    assert_same_rows(rows_of_spark(backup), rows_of_spark(rows))
    one = rows.select("_load_id").orderBy("_load_id").first()["_load_id"]
    replace_partitions(rows.filter(F.col("_load_id") == one).limit(1), lake.backup, "_load_id")
    again = read_partitions(spark, lake.backup, "_load_id")
    assert again.filter(F.col("_load_id") == one).count() == 1
    assert again.filter(F.col("_load_id") != one).count() == rows.filter(F.col("_load_id") != one).count()
    assert len(glob.glob(lake.backup + "/data/_version=*/_load_id=*")) == rows.select("_load_id").distinct().count() + 1


def test_export_reads_back_what_was_written(spark):
    lake = Lake(tempfile.mkdtemp(prefix="lake-"))
    a = spark.createDataFrame([(1,), (2,)], "x int")
    out = {r["report"]: r["rows_written"] for r in publish.export_reports(lake, {"a": a, "b": a.limit(1)}, True).collect()}
    assert out == {"a": 2, "b": 1}


def test_stream_upsert_equals_merge_and_restart_changes_nothing(spark, odd):
    root = tempfile.mkdtemp(prefix="stream-")
    rows = read_request_loads(spark, odd)
    loads = sorted(r["_load_id"] for r in rows.select("_load_id").distinct().collect())
    half = loads[len(loads) // 2]
    # land the first half of the loads, stream, then land the rest and restart
    first = rows.filter(F.col("_load_id") < half)
    first.withColumn("load", F.col("_load_id")).write.partitionBy("load").parquet(root + "/landing/part1")
    lake = Lake(root + "/lake")
    out1 = run_upsert_stream(spark, root + "/landing", lake, max_files_per_trigger=7)
    assert_same_rows(rows_of_spark(out1), rows_of_spark(merge_versions(first)))
    rest = rows.filter(F.col("_load_id") >= half)
    rest.withColumn("load", F.col("_load_id")).write.partitionBy("load").parquet(root + "/landing/part2")
    out2 = run_upsert_stream(spark, root + "/landing", lake, max_files_per_trigger=7)
    assert_same_rows(rows_of_spark(out2), rows_of_spark(merge_versions(rows)))
    out3 = run_upsert_stream(spark, root + "/landing", lake, max_files_per_trigger=7)
    assert_same_rows(rows_of_spark(out3), rows_of_spark(out2))
    rejects = read_partitions(spark, lake.rejects, "batch")
    assert rejects.count() == rows.filter(F.col("unique_key").isNull()).count()


def test_stream_writes_the_merged_table_once_however_many_files_wait(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    rows = request_versions(spark, 300)
    rows.repartition(16).write.parquet(root + "/landing")
    lake = Lake(root + "/lake")
    out = run_upsert_stream(spark, root + "/landing", lake, max_files_per_trigger=1)
    assert_same_rows(rows_of_spark(out), rows_of_spark(merge_versions(rows)))
    assert len(glob.glob(lake.requests + "/version=*")) == 1


def test_keyed_store_reads_through_manifests(spark):
    from civicmart.sinks import snapshots

    path = tempfile.mkdtemp(prefix="snap-") + "/log"
    for i in range(snapshots.MANIFEST_EVERY * 2 + 3):
        rows = [(f"k{i % 5}", i)] + ([(None, i)] if i % 7 == 0 else [])
        replace_partitions(spark.createDataFrame(rows, "key string, n int"), path, "key")
    names = os.listdir(path + "/_commits")
    assert any(n.startswith("manifest-") for n in names)
    got = sorted((r["key"] is None, r["key"] or "", r["n"]) for r in read_partitions(spark, path, "key").collect())
    last = snapshots.MANIFEST_EVERY * 2 + 2
    want = sorted([(False, f"k{k}", max(i for i in range(last + 1) if i % 5 == k)) for k in range(5)]
                  + [(True, "", max(i for i in range(last + 1) if i % 7 == 0))])
    assert got == want
