"""Loading the feed into the keyed requests table.

The state between runs is the load log: one row per load with its row counts
and the cursor after it.  Every load writes its outputs in this order: backup of
the batch, the merged requests table, then the load-log row.  A crash at any
point therefore leaves either the previous state or a state a rerun reproduces
exactly, because the merge is idempotent and the cursor only moves once the
table is written.

A run writes the merged table once, and everything after it reads those files.
``merge_on_read`` keeps the table as a base and batches instead, for callers that
load more often than they read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.functions import load_number
from civicmart.operators import cursor as cur
from civicmart.operators.lineage import stamp_load
from civicmart.operators.merge import loads_up_to, merge_versions, null_key_rows, put_rows, upsert, winning_rows
from civicmart.plans.lake import Lake
from civicmart.schema import DEFAULT_LOAD_ID, FIRST_CURSOR, REQUEST_COLUMNS
from civicmart.sinks.snapshots import current_version, new_version, read_current, read_partitions, replace_partitions, replace_table
from civicmart.sources.api_pages import assert_every_range_complete, scan_pages
from civicmart.sources.records import type_records

# Spark reads up to 4,096 rows of a row group at once; a page can hold a megabyte.
PAGE_LOG_OPTIONS = {"parquet.block.row.count.limit": "16"}


def write_requests(lake: Lake, requests: DataFrame) -> DataFrame:
    """Publish ``requests`` as the current table and return it as read back from files."""
    replace_table(requests.select(*REQUEST_COLUMNS), lake.requests)
    return read_requests(requests.sparkSession, lake)


def read_requests(spark: SparkSession, lake: Lake) -> DataFrame:
    """The stored table."""
    return read_current(spark, lake.requests)


def merge_into(lake: Lake, batch: DataFrame) -> DataFrame:
    """Upsert ``batch`` into the stored table, if there is one, write the merged table and return it."""
    spark = batch.sparkSession
    if current_version(spark, lake.requests) is None:
        return write_requests(lake, merge_versions(batch))
    return write_requests(lake, upsert(read_requests(spark, lake), batch))


def merge_past(lake: Lake, batch: DataFrame) -> DataFrame:
    """``merge_into`` for past rows, of which the table mostly has newer versions.

    The few rows that win are written first, so that the table is copied and not shuffled.
    """
    spark = batch.sparkSession
    if current_version(spark, lake.requests) is None:
        return write_requests(lake, merge_versions(batch))
    table = read_requests(spark, lake)
    replace_table(winning_rows(table, batch), lake.merged_rows)
    return write_requests(lake, put_rows(table, read_current(spark, lake.merged_rows)))


def backup_loads(lake: Lake, rows: DataFrame) -> DataFrame:
    """Keep each load's rows in one folder per ``_load_id``; rewriting a load replaces only it."""
    replace_partitions(rows.select(*REQUEST_COLUMNS), lake.backup, "_load_id")
    return read_backup(rows.sparkSession, lake)


def read_backup(spark: SparkSession, lake: Lake) -> DataFrame:
    """Every backed-up load, with ``_load_id`` recovered from its folder name."""
    return read_partitions(spark, lake.backup, "_load_id").select(*REQUEST_COLUMNS)


def write_rejects(lake: Lake, rows: DataFrame, load_id: str) -> None:
    """Keep the rows a load could not merge (NULL keys), replacing that load's earlier rejects."""
    replace_partitions(null_key_rows(rows).withColumn("__load", F.lit(load_id)), lake.rejects, "__load", [load_id])


def log_load(lake: Lake, batch: DataFrame, kind: str, run_id: str, cursor_after: str | None = None) -> None:
    """Record one load-log row for a run of ``kind``; a rerun of the same run replaces it.

    ``cursor_after`` defaults to the greatest ``updated_date`` of the batch; a
    backfill passes the cursor it started from so the cursor does not move.
    """
    summary = cur.load_summary(batch.withColumn("_load_id", F.lit(run_id)))
    after = F.col("max_updated_date") if cursor_after is None else F.lit(cursor_after).cast("timestamp_ntz")
    log_runs(lake, summary.withColumns({"kind": F.lit(kind), "cursor_after": after}))


def log_runs(lake: Lake, runs: DataFrame) -> None:
    """Record runs whose tables are written: ``load_summary`` columns with ``kind`` and ``cursor_after``.

    Runs logged together follow each other in order of their load number.
    """
    order = F.lpad(load_number(F.col("load_id")).cast("string"), 40, "0")
    run = F.concat_ws("-", "kind", "load_id")
    replace_partitions(runs.withColumns({"run": run, "logged": F.concat_ws("-", F.lit(new_version()), order)}), lake.load_log, "run")


def read_load_log(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_partitions(spark, lake.load_log, "run")


def current_cursor(spark: SparkSession, lake: Lake) -> str:
    """The cursor after the latest logged run, or the first cursor before any run.

    Backfills log the cursor they started from, so they never move it; a full refresh
    resets it to what it loaded.
    """
    try:
        log = read_load_log(spark, lake)
    except FileNotFoundError:
        return FIRST_CURSOR
    row = log.agg(F.max_by("cursor_after", "logged").cast("string")).first()
    return FIRST_CURSOR if row is None or row[0] is None else row[0]


def full_refresh(feed: DataFrame, lake: Lake, run_id: str = DEFAULT_LOAD_ID) -> DataFrame:
    """Rebuild the table from every feed row after the first cursor, replacing it."""
    batch = cur.incremental_batch(feed, FIRST_CURSOR)
    table = write_requests(lake, merge_versions(batch))
    log_load(lake, batch, "full_refresh", run_id)
    return table


def backfill(feed: DataFrame, lake: Lake, start: str, end: str, run_id: str = DEFAULT_LOAD_ID) -> DataFrame:
    """Merge the feed rows with ``start < updated_date <= end`` into the current table.

    Newer versions already in the table win the merge rule, so nothing newer is
    overwritten; the cursor is logged unchanged.
    """
    spark = feed.sparkSession
    before = current_cursor(spark, lake)
    batch = cur.range_batch(feed, start, end)
    table = merge_past(lake, batch)
    log_load(lake, batch, "backfill", run_id, before)
    return table


def replay(backup: DataFrame, upto: float | str | None = None) -> DataFrame:
    """The requests table as it stood after load ``upto`` (epoch seconds), from backed-up loads."""
    return merge_versions(loads_up_to(backup, upto))


def report_page_scan(lake: Lake, scan, load_id: str) -> None:
    """Keep the pull's unparseable pages and incomplete fetches for inspection; replaces
    an earlier report of the same load, and logs how many there were."""
    import logging

    replace_partitions(scan.bad_pages.withColumn("__load", F.lit(load_id)), f"{lake.quarantine}/pages", "__load", [load_id])
    incomplete = scan.fetches.filter(~F.col("complete")).drop("key_range")
    replace_partitions(incomplete.withColumn("__load", F.lit(load_id)), f"{lake.quarantine}/fetches", "__load", [load_id])
    spark = scan.fetches.sparkSession
    pages = read_partitions(spark, f"{lake.quarantine}/pages", "__load").filter(F.col("__load") == load_id).count()
    fetches = read_partitions(spark, f"{lake.quarantine}/fetches", "__load").filter(F.col("__load") == load_id).count()
    logging.getLogger(__name__).warning("load %s: %d unparseable pages, %d incomplete fetches", load_id, pages, fetches)


def quarantine_records(lake: Lake, rejects: DataFrame, load_id: str) -> None:
    """Keep records whose declared values do not parse, per load."""
    replace_partitions(rejects.withColumn("__load", F.lit(load_id)), f"{lake.quarantine}/records", "__load", [load_id])


def pull_batch(pages: DataFrame, cursor: str, load_id: str = DEFAULT_LOAD_ID):
    """Today's batch from the page log: typed rows of complete fetches after ``cursor``.

    Returns (batch, rejected records, unparseable pages, the page scan).  Fails
    when a key range has no complete fetch.
    """
    scan = scan_pages(pages)
    assert_every_range_complete(scan.fetches)
    typed = type_records(scan.records)
    fresh = cur.incremental_batch(typed.rows, cursor)
    batch = stamp_load(fresh, load_id).select(*REQUEST_COLUMNS)
    return batch, typed.rejects, scan.bad_pages, scan


def land_batch(pages: DataFrame, lake: Lake, cursor: str, load_id: str) -> DataFrame:
    """Quarantine what a pull served in vain, back up its batch after ``cursor`` and return the batch as backed up.

    A rerun after a stop then merges exactly what was landed.
    """
    spark = pages.sparkSession
    batch, rejected, bad_pages, scan = pull_batch(pages, cursor, load_id)
    quarantine_records(lake, rejected, load_id)
    report_page_scan(lake, scan, load_id)
    replace_partitions(batch, lake.backup, "_load_id", [load_id])
    scan.meta.unpersist()
    landed = read_partitions(spark, lake.backup, "_load_id").filter(F.col("_load_id") == load_id)
    write_rejects(lake, landed, load_id)
    return landed


def ingest_pull(
    pages: DataFrame,
    target: DataFrame | None,
    lake: Lake,
    cursor: str,
    load_id: str = DEFAULT_LOAD_ID,
) -> tuple[DataFrame, int]:
    """Run today's incremental load into ``lake``; returns (requests table, batch rows).

    The batch is merged into ``target``, or into the stored table if that is None.
    Order: quarantine, backup of the batch, the table, then the load-log
    row that moves the cursor.
    """
    landed = land_batch(pages, lake, cursor, load_id)
    rows = landed.count()
    if target is None:
        table = merge_into(lake, landed)
    else:
        table = write_requests(lake, upsert(target, landed))
    if rows:
        log_load(lake, landed, "incremental", load_id)
    return table, rows


def land_api_pages(spark: SparkSession, lake: Lake, load_id: str, options: dict[str, str]) -> DataFrame:
    """Pull the feed API once into the page log of load ``load_id`` and return it as landed.

    Later steps read the landed log, never the API again: a second pull could be
    answered differently, and the page scan reads its input more than once.
    """
    from civicmart.sources.feed_api import FeedApiDataSource

    spark.dataSource.register(FeedApiDataSource)
    pages = spark.read.format(FeedApiDataSource.name()).options(**options).load()
    store = f"{lake.root}/api_pages"
    replace_partitions(pages.withColumn("load", F.lit(load_id)), store, "load", [load_id], PAGE_LOG_OPTIONS)
    return read_partitions(spark, store, "load").filter(F.col("load") == load_id).drop("load")
