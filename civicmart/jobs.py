"""Runnable jobs: each takes a session and the folder holding the landed tables.

A job reads ``request_loads`` (and ``api_pages`` or ``check_specs`` where it needs
them) from ``folder``, runs one step of the daily flow with its default
parameters and returns the resulting DataFrame.  Jobs that write files write
under the session's shared work folder (``spark.checkpoint.dir``) and return what
they read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.operators.merge import merge_versions
from civicmart.plans import marts, reports, staging
from civicmart.schema import ANOMALY_AS_OF, DEFAULT_AS_OF, DEFAULT_CURSOR, DEFAULT_LOAD_ID, DEFAULT_SPLIT, MART_START
from civicmart.sources.tables import read_request_loads

# The days on which intake is watched: eight weeks after the first mart day through the last one that is fully loaded.
FIRST_OUTAGE_DAY, LAST_FULL_DAY = "2025-03-01", "2025-05-19"


def merged_requests(spark: SparkSession, folder: str) -> DataFrame:
    """The requests table: every landed version merged to one row per key."""
    return merge_versions(read_request_loads(spark, folder))


def staged_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Staging over the merged requests table."""
    return staging.stage_requests(merged_requests(spark, folder))


def complaints_daily(spark: SparkSession, folder: str) -> DataFrame:
    return marts.complaints_daily(staged_requests(spark, folder))


def resolution_time(spark: SparkSession, folder: str) -> DataFrame:
    return marts.resolution_time(staged_requests(spark, folder))


def open_requests(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    return marts.open_requests(staged_requests(spark, folder), as_of)


def feed_health(spark: SparkSession, folder: str) -> DataFrame:
    return marts.feed_health(staged_requests(spark, folder))


def daily_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.daily_totals(complaints_daily(spark, folder))


def top_complaints(spark: SparkSession, folder: str) -> DataFrame:
    return reports.top_complaints(complaints_daily(spark, folder))


def borough_totals(spark: SparkSession, folder: str) -> DataFrame:
    return reports.borough_totals(complaints_daily(spark, folder))


def kpis(spark: SparkSession, folder: str) -> DataFrame:
    return reports.kpis(complaints_daily(spark, folder))


def weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    return reports.weekly_trend(complaints_daily(spark, folder))


def channel_mix(spark: SparkSession, folder: str) -> DataFrame:
    return reports.channel_mix(complaints_daily(spark, folder))


def resolution_by_type(spark: SparkSession, folder: str) -> DataFrame:
    return reports.resolution_by_type(resolution_time(spark, folder))


def resolution_by_borough(spark: SparkSession, folder: str) -> DataFrame:
    return reports.resolution_by_borough(resolution_time(spark, folder))


def open_by_age(spark: SparkSession, folder: str) -> DataFrame:
    return reports.open_by_age(open_requests(spark, folder))


def health_30d(spark: SparkSession, folder: str) -> DataFrame:
    return reports.health_30d(feed_health(spark, folder))


def latest_health(spark: SparkSession, folder: str) -> DataFrame:
    return reports.latest_health(feed_health(spark, folder))


def anomaly_days(spark: SparkSession, folder: str) -> DataFrame:
    return reports.anomaly_days(feed_health(spark, folder))


def stage_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Staging over the merged requests table."""
    return staged_requests(spark, folder)


def merge_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows with a NULL key, which the merge cannot place."""
    from civicmart.operators.merge import null_key_rows

    return null_key_rows(read_request_loads(spark, folder))



def incremental_batch(spark: SparkSession, folder: str, cursor: str = DEFAULT_CURSOR) -> DataFrame:
    """The rows one incremental run at ``cursor`` loads."""
    from civicmart.operators import cursor as cur

    return cur.incremental_batch(read_request_loads(spark, folder), cursor)


def next_cursor(spark: SparkSession, folder: str, cursor: str = DEFAULT_CURSOR) -> DataFrame:
    """The cursor after one incremental run at ``cursor``."""
    from civicmart.operators import cursor as cur

    return cur.next_cursor(read_request_loads(spark, folder), cursor)


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The load log of every landed load, appended once the merged table is written."""
    from civicmart.operators import cursor as cur
    from civicmart.plans import ingest
    from civicmart.sinks.snapshots import read_partitions, replace_partitions

    lake = _new_lake(spark, "load_summary")
    rows = read_request_loads(spark, folder)
    ingest.write_requests(lake, merge_versions(rows))
    replace_partitions(cur.load_summary(rows), f"{lake.root}/load_summaries", "load_id")
    return read_partitions(spark, f"{lake.root}/load_summaries", "load_id")


def late_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Landed rows that a cursor run would have missed."""
    from civicmart.operators import cursor as cur

    return cur.late_versions(read_request_loads(spark, folder))


def _scan(spark: SparkSession, folder: str):
    from civicmart.sources.api_pages import scan_pages
    from civicmart.sources.tables import read_api_pages

    return scan_pages(read_api_pages(spark, folder))


def api_page_scan(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record served by a complete fetch of today's pulls.

    Incomplete fetches and unparseable pages are reported to the job's quarantine.
    """
    from civicmart.plans.ingest import report_page_scan

    scan = _scan(spark, folder)
    report_page_scan(_lake(spark, "api_page_scan"), scan, DEFAULT_LOAD_ID)
    return scan.records


def fetch_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per fetch: pages, retries, bad pages, records and completeness; fails if a key range never completed."""
    from civicmart.sources.api_pages import assert_every_range_complete

    summary = _scan(spark, folder).fetches
    assert_every_range_complete(summary)
    return summary.drop("key_range")


def typed_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Served records typed to the declared feed fields; misfits go to the job's quarantine."""
    from civicmart.plans.ingest import quarantine_records
    from civicmart.sources.records import type_records

    typed = type_records(api_page_scan(spark, folder))
    quarantine_records(_lake(spark, "typed_ingest"), typed.rejects, DEFAULT_LOAD_ID)
    return typed.rows


def rejected_records(spark: SparkSession, folder: str) -> DataFrame:
    """Served records that typing quarantined, with the declared fields that did not parse."""
    from civicmart.sources.records import type_records

    return type_records(api_page_scan(spark, folder)).rejects


def feed_schema_check(spark: SparkSession, folder: str) -> DataFrame:
    """Which fields the served records carry and how often; fails if a required field never occurs."""
    from civicmart.sources.records import assert_required_fields
    from civicmart.sources.records import feed_schema_check as check

    result = check(api_page_scan(spark, folder))
    assert_required_fields(result)
    return result


def load_lineage(spark: SparkSession, folder: str, load_id: str = DEFAULT_LOAD_ID) -> DataFrame:
    """Typed records of today's load stamped with its load id and row ids."""
    from civicmart.operators.lineage import stamp_load

    return stamp_load(typed_ingest(spark, folder), load_id)



def _lake(spark: SparkSession, job: str):
    from civicmart.plans.lake import Lake
    from civicmart.session import job_folder

    return Lake(job_folder(spark, job))


def _new_lake(spark: SparkSession, job: str):
    """A lake of this run alone, for jobs whose store must hold the given feed's loads and no others."""
    from civicmart.plans.lake import Lake
    from civicmart.session import fresh_folder

    return Lake(fresh_folder(spark, job))


def merge_upsert(spark: SparkSession, folder: str, split: float = DEFAULT_SPLIT) -> DataFrame:
    """Upsert the loads after ``split`` into the table merged from the loads up to it.

    Writes the merged table and the NULL-key rejects; returns the table read back.
    """
    from civicmart.operators.merge import loads_after, loads_up_to
    from civicmart.plans import ingest

    lake = _lake(spark, "merge_upsert")
    rows = read_request_loads(spark, folder)
    ingest.write_requests(lake, merge_versions(loads_up_to(rows, split)))
    ingest.write_rejects(lake, rows, "all")
    return ingest.merge_into(lake, loads_after(rows, split))


def merge_on_read_requests(spark: SparkSession, folder: str, split: float = DEFAULT_SPLIT) -> DataFrame:
    """The table merged from the loads up to ``split``, with each later load added as a batch of its own.

    The batches are compacted into a new base before the last load comes in.
    """
    from civicmart.functions import load_number
    from civicmart.operators.merge import loads_after, loads_up_to
    from civicmart.plans import ingest, merge_on_read

    lake = _new_lake(spark, "merge_on_read_requests")
    rows = read_request_loads(spark, folder)
    ingest.write_rejects(lake, rows, "all")
    ingest.write_requests(lake, merge_versions(loads_up_to(rows, split)))
    later = loads_after(rows, split)
    newest = later.agg(F.max(load_number(F.col("_load_id"))).cast("string")).first()[0]
    if newest is not None:
        merge_on_read.add_batches(lake, later.filter(load_number(F.col("_load_id")) < F.lit(newest).cast("decimal(38,9)")))
        merge_on_read.compact(spark, lake, every=1)
        merge_on_read.add_batches(lake, later.filter(load_number(F.col("_load_id")) == F.lit(newest).cast("decimal(38,9)")))
    return merge_on_read.read(spark, lake)


def load_log_history(spark: SparkSession, folder: str) -> DataFrame:
    """The kind, rows and cursor of each landed load, logged once the table of all loads is written.

    The next run in the same lake reads its cursor from this log.
    """
    return log_landed_loads(_new_lake(spark, "load_log_history"), read_request_loads(spark, folder))


def log_landed_loads(lake, rows: DataFrame) -> DataFrame:
    """Write the table of all loads in ``rows``, log each as a run, and return the log."""
    from civicmart.operators import cursor as cur
    from civicmart.plans import ingest
    from civicmart.schema import FIRST_CURSOR

    ingest.write_requests(lake, merge_versions(rows))
    runs = cur.load_log_history(rows, FIRST_CURSOR)
    ingest.log_runs(lake, cur.load_summary(rows).join(runs.drop("rows_loaded"), "load_id"))
    return ingest.read_load_log(rows.sparkSession, lake).select(*runs.columns)


def raw_backup(spark: SparkSession, folder: str) -> DataFrame:
    """Back up every landed load in its own folder and read the whole backup back."""
    from civicmart.plans import ingest

    return ingest.backup_loads(_new_lake(spark, "raw_backup"), read_request_loads(spark, folder))


def table_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Write the merged requests table as files and read it back."""
    from civicmart.plans import ingest

    return ingest.write_requests(_lake(spark, "table_roundtrip"), merged_requests(spark, folder))


def full_refresh_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the requests table from the whole feed after the first cursor."""
    from civicmart.plans import ingest

    return ingest.full_refresh(read_request_loads(spark, folder), _lake(spark, "full_refresh_ingest"))


def backfill_ingest(
    spark: SparkSession, folder: str, start: str = "2024-12-22 00:00:00", end: str = "2025-01-01 00:00:00"
) -> DataFrame:
    """Full refresh, then backfill the ``(start, end]`` update range without moving the cursor."""
    from civicmart.plans import ingest

    lake = _lake(spark, "backfill_ingest")
    feed = read_request_loads(spark, folder)
    ingest.full_refresh(feed, lake)
    return ingest.backfill(feed, lake, start, end)


def replay_backup(spark: SparkSession, folder: str, upto: float | None = None) -> DataFrame:
    """Back up every load, then rebuild the table as of load ``upto`` from the backup."""
    from civicmart.plans import ingest

    lake = _new_lake(spark, "replay_backup")
    backup = ingest.backup_loads(lake, read_request_loads(spark, folder))
    return ingest.replay(backup, upto)


def ingest_api_pull(spark: SparkSession, folder: str, load_id: str = DEFAULT_LOAD_ID) -> DataFrame:
    """Today's incremental load from the API page log into the merged landed feed."""
    from civicmart.plans import ingest
    from civicmart.sources.tables import read_api_pages

    lake = _lake(spark, "ingest_api_pull")
    feed = read_request_loads(spark, folder)
    cursor = feed.agg(F.max("updated_date").cast("string")).first()[0]
    table, _ = ingest.ingest_pull(read_api_pages(spark, folder), merge_versions(feed), lake, cursor, load_id)
    return table


def _stored_models(spark: SparkSession, folder: str, job: str, as_of: str = DEFAULT_AS_OF):
    """Write the merged requests table and the marts as files, as the daily flow does,
    and return the six checked relations read from those files."""
    from civicmart.plans import ingest, publish

    lake = _lake(spark, job)
    requests = ingest.write_requests(lake, merged_requests(spark, folder))
    stg = staging.publish_staging_view(staging.stage_requests(requests))
    stored = publish.materialize_marts(lake, publish.define_marts(stg, as_of))
    return lake, {"requests": requests, "stg_requests": stg, **stored}


def _checked_models(spark: SparkSession, folder: str, job: str, as_of: str = DEFAULT_AS_OF):
    """The six checked relations: the requests table written as files, staging over
    it, and the marts built from staging.  Each suite evaluation is one Spark job, in
    which identical mart subplans share their shuffles, so nothing is cached."""
    from civicmart.plans import ingest, suite

    lake = _lake(spark, job)
    requests = ingest.write_requests(lake, merged_requests(spark, folder))
    return suite.build_models(requests, as_of)


def _suite(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF, job: str = "checks", only: str | None = None):
    """Models, configured checks and their outcomes; ``only`` keeps the checks of one type."""
    from civicmart.operators.checks import load_specs
    from civicmart.plans import suite
    from civicmart.sources.tables import read_check_specs

    if only is None:
        models = _checked_models(spark, folder, job, as_of)
    else:  # checks of one type read the landed files once, so nothing is stored for them
        models = suite.build_models(merged_requests(spark, folder), as_of)
    specs = load_specs(read_check_specs(spark, folder))
    if only is not None:
        specs = [s for s in specs if s.check_type == only]
    return models, specs, suite.check_outcomes(models, specs, as_of)


def check_not_null(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """NULL counts of every configured not-null check."""
    from civicmart.plans.suite import of_type

    return of_type(_suite(spark, folder, as_of, only="not_null")[2], "not_null")


def check_unique(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Repeated-value counts of every configured uniqueness check."""
    from civicmart.plans.suite import of_type

    return of_type(_suite(spark, folder, as_of, only="unique")[2], "unique")


def check_accepted_values(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Outside-value counts of every configured accepted-values check."""
    from civicmart.plans.suite import of_type

    return of_type(_suite(spark, folder, as_of, only="accepted_values")[2], "accepted_values")


def check_between(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Out-of-range counts and pass share of every configured range check."""
    from civicmart.plans.suite import of_type

    return of_type(_suite(spark, folder, as_of, only="between")[2], "between")


def check_row_count(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Row-count bound checks of whole models."""
    from civicmart.plans.suite import of_type

    return of_type(_suite(spark, folder, as_of, only="row_count")[2], "row_count")


def source_freshness(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Age grade of the requests table's newest update."""
    from civicmart.operators.freshness import source_freshness as fresh

    return fresh(read_request_loads(spark, folder), as_of)



def volume_anomalies(spark: SparkSession, folder: str, as_of: str = ANOMALY_AS_OF) -> DataFrame:
    """Daily staging volume scored against its own recent history."""
    from civicmart.operators.anomalies import volume_anomalies as score

    return score(staged_requests(spark, folder), "created_at", as_of)


def mart_volume_anomalies(spark: SparkSession, folder: str, as_of: str = ANOMALY_AS_OF) -> DataFrame:
    """Daily row count of the complaints mart scored against its recent history."""
    from civicmart.operators.anomalies import volume_anomalies as score

    return score(complaints_daily(spark, folder), "complaint_date", as_of)


def dimension_anomalies(spark: SparkSession, folder: str, as_of: str = ANOMALY_AS_OF) -> DataFrame:
    """Daily volume per complaint type scored against its recent history."""
    from civicmart.operators.anomalies import dimension_anomalies as score

    return score(staged_requests(spark, folder), "created_at", "complaint_type", as_of)


def check_results(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The whole suite as results-history rows, appended to the history and read back from it."""
    from civicmart.plans import suite

    results = suite.check_results(_suite(spark, folder, as_of)[2], as_of)
    history = suite.append_history(_lake(spark, "check_results"), results, as_of)
    return history.filter(F.col("detected_at") == F.lit(as_of).cast("timestamp_ntz")).select(*results.columns)


def quality_gate(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Outcome counts of the suite and whether today's reports may be published.

    Freshness is graded first.  An error stops the build: nothing is written to the
    requests table then, and the checks look at the models as they would be built.
    The outcomes are stored, appended to the results history and failing checks'
    rows are kept before the gate is read from them.
    """
    from civicmart.operators.checks import load_specs
    from civicmart.plans import suite
    from civicmart.sinks.snapshots import read_current, replace_table
    from civicmart.sources.tables import read_check_specs

    lake = _lake(spark, "quality_gate")
    if source_freshness(spark, folder, as_of).first()["status"] == "error":
        models = suite.build_models(merged_requests(spark, folder), as_of)
    else:
        models = _checked_models(spark, folder, "quality_gate", as_of)
    specs = load_specs(read_check_specs(spark, folder))
    outcomes = suite.check_outcomes(models, specs, as_of)
    replace_table(outcomes, f"{lake.root}/checks/outcomes")
    stored = read_current(spark, f"{lake.root}/checks/outcomes")
    results = suite.check_results(stored, as_of)
    suite.append_history(lake, results, as_of)
    suite.store_failures(lake, models, specs, stored, as_of).collect()
    return suite.quality_gate(results, as_of)


def monitor_alerts(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Outcomes that raise alerts (fail, warn, error)."""
    from civicmart.plans import suite

    return suite.monitor_alerts(suite.check_results(_suite(spark, folder, as_of)[2], as_of))


def store_failures(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Store each failing check's violating rows; one row per stored check."""
    from civicmart.plans import suite

    models, specs, outcomes = _suite(spark, folder, as_of)
    return suite.store_failures(_lake(spark, "store_failures"), models, specs, outcomes, as_of)


def _two_run_history(spark: SparkSession, folder: str, job: str):
    """Run the suite at the anomaly date and at the daily run time into one history.

    The requests table is written once; only the clock-dependent models differ.
    Returns (lake, models at the daily run time, history).
    """
    from civicmart.operators.checks import load_specs
    from civicmart.plans import ingest, suite
    from civicmart.sources.tables import read_check_specs

    lake = _lake(spark, job)
    requests = ingest.write_requests(lake, merged_requests(spark, folder))
    specs = load_specs(read_check_specs(spark, folder))
    history = models = None
    for as_of in (ANOMALY_AS_OF, DEFAULT_AS_OF):
        models = suite.build_models(requests, as_of)
        results = suite.check_results(suite.check_outcomes(models, specs, as_of), as_of)
        history = suite.append_history(lake, results, as_of)
    return lake, models, history


def recent_check_results(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 latest outcomes after runs at the anomaly date and at the daily run time."""
    from civicmart.plans import reports

    return reports.recent_check_results(_two_run_history(spark, folder, "recent_check_results")[2])


def materialize_marts(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Write the four marts; return complaints_daily read back from its day partitions."""
    _, models = _stored_models(spark, folder, "materialize_marts", as_of)
    return models["complaints_daily"]


def build_marts(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Rebuild every mart from staging; one row per mart with the rows written."""
    from civicmart.plans import publish

    _, models = _stored_models(spark, folder, "build_marts", as_of)
    return publish.build_summary(models)


def export_reports(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Write the thirteen report datasets, one per name; rows written per report.

    They replace the previous export together, when the quality gate at ``as_of`` allows it.
    The reports read marts written once.
    """
    from civicmart.plans import publish, reports, suite

    lake, models, history = _two_run_history(spark, folder, "export_reports")
    stg = models["stg_requests"]
    stored = {**models, **publish.materialize_marts(lake, publish.define_marts(stg, as_of))}
    results = history.filter(F.col("detected_at") == F.lit(as_of).cast("timestamp_ntz"))
    allowed = suite.quality_gate(results, as_of).first()["publish"]
    return publish.export_reports(lake, reports.all_reports(stored, history, as_of), allowed)


def daily_run(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The whole daily run over today's pages, starting from the landed feed; one summary row."""
    from civicmart.operators.checks import load_specs
    from civicmart.plans.daily import daily_run as run
    from civicmart.sources.tables import read_api_pages, read_check_specs

    feed = read_request_loads(spark, folder)
    cursor = feed.agg(F.max("updated_date").cast("string")).first()[0]
    specs = load_specs(read_check_specs(spark, folder))
    return run(read_api_pages(spark, folder), merge_versions(feed), specs, _lake(spark, "daily_run"), cursor, as_of)


def status_history(spark: SparkSession, folder: str) -> DataFrame:
    """Which status each request held, and from when to when."""
    from civicmart.plans import history

    return history.status_history(read_request_loads(spark, folder))


def backlog_history(spark: SparkSession, folder: str) -> DataFrame:
    """Open and overdue requests per borough at each daily run."""
    from civicmart.plans import history

    return history.backlog_history(read_request_loads(spark, folder))


def incremental_marts(spark: SparkSession, folder: str) -> DataFrame:
    """Which days of the complaint and feed-health marts each landed load changed, and what they hold after it."""
    from civicmart.plans.kept_marts import read_changes, update_marts

    lake = _new_lake(spark, "incremental_marts")
    update_marts(lake, read_request_loads(spark, folder))
    return read_changes(spark, lake).drop("load")


def resolution_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Median and 90th percentile of hours to close per complaint type over the 90 days before each day of the year so far."""
    from civicmart.plans import closing

    return closing.resolution_trend(staged_requests(spark, folder), "2025-01-01", DEFAULT_AS_OF[:10])


def time_to_close(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The share of requests still open after each number of hours, with those counted that still wait."""
    from civicmart.plans import closing

    return closing.time_to_close(staged_requests(spark, folder), as_of)


def intake_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which an intake channel received far fewer requests than it usually does on that weekday."""
    from civicmart.operators.outages import weekday_outages

    rows = staged_requests(spark, folder).withColumn("channel", F.upper("channel_type"))
    return weekday_outages(rows, "channel", "created_at", FIRST_OUTAGE_DAY, LAST_FULL_DAY, MART_START[:10])


def affected_addresses(spark: SparkSession, folder: str) -> DataFrame:
    """Different addresses with complaints of each type over the last 7, 30 and 90 days, for every day of the year so far."""
    from civicmart.plans import places

    return places.affected_addresses(staged_requests(spark, folder), DEFAULT_AS_OF[:10])


def returning_problems(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """How often the same complaint about the same address came back within 30 days of its closing."""
    from civicmart.plans import places

    return places.returning_problems(staged_requests(spark, folder), as_of)


def nearby_open_requests(spark: SparkSession, folder: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Open requests of one agency grouped into sites that one visit can deal with."""
    from civicmart.plans import places
    from civicmart.session import work_root

    work_root(spark)  # linking the sites writes to the checkpoint folder
    return places.nearby_open_requests(merged_requests(spark, folder), as_of)
