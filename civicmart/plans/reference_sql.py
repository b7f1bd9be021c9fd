"""Reference SQL (DuckDB) for the models and reports, composed from the per-module texts.

Each text runs over views named after the landed tables (``request_loads``,
``api_pages``, ``check_specs``) and states what the matching DataFrame job returns.
The test suite runs both and compares them row for row.
"""

from __future__ import annotations

import datetime as dt

from civicmart.operators.cursor import (
    INCREMENTAL_BATCH_SQL,
    LATE_VERSIONS_SQL,
    LOAD_LOG_HISTORY_SQL,
    LOAD_SUMMARY_SQL,
    NEXT_CURSOR_SQL,
)
from civicmart.operators.anomalies import DIMENSION_SCORES_SQL, VOLUME_SCORES_SQL
from civicmart.operators.freshness import SOURCE_FRESHNESS_SQL
from civicmart.operators.merge import MERGED_REQUESTS_SQL, NULL_KEY_ROWS_SQL
from civicmart.operators.outages import INTAKE_OUTAGES_SQL
from civicmart.plans.closing import TIME_TO_CLOSE_SQL
from civicmart.plans.history import BACKLOG_HISTORY_SQL, STATUS_HISTORY_SQL
from civicmart.plans.marts import COMPLAINTS_DAILY_SQL, FEED_HEALTH_SQL, OPEN_REQUESTS_SQL, RESOLUTION_TIME_SQL
from civicmart.plans.places import AFFECTED_ADDRESSES_SQL, NEARBY_OPEN_REQUESTS_SQL, RETURNING_PROBLEMS_SQL
from civicmart.plans.reports import REPORT_SOURCES, REPORTS_SQL
from civicmart.plans.staging import staged_sql
from civicmart.sources.api_pages import API_PAGE_SCAN_SQL, FETCH_SUMMARY_SQL, SERVED_RECORDS_SQL
from civicmart.sources.records import feed_schema_check_sql, typed_records_sql
from civicmart.operators.lineage import stamped_sql
from civicmart.schema import ANOMALY_AS_OF, DEFAULT_AS_OF, DEFAULT_CURSOR, DEFAULT_LOAD_ID, FIRST_CURSOR, REQUEST_COLUMNS


def model_sql(as_of: str = DEFAULT_AS_OF) -> dict[str, str]:
    """SQL of the requests table, staging and the four marts."""
    stg = staged_sql(MERGED_REQUESTS_SQL)
    return {
        "requests": MERGED_REQUESTS_SQL,
        "stg_requests": stg,
        "complaints_daily": COMPLAINTS_DAILY_SQL.format(stg=stg),
        "resolution_time": RESOLUTION_TIME_SQL.format(stg=stg),
        "open_requests": OPEN_REQUESTS_SQL.format(stg=stg, as_of=as_of),
        "pipeline_health": FEED_HEALTH_SQL.format(stg=stg),
    }


def report_sql(as_of: str = DEFAULT_AS_OF) -> dict[str, str]:
    """SQL of the twelve mart reports."""
    models = model_sql(as_of)
    today = as_of[:10]
    return {
        name: text.format(mart=models[REPORT_SOURCES[name]], today=today) for name, text in REPORTS_SQL.items()
    }


def query_sql(as_of: str = DEFAULT_AS_OF) -> dict[str, str]:
    """SQL of every job it can state, keyed by job name."""
    models = model_sql(as_of)
    out = {
        "merge_rejects": NULL_KEY_ROWS_SQL,
        "stage_requests": models["stg_requests"],
        "complaints_daily": models["complaints_daily"],
        "resolution_time": models["resolution_time"],
        "open_requests": models["open_requests"],
        "feed_health": models["pipeline_health"],
        "replay_backup": MERGED_REQUESTS_SQL,
        "table_roundtrip": MERGED_REQUESTS_SQL,
        "merge_upsert": MERGED_REQUESTS_SQL,
        "incremental_batch": INCREMENTAL_BATCH_SQL.format(cursor=DEFAULT_CURSOR),
        "next_cursor": NEXT_CURSOR_SQL.format(cursor=DEFAULT_CURSOR),
        "merge_on_read_requests": MERGED_REQUESTS_SQL,
        "load_summary": LOAD_SUMMARY_SQL,
        "load_log_history": LOAD_LOG_HISTORY_SQL.format(cursor=FIRST_CURSOR),
        "late_versions": LATE_VERSIONS_SQL,
    }
    out.update(report_sql(as_of))
    return out


def merged_where_sql(predicate: str) -> str:
    """The merge rule over the landed rows that satisfy ``predicate``."""
    return MERGED_REQUESTS_SQL.replace("WHERE unique_key IS NOT NULL", f"WHERE unique_key IS NOT NULL AND ({predicate})")


def anomaly_sql(as_of: str = ANOMALY_AS_OF, days_back: int = 14, sensitivity: float = 3.0) -> dict[str, str]:
    """SQL of the three anomaly scorings at ``as_of``."""
    models = model_sql(as_of)
    today = dt.date.fromisoformat(as_of[:10])
    first = (today - dt.timedelta(days=days_back)).isoformat()
    last = (today - dt.timedelta(days=1)).isoformat()
    lo, hi = f"TIMESTAMP '{first} 00:00:00'", f"TIMESTAMP '{today.isoformat()} 00:00:00'"
    stg_counts = (
        f"SELECT CAST(created_at AS DATE) AS bucket_date, count(*) AS row_count FROM ({models['stg_requests']}) "
        f"WHERE created_at >= {lo} AND created_at < {hi} GROUP BY 1"
    )
    mart_counts = (
        f"SELECT complaint_date AS bucket_date, count(*) AS row_count FROM ({models['complaints_daily']}) "
        f"WHERE complaint_date BETWEEN DATE '{first}' AND DATE '{last}' GROUP BY 1"
    )
    dim_counts = (
        f"SELECT complaint_type, CAST(created_at AS DATE) AS bucket_date, count(*) AS row_count "
        f"FROM ({models['stg_requests']}) WHERE created_at >= {lo} AND created_at < {hi} "
        f"AND complaint_type IS NOT NULL GROUP BY 1, 2"
    )
    args = dict(first=first, last=last, days_back=days_back, sensitivity=sensitivity)
    return {
        "volume_anomalies": VOLUME_SCORES_SQL.format(counts=stg_counts, **args),
        "mart_volume_anomalies": VOLUME_SCORES_SQL.format(counts=mart_counts, **args),
        "dimension_anomalies": DIMENSION_SCORES_SQL.format(counts=dim_counts, **args),
    }


def all_query_sql() -> dict[str, str]:
    """Every job the reference SQL can state, at the jobs' default parameters."""
    out = query_sql(DEFAULT_AS_OF)
    models = model_sql(DEFAULT_AS_OF)
    out.update(anomaly_sql(ANOMALY_AS_OF))
    out["raw_backup"] = "SELECT * FROM request_loads"
    out["full_refresh_ingest"] = merged_where_sql("updated_date > TIMESTAMP '2025-01-01 00:00:00'")
    out["backfill_ingest"] = merged_where_sql(
        "updated_date > TIMESTAMP '2025-01-01 00:00:00' OR "
        "(updated_date > TIMESTAMP '2024-12-22 00:00:00' AND updated_date <= TIMESTAMP '2025-01-01 00:00:00')"
    )
    landed = staged_sql("SELECT * FROM request_loads")
    out["status_history"] = STATUS_HISTORY_SQL.format(rows=landed)
    out["backlog_history"] = BACKLOG_HISTORY_SQL.format(rows=landed)
    out["time_to_close"] = TIME_TO_CLOSE_SQL.format(stg=models["stg_requests"], as_of=DEFAULT_AS_OF)
    out["intake_outages"] = INTAKE_OUTAGES_SQL.format(stg=models["stg_requests"], first="2025-03-01", last="2025-05-19")
    out["affected_addresses"] = AFFECTED_ADDRESSES_SQL.format(stg=models["stg_requests"], last=DEFAULT_AS_OF[:10])
    out["returning_problems"] = RETURNING_PROBLEMS_SQL.format(stg=models["stg_requests"], as_of=DEFAULT_AS_OF)
    out["nearby_open_requests"] = NEARBY_OPEN_REQUESTS_SQL.format(open=models["open_requests"], requests=models["requests"])
    out["source_freshness"] = SOURCE_FRESHNESS_SQL.format(as_of=DEFAULT_AS_OF)
    out["materialize_marts"] = models["complaints_daily"]
    out["fetch_summary"] = FETCH_SUMMARY_SQL
    out["feed_schema_check"] = feed_schema_check_sql(SERVED_RECORDS_SQL)
    out["api_page_scan"] = API_PAGE_SCAN_SQL
    out["typed_ingest"] = typed_records_sql(API_PAGE_SCAN_SQL)
    stamped = stamped_sql(out["typed_ingest"], DEFAULT_LOAD_ID)
    out["load_lineage"] = stamped
    columns = ", ".join(REQUEST_COLUMNS)
    batch = (
        f"SELECT {columns} FROM ({stamped}) "
        "WHERE updated_date > (SELECT max(updated_date) FROM request_loads)"
    )
    out["ingest_api_pull"] = MERGED_REQUESTS_SQL.replace(
        "FROM request_loads", f"FROM (SELECT {columns} FROM request_loads UNION ALL {batch})"
    )
    out["build_marts"] = " UNION ALL ".join(
        f"SELECT '{name}' AS model, CAST(count(*) AS BIGINT) AS rows_written, "
        f"{part} AS partition_column FROM ({models[name]})"
        for name, part in [
            ("complaints_daily", "'complaint_date'"),
            ("resolution_time", "'complaint_date'"),
            ("open_requests", "CAST(NULL AS VARCHAR)"),
            ("pipeline_health", "CAST(NULL AS VARCHAR)"),
        ]
    )
    return out
