"""Staging: the merged requests table cleaned into the shape the marts read.

Renames the timestamp and location columns, trims leading and trailing spaces
(U+0020 only, so a no-break space stays), upper-cases the four grouping columns
and drops rows with a NULL key.  It does not deduplicate and does not turn empty
strings into NULL.  It is a projection, so Catalyst folds it into every mart's
scan and prunes the columns each mart does not use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Columns trimmed and upper-cased.
UPPER_COLUMNS = ["complaint_type", "agency", "status", "borough"]


def _clean_upper(name: str) -> F.Column:
    return F.upper(F.trim(F.col(name))).alias(name)


def _clean(name: str, alias: str | None = None) -> F.Column:
    return F.trim(F.col(name)).alias(alias or name)


def stage_requests(requests: DataFrame, *also: str) -> DataFrame:
    """Clean merged requests into the staging columns; keep every row with a key, and the columns named in ``also``."""
    return requests.filter(F.col("unique_key").isNotNull()).select(
        F.col("unique_key"),
        F.col("created_date").alias("created_at"),
        F.col("closed_date").alias("closed_at"),
        F.col("due_date").alias("due_at"),
        F.col("updated_date").alias("updated_at"),
        F.col("resolution_action_updated_date").alias("resolution_updated_at"),
        _clean_upper("complaint_type"),
        _clean("descriptor"),
        _clean_upper("agency"),
        _clean("agency_name"),
        _clean_upper("status"),
        _clean_upper("borough"),
        _clean("community_board"),
        _clean("open_data_channel_type", "channel_type"),
        _clean("location_type"),
        _clean("incident_zip", "zip_code"),
        _clean("incident_address", "address"),
        _clean("city"),
        F.col("latitude").cast("double").alias("latitude"),
        F.col("longitude").cast("double").alias("longitude"),
        _clean("resolution_description"),
        F.col("_load_id"),
        F.col("_row_id"),
        F.col("updated_date").alias("loaded_at"),
        *also,
    )


def _sql_trim(name: str, alias: str | None = None, upper: bool = False) -> str:
    expr = f"trim({name}, ' ')"
    if upper:
        expr = f"upper({expr})"
    return f"{expr} AS {alias or name}"


def staged_sql(requests_sql: str) -> str:
    """Reference SQL (DuckDB) of staging over the relation ``requests_sql``."""
    cols = [
        "unique_key",
        "created_date AS created_at",
        "closed_date AS closed_at",
        "due_date AS due_at",
        "updated_date AS updated_at",
        "resolution_action_updated_date AS resolution_updated_at",
        _sql_trim("complaint_type", upper=True),
        _sql_trim("descriptor"),
        _sql_trim("agency", upper=True),
        _sql_trim("agency_name"),
        _sql_trim("status", upper=True),
        _sql_trim("borough", upper=True),
        _sql_trim("community_board"),
        _sql_trim("open_data_channel_type", "channel_type"),
        _sql_trim("location_type"),
        _sql_trim("incident_zip", "zip_code"),
        _sql_trim("incident_address", "address"),
        _sql_trim("city"),
        "CAST(latitude AS DOUBLE) AS latitude",
        "CAST(longitude AS DOUBLE) AS longitude",
        _sql_trim("resolution_description"),
        "_load_id",
        "_row_id",
        "updated_date AS loaded_at",
    ]
    return f"SELECT {', '.join(cols)} FROM ({requests_sql}) WHERE unique_key IS NOT NULL"


def publish_staging_view(stg: DataFrame, name: str = "stg_requests") -> DataFrame:
    """Publish staging as a session view, never stored: models and ad-hoc SQL read it by name."""
    stg.createOrReplaceTempView(name)
    return stg.sparkSession.table(name)
