"""Freshness of the requests table: how old its newest update is at the run time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.functions import elapsed_micros, timestamp_literal

MICROS_PER_HOUR = 3_600_000_000


def source_freshness(
    requests: DataFrame,
    as_of: str,
    warn_after_hours: int = 25,
    error_after_hours: int = 48,
    column: str = "updated_date",
) -> DataFrame:
    """One row: newest ``column`` of rows with a key, its age in whole seconds, and a grade.

    ``error`` when the table is empty or the exact age exceeds ``error_after_hours``,
    ``warn`` when it exceeds ``warn_after_hours``, otherwise ``pass``.  The newest
    version of a key is never older than its other versions, so the maximum over
    keyed rows equals the maximum over the merged table and needs no shuffle.
    """
    now = timestamp_literal(as_of)
    newest = requests.filter(F.col("unique_key").isNotNull()).agg(F.max(column).alias("max_updated_date"))
    age_us = elapsed_micros(F.col("max_updated_date"), now)
    status = (
        F.when(F.col("max_updated_date").isNull(), F.lit("error"))
        .when(age_us > F.lit(error_after_hours * MICROS_PER_HOUR), F.lit("error"))
        .when(age_us > F.lit(warn_after_hours * MICROS_PER_HOUR), F.lit("warn"))
        .otherwise(F.lit("pass"))
    )
    return newest.select(
        "max_updated_date",
        (age_us / 1_000_000).cast("long").alias("age_seconds"),
        status.alias("status"),
    )


# Reference SQL (DuckDB) over request_loads; {as_of} is the run time.
SOURCE_FRESHNESS_SQL = """
SELECT m AS max_updated_date, date_sub('second', m, TIMESTAMP '{as_of}') AS age_seconds,
       CASE WHEN m IS NULL THEN 'error'
            WHEN date_sub('microseconds', m, TIMESTAMP '{as_of}') > 48 * 3600000000 THEN 'error'
            WHEN date_sub('microseconds', m, TIMESTAMP '{as_of}') > 25 * 3600000000 THEN 'warn'
            ELSE 'pass' END AS status
FROM (SELECT max(updated_date) AS m FROM request_loads WHERE unique_key IS NOT NULL)
"""
