"""The four marts, each rebuilt in full from staging on every run.

* ``complaints_daily``: request counts per creation date and five dimensions.
* ``resolution_time``: distribution of whole hours to close per type, borough,
  agency and creation date.
* ``open_requests``: the open backlog with age, age bucket and overdue flag.
* ``feed_health``: daily volume and completeness against a rolling average of the
  current and six previous present dates.

Ratios and means are rounded half away from zero on their exact values (see
``civicmart.functions.exact``).  All grouping happens in one partial-then-final
hash aggregate per mart; the only unpartitioned window is in ``feed_health``,
whose input has one row per date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicmart.functions import mean_half_up, ratio_half_up, round_rational, timestamp_literal, whole_hours
from civicmart.schema import AGE_BUCKETS, DEFAULT_AS_OF, MART_START

MAX_RESOLUTION_HOURS = 8760
QUANTILE_ACCURACY = 10000

COMPLAINTS_DAILY_KEYS = ["complaint_date", "complaint_type", "borough", "agency", "channel_type", "status"]


def complaints_daily(stg: DataFrame, start: str = MART_START) -> DataFrame:
    """Daily counts and close rate per date, type, borough, agency, channel and status.

    NULL dimension values form their own groups.  Because status is a key, the
    close rate of a row is 0 or 100.
    """
    rows = stg.filter(F.col("created_at") >= timestamp_literal(start)).withColumn(
        "complaint_date", F.to_date("created_at")
    )
    return complaint_columns(rows.groupBy(*COMPLAINTS_DAILY_KEYS).agg(F.count(F.lit(1)).alias("total_requests")))


def complaint_columns(counts: DataFrame, *versions: str) -> DataFrame:
    """The complaint rows of counted groups.  The status is part of the group, so it tells how many are closed or open."""
    total, none = F.col("total_requests"), F.lit(0).cast("long")
    agg = counts.withColumns(
        {
            "closed_requests": F.when(F.col("status") == "CLOSED", total).otherwise(none),
            "open_requests": F.when(F.col("status") == "OPEN", total).otherwise(none),
        }
    )
    return agg.select(
        *versions,
        *COMPLAINTS_DAILY_KEYS,
        "total_requests",
        "closed_requests",
        "open_requests",
        ratio_half_up(F.col("closed_requests"), F.col("total_requests"), 2, factor=100).alias("close_rate_pct"),
    )


def resolved_requests(stg: DataFrame, max_hours: int = MAX_RESOLUTION_HOURS) -> DataFrame:
    """Closed requests with their whole ``hours`` to close and the ``complaint_date`` they were created on.

    Keeps status ``CLOSED`` with both timestamps, closed after created and under ``max_hours`` whole hours.
    """
    closed = (F.col("status") == "CLOSED") & (F.col("closed_at") > F.col("created_at"))
    rows = stg.filter(closed).withColumn("hours", whole_hours(F.col("created_at"), F.col("closed_at")))
    return rows.filter(F.col("hours") < max_hours).withColumn("complaint_date", F.to_date("created_at"))


def resolution_time(stg: DataFrame, max_hours: int = MAX_RESOLUTION_HOURS) -> DataFrame:
    """Whole hours from creation to close of closed requests, per type, borough, agency and date.

    Keeps status ``CLOSED`` with both timestamps, closed after created and under
    ``max_hours`` whole hours; no start-date filter.  The median and 90th
    percentile come from one approximate-percentile sketch per group, which is
    exact for groups smaller than its accuracy.
    """
    agg = resolved_requests(stg, max_hours).groupBy("complaint_type", "borough", "agency", "complaint_date").agg(
        F.count(F.lit(1)).alias("resolved_requests"),
        F.sum("hours").alias("__hours_sum"),
        F.percentile_approx("hours", [0.5, 0.9], QUANTILE_ACCURACY).alias("__q"),
        F.min("hours").alias("min_hours_to_close"),
        F.max("hours").alias("max_hours_to_close"),
    )
    return agg.select(
        "complaint_type",
        "borough",
        "agency",
        "complaint_date",
        "resolved_requests",
        mean_half_up(F.col("__hours_sum"), F.col("resolved_requests"), 1).alias("avg_hours_to_close"),
        F.col("__q")[0].cast("double").alias("median_hours_to_close"),
        F.col("__q")[1].cast("double").alias("p90_hours_to_close"),
        F.col("min_hours_to_close").cast("long"),
        F.col("max_hours_to_close").cast("long"),
    )


def age_bucket(age_hours: F.Column) -> F.Column:
    """The first bucket whose upper bound exceeds ``age_hours``."""
    expr = None
    for bound, label in AGE_BUCKETS:
        if bound is None:
            return expr.otherwise(F.lit(label))
        cond = age_hours < bound
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def open_requests(stg: DataFrame, as_of: str = DEFAULT_AS_OF, start: str = MART_START, also: Sequence[str] = ()) -> DataFrame:
    """Requests with status exactly ``OPEN`` created since ``start``, aged at ``as_of``, and the columns named in ``also``.

    A map-only step: no shuffle.
    """
    now = timestamp_literal(as_of)
    rows = stg.filter((F.col("status") == "OPEN") & (F.col("created_at") >= timestamp_literal(start)))
    age = whole_hours(F.col("created_at"), now)
    return rows.select(
        "unique_key",
        "complaint_type",
        "borough",
        "agency",
        "zip_code",
        "address",
        "latitude",
        "longitude",
        "created_at",
        "due_at",
        "updated_at",
        "channel_type",
        "resolution_description",
        age.alias("age_hours"),
        age_bucket(age).alias("age_bucket"),
        F.coalesce(F.col("due_at") < now, F.lit(False)).alias("is_overdue"),
        *also,
    )


def feed_health(stg: DataFrame, start: str = MART_START) -> DataFrame:
    """Daily volume and completeness, newest date first.

    The rolling average spans the current and six previous *present* dates, so
    missing dates are skipped.  The deviation uses the unrounded average.
    """
    daily = (
        stg.filter(F.col("created_at") >= timestamp_literal(start))
        .groupBy(F.to_date("created_at").alias("complaint_date"))
        .agg(
            F.count(F.lit(1)).alias("row_count"),
            F.count_distinct("complaint_type").alias("distinct_complaint_types"),
            F.count_if(F.col("latitude").isNull()).alias("missing_lat_count"),
            F.count_if(F.col("borough").isNull() | (F.col("borough") == "UNSPECIFIED")).alias(
                "unspecified_borough_count"
            ),
        )
    )
    return health_columns(daily).orderBy(F.col("complaint_date").desc())


def health_columns(daily: DataFrame, *versions: str) -> DataFrame:
    """The feed-health rows of daily counts, of each version of them if columns that tell versions apart are named."""
    by_date = Window.partitionBy(*versions).orderBy("complaint_date")
    last7 = by_date.rowsBetween(-6, 0)
    win_sum = F.sum("row_count").over(last7)
    win_n = F.count(F.lit(1)).over(last7)
    with_stats = daily.select(
        "*",
        F.lag("row_count").over(by_date).alias("prev_day_row_count"),
        win_sum.alias("__s"),
        win_n.alias("__m"),
    )
    deviation = F.abs(F.col("row_count") * F.col("__m") - F.col("__s"))
    return with_stats.select(
        *versions,
        "complaint_date",
        "row_count",
        "prev_day_row_count",
        round_rational(F.col("__s"), F.col("__m"), 0).alias("row_count_7d_avg"),
        "distinct_complaint_types",
        "missing_lat_count",
        "unspecified_borough_count",
        ratio_half_up(F.col("missing_lat_count"), F.col("row_count"), 2, factor=100).alias("missing_lat_pct"),
        ratio_half_up(deviation, F.col("__s"), 2, factor=100).alias("deviation_from_avg_pct"),
    )


# Reference SQL (DuckDB) of each mart over a staging relation ``{stg}``.  Rounding is
# written as integer division so both engines round the exact value the same way.
COMPLAINTS_DAILY_SQL = """
SELECT complaint_date, complaint_type, borough, agency, channel_type, status,
       total_requests, closed_requests, open_requests,
       CAST((2 * closed_requests * 10000 + total_requests) // (2 * total_requests) AS DOUBLE) / 100.0
         AS close_rate_pct
FROM (
  SELECT CAST(created_at AS DATE) AS complaint_date, complaint_type, borough, agency, channel_type, status,
         CAST(count(*) AS BIGINT) AS total_requests,
         CAST(count(CASE WHEN status = 'CLOSED' THEN 1 END) AS BIGINT) AS closed_requests,
         CAST(count(CASE WHEN status = 'OPEN' THEN 1 END) AS BIGINT) AS open_requests
  FROM ({stg})
  WHERE created_at >= TIMESTAMP '2025-01-01 00:00:00'
  GROUP BY ALL)
"""

RESOLUTION_TIME_SQL = """
SELECT complaint_type, borough, agency, complaint_date,
       CAST(n AS BIGINT) AS resolved_requests,
       CAST((2 * total * 10 + n) // (2 * n) AS DOUBLE) / 10.0 AS avg_hours_to_close,
       CAST(sorted[(n + 1) // 2] AS DOUBLE) AS median_hours_to_close,
       CAST(sorted[(9 * n + 9) // 10] AS DOUBLE) AS p90_hours_to_close,
       CAST(lo AS BIGINT) AS min_hours_to_close,
       CAST(hi AS BIGINT) AS max_hours_to_close
FROM (
  SELECT complaint_type, borough, agency, CAST(created_at AS DATE) AS complaint_date,
         count(*) AS n, sum(h) AS total, list_sort(list(h)) AS sorted, min(h) AS lo, max(h) AS hi
  FROM (SELECT *, date_sub('hour', created_at, closed_at) AS h FROM ({stg})
        WHERE status = 'CLOSED' AND created_at IS NOT NULL AND closed_at IS NOT NULL
          AND closed_at > created_at)
  WHERE h < 8760
  GROUP BY ALL)
"""

OPEN_REQUESTS_SQL = """
SELECT unique_key, complaint_type, borough, agency, zip_code, address, latitude, longitude,
       created_at, due_at, updated_at, channel_type, resolution_description,
       CAST(age AS BIGINT) AS age_hours,
       CASE WHEN age < 24 THEN '< 1 day' WHEN age < 72 THEN '1–3 days' WHEN age < 168 THEN '3–7 days'
            WHEN age < 720 THEN '1–4 weeks' WHEN age < 2160 THEN '1–3 months' ELSE '3+ months' END AS age_bucket,
       coalesce(due_at < TIMESTAMP '{as_of}', false) AS is_overdue
FROM (SELECT *, date_sub('hour', created_at, TIMESTAMP '{as_of}') AS age FROM ({stg})
      WHERE status = 'OPEN' AND created_at >= TIMESTAMP '2025-01-01 00:00:00')
"""

FEED_HEALTH_SQL = """
SELECT complaint_date, row_count, prev_day_row_count,
       CAST((2 * s + m) // (2 * m) AS DOUBLE) AS row_count_7d_avg,
       distinct_complaint_types, missing_lat_count, unspecified_borough_count,
       CAST((2 * missing_lat_count * 10000 + row_count) // (2 * row_count) AS DOUBLE) / 100.0 AS missing_lat_pct,
       CAST((2 * abs(row_count * m - s) * 10000 + s) // (2 * s) AS DOUBLE) / 100.0 AS deviation_from_avg_pct
FROM (
  SELECT *,
         lag(row_count) OVER (ORDER BY complaint_date) AS prev_day_row_count,
         sum(row_count) OVER (ORDER BY complaint_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS s,
         count(*) OVER (ORDER BY complaint_date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS m
  FROM (
    SELECT CAST(created_at AS DATE) AS complaint_date,
           CAST(count(*) AS BIGINT) AS row_count,
           CAST(count(DISTINCT complaint_type) AS BIGINT) AS distinct_complaint_types,
           CAST(count(CASE WHEN latitude IS NULL THEN 1 END) AS BIGINT) AS missing_lat_count,
           CAST(count(CASE WHEN borough IS NULL OR borough = 'UNSPECIFIED' THEN 1 END) AS BIGINT)
             AS unspecified_borough_count
    FROM ({stg})
    WHERE created_at >= TIMESTAMP '2025-01-01 00:00:00'
    GROUP BY 1))
"""
