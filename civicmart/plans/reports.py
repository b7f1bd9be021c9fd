"""The dashboard datasets, each a small query over one mart.

"Last N days" keeps ``complaint_date >= date(as_of) - N`` with no upper bound, so
it spans N + 1 dates up to today plus any future-dated rows.  Means of stored
mart values are unweighted and exact: the stored values are turned back into
whole hundredths or tenths, summed, and the sum rounded half away from zero.
Top-k lists break ties on the group key so their rows are deterministic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicmart.functions import mean_half_up, ratio_half_up, scaled, timestamp_literal, week_start_sunday
from civicmart.schema import AGE_BUCKET_LABELS, DEFAULT_AS_OF


def _since(mart: DataFrame, as_of: str, days: int) -> DataFrame:
    today = F.to_date(timestamp_literal(as_of))
    return mart.filter(F.col("complaint_date") >= F.date_sub(today, days))


def _specified_borough(df: DataFrame) -> DataFrame:
    return df.filter(F.col("borough") != "UNSPECIFIED")


def daily_totals(complaints: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Per date over the last ``days`` days: summed totals, closed and open; date ascending."""
    return (
        _since(complaints, as_of, days)
        .groupBy("complaint_date")
        .agg(
            F.sum("total_requests").alias("total_requests"),
            F.sum("closed_requests").alias("closed_requests"),
            F.sum("open_requests").alias("open_requests"),
        )
        .orderBy("complaint_date")
    )


def top_complaints(complaints: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 30, k: int = 10) -> DataFrame:
    """The ``k`` complaint types with the most requests; ties by type, NULL last."""
    return (
        _since(complaints, as_of, days)
        .groupBy("complaint_type")
        .agg(F.sum("total_requests").alias("total_requests"))
        .orderBy(F.col("total_requests").desc(), F.col("complaint_type").asc_nulls_last())
        .limit(k)
    )


def borough_totals(complaints: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Per specified borough: summed requests and the unweighted mean close rate (1 decimal).

    The mean is over mart rows, so it is the share of closed groups, not of requests.
    """
    return (
        _specified_borough(_since(complaints, as_of, days))
        .groupBy("borough")
        .agg(
            F.sum("total_requests").alias("total_requests"),
            F.sum(scaled(F.col("close_rate_pct"), 2)).alias("__rate_sum"),
            F.count("close_rate_pct").alias("__rate_n"),
        )
        .select(
            "borough",
            "total_requests",
            mean_half_up(F.col("__rate_sum"), F.col("__rate_n"), 1, input_scale=2).alias("avg_close_rate"),
        )
        .orderBy(F.col("total_requests").desc(), F.col("borough"))
    )


def kpis(complaints: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """One row: 30-day total, open total, mean close rate and the latest date; NULLs when empty."""
    return (
        _since(complaints, as_of, days)
        .agg(
            F.sum("total_requests").alias("total_30d"),
            F.sum("open_requests").alias("open_30d"),
            F.sum(scaled(F.col("close_rate_pct"), 2)).alias("__rate_sum"),
            F.count("close_rate_pct").alias("__rate_n"),
            F.max("complaint_date").alias("last_updated"),
        )
        .select(
            "total_30d",
            "open_30d",
            mean_half_up(F.col("__rate_sum"), F.col("__rate_n"), 1, input_scale=2).alias("avg_close_rate"),
            "last_updated",
        )
    )


def weekly_trend(complaints: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Requests per Sunday-start week and complaint type; unordered."""
    return (
        _since(complaints, as_of, days)
        .groupBy(week_start_sunday(F.col("complaint_date")).alias("week"), "complaint_type")
        .agg(F.sum("total_requests").alias("requests"))
    )


def channel_mix(complaints: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 30) -> DataFrame:
    """Requests and share of the grand total per intake channel; total descending.

    The grand total is a window over the per-channel rows, one row per channel.
    """
    per_channel = (
        _since(complaints, as_of, days)
        .groupBy("channel_type")
        .agg(F.sum("total_requests").alias("total_requests"))
    )
    grand = F.sum("total_requests").over(Window.partitionBy())
    return per_channel.select(
        "channel_type",
        "total_requests",
        ratio_half_up(F.col("total_requests"), grand, 1, factor=100).alias("share_pct"),
    ).orderBy(F.col("total_requests").desc(), F.col("channel_type").asc_nulls_last())


def resolution_by_type(
    resolution: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 90, min_resolved: int = 50, k: int = 20
) -> DataFrame:
    """The ``k`` slowest complaint types by unweighted mean of the mart's hour statistics.

    Keeps types with at least ``min_resolved`` resolved requests; ties by type.
    """
    agg = (
        _since(resolution, as_of, days)
        .groupBy("complaint_type")
        .agg(
            F.sum(scaled(F.col("avg_hours_to_close"), 1)).alias("__avg"),
            F.sum(scaled(F.col("median_hours_to_close"), 1)).alias("__med"),
            F.sum(scaled(F.col("p90_hours_to_close"), 1)).alias("__p90"),
            F.count(F.lit(1)).alias("__n"),
            F.sum("resolved_requests").alias("total_resolved"),
        )
        .filter(F.col("total_resolved") >= min_resolved)
    )
    return agg.select(
        "complaint_type",
        mean_half_up(F.col("__avg"), F.col("__n"), 1, input_scale=1).alias("avg_hours"),
        mean_half_up(F.col("__med"), F.col("__n"), 1, input_scale=1).alias("median_hours"),
        mean_half_up(F.col("__p90"), F.col("__n"), 1, input_scale=1).alias("p90_hours"),
        "total_resolved",
    ).orderBy(F.col("avg_hours").desc(), F.col("complaint_type").asc_nulls_last()).limit(k)


def resolution_by_borough(resolution: DataFrame, as_of: str = DEFAULT_AS_OF, days: int = 90) -> DataFrame:
    """Per specified borough: unweighted mean hours to close and resolved count; fastest first."""
    return (
        _specified_borough(_since(resolution, as_of, days))
        .groupBy("borough")
        .agg(
            F.sum(scaled(F.col("avg_hours_to_close"), 1)).alias("__avg"),
            F.count(F.lit(1)).alias("__n"),
            F.sum("resolved_requests").alias("total_resolved"),
        )
        .select(
            "borough",
            mean_half_up(F.col("__avg"), F.col("__n"), 1, input_scale=1).alias("avg_hours"),
            "total_resolved",
        )
        .orderBy(F.col("avg_hours").asc(), F.col("borough"))
    )


def _bucket_rank(col: F.Column) -> F.Column:
    expr = None
    for i, label in enumerate(AGE_BUCKET_LABELS):
        expr = F.when(col == label, F.lit(i)) if expr is None else expr.when(col == label, F.lit(i))
    return expr.otherwise(F.lit(len(AGE_BUCKET_LABELS)))


def open_by_age(open_backlog: DataFrame) -> DataFrame:
    """Open and overdue counts per age bucket and borough, in bucket order then borough."""
    return (
        open_backlog.groupBy("age_bucket", "borough")
        .agg(
            F.count(F.lit(1)).alias("open_count"),
            F.count_if(F.col("is_overdue")).alias("overdue_count"),
        )
        .orderBy(_bucket_rank(F.col("age_bucket")), F.col("borough").asc_nulls_last())
        .select("age_bucket", "open_count", "overdue_count", "borough")
    )


def health_30d(health: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` newest rows of the feed-health mart, newest first."""
    return health.orderBy(F.col("complaint_date").desc()).limit(k).select(
        "complaint_date",
        "row_count",
        "row_count_7d_avg",
        "deviation_from_avg_pct",
        "missing_lat_pct",
        "distinct_complaint_types",
        "unspecified_borough_count",
    )


def latest_health(health: DataFrame) -> DataFrame:
    """The newest row of the feed-health mart as one headline row."""
    return health.orderBy(F.col("complaint_date").desc()).limit(1).select(
        F.col("complaint_date").alias("last_load_date"),
        F.col("row_count").alias("todays_rows"),
        F.col("row_count_7d_avg").alias("avg_rows_7d"),
        F.col("deviation_from_avg_pct").alias("deviation_pct"),
        "missing_lat_pct",
        "distinct_complaint_types",
    )


def anomaly_days(health: DataFrame, threshold: float = 30.0, k: int = 10) -> DataFrame:
    """The ``k`` latest dates whose volume deviates more than ``threshold`` percent."""
    return (
        health.filter(F.col("deviation_from_avg_pct") > F.lit(float(threshold)))
        .orderBy(F.col("complaint_date").desc())
        .limit(k)
        .select("complaint_date", "row_count", "row_count_7d_avg", "deviation_from_avg_pct")
    )


def recent_check_results(history: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` latest check outcomes; ties by model, then test name."""
    return (
        history.orderBy(F.col("detected_at").desc(), F.col("model").asc(), F.col("test_name").asc())
        .limit(k)
        .select("test_name", "status", "failures", "model", "detected_at")
    )


REPORT_NAMES = [
    "daily_totals",
    "top_complaints",
    "borough_totals",
    "kpis",
    "resolution_by_type",
    "resolution_by_borough",
    "weekly_trend",
    "open_by_age",
    "channel_mix",
    "health_30d",
    "latest_health",
    "anomaly_days",
    "recent_check_results",
]


def all_reports(marts: dict[str, DataFrame], history: DataFrame, as_of: str = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """Every dashboard dataset from the stored marts and the check-results history."""
    cd = marts["complaints_daily"]
    rt = marts["resolution_time"]
    health = marts["pipeline_health"]
    return {
        "daily_totals": daily_totals(cd, as_of),
        "top_complaints": top_complaints(cd, as_of),
        "borough_totals": borough_totals(cd, as_of),
        "kpis": kpis(cd, as_of),
        "resolution_by_type": resolution_by_type(rt, as_of),
        "resolution_by_borough": resolution_by_borough(rt, as_of),
        "weekly_trend": weekly_trend(cd, as_of),
        "open_by_age": open_by_age(marts["open_requests"]),
        "channel_mix": channel_mix(cd, as_of),
        "health_30d": health_30d(health),
        "latest_health": latest_health(health),
        "anomaly_days": anomaly_days(health),
        "recent_check_results": recent_check_results(history),
    }


# Reference SQL (DuckDB) of each report over its mart relation ``{mart}``; ``{today}``
# is the date of the run clock.  Means are sums of whole hundredths or tenths
# rounded by integer division, as in the DataFrame code.
REPORTS_SQL = {
    "daily_totals": """
SELECT complaint_date, CAST(sum(total_requests) AS BIGINT) AS total_requests,
       CAST(sum(closed_requests) AS BIGINT) AS closed_requests, CAST(sum(open_requests) AS BIGINT) AS open_requests
FROM ({mart}) WHERE complaint_date >= DATE '{today}' - 30 GROUP BY 1
""",
    "top_complaints": """
SELECT complaint_type, CAST(sum(total_requests) AS BIGINT) AS total_requests
FROM ({mart}) WHERE complaint_date >= DATE '{today}' - 30 GROUP BY 1
ORDER BY total_requests DESC, complaint_type ASC NULLS LAST LIMIT 10
""",
    "borough_totals": """
SELECT borough, CAST(sum(total_requests) AS BIGINT) AS total_requests,
       CAST((20 * sum(CAST(round(close_rate_pct * 100) AS BIGINT)) + 100 * count(*)) // (200 * count(*)) AS DOUBLE)
         / 10.0 AS avg_close_rate
FROM ({mart}) WHERE complaint_date >= DATE '{today}' - 30 AND borough != 'UNSPECIFIED' GROUP BY 1
""",
    "kpis": """
SELECT CAST(sum(total_requests) AS BIGINT) AS total_30d, CAST(sum(open_requests) AS BIGINT) AS open_30d,
       CAST((20 * sum(CAST(round(close_rate_pct * 100) AS BIGINT)) + 100 * count(close_rate_pct))
            // nullif(200 * count(close_rate_pct), 0) AS DOUBLE) / 10.0 AS avg_close_rate,
       max(complaint_date) AS last_updated
FROM ({mart}) WHERE complaint_date >= DATE '{today}' - 30
""",
    "weekly_trend": """
SELECT complaint_date - CAST(dayofweek(complaint_date) AS INTEGER) AS week, complaint_type,
       CAST(sum(total_requests) AS BIGINT) AS requests
FROM ({mart}) WHERE complaint_date >= DATE '{today}' - 90 GROUP BY 1, 2
""",
    "channel_mix": """
SELECT channel_type, total_requests,
       CAST((2 * total_requests * 1000 + g) // (2 * g) AS DOUBLE) / 10.0 AS share_pct
FROM (SELECT channel_type, CAST(sum(total_requests) AS BIGINT) AS total_requests,
             sum(sum(total_requests)) OVER () AS g
      FROM ({mart}) WHERE complaint_date >= DATE '{today}' - 30 GROUP BY 1)
""",
    "resolution_by_type": """
SELECT complaint_type,
       CAST((2 * a + n) // (2 * n) AS DOUBLE) / 10.0 AS avg_hours,
       CAST((2 * md + n) // (2 * n) AS DOUBLE) / 10.0 AS median_hours,
       CAST((2 * p + n) // (2 * n) AS DOUBLE) / 10.0 AS p90_hours,
       total_resolved
FROM (SELECT complaint_type,
             sum(CAST(round(avg_hours_to_close * 10) AS BIGINT)) AS a,
             sum(CAST(round(median_hours_to_close * 10) AS BIGINT)) AS md,
             sum(CAST(round(p90_hours_to_close * 10) AS BIGINT)) AS p,
             count(*) AS n, CAST(sum(resolved_requests) AS BIGINT) AS total_resolved
      FROM ({mart}) WHERE complaint_date >= DATE '{today}' - 90 GROUP BY 1)
WHERE total_resolved >= 50
ORDER BY avg_hours DESC, complaint_type ASC NULLS LAST LIMIT 20
""",
    "resolution_by_borough": """
SELECT borough, CAST((2 * a + n) // (2 * n) AS DOUBLE) / 10.0 AS avg_hours, total_resolved
FROM (SELECT borough, sum(CAST(round(avg_hours_to_close * 10) AS BIGINT)) AS a, count(*) AS n,
             CAST(sum(resolved_requests) AS BIGINT) AS total_resolved
      FROM ({mart}) WHERE complaint_date >= DATE '{today}' - 90 AND borough != 'UNSPECIFIED' GROUP BY 1)
""",
    "open_by_age": """
SELECT age_bucket, CAST(count(*) AS BIGINT) AS open_count,
       CAST(count(CASE WHEN is_overdue THEN 1 END) AS BIGINT) AS overdue_count, borough
FROM ({mart}) GROUP BY age_bucket, borough
""",
    "health_30d": """
SELECT complaint_date, row_count, row_count_7d_avg, deviation_from_avg_pct, missing_lat_pct,
       distinct_complaint_types, unspecified_borough_count
FROM ({mart}) ORDER BY complaint_date DESC LIMIT 30
""",
    "latest_health": """
SELECT complaint_date AS last_load_date, row_count AS todays_rows, row_count_7d_avg AS avg_rows_7d,
       deviation_from_avg_pct AS deviation_pct, missing_lat_pct, distinct_complaint_types
FROM ({mart}) ORDER BY complaint_date DESC LIMIT 1
""",
    "anomaly_days": """
SELECT complaint_date, row_count, row_count_7d_avg, deviation_from_avg_pct
FROM ({mart}) WHERE deviation_from_avg_pct > 30 ORDER BY complaint_date DESC LIMIT 10
""",
}

# The mart each report reads.
REPORT_SOURCES = {
    "daily_totals": "complaints_daily",
    "top_complaints": "complaints_daily",
    "borough_totals": "complaints_daily",
    "kpis": "complaints_daily",
    "weekly_trend": "complaints_daily",
    "channel_mix": "complaints_daily",
    "resolution_by_type": "resolution_time",
    "resolution_by_borough": "resolution_time",
    "open_by_age": "open_requests",
    "health_30d": "pipeline_health",
    "latest_health": "pipeline_health",
    "anomaly_days": "pipeline_health",
}
