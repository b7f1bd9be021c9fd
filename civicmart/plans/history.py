"""What the requests table overwrites: the course of each request over all landed versions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmart.functions import load_number, timestamp_literal
from civicmart.plans.staging import stage_requests
from civicmart.schema import DEFAULT_AS_OF, MART_START

RUN_HOUR = 5


def request_versions(rows: DataFrame) -> DataFrame:
    """Staged rows with one version per key and ``updated_at``: that of the latest load, then greatest row id."""
    fields = F.struct("status", "borough", "created_at", "due_at")
    rank = F.struct(load_number(F.col("_load_id")), "_row_id")
    versions = stage_requests(rows).groupBy("unique_key", "updated_at").agg(F.max_by(fields, rank).alias("v"))
    return versions.select("unique_key", "updated_at", "v.*")


def status_history(rows: DataFrame) -> DataFrame:
    """One row per period in which a request held a status, from its first version to the next period's."""
    course = Window.partitionBy("unique_key").orderBy("updated_at")
    first = F.row_number().over(course) == 1
    changed = first | ~F.col("status").eqNullSafe(F.lag("status").over(course))
    periods = (
        request_versions(rows)
        .withColumn("changed", changed)
        .withColumn("period", F.count_if("changed").over(course))
        .groupBy("unique_key", "period")
        .agg(F.first("status").alias("status"), F.min("updated_at").alias("valid_from"), F.count("*").alias("versions"))
    )
    following = Window.partitionBy("unique_key").orderBy("valid_from")
    valid_to = F.lead("valid_from").over(following)
    return periods.select("unique_key", "status", "valid_from", valid_to.alias("valid_to"), "versions")


def _first_run(moment: Column, after: bool = False) -> Column:
    """The date of the first daily run at or, with ``after``, later than a time."""
    shifted = moment - F.expr(f"INTERVAL {RUN_HOUR} HOURS")
    day = F.to_date(shifted)
    return F.when(F.lit(not after) & (shifted == day.cast("timestamp_ntz")), day).otherwise(F.date_add(day, 1))


def backlog_history(rows: DataFrame, start: str = MART_START, end: str = DEFAULT_AS_OF) -> DataFrame:
    """Open and overdue requests per borough as they stood at each daily run from ``start`` to ``end``.

    A version counts from the first run that sees it until the first that sees the next one.  Only these changes
    are summed per day and borough, so a request costs no row per day.
    """
    first_day, last_day = (timestamp_literal(text).cast("date") for text in (start, end))
    course = Window.partitionBy("unique_key").orderBy("updated_at")
    versions = request_versions(rows).withColumn("replaced", F.lead("updated_at").over(course))
    open_now = versions.filter((F.col("status") == "OPEN") & (F.col("created_at") >= timestamp_literal(start)))
    spans = open_now.select(
        "borough",
        F.greatest(_first_run(F.col("updated_at")), first_day).alias("since"),
        F.coalesce(_first_run(F.col("replaced")), F.date_add(last_day, 1)).alias("until"),
        _first_run(F.col("due_at"), after=True).alias("due"),
    ).withColumn("late", F.when(F.col("due").isNotNull(), F.greatest("since", "due")))

    def change(day: str, opened: int, overdue: int) -> Column:
        return F.struct(F.col(day).alias("day"), F.lit(opened).alias("opened"), F.lit(overdue).alias("overdue"))

    counted = spans.filter("since < until").select(
        "borough",
        F.explode(
            F.concat(
                F.array(change("since", 1, 0), change("until", -1, 0)),
                F.when(F.col("late") < F.col("until"), F.array(change("late", 0, 1), change("until", 0, -1))).otherwise(F.array()),
            )
        ).alias("c"),
    )
    changes = counted.groupBy("borough", "c.day").agg(F.sum("c.opened").alias("opened"), F.sum("c.overdue").alias("overdue"))
    days = F.explode(F.sequence(first_day, last_day)).alias("day")
    every_day = changes.select("borough").distinct().select("borough", days, F.lit(0).alias("opened"), F.lit(0).alias("overdue"))
    daily = changes.unionByName(every_day).groupBy("borough", "day").agg(F.sum("opened").alias("opened"), F.sum("overdue").alias("overdue"))
    so_far = Window.partitionBy("borough").orderBy("day")
    return (
        daily.select(
            F.col("day").alias("snapshot_date"),
            "borough",
            F.sum("opened").over(so_far).alias("open_count"),
            F.sum("overdue").over(so_far).alias("overdue_count"),
        )
        .filter((F.col("open_count") > 0) & (F.col("snapshot_date") <= last_day))
    )


# Reference SQL (DuckDB): {rows} is staging over every landed row with a key.
_VERSIONS_SQL = """versions AS (
  SELECT * FROM ({rows}) QUALIFY row_number() OVER (
    PARTITION BY unique_key, updated_at ORDER BY CAST(_load_id AS DECIMAL(38, 9)) DESC, _row_id DESC) = 1)"""

STATUS_HISTORY_SQL = f"""
WITH {_VERSIONS_SQL},
marked AS (
  SELECT *, row_number() OVER (PARTITION BY unique_key ORDER BY updated_at)
          - row_number() OVER (PARTITION BY unique_key, status ORDER BY updated_at) AS island
  FROM versions),
periods AS (
  SELECT unique_key, status, min(updated_at) AS valid_from, count(*) AS versions FROM marked GROUP BY unique_key, status, island)
SELECT unique_key, status, valid_from, lead(valid_from) OVER (PARTITION BY unique_key ORDER BY valid_from) AS valid_to, versions
FROM periods
"""

BACKLOG_HISTORY_SQL = f"""
WITH {_VERSIONS_SQL},
runs AS (
  SELECT unnest(generate_series(TIMESTAMP '2025-01-01 05:00:00', TIMESTAMP '2025-05-21 05:00:00', INTERVAL 1 DAY)) AS t),
courses AS (SELECT *, lead(updated_at) OVER (PARTITION BY unique_key ORDER BY updated_at) AS replaced FROM versions)
SELECT CAST(t AS DATE) AS snapshot_date, borough, count(*) AS open_count, count(*) FILTER (due_at < t) AS overdue_count
FROM runs JOIN courses ON updated_at <= t AND (replaced IS NULL OR replaced > t)
WHERE status = 'OPEN' AND created_at >= TIMESTAMP '2025-01-01 00:00:00'
GROUP BY ALL
"""
