"""Days on which a channel received far less than it usually does on that weekday.

A day is compared with the same weekday of the weeks before, the day itself left out.  Median and absolute
deviation ignore a single odd day in the baseline, so an earlier outage does not hide the next one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WEEKS = 8
# Makes a median absolute deviation comparable with a standard deviation.
DEVIATION_SCALE = 1.4826


def _median(values: Column, n: int) -> Column:
    ordered = F.array_sort(values)
    return (F.element_at(ordered, (n + 1) // 2) + F.element_at(ordered, n // 2 + 1)) / 2.0


def weekday_outages(rows: DataFrame, group: str, at: str, first: str, last: str, known_from: str, weeks: int = WEEKS) -> DataFrame:
    """One row per value of ``group`` and day from ``first`` through ``last``, with its usual count and whether it fell far below.

    ``rows`` are counted by the date of ``at`` from ``known_from`` on, which must lie ``weeks`` weeks before ``first``.
    A day without rows counts 0; rows without a group or time are ignored.  Far below means by more than three
    times the usual deviation, or the square root of the usual count where that is greater.
    """
    day = F.to_date(at)
    begin, end = (F.lit(date).cast("date") for date in (known_from, last))
    counts = rows.filter(F.col(group).isNotNull() & (day >= begin) & (day <= end)).groupBy(group, day.alias("bucket_date")).agg(F.count("*").alias("n"))
    calendar = counts.select(group).distinct().select(group, F.explode(F.sequence(begin, end)).alias("bucket_date"), F.lit(0).cast("long").alias("n"))
    filled = counts.unionByName(calendar).groupBy(group, "bucket_date").agg(F.sum("n").alias("row_count"))

    by_day = Window.partitionBy(group).orderBy("bucket_date")
    before = filled.withColumn("before", F.array(*[F.lag("row_count", 7 * week).over(by_day) for week in range(1, weeks + 1)]))
    usual = before.filter(F.col("bucket_date") >= F.lit(first).cast("date")).withColumn("expected", _median(F.col("before"), weeks))
    usual = usual.withColumn("spread", _median(F.transform("before", lambda n: F.abs(n - F.col("expected"))), weeks))
    tolerated = 3 * F.greatest(DEVIATION_SCALE * F.col("spread"), F.sqrt("expected"))
    return usual.select(
        group, "bucket_date", "row_count", "expected", "spread", (F.col("expected") - F.col("row_count") > tolerated).alias("is_outage")
    )


# Reference SQL (DuckDB) over a staging relation ``{stg}``.
INTAKE_OUTAGES_SQL = """
WITH found AS (
  SELECT upper(channel_type) AS channel, CAST(created_at AS DATE) AS d FROM ({stg})
  WHERE channel_type IS NOT NULL AND CAST(created_at AS DATE) BETWEEN DATE '2025-01-01' AND DATE '{last}'),
days AS (
  SELECT channel, CAST(d AS DATE) AS d
  FROM (SELECT DISTINCT channel FROM found), generate_series(DATE '2025-01-01', DATE '{last}', INTERVAL 1 DAY) AS s(d)),
counts AS (
  SELECT channel, d, count(found.d) AS n FROM days LEFT JOIN found USING (channel, d) GROUP BY channel, d),
usual AS (
  SELECT a.channel, a.d, a.n, median(b.n) AS expected, list(b.n) AS before
  FROM counts a JOIN counts b ON a.channel = b.channel AND a.d > b.d AND a.d <= b.d + 56 AND (a.d - b.d) % 7 = 0
  WHERE a.d >= DATE '{first}' GROUP BY ALL),
spread AS (
  SELECT *, (SELECT median(abs(n - expected)) FROM unnest(before) AS t(n)) AS spread FROM usual)
SELECT channel, d AS bucket_date, n AS row_count, expected, spread,
       expected - n > 3 * greatest(1.4826 * spread, sqrt(expected)) AS is_outage
FROM spread
"""
