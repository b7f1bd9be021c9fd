"""How long requests take to close: over moving periods, and with those counted that still wait."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicmart.functions import timestamp_literal, whole_hours
from civicmart.plans.marts import resolved_requests
from civicmart.schema import DEFAULT_AS_OF, MART_START

# Values that a sketch keeps before it approximates; ranks are then off by less than half a percent.
SKETCH_SIZE = 800
WINDOW_DAYS = 90


def resolution_trend(stg: DataFrame, first: str, last: str, days: int = WINDOW_DAYS) -> DataFrame:
    """Median and 90th percentile of hours to close per complaint type, over the ``days`` before each date and the date itself.

    Every day and type is sketched once.  Sketches of 1, 2, 4, ... days are merged from those of half as many, and a
    window is put together from the few of these that cover it, so a request is not read again for each window.
    """
    daily = resolved_requests(stg).groupBy("complaint_type", "complaint_date").agg(
        F.count("*").alias("n"), F.kll_sketch_agg_bigint("hours", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    day = F.datediff("complaint_date", F.lit("1970-01-01").cast("date"))
    begin, end = (F.datediff(F.lit(date).cast("date"), F.lit("1970-01-01").cast("date")) for date in (first, last))
    level = daily.select("complaint_type", F.lit(1).alias("size"), day.alias("block"), "n", "sketch").filter((F.col("block") >= begin - days) & (F.col("block") <= end))
    levels = level
    size = 1
    while 2 * size <= days + 1:
        size *= 2
        halves = level.withColumn("block", F.floor(F.col("block") / 2).cast("int")).groupBy("complaint_type", "block")
        level = halves.agg(F.sum("n").alias("n"), F.kll_merge_agg_bigint("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))
        levels = levels.unionByName(level.withColumn("size", F.lit(size)))
    # A block serves the windows that cover it but not the block of twice its size around it.
    low, high = F.col("block") * F.col("size"), (F.col("block") + 1) * F.col("size") - 1
    wide_low = F.floor(F.col("block") / 2) * 2 * F.col("size")
    wide_high = wide_low + 2 * F.col("size") - 1
    ends = F.sequence(F.greatest(high, begin).cast("int"), F.greatest(F.least(low + days, end), F.greatest(high, begin)).cast("int"))
    covers = lambda low, high: lambda d: (d >= high) & (d <= low + days)
    is_largest = F.col("size") == size
    served = F.filter(ends, lambda d: covers(low, high)(d) & (d <= end) & (is_largest | ~covers(wide_low, wide_high)(d)))
    merged = levels.select("complaint_type", F.explode(served).alias("end"), "n", "sketch").groupBy("complaint_type", "end")
    merged = merged.agg(F.sum("n").alias("resolved_requests"), F.kll_merge_agg_bigint("sketch", F.lit(SKETCH_SIZE)).alias("sketch"))

    def quantile(share: float) -> F.Column:
        # a little below the share, so that rounding never reaches the next request
        return F.kll_sketch_get_quantile_bigint("sketch", F.lit(share - 1e-9)).cast("double")

    return merged.select(
        F.date_add(F.lit("1970-01-01").cast("date"), F.col("end")).alias("window_end"),
        "complaint_type",
        "resolved_requests",
        quantile(0.5).alias("median_hours"),
        quantile(0.9).alias("p90_hours"),
    )


def time_to_close(stg: DataFrame, as_of: str = DEFAULT_AS_OF, start: str = MART_START) -> DataFrame:
    """The share of requests still open after each number of hours, per complaint type (the Kaplan-Meier estimate).

    Requests that still wait count until ``as_of`` among those that could have closed.  Requests closed without a
    usable time are left out.  One row per number of hours at which a request closed.
    """
    now = timestamp_literal(as_of)
    closed = F.coalesce((F.col("status") == "CLOSED"), F.lit(False))
    timed = F.coalesce((F.col("closed_at") > F.col("created_at")) & (F.col("closed_at") <= now), F.lit(False))
    rows = stg.filter((F.col("created_at") >= timestamp_literal(start)) & (F.col("created_at") <= now) & (timed | ~closed))
    hours = whole_hours(F.col("created_at"), F.when(closed, F.col("closed_at")).otherwise(now))
    per_hour = rows.groupBy("complaint_type", hours.alias("hours")).agg(F.count("*").alias("n"), F.count_if(closed).alias("closed"))
    later = Window.partitionBy("complaint_type").orderBy(F.desc("hours"))
    known = per_hour.withColumn("at_risk", F.sum("n").over(later)).filter("closed > 0")
    # a product over rows as a sum of logarithms; it is zero from the hour on at which nobody is left
    so_far = Window.partitionBy("complaint_type").orderBy("hours")
    left = F.col("at_risk") - F.col("closed")
    share = F.exp(F.sum(F.when(left > 0, F.log(left / F.col("at_risk")))).over(so_far))
    return known.select("complaint_type", "hours", "at_risk", "closed", F.when(left > 0, share).otherwise(0.0).alias("still_open_share"))


# Reference SQL (DuckDB) over a staging relation ``{stg}``.
TIME_TO_CLOSE_SQL = """
WITH timed AS (
  SELECT complaint_type, coalesce(status = 'CLOSED', false) AS done,
         date_sub('hour', created_at, CASE WHEN status = 'CLOSED' THEN closed_at ELSE TIMESTAMP '{as_of}' END) AS hours
  FROM ({stg})
  WHERE created_at BETWEEN TIMESTAMP '2025-01-01 00:00:00' AND TIMESTAMP '{as_of}'
    AND (status IS DISTINCT FROM 'CLOSED' OR (closed_at > created_at AND closed_at <= TIMESTAMP '{as_of}'))),
per_hour AS (
  SELECT complaint_type, hours, count(*) AS n, count(*) FILTER (done) AS closed FROM timed GROUP BY ALL),
risk AS (
  SELECT *, sum(n) OVER (PARTITION BY complaint_type ORDER BY hours DESC) AS at_risk FROM per_hour)
SELECT complaint_type, hours, CAST(at_risk AS BIGINT) AS at_risk, closed,
       product(1 - closed / at_risk) OVER (PARTITION BY complaint_type ORDER BY hours) AS still_open_share
FROM risk WHERE closed > 0
"""
