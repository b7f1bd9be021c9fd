"""Volume anomaly scores of daily row counts.

For the ``days_back`` dates before the run date (missing dates count 0), each
day's count is scored against the mean and sample standard deviation of the
days from the start of the range through the day itself:
``z = (x - mean) / stddev``; 0 when ``x`` equals the mean and NULL on the first
day.  A day is anomalous when ``|z| > sensitivity`` and it is one of the last two.
Because a day is part of its own baseline, ``|z| <= (n - 1) / sqrt(n)``.

The statistics come from exact running sums ``S`` and ``Q`` of the counts and of
their squares: ``z = (n*x - S) / sqrt(n*(n*Q - S*S) / (n - 1))``.  Integer sums make
the score independent of summation order.

The date spine is generated from the run date, per dimension value, with
``sequence``; counts come from one filtered aggregate, so the only per-day work
is on a few rows per value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicmart.functions import timestamp_literal


def _window_bounds(as_of: str, days_back: int) -> tuple[Column, Column]:
    today = F.to_date(timestamp_literal(as_of))
    return F.date_sub(today, days_back), F.date_sub(today, 1)


def _in_window(df: DataFrame, ts_col: str, as_of: str, days_back: int) -> Column:
    """Rows whose date of ``ts_col`` falls in the scored days, as a pushable range predicate."""
    first, last = _window_bounds(as_of, days_back)
    col = F.col(ts_col)
    if isinstance(df.schema[ts_col].dataType, T.DateType):
        return (col >= first) & (col <= last)
    return (col >= first.cast("timestamp_ntz")) & (col < F.date_add(last, 1).cast("timestamp_ntz"))


def _score(counts: DataFrame, keys: list[str], days_back: int, sensitivity: float) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy("bucket_date") if keys else Window.orderBy("bucket_date")
    run = w.rowsBetween(Window.unboundedPreceding, 0)
    x = F.col("row_count")
    stats = counts.select(
        "*",
        F.row_number().over(w).cast("long").alias("__n"),
        F.sum(x).over(run).alias("__s"),
        F.sum(x * x).over(run).alias("__q"),
    )
    n, s, q = F.col("__n"), F.col("__s"), F.col("__q")
    z = (
        F.when(n == 1, F.lit(None).cast("double"))
        .when(n * x == s, F.lit(0.0))
        .otherwise((n * x - s).cast("double") / F.sqrt((n * (n * q - s * s)).cast("double") / (n - 1)))
    )
    return stats.select(
        *keys,
        "bucket_date",
        "row_count",
        z.alias("z_score"),
        (F.coalesce(F.abs(z) > F.lit(float(sensitivity)), F.lit(False)) & (n > days_back - 2)).alias(
            "is_anomalous"
        ),
    )


def volume_anomalies(
    df: DataFrame, ts_col: str, as_of: str, days_back: int = 14, sensitivity: float = 3.0
) -> DataFrame:
    """Score the daily row count of ``df`` by the date of ``ts_col``; one row per day."""
    first, last = _window_bounds(as_of, days_back)
    counts = (
        df.filter(_in_window(df, ts_col, as_of, days_back))
        .groupBy(F.to_date(F.col(ts_col)).alias("bucket_date"))
        .agg(F.count(F.lit(1)).alias("__c"))
    )
    spine = df.sparkSession.range(1).select(F.explode(F.sequence(first, last)).alias("bucket_date"))
    filled = spine.join(counts, "bucket_date", "left").select(
        "bucket_date", F.coalesce(F.col("__c"), F.lit(0)).cast("long").alias("row_count")
    )
    return _score(filled, [], days_back, sensitivity)


def dimension_anomalies(
    df: DataFrame, ts_col: str, dim: str, as_of: str, days_back: int = 14, sensitivity: float = 3.0
) -> DataFrame:
    """Score daily row counts per value of ``dim`` (values with a row in the window)."""
    first, last = _window_bounds(as_of, days_back)
    counts = (
        df.filter(_in_window(df, ts_col, as_of, days_back) & F.col(dim).isNotNull())
        .groupBy(F.col(dim), F.to_date(F.col(ts_col)).alias("bucket_date"))
        .agg(F.count(F.lit(1)).alias("__c"))
    )
    values = counts.select(dim).distinct()
    spine = values.select(dim, F.explode(F.sequence(first, last)).alias("bucket_date"))
    filled = spine.join(counts, [dim, "bucket_date"], "left").select(
        dim, "bucket_date", F.coalesce(F.col("__c"), F.lit(0)).cast("long").alias("row_count")
    )
    return _score(filled, [dim], days_back, sensitivity)


# Reference SQL (DuckDB) of the daily scores; {counts} yields (bucket_date, row_count)
# rows for the days that have rows, {first} and {last} are the scored dates.
VOLUME_SCORES_SQL = """
SELECT bucket_date, row_count,
       CASE WHEN n = 1 THEN NULL WHEN n * row_count = s THEN 0.0
            ELSE CAST(n * row_count - s AS DOUBLE) / sqrt(CAST(n * (n * q - s * s) AS DOUBLE) / (n - 1)) END
         AS z_score,
       coalesce(abs(CASE WHEN n = 1 THEN NULL WHEN n * row_count = s THEN 0.0
            ELSE CAST(n * row_count - s AS DOUBLE) / sqrt(CAST(n * (n * q - s * s) AS DOUBLE) / (n - 1)) END)
            > {sensitivity}, false) AND n > {days_back} - 2 AS is_anomalous
FROM (
  SELECT bucket_date, row_count,
         row_number() OVER (ORDER BY bucket_date) AS n,
         sum(row_count) OVER (ORDER BY bucket_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s,
         sum(row_count * row_count) OVER (ORDER BY bucket_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS q
  FROM (
    SELECT CAST(d AS DATE) AS bucket_date, CAST(coalesce(c.row_count, 0) AS BIGINT) AS row_count
    FROM generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY) g(d)
    LEFT JOIN ({counts}) c ON c.bucket_date = CAST(g.d AS DATE)))
"""

DIMENSION_SCORES_SQL = """
SELECT complaint_type, bucket_date, row_count,
       CASE WHEN n = 1 THEN NULL WHEN n * row_count = s THEN 0.0
            ELSE CAST(n * row_count - s AS DOUBLE) / sqrt(CAST(n * (n * q - s * s) AS DOUBLE) / (n - 1)) END
         AS z_score,
       coalesce(abs(CASE WHEN n = 1 THEN NULL WHEN n * row_count = s THEN 0.0
            ELSE CAST(n * row_count - s AS DOUBLE) / sqrt(CAST(n * (n * q - s * s) AS DOUBLE) / (n - 1)) END)
            > {sensitivity}, false) AND n > {days_back} - 2 AS is_anomalous
FROM (
  SELECT complaint_type, bucket_date, row_count,
         row_number() OVER w AS n,
         sum(row_count) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s,
         sum(row_count * row_count) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS q
  FROM (
    SELECT v.complaint_type, CAST(v.d AS DATE) AS bucket_date, CAST(coalesce(c.row_count, 0) AS BIGINT) AS row_count
    FROM (SELECT complaint_type, unnest(generate_series(DATE '{first}', DATE '{last}', INTERVAL 1 DAY)) AS d
          FROM (SELECT DISTINCT complaint_type FROM ({counts}))) v
    LEFT JOIN ({counts}) c ON c.complaint_type = v.complaint_type AND c.bucket_date = CAST(v.d AS DATE))
  WINDOW w AS (PARTITION BY complaint_type ORDER BY bucket_date))
"""
