"""The complaint and feed-health marts, kept up to date load by load.

A load changes a mart where requests get a new winning version: the old version leaves its group and the new one
joins its own.  These signed changes, added up, give every group's count after every load, so no mart is computed
anew and several waiting loads are worked through at once.

Each load stores the days that it changed, in full, in a folder of its own.  The log of changed days is written
last, and readers take each day from the last load that the log names for it.  A run that stops before that leaves
the marts as they were.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicmart.functions import load_number, timestamp_literal
from civicmart.functions.joins import broadcast_if_small
from civicmart.plans.lake import Lake
from civicmart.plans.marts import COMPLAINTS_DAILY_KEYS, complaint_columns, health_columns
from civicmart.plans.staging import stage_requests
from civicmart.schema import MART_START
from civicmart.sinks.snapshots import read_partitions, replace_partitions

COMPLAINTS, HEALTH = "complaints_daily", "pipeline_health"
_HEALTH_COUNTS = ["row_count", "distinct_complaint_types", "missing_lat_count", "unspecified_borough_count"]


def _running(value: str, *keys: str) -> Column:
    return F.sum(value).over(Window.partitionBy(*keys).orderBy("n"))


def _until_next(*keys: str) -> Column:
    """The run of loads from this row's to the last before the next row's, given the last of all as ``last``."""
    following = F.lead("n").over(Window.partitionBy(*keys).orderBy("n"))
    return F.sequence("n", F.coalesce(following - 1, "last"))


def signed_changes(rows: DataFrame, loads: DataFrame, before: DataFrame | None, start: str) -> DataFrame:
    """Per load and kind of request, how many more the marts count: ``n``, the grouping columns and ``change``.

    ``before`` is the requests table that the loads are merged into; what it holds is load 0.
    """
    numbered = rows.withColumn("number", load_number(F.col("_load_id"))).join(broadcast_if_small(loads.select("number", "n")), "number")
    given = numbered.select("n", *rows.columns)
    if before is not None:
        given = given.unionByName(before.select(F.lit(0).alias("n"), *rows.columns))
    staged = stage_requests(given.filter("unique_key is not null"), "n")
    kind = F.struct(
        F.to_date("created_at").alias("complaint_date"),
        *COMPLAINTS_DAILY_KEYS[1:],
        F.isnull("latitude").cast("long").alias("no_place"),
        (F.coalesce("borough", F.lit("UNSPECIFIED")) == "UNSPECIFIED").cast("long").alias("no_borough"),
    )
    counted = F.when(F.col("created_at") >= timestamp_literal(start), kind)
    version = F.struct("updated_at", load_number(F.col("_load_id")), "_row_id", counted.alias("kind"))
    latest = staged.select("unique_key", "n", version.alias("version")).groupBy("unique_key", "n").agg(F.max("version").alias("version"))
    by_load = Window.partitionBy("unique_key").orderBy("n")
    winners = latest.withColumn("after", F.max("version").over(by_load)).withColumn("old", F.lag("after").over(by_load))
    moves = F.array(F.struct(F.col("old.kind").alias("kind"), F.lit(-1).alias("change")), F.struct(F.col("after.kind").alias("kind"), F.lit(1).alias("change")))
    moved = winners.filter(~F.col("after").eqNullSafe(F.col("old"))).select("n", F.inline(moves)).filter("kind is not null")
    return moved.groupBy("n", "kind").agg(F.sum("change").alias("change")).filter("change <> 0").select("n", "kind.*", "change")


def _complaint_days(changes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(changed days per load, their rows after it) of the complaints mart."""
    counts = changes.groupBy("n", *COMPLAINTS_DAILY_KEYS).agg(F.sum("change").alias("change")).filter("change <> 0")
    counts = counts.withColumn("total_requests", _running("change", *COMPLAINTS_DAILY_KEYS))
    following = F.lead("n").over(Window.partitionBy(*COMPLAINTS_DAILY_KEYS).orderBy("n"))
    counts = counts.withColumn("following", following)
    appears = F.expr("int(total_requests > 0) - int(total_requests - change > 0)")
    days = counts.groupBy("complaint_date", "n").agg(F.sum(appears).alias("rows"), F.sum("change").alias("change"))
    days = days.select("n", "complaint_date", _running("rows", "complaint_date").alias("mart_rows"), _running("change", "complaint_date").alias("requests"))
    rewritten = days.groupBy("complaint_date").agg(F.collect_list("n").alias("loads"))
    in_force = F.filter("loads", lambda n: (n >= F.col("n")) & (F.isnull("following") | (n < F.col("following"))))
    rows = counts.filter("total_requests > 0").join(rewritten, "complaint_date").withColumn("n", F.explode(in_force))
    return days, complaint_columns(rows, "n")


def _health_days(changes: DataFrame, last: int) -> tuple[DataFrame, DataFrame]:
    """(changed days per load, their rows after it) of the feed-health mart.

    A day's row also depends on earlier days, so each load's whole mart is compared with the one before: one row per
    day and load.
    """
    types = changes.filter("complaint_type is not null").groupBy("complaint_date", "complaint_type", "n").agg(F.sum("change").alias("change"))
    types = types.withColumn("total", _running("change", "complaint_date", "complaint_type"))
    appears = F.expr("int(total > 0) - int(total - change > 0)").cast("long")
    counts = changes.select(
        "complaint_date", "n", F.col("change").alias("row_count"), F.lit(0).cast("long").alias("distinct_complaint_types"),
        (F.col("change") * F.col("no_place")).alias("missing_lat_count"), (F.col("change") * F.col("no_borough")).alias("unspecified_borough_count"),
    )
    counts = counts.unionByName(types.select("complaint_date", "n", appears.alias("distinct_complaint_types")), allowMissingColumns=True)
    daily = counts.groupBy("complaint_date", "n").agg(*(F.sum(name).alias(name) for name in _HEALTH_COUNTS)).withColumn("last", F.lit(last))
    daily = daily.select("complaint_date", _until_next("complaint_date").alias("loads"), *(_running(c, "complaint_date").alias(c) for c in _HEALTH_COUNTS))
    daily = daily.withColumn("n", F.explode("loads")).drop("loads")
    health = health_columns(daily.filter("row_count > 0"), "n")
    values = F.struct(*(name for name in health.columns if name not in ("n", "complaint_date")))
    after = health.select("n", "complaint_date", values.alias("after"))
    old = health.filter(F.col("n") < last).select((F.col("n") + 1).alias("n"), "complaint_date", values.alias("old"))
    changed = after.join(old, ["n", "complaint_date"], "full_outer").filter(~F.col("after").eqNullSafe(F.col("old")))
    requests = F.coalesce("after.row_count", F.lit(0)).cast("long")
    days = changed.select("n", "complaint_date", F.isnotnull("after").cast("long").alias("mart_rows"), requests.alias("requests"))
    return days, changed.filter("after is not null").select("n", "complaint_date", "after.*")


def update_marts(lake: Lake, rows: DataFrame, before: DataFrame | None = None, start: str = MART_START) -> None:
    """Bring both marts up to date with each load in ``rows``, in order of load number.

    ``before`` is the requests table as it stood before these loads; None if they are the first.  Loads with equal
    numbers are one.  Running a load again replaces what it stored.
    """
    loads = rows.groupBy(load_number(F.col("_load_id")).alias("number")).agg(F.min("_load_id").alias("load_id"))
    loads = loads.withColumn("n", F.expr("cast(row_number() over (order by number) as int)"))  # one row per load
    changes = signed_changes(rows, loads, before, start).checkpoint()
    complaints, complaint_rows = _complaint_days(changes)
    health, health_rows = _health_days(changes, loads.count())
    names = broadcast_if_small(loads.select("n", "load_id", F.lpad(F.col("number").cast("string"), 40, "0").alias("load")))
    for name, days in ((COMPLAINTS, complaint_rows), (HEALTH, health_rows)):
        replace_partitions(days.join(names, "n").drop("n", "load_id"), lake.kept_mart(name), "load")
    changed = complaints.withColumn("mart", F.lit(COMPLAINTS)).unionByName(health.withColumn("mart", F.lit(HEALTH)))
    replace_partitions(changed.join(names, "n").select("load", "load_id", "mart", "complaint_date", "mart_rows", "requests"), lake.mart_changes, "load")


def read_changes(spark: SparkSession, lake: Lake) -> DataFrame:
    """One row per load, mart and day that the load changed, with the rows and requests of that day after it."""
    return read_partitions(spark, lake.mart_changes, "load")


def read_mart(spark: SparkSession, lake: Lake, name: str) -> DataFrame:
    """A mart as the last load left it: each day from the last load that changed it."""
    latest = read_changes(spark, lake).filter(F.col("mart") == name).groupBy("complaint_date").agg(F.max("load").alias("load"))
    return read_partitions(spark, lake.kept_mart(name), "load").join(latest, ["complaint_date", "load"], "left_semi").drop("load")
