"""Writing the marts and exporting the report datasets.

The two daily marts are partitioned by ``complaint_date`` and clustered by
borough and complaint type inside each day, so a date-bounded report reads only
its days' folders and can skip row groups by borough or type.  The other two
marts are written whole.  Each write replaces the previous run's version (see
``civicmart.sinks.snapshots``); a mart that fails to write leaves the previous
run's files in force.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.functions.concurrency import run_all
from civicmart.plans import marts as mart_defs
from civicmart.plans.lake import Lake
from civicmart.schema import DEFAULT_AS_OF, MART_NAMES
from civicmart.sinks.snapshots import current_version, publish_together, read_current, replace_table

# (partition column, clustering columns) per mart; None means written whole.
MART_LAYOUT: dict[str, tuple[str | None, list[str]]] = {
    "complaints_daily": ("complaint_date", ["borough", "complaint_type"]),
    "resolution_time": ("complaint_date", ["borough", "complaint_type"]),
    "open_requests": (None, []),
    "pipeline_health": (None, []),
}


def define_marts(stg: DataFrame, as_of: str = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The four marts over a staging relation, keyed by their stored names."""
    return {
        "complaints_daily": mart_defs.complaints_daily(stg),
        "resolution_time": mart_defs.resolution_time(stg),
        "open_requests": mart_defs.open_requests(stg, as_of),
        "pipeline_health": mart_defs.feed_health(stg),
    }


def materialize_marts(lake: Lake, marts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Write every mart and return each as read back from its files."""
    spark = next(iter(marts.values())).sparkSession

    def write(name: str):
        part, cluster = MART_LAYOUT[name]
        return lambda: replace_table(marts[name], lake.mart(name), partition_by=part, cluster_by=cluster)

    run_all({name: write(name) for name in MART_NAMES})
    return {name: read_current(spark, lake.mart(name)) for name in MART_NAMES}


def read_marts(lake: Lake, spark) -> dict[str, DataFrame]:
    """The current version of every stored mart."""
    return {name: read_current(spark, lake.mart(name)) for name in MART_NAMES}


def build_summary(stored: dict[str, DataFrame]) -> DataFrame:
    """One row per mart: rows written (counted from the files) and its partition column."""
    parts = []
    for name in MART_NAMES:
        part, _ = MART_LAYOUT[name]
        parts.append(
            stored[name]
            .agg(F.count(F.lit(1)).alias("rows_written"))
            .select(F.lit(name).alias("model"), "rows_written", F.lit(part).cast("string").alias("partition_column"))
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def export_reports(lake: Lake, reports: dict[str, DataFrame], allowed: bool) -> DataFrame:
    """Write each report dataset under its own name; one row per report with the rows read back.

    The datasets replace the previous export together, and only when ``allowed``; a blocked run
    leaves the previous export in force.
    """
    spark = next(iter(reports.values())).sparkSession
    folder = publish_together(reports, lake.exports, allowed)
    counts = [
        spark.read.schema(df.schema)
        .parquet(f"{folder}/{name}")
        .agg(F.count(F.lit(1)).alias("rows_written"))
        .select(F.lit(name).alias("report"), "rows_written")
        for name, df in reports.items()
    ]
    return reduce(DataFrame.unionByName, counts)


def read_export(spark: SparkSession, lake: Lake, report: str) -> DataFrame:
    """A dataset of the export in force."""
    found = current_version(spark, lake.exports)
    if found is None:
        raise FileNotFoundError(f"nothing exported to {lake.exports}")
    return spark.read.parquet(f"{lake.exports}/version={found[0]}/{report}")


def read_current_table(spark, path: str) -> DataFrame:
    """The current version of any table written with ``replace_table``."""
    return read_current(spark, path)
