"""The requests table as a base and the batches added since, merged when read.

Every batch is an ordinary Parquet partition beside the base that it was added to, so an upsert writes its own
rows only.  Adding a batch again replaces its partition.  Compaction writes the merged table as a new base, which
starts without batches; until it is published, readers see the old base with all of its batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.operators.merge import merge_versions, upsert
from civicmart.plans import ingest
from civicmart.plans.lake import Lake
from civicmart.schema import REQUEST_COLUMNS, REQUESTS_SCHEMA
from civicmart.sinks.snapshots import current_version, table_names

# Batches merged at each read before they are written into a new base: a week of daily loads.
COMPACT_EVERY = 7


def _batch_folder(spark: SparkSession, lake: Lake) -> str:
    """Where the batches of the current base lie."""
    found = current_version(spark, lake.requests)
    return f"{lake.requests}_batches/base={found[0] if found else 'none'}"


def add_batches(lake: Lake, rows: DataFrame, name: str | None = None) -> None:
    """Add ``rows`` as the batch ``name``, or each load among them as a batch of its own.  NULL keys are left out."""
    batch = F.col("_load_id") if name is None else F.lit(name)
    keyed = rows.select(*REQUEST_COLUMNS).filter("unique_key is not null").withColumn("batch", batch)
    writer = keyed.write.partitionBy("batch").mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.parquet(_batch_folder(rows.sparkSession, lake))


def waiting_batches(spark: SparkSession, lake: Lake) -> int:
    """How many batches lie beside the current base."""
    return sum(name.startswith("batch=") for name in table_names(spark, _batch_folder(spark, lake)))


def read(spark: SparkSession, lake: Lake) -> DataFrame:
    """The current table: one row per key."""
    base = ingest.read_requests(spark, lake) if current_version(spark, lake.requests) else None
    if not waiting_batches(spark, lake):
        return spark.createDataFrame([], REQUESTS_SCHEMA) if base is None else base
    batches = spark.read.schema(REQUESTS_SCHEMA).parquet(_batch_folder(spark, lake)).select(*REQUEST_COLUMNS)
    return merge_versions(batches) if base is None else upsert(base, batches).select(*REQUEST_COLUMNS)


def compact(spark: SparkSession, lake: Lake, every: int = COMPACT_EVERY) -> bool:
    """Write the merged table as a new base if ``every`` batches or more wait; whether it did."""
    if waiting_batches(spark, lake) < every:
        return False
    ingest.write_requests(lake, read(spark, lake))
    return True
