"""Upsert landed load files into the requests table as a file stream.

Each micro-batch of newly landed files is added to the current table, which merges
it with the same rule as a batch load, and its NULL-key rows go to a rejects store
keyed by the batch id.  The merged table is written at most once per run, after the
last file: writing it between batches would cost more the more files wait.  There is
no watermark: a late version of any age is applied if it wins the rule.  Progress
lives in the stream checkpoint, so a restart resumes after the last committed batch;
a replayed batch rewrites the same rows, since the merge is idempotent and rejects
are replaced per batch id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.operators.merge import null_key_rows
from civicmart.plans import merge_on_read
from civicmart.plans.lake import Lake
from civicmart.schema import REQUESTS_SCHEMA
from civicmart.sinks.snapshots import replace_partitions


def _apply_batch(lake: Lake):
    def apply(batch: DataFrame, batch_id: int) -> None:
        replace_partitions(null_key_rows(batch).withColumn("batch", F.lit(str(batch_id))), lake.rejects, "batch", [str(batch_id)])
        merge_on_read.add_batches(lake, batch, str(batch_id))

    return apply


def run_upsert_stream(spark: SparkSession, landing: str, lake: Lake, max_files_per_trigger: int = 50) -> DataFrame:
    """Consume every file landed under ``landing`` so far, then return the table read back.

    Files may sit in any folder layout below ``landing``; each must hold the
    request columns, ``_load_id`` and ``_row_id`` included.
    """
    stream = (
        spark.readStream.schema(REQUESTS_SCHEMA)
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .parquet(landing)
    )
    query = (
        stream.writeStream.foreachBatch(_apply_batch(lake))
        .option("checkpointLocation", lake.stream_checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    merge_on_read.compact(spark, lake)
    return merge_on_read.read(spark, lake)
