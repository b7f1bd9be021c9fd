"""The daily run: ingest today's pages, gate on freshness, rebuild the marts,
check them, raise alerts, and publish the reports when the checks allow.

Every step reads what the previous step wrote, so a rerun after a stop at any
step repeats the same writes (each one a replacement) and ends in the same state.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.functions import timestamp_literal
from civicmart.operators.checks import CheckSpec
from civicmart.operators.freshness import source_freshness
from civicmart.plans import ingest, publish, reports, suite
from civicmart.plans.lake import Lake
from civicmart.plans.staging import publish_staging_view, stage_requests
from civicmart.schema import DEFAULT_AS_OF, DEFAULT_LOAD_ID
from civicmart.sinks.snapshots import replace_table

log = logging.getLogger(__name__)

RUN_SCHEMA = (
    "as_of timestamp_ntz, rows_loaded bigint, cursor timestamp_ntz, freshness string, "
    "failed bigint, warned bigint, errored bigint, published boolean"
)


def daily_run(
    pages: DataFrame,
    target: DataFrame,
    specs: list[CheckSpec],
    lake: Lake,
    cursor: str,
    as_of: str = DEFAULT_AS_OF,
    load_id: str = DEFAULT_LOAD_ID,
) -> DataFrame:
    """Run every step for ``as_of``; one row describing the run."""
    spark = pages.sparkSession
    requests, rows_loaded = ingest.ingest_pull(pages, target, lake, cursor, load_id)
    fresh = source_freshness(requests, as_of).first()
    new_cursor = requests.agg(F.max("updated_date").cast("string")).first()[0]
    failed = warned = errored = None
    published = False
    if fresh["status"] != "error":
        stg = publish_staging_view(stage_requests(requests))
        stored = publish.materialize_marts(lake, publish.define_marts(stg, as_of))
        models = {"requests": requests, "stg_requests": stg, **stored}
        outcomes = suite.check_outcomes(models, specs, as_of)
        replace_table(outcomes, f"{lake.root}/checks/outcomes")
        outcomes = publish.read_current_table(spark, f"{lake.root}/checks/outcomes")
        results = suite.check_results(outcomes, as_of)
        history = suite.append_history(lake, results, as_of)
        suite.store_failures(lake, models, specs, outcomes, as_of).collect()
        try:
            replace_table(suite.monitor_alerts(results), f"{lake.root}/checks/alerts")
        except Exception:
            log.exception("alerting failed; the run goes on")
        gate = suite.quality_gate(results, as_of).first()
        failed, warned, errored = gate["failed"], gate["warned"], gate["errored"]
        published = gate["publish"]
        if published:
            publish.export_reports(lake, reports.all_reports(stored, history, as_of), published).collect()
    row = [(as_of, rows_loaded, new_cursor, fresh["status"], failed, warned, errored, published)]
    text_schema = RUN_SCHEMA.replace("timestamp_ntz", "string")
    return spark.createDataFrame(row, text_schema).select(
        timestamp_literal(as_of).alias("as_of"),
        "rows_loaded",
        F.col("cursor").cast("timestamp_ntz").alias("cursor"),
        "freshness",
        "failed",
        "warned",
        "errored",
        "published",
    )
