"""The configured quality suite over the requests table, staging and the marts.

``build_models`` names the six checked relations.  ``check_outcomes`` evaluates
every configured check into one row per check (freshness and anomaly checks
included); ``check_results`` reshapes that into the results-history rows.  The
gate, alerts and stored failures all derive from those outcomes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicmart.functions import timestamp_literal
from civicmart.functions.concurrency import run_all
from civicmart.operators import anomalies, checks
from civicmart.operators.checks import CheckSpec
from civicmart.operators.freshness import source_freshness
from civicmart.plans import marts
from civicmart.plans.lake import Lake
from civicmart.plans.staging import stage_requests
from civicmart.schema import DEFAULT_AS_OF
from civicmart.sinks.snapshots import read_current, read_partitions, replace_partitions, replace_table, table_names

HISTORY_COLUMNS = ["test_name", "status", "failures", "model", "detected_at"]

# The date column each anomaly check buckets by, per model.
ANOMALY_DATE_COLUMNS = {"stg_requests": "created_at", "complaints_daily": "complaint_date"}


def build_models(requests: DataFrame, as_of: str = DEFAULT_AS_OF) -> dict[str, DataFrame]:
    """The six checked relations, keyed by the model names the suite uses."""
    stg = stage_requests(requests)
    built = {
        "complaints_daily": marts.complaints_daily(stg),
        "resolution_time": marts.resolution_time(stg),
        "open_requests": marts.open_requests(stg, as_of),
        "pipeline_health": marts.feed_health(stg),
    }
    return {"requests": requests, "stg_requests": stg, **built}


def _special_outcome(spec: CheckSpec, models: dict[str, DataFrame], as_of: str) -> DataFrame:
    if spec.check_type == "freshness":
        fresh = source_freshness(
            models[spec.model],
            as_of,
            spec.warn_after_hours or 25,
            spec.error_after_hours or 48,
            spec.column_name or "updated_date",
        )
        failures = F.when(F.col("status") == "pass", F.lit(0)).otherwise(F.lit(1))
        status = F.col("status")
        source = fresh
    else:
        model = models[spec.model]
        days = spec.days_back or 14
        sens = spec.sensitivity if spec.sensitivity is not None else 3.0
        if spec.check_type == "volume_anomalies":
            scores = anomalies.volume_anomalies(model, ANOMALY_DATE_COLUMNS[spec.model], as_of, days, sens)
        else:
            scores = anomalies.dimension_anomalies(
                model, ANOMALY_DATE_COLUMNS[spec.model], spec.column_name, as_of, days, sens
            )
        source = scores.agg(F.count_if("is_anomalous").alias("__flagged"))
        failures = F.col("__flagged")
        status = F.when(failures > 0, F.lit("warn")).otherwise(F.lit("pass"))
    return source.select(failures.alias("__f"), status.alias("__s")).selectExpr(
        checks.stack_rows([checks.result_row_sql(spec, "__f", "__s")])
    )


KNOWN_TYPES = checks.SIMPLE_TYPES + ("unique", "accepted_values", "freshness", "volume_anomalies", "dimension_anomalies")
COLUMN_TYPES = ("not_null", "unique", "accepted_values", "between", "dimension_anomalies")


def misconfigured(spec: CheckSpec, columns: dict[str, list[str]]) -> str | None:
    """Why a configured check cannot be evaluated, or None when it can.

    ``columns`` maps each model name to its column names.
    """
    if spec.check_type not in KNOWN_TYPES:
        return f"unknown check type {spec.check_type!r}"
    if spec.model not in columns:
        return f"unknown model {spec.model!r}"
    if spec.check_type in COLUMN_TYPES:
        if spec.column_name is None:
            return "no column named"
        if spec.column_name not in columns[spec.model]:
            return f"no column {spec.column_name!r} in {spec.model}"
    if spec.check_type == "accepted_values" and spec.accepted_values is None:
        return "no accepted values listed"
    if spec.check_type in ("volume_anomalies", "dimension_anomalies") and spec.model not in ANOMALY_DATE_COLUMNS:
        return f"no date column known for {spec.model}"
    return None


def model_columns(models: dict[str, DataFrame]) -> dict[str, list[str]]:
    return {name: df.columns for name, df in models.items()}


def _error_outcomes(spark: SparkSession, specs: list[CheckSpec]) -> DataFrame:
    rows = [(s.check_id, s.test_name, s.model, s.column_name, s.check_type, None, "error") for s in specs]
    return spark.createDataFrame(
        rows,
        "check_id long, test_name string, model string, column_name string, check_type string, "
        "failures long, status string",
    )


def check_outcomes(models: dict[str, DataFrame], specs: list[CheckSpec], as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row per configured check: id, name, model, column, type, failures and status.

    A check that cannot be evaluated (no column, unknown model or type) is an
    ``error`` with NULL failures, which blocks publishing.
    """
    spark = next(iter(models.values())).sparkSession
    columns = model_columns(models)
    broken = [s for s in specs if misconfigured(s, columns) is not None]
    usable = [s for s in specs if misconfigured(s, columns) is None]
    parts = []
    if broken:
        parts.append(_error_outcomes(spark, broken))
    plain = checks.evaluate(
        models, [s for s in usable if s.check_type in checks.SIMPLE_TYPES + ("unique", "accepted_values")], as_of
    )
    if plain is not None:
        parts.append(plain)
    for s in usable:
        if s.check_type in ("freshness", "volume_anomalies", "dimension_anomalies"):
            parts.append(_special_outcome(s, models, as_of))
    if not parts:
        return _error_outcomes(spark, [])
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_results(outcomes: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Results-history rows: name, status, failures, model and the run time."""
    return outcomes.select(
        "test_name", "status", "failures", "model", timestamp_literal(as_of).alias("detected_at")
    )


def of_type(outcomes: DataFrame, check_type: str) -> DataFrame:
    """Outcomes of one check type as (test_name, model, column_name, failures, status)."""
    return outcomes.filter(F.col("check_type") == check_type).select(
        "test_name", "model", "column_name", "failures", "status"
    )


def quality_gate(results: DataFrame, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """One row: outcome counts and whether the reports may be published (no fail, no error)."""
    return results.agg(
        F.count(F.lit(1)).alias("checks"),
        F.count_if(F.col("status") == "fail").alias("failed"),
        F.count_if(F.col("status") == "warn").alias("warned"),
        F.count_if(F.col("status") == "error").alias("errored"),
    ).select(
        timestamp_literal(as_of).alias("as_of"),
        "checks",
        "failed",
        "warned",
        "errored",
        ((F.col("failed") == 0) & (F.col("errored") == 0)).alias("publish"),
    )


def monitor_alerts(results: DataFrame) -> DataFrame:
    """Outcomes that should raise an alert: every status other than ``pass``."""
    return results.filter(F.col("status") != "pass").select(*HISTORY_COLUMNS)


def append_history(lake: Lake, results: DataFrame, as_of: str) -> DataFrame:
    """Add a run's outcomes to the results history; a rerun of the same run time replaces them."""
    run = as_of.replace(" ", "T").replace(":", "")
    replace_partitions(results.withColumn("run", F.lit(run)), lake.check_history, "run")
    return read_history(results.sparkSession, lake)


def read_history(spark: SparkSession, lake: Lake) -> DataFrame:
    return read_partitions(spark, lake.check_history, "run").select(*HISTORY_COLUMNS)


STORED_TYPES = ("not_null", "unique", "accepted_values", "between", "row_count")


def store_failures(
    lake: Lake,
    models: dict[str, DataFrame],
    specs: list[CheckSpec],
    outcomes: DataFrame,
    as_of: str = DEFAULT_AS_OF,
) -> DataFrame:
    """Save the violating rows of every check with failures, replacing the last run's.

    Returns one row per stored check with the row count read back from its files.
    """
    spark = outcomes.sparkSession
    failing = {
        r["test_name"]
        for r in outcomes.filter((F.col("failures") > 0) & F.col("check_type").isin(*STORED_TYPES))
        .select("test_name")
        .collect()
    }
    columns = model_columns(models)
    to_store = [s for s in specs if s.test_name in failing and misconfigured(s, columns) is None]
    run_all(
        {
            s.test_name: (lambda s=s: replace_table(checks.violations(models[s.model], s, as_of), lake.failures(s.test_name)))
            for s in to_store
        }
    )
    stored = {s.test_name for s in to_store}
    for name in table_names(spark, lake.failures("")):  # checks that pass now keep no rows of an earlier run
        if name not in stored:
            replace_table(read_current(spark, lake.failures(name)).limit(0), lake.failures(name))
    counts = [
        read_current(spark, lake.failures(s.test_name))
        .agg(F.count(F.lit(1)).alias("stored_rows"))
        .select(F.lit(s.test_name).alias("test_name"), F.lit(s.model).alias("model"), "stored_rows")
        for s in to_store
    ]
    if not counts:
        return spark.createDataFrame([], "test_name string, model string, stored_rows bigint")
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out
