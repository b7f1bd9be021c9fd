"""Data-quality checks driven by the configured suite.

Each configured check names a model, a column and a type.  Per model, every
NULL, range and row-count check is answered by one aggregate pass; uniqueness
and accepted-values checks each add one grouped aggregate.  Results are one row
per check: ``failures`` counts violations as each type defines them and
``status`` is ``pass`` or ``fail`` (``warn`` for anomaly checks, the freshness
grade for freshness).

* ``not_null``: rows where the column is NULL (an empty string is not NULL).
* ``unique``: distinct non-NULL values that occur in more than one row.
* ``accepted_values``: distinct non-NULL values outside the list (exact text).
* ``between``: non-NULL values outside the inclusive bounds; the check passes
  when the in-range share of non-NULL values reaches ``mostly`` (1 by default).
* ``row_count``: 1 when the model's row count is outside the bounds, else 0.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicmart.functions import timestamp_literal

SIMPLE_TYPES = ("not_null", "between", "row_count")
RESULT_COLUMNS = ["check_id", "test_name", "model", "column_name", "check_type", "failures", "status"]


@dataclass(frozen=True)
class CheckSpec:
    """One configured check, read from the suite table."""

    check_id: int
    test_name: str
    model: str
    column_name: str | None
    check_type: str
    accepted_values: tuple[str, ...] | None = None
    min_value: str | None = None
    max_value: str | None = None
    mostly: float | None = None
    days_back: int | None = None
    sensitivity: float | None = None
    warn_after_hours: int | None = None
    error_after_hours: int | None = None
    severity: str = "fail"


def load_specs(specs: DataFrame) -> list[CheckSpec]:
    """The suite as a list; it is configuration of a few dozen rows, not data."""
    out = []
    for r in specs.orderBy("check_id").collect():
        d = r.asDict()
        out.append(
            CheckSpec(
                check_id=int(d["check_id"]),
                test_name=d["test_name"],
                model=d["model"],
                column_name=d.get("column_name"),
                check_type=d["check_type"],
                accepted_values=tuple(d["accepted_values"]) if d.get("accepted_values") is not None else None,
                min_value=d.get("min_value"),
                max_value=d.get("max_value"),
                mostly=None if d.get("mostly") is None or d["mostly"] != d["mostly"] else float(d["mostly"]),
                days_back=d.get("days_back"),
                sensitivity=d.get("sensitivity"),
                warn_after_hours=d.get("warn_after_hours"),
                error_after_hours=d.get("error_after_hours"),
                severity=d.get("severity") or "fail",
            )
        )
    return out


def bound_literal(text: str | None, dtype: T.DataType, as_of: str) -> Column | None:
    """A bound read in the column's type; ``now`` is the run time; NULL is open."""
    if text is None:
        return None
    if text == "now":
        return timestamp_literal(as_of).cast(dtype)
    return F.lit(text).cast(dtype)


def in_range(col: Column, lo: Column | None, hi: Column | None) -> Column:
    cond = F.lit(True)
    if lo is not None:
        cond = cond & (col >= lo)
    if hi is not None:
        cond = cond & (col <= hi)
    return cond


def sql_text(value) -> str:
    """A SQL string literal (or NULL) for ``value``."""
    if value is None:
        return "NULL"
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(column: str) -> str:
    return "`" + column.replace("`", "``") + "`"


def _bound_sql(text: str | None, type_name: str, as_of: str) -> str | None:
    if text is None:
        return None
    value = f"CAST({sql_text(as_of)} AS TIMESTAMP_NTZ)" if text == "now" else sql_text(text)
    return f"CAST({value} AS {type_name})"


def _range_sql(column_sql: str, lo: str | None, hi: str | None) -> str:
    parts = [f"{column_sql} >= {lo}"] if lo is not None else []
    parts += [f"{column_sql} <= {hi}"] if hi is not None else []
    return " AND ".join(parts) or "true"


def result_row_sql(spec: CheckSpec, failures_sql: str, status_sql: str) -> str:
    """The fields of one outcome row, in ``RESULT_COLUMNS`` order, as SQL."""
    return ", ".join(
        [
            f"CAST({spec.check_id} AS BIGINT)",
            sql_text(spec.test_name),
            sql_text(spec.model),
            f"CAST({sql_text(spec.column_name)} AS STRING)",
            sql_text(spec.check_type),
            f"CAST({failures_sql} AS BIGINT)",
            status_sql,
        ]
    )


def stack_rows(rows: list[str]) -> str:
    """A ``stack`` generator turning outcome rows into ``RESULT_COLUMNS``."""
    return f"stack({len(rows)}, {', '.join(rows)}) AS ({', '.join(RESULT_COLUMNS)})"


def _fail_if_any_sql(failures_sql: str) -> str:
    return f"CASE WHEN {failures_sql} > 0 THEN 'fail' ELSE 'pass' END"


def simple_checks(model: DataFrame, specs: list[CheckSpec], as_of: str) -> DataFrame | None:
    """not_null, between and row_count checks of one model in a single aggregate pass.

    The aggregates and the outcome rows are written as SQL expressions, so a
    suite of many checks is planned with a few calls rather than many.
    """
    specs = [s for s in specs if s.check_type in SIMPLE_TYPES]
    if not specs:
        return None
    aggs = ["count(1) AS __rows"]
    rows = []
    for s in specs:
        tag = f"__c{s.check_id}"
        if s.check_type == "not_null":
            aggs.append(f"count_if({sql_name(s.column_name)} IS NULL) AS {tag}")
            rows.append(result_row_sql(s, tag, _fail_if_any_sql(tag)))
        elif s.check_type == "between":
            col = sql_name(s.column_name)
            type_name = model.schema[s.column_name].dataType.simpleString()
            ok = _range_sql(col, _bound_sql(s.min_value, type_name, as_of), _bound_sql(s.max_value, type_name, as_of))
            aggs.append(f"count_if({col} IS NOT NULL AND NOT ({ok})) AS {tag}")
            aggs.append(f"count({col}) AS {tag}n")
            share = f"CASE WHEN {tag}n = 0 THEN CAST(1 AS DOUBLE) ELSE CAST({tag}n - {tag} AS DOUBLE) / {tag}n END"
            mostly = 1.0 if s.mostly is None else float(s.mostly)
            status = f"CASE WHEN {share} >= CAST('{mostly!r}' AS DOUBLE) THEN 'pass' ELSE 'fail' END"
            rows.append(result_row_sql(s, tag, status))
        else:
            lo = None if s.min_value is None else f"CAST({sql_text(s.min_value)} AS BIGINT)"
            hi = None if s.max_value is None else f"CAST({sql_text(s.max_value)} AS BIGINT)"
            failures = f"CASE WHEN {_range_sql('__rows', lo, hi)} THEN 0 ELSE 1 END"
            rows.append(result_row_sql(s, failures, _fail_if_any_sql(failures)))
    return model.agg(*[F.expr(a) for a in aggs]).selectExpr(stack_rows(rows))


def unique_check(model: DataFrame, spec: CheckSpec) -> DataFrame:
    """Distinct non-NULL values seen in more than one row."""
    col = F.col(spec.column_name)
    repeated = model.filter(col.isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("__n")).filter("__n > 1")
    return repeated.agg(F.count(F.lit(1)).alias("__f")).selectExpr(
        stack_rows([result_row_sql(spec, "__f", _fail_if_any_sql("__f"))])
    )


def accepted_values_check(model: DataFrame, spec: CheckSpec) -> DataFrame:
    """Distinct non-NULL values outside the accepted list."""
    col = F.col(spec.column_name)
    outside = model.filter(col.isNotNull() & ~col.isin(list(spec.accepted_values or ())))
    return outside.agg(F.count_distinct(col).alias("__f")).selectExpr(
        stack_rows([result_row_sql(spec, "__f", _fail_if_any_sql("__f"))])
    )


def evaluate(models: dict[str, DataFrame], specs: list[CheckSpec], as_of: str) -> DataFrame | None:
    """Rows of ``RESULT_COLUMNS`` for the not_null, unique, accepted_values, between and row_count checks."""
    parts: list[DataFrame] = []
    by_model: dict[str, list[CheckSpec]] = {}
    for s in specs:
        by_model.setdefault(s.model, []).append(s)
    for name, model_specs in by_model.items():
        model = models[name]
        simple = simple_checks(model, model_specs, as_of)
        if simple is not None:
            parts.append(simple)
        for s in model_specs:
            if s.check_type == "unique":
                parts.append(unique_check(model, s))
            elif s.check_type == "accepted_values":
                parts.append(accepted_values_check(model, s))
    if not parts:
        return None
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def violations(model: DataFrame, spec: CheckSpec, as_of: str) -> DataFrame:
    """The rows a failing check stores: offending rows, or repeated/outside values with counts."""
    if spec.check_type == "not_null":
        return model.filter(F.col(spec.column_name).isNull())
    col = F.col(spec.column_name) if spec.column_name else None
    if spec.check_type == "between":
        dtype = model.schema[spec.column_name].dataType
        ok = in_range(col, bound_literal(spec.min_value, dtype, as_of), bound_literal(spec.max_value, dtype, as_of))
        return model.filter(col.isNotNull() & ~ok)
    if spec.check_type == "unique":
        return (
            model.filter(col.isNotNull())
            .groupBy(col)
            .agg(F.count(F.lit(1)).alias("n_records"))
            .filter("n_records > 1")
        )
    if spec.check_type == "accepted_values":
        return (
            model.filter(col.isNotNull() & ~col.isin(list(spec.accepted_values or ())))
            .groupBy(col)
            .agg(F.count(F.lit(1)).alias("n_records"))
        )
    if spec.check_type == "row_count":
        return model.agg(F.count(F.lit(1)).alias("row_count"))
    raise ValueError(f"no stored failures for check type {spec.check_type}")
