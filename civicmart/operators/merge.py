"""Upsert of feed versions into the keyed requests table.

Each ``unique_key`` keeps one row: the version with the greatest ``updated_date``,
then the greatest ``_load_id`` read as a decimal number, then the greatest
``_row_id`` in binary text order.  Rows with a NULL key cannot be merged and go to
a rejects output instead.  Exact copies collapse to one row.

The winner is the first row per key under that ordering (``row_number() = 1``).
Spark plans this as a partial top-1 per key on every map task, before the
shuffle, then a final top-1: a key holding a large share of all versions costs
one row per task on the wire.  Because the winner is a whole input row, column
pruning passes through the merge, so a mart reads only the columns it uses from
the landed files.  The rule is a total order, so merging is associative and
idempotent: merging a batch into a merged table equals merging all rows at once,
in any order.  An upsert into a merged table shuffles only the rows of the keys
the batch touches (see ``upsert``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicmart.functions.joins import broadcast_if_small
from civicmart.functions.timecols import load_number

# Replaced keys up to which they are copied to the table's tasks.
FEW_KEYS = 500_000


def _newest_first() -> Window:
    return Window.partitionBy("unique_key").orderBy(
        F.col("updated_date").desc(), load_number(F.col("_load_id")).desc(), F.col("_row_id").desc()
    )


def merge_versions(rows: DataFrame) -> DataFrame:
    """One row per non-NULL ``unique_key``: its winning version, columns unchanged."""
    return (
        rows.filter(F.col("unique_key").isNotNull())
        .withColumn("__rank", F.row_number().over(_newest_first()))
        .filter(F.col("__rank") == 1)
        .drop("__rank")
    )


def upsert(target: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge ``batch`` into ``target``, a table that already holds one row per key.

    The batch's distinct keys split the target into touched and untouched rows.
    Untouched rows are already winners; only the others and the batch are merged.
    Spark joins by the keys' size in bytes: few keys are copied to the target's
    tasks, many are shuffled.  Both joins read the same rows, those with a key, so
    that a shuffled target is shuffled once for both.  Columns missing on either
    side become NULL.
    """
    target = target.filter(F.col("unique_key").isNotNull())
    keys = batch.filter(F.col("unique_key").isNotNull()).select("unique_key").distinct()
    touched = target.join(keys, "unique_key", "left_semi")
    untouched = target.join(keys, "unique_key", "left_anti")
    changed = merge_versions(touched.unionByName(batch, allowMissingColumns=True))
    return untouched.unionByName(changed, allowMissingColumns=True)


def winning_rows(target: DataFrame, batch: DataFrame) -> DataFrame:
    """The rows of ``batch`` that an upsert puts into ``target``, a table with one row per key.

    ``replaces`` tells whether the table holds an older version of the key.  Of the
    table, only the columns that the merge rule compares are shuffled.
    """
    version = F.struct("updated_date", load_number(F.col("_load_id")).alias("load"), "_row_id")
    held = target.select("unique_key", version.alias("__held"))
    best = merge_versions(batch).withColumn("__version", version).join(held, "unique_key", "left")
    wins = best.filter(F.col("__held").isNull() | (F.col("__version") > F.col("__held")))
    return wins.withColumn("replaces", F.col("__held").isNotNull()).drop("__held", "__version")


def put_rows(target: DataFrame, winning: DataFrame) -> DataFrame:
    """``target`` with its ``winning_rows`` in place; read twice, so they should be stored.

    The table is shuffled only if very many of its rows are replaced.
    """
    replaced = broadcast_if_small(winning.filter("replaces").select("unique_key"), FEW_KEYS)
    kept = target.join(replaced, "unique_key", "left_anti")
    return kept.unionByName(winning.drop("replaces"), allowMissingColumns=True)


def null_key_rows(rows: DataFrame) -> DataFrame:
    """Rows that cannot be merged because their ``unique_key`` is NULL (blank keys merge)."""
    return rows.filter(F.col("unique_key").isNull())


def winner_ids(rows: DataFrame) -> DataFrame:
    """``(unique_key, _load_id, _row_id)`` of each key's winning version."""
    return merge_versions(rows.select("unique_key", "updated_date", "_load_id", "_row_id")).select(
        "unique_key", "_load_id", "_row_id"
    )


def loads_up_to(rows: DataFrame, upto: float | str | None) -> DataFrame:
    """Rows of loads whose id, read as a number, is at most ``upto`` (all rows when None)."""
    if upto is None:
        return rows
    return rows.filter(load_number(F.col("_load_id")) <= F.lit(str(upto)).cast("decimal(38,9)"))


def loads_after(rows: DataFrame, split: float | str) -> DataFrame:
    """Rows of loads whose id, read as a number, is above ``split``."""
    return rows.filter(load_number(F.col("_load_id")) > F.lit(str(split)).cast("decimal(38,9)"))


# Reference SQL (DuckDB) for the merge of every landed row, over a view named request_loads.
MERGED_REQUESTS_SQL = """
SELECT * EXCLUDE (__rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY unique_key
    ORDER BY updated_date DESC, CAST(_load_id AS DECIMAL(38, 9)) DESC, _row_id DESC) AS __rn
  FROM request_loads
  WHERE unique_key IS NOT NULL)
WHERE __rn = 1
"""

# Reference SQL (DuckDB) for the rows the merge rejects.
NULL_KEY_ROWS_SQL = "SELECT * FROM request_loads WHERE unique_key IS NULL"
