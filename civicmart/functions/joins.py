"""Join helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows under which a side is small enough to copy to every executor.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows, else unchanged.

    Counting runs the (narrow) plan of ``df`` once; beyond the limit Spark plans a
    shuffle join instead.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df
