"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for the nodes of ``links(a, b)`` that are not the least of their component, which names it.

    Alternates two steps until nothing changes: each node passes its least neighbour on to
    its larger neighbours, then to its smaller ones.  Both only take minima per node, so no
    neighbour list is gathered, and the number of passes grows with the logarithm of the
    largest component.  Each pass is written to the checkpoint folder.
    """
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        raised = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        least = raised.groupBy("a").agg(F.min("b").alias("least"))
        lowered = raised.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a <> b")
        links = lowered.unionByName(least.select("a", F.col("least").alias("b"))).distinct().checkpoint()
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
