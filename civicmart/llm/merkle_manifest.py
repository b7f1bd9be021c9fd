"""A Merkle manifest of a dataset: one digest for all rows, and a proof for each that it is among them.

Rows of a group form a tree with three children per node; the trees' roots, ordered by group, form another.
Rows are numbered by a distributed sort and cut into blocks of whole subtrees, so no task holds a group.

Proofs are made for many rows at once.  Each block names the nodes that it lacks, the least set from which the
others follow; these are fetched in one join.  Each block then derives the nodes that its rows share and writes
out each row's own proof.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.functions.joins import broadcast_if_small

ARITY = 3
# Levels of a tree that one task builds at a time: a block has at most 3**8 = 6,561 nodes.
BLOCK_LEVELS = 8
# The tree whose leaves are the roots of all others.
TOP = -1


class Manifest(NamedTuple):
    """The tables of a manifest."""

    leaves: DataFrame  # tree, index, size, id, leaf, claimed
    nodes: DataFrame  # tree, level, index, digest: every node, leaves included
    trees: int


def row_digest(*values: Column) -> Column:
    """The SHA-256 of some values, each with its length in bytes before it, and ``-`` for null."""
    texts = (value.cast("string") for value in values)
    parts = (F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts)
    return F.sha2(F.concat(*parts), 256)


def _hash(digests: list[str]) -> str:
    return sha256("".join(digests).encode()).hexdigest()


def _numbered(rows: DataFrame, order: list[str], folder: str) -> DataFrame:
    """``rows`` written to ``folder`` with their place in the given order as ``number``, from 0; nulls come first.

    Only the number of rows in each partition goes through one task.
    """
    spread = rows.withColumn("spread", F.monotonically_increasing_id())  # for rows that are equal otherwise
    ordered = spread.repartitionByRange(*order, "spread").sortWithinPartitions(*order, "spread").drop("spread")
    place = F.monotonically_increasing_id()
    ordered.withColumn("place", place).write.parquet(folder)
    placed = rows.sparkSession.read.parquet(folder).withColumn("part", F.shiftright("place", 33))
    sizes = placed.groupBy("part").agg(F.count("*").alias("size"))
    before = sizes.select("part", F.expr("coalesce(sum(size) over (order by part rows between unbounded preceding and 1 preceding), 0) before"))
    number = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1)
    return placed.join(F.broadcast(before), "part").withColumn("number", number).drop("part", "place", "before")


def _parents(block: pd.DataFrame, levels: int) -> pd.DataFrame:
    """The nodes above a block of one tree's nodes, ``levels`` of them or up to the root."""
    block = block.sort_values("index")
    tree, level, first, size = (int(block[name].iloc[0]) for name in ("tree", "level", "index", "size"))
    digests, found = block["digest"].tolist(), []
    for above in range(level + 1, level + levels + 1):
        if size == 1:
            break
        digests = [_hash(digests[i : i + ARITY]) for i in range(0, len(digests), ARITY)]
        first, size = first // ARITY, -(-size // ARITY)
        found += [(tree, above, first + i, digest, size) for i, digest in enumerate(digests)]
    return pd.DataFrame(found, columns=["tree", "level", "index", "digest", "size"])


def _build(leaves: DataFrame, folder: str, block_levels: int) -> DataFrame:
    """All nodes of the trees over ``leaves(tree, level, index, digest, size)``; ``size`` counts the nodes of their level."""
    spark = leaves.sparkSession
    largest = leaves.agg(F.max("size")).first()[0] or 0
    levels, number = [leaves], 0

    def parents(block: pd.DataFrame) -> pd.DataFrame:
        return _parents(block, block_levels)

    while largest > 1:
        block = F.floor(F.col("index") / ARITY**block_levels)
        grown = levels[-1].filter(F.col("level") == number * block_levels).withColumn("block", block)
        schema = "tree long, level int, index long, digest string, size long"
        grown.groupBy("tree", "block").applyInPandas(parents, schema).write.parquet(f"{folder}/{number}")
        levels.append(spark.read.parquet(f"{folder}/{number}"))
        largest, number = -(-largest // ARITY**block_levels), number + 1
    nodes = levels[0]
    for more in levels[1:]:
        nodes = nodes.unionByName(more)
    return nodes


def build_manifest(rows: DataFrame, folder: str, block_levels: int = BLOCK_LEVELS) -> Manifest:
    """The manifest of ``rows(group, id, leaf, claimed)``, with its tables in ``folder``, which is new.

    ``leaf`` is each row's digest.  ``claimed`` is the digest that a later check is given; proofs are folded from it.
    Groups are ordered by their bytes and rows by id, null first; rows with equal ids by leaf.
    """
    rows.write.parquet(f"{folder}/digests")
    rows = rows.sparkSession.read.parquet(f"{folder}/digests")
    placed = _numbered(rows, ["group", "id", "leaf"], f"{folder}/leaves")
    groups = placed.groupBy("group").agg(F.min("number").alias("first"), F.count("*").alias("size"))
    trees = _numbered(groups, ["first"], f"{folder}/trees").withColumnsRenamed({"number": "tree", "group": "of"})
    leaves = placed.join(broadcast_if_small(trees), F.col("group").eqNullSafe(F.col("of"))).select(
        "tree", (F.col("number") - F.col("first")).alias("index"), "size", F.col("id").cast("string").alias("id"), "leaf", "claimed"
    )
    nodes = _build(leaves.select("tree", F.lit(0).alias("level"), "index", F.col("leaf").alias("digest"), "size"), f"{folder}/nodes", block_levels)
    count = trees.count()
    roots = nodes.filter("size = 1").select(
        F.lit(TOP).cast("long").alias("tree"), F.lit(0).alias("level"), F.col("tree").alias("index"), "digest", F.lit(count).cast("long").alias("size")
    )
    return Manifest(leaves, nodes.unionByName(_build(roots, f"{folder}/top", block_levels)).drop("size"), count)


def missing_nodes(present: np.ndarray, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Per level, the nodes that proofs of the leaves ``present`` need and that do not follow from these leaves."""
    level = 0
    while size > 1:
        runs = np.unique(present // ARITY)
        members = (runs[:, None] * ARITY + np.arange(ARITY)).ravel()
        yield level, np.setdiff1d(members[members < size], present)
        present, size, level = runs, -(-size // ARITY), level + 1


class _Paths:
    """The nodes of one tree that some leaves share, from these leaves and the nodes fetched for them."""

    def __init__(self, leaves: dict[int, str], fetched: dict[tuple[int, int], str], size: int) -> None:
        self.levels: list[dict[int, str]] = []
        self.sizes: list[int] = []
        while True:
            leaves = leaves | {index: digest for (level, index), digest in fetched.items() if level == len(self.levels)}
            self.levels.append(leaves)
            self.sizes.append(size)
            if size == 1:
                break
            runs = {index // ARITY for index in leaves}
            leaves = {run: _hash([leaves[i] for i in range(run * ARITY, min(run * ARITY + ARITY, size))]) for run in runs}
            size = -(-size // ARITY)
        self.root = self.levels[-1][0]
        self.known: dict[tuple[int, int], list[tuple[list[str], list[str]]]] = {}

    def siblings(self, index: int, level: int = 0) -> list[tuple[list[str], list[str]]]:
        """The digests before and after a node in its run, then those of its parent, up to the root."""
        if self.sizes[level] == 1:
            return []
        if (level, index) not in self.known:
            start, nodes = index - index % ARITY, self.levels[level]
            own = [nodes[i] for i in range(start, index)], [nodes[i] for i in range(index + 1, min(start + ARITY, self.sizes[level]))]
            self.known[level, index] = [own, *self.siblings(index // ARITY, level + 1)]
        return self.known[level, index]


def prove(manifest: Manifest, claims: DataFrame | None = None) -> DataFrame:
    """``(id, leaf, subroot, root, proof, folded)`` for ``claims``, some of the manifest's leaves, or for all.

    ``proof`` lists the digests beside the row's path, from its leaf to the root of all; ``folded`` is the root that
    follows from them and the claimed digest, so a claim is right if this is the manifest's root.
    """
    trees = manifest.trees
    claims = (manifest.leaves if claims is None else claims).withColumn("block", F.floor(F.col("index") / ARITY**BLOCK_LEVELS))

    def lack(block: pd.DataFrame) -> pd.DataFrame:
        tree, number, size = (int(block[name].iloc[0]) for name in ("tree", "block", "size"))
        paths = (tree, np.unique(block["index"]), size), (TOP, np.array([tree]), trees)
        wanted = [(tree, number, of, level, i) for of, leaves, n in paths for level, nodes in missing_nodes(leaves, n) for i in nodes.tolist()]
        return pd.DataFrame(wanted, columns=["for_tree", "for_block", "tree", "level", "index"])

    def expand(block: pd.DataFrame, fetched: pd.DataFrame) -> pd.DataFrame:
        if block.empty:
            return pd.DataFrame(columns=["id", "leaf", "subroot", "root", "proof", "folded"])
        nodes: dict[bool, dict[tuple[int, int], str]] = {True: {}, False: {}}
        for tree, level, index, digest in zip(fetched["of"], fetched["height"], fetched["place"], fetched["digest"]):
            nodes[tree == TOP][level, index] = digest
        tree, size = int(block["tree"].iloc[0]), int(block["size"].iloc[0])
        own = _Paths(dict(zip(block["index"].tolist(), block["leaf"])), nodes[False], size)
        top = _Paths({tree: own.root}, nodes[True], trees)
        rest = top.siblings(tree)
        found = []
        for index, row_id, leaf, claimed in zip(block["index"].tolist(), block["id"], block["leaf"], block["claimed"]):
            path, folded = own.siblings(index) + rest, claimed
            for before, after in path:
                folded = _hash([*before, folded, *after])
            found.append((row_id, leaf, own.root, top.root, [digest for run in path for side in run for digest in side], folded))
        return pd.DataFrame(found, columns=["id", "leaf", "subroot", "root", "proof", "folded"])

    wanted = claims.select("tree", "block", "index", "size").groupBy("tree", "block")
    wanted = wanted.applyInPandas(lack, "for_tree long, for_block long, tree long, level int, index long")
    fetched = manifest.nodes.join(broadcast_if_small(wanted), ["tree", "level", "index"]).select(
        "for_tree", "for_block", F.col("tree").alias("of"), F.col("level").alias("height"), F.col("index").alias("place"), "digest"
    )
    return (
        claims.groupBy("tree", "block")
        .cogroup(fetched.groupBy("for_tree", "for_block"))
        .applyInPandas(expand, "id string, leaf string, subroot string, root string, proof array<string>, folded string")
    )
