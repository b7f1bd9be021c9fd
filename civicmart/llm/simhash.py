"""Near-duplicate groups by SimHash fingerprints.

Equal fingerprints are reduced to one row first.  Fingerprints within the radius
agree on at least one choice of bit blocks, so each goes to one bucket per choice.
In a bucket the bits are stored as vertical planes: one shift and XOR compares 64
pairs of fingerprints at once, bitwise counters add up the differing bits, and
words whose pairs all exceed the radius are abandoned.  Buckets return one link per
fingerprint to its group there, never all pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.operators.components import connected_components

BITS = 64
SHINGLE_WORDS = 3
RADIUS = 3
HASH_SEED = 42
# Fingerprints are cut into RADIUS + 2 blocks, of which two must agree.
SPARE_BLOCKS = 2
# Larger buckets are cut into parts of about this many fingerprints, compared two by two in tasks of their own.
PART_ROWS = 8192


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned SimHash of one text; a text without words has 0."""
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [tuple(words)]
    else:
        shingles = zip(*(words[i:] for i in range(shingle_words)))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(shingle), HASH_SEED) for shingle in shingles], dtype="<u8")
    ones = np.zeros(BITS, np.int64)
    for part in range(0, len(hashes), 4096):
        bits = np.unpackbits(hashes[part : part + 4096].view(np.uint8), bitorder="little")
        ones += bits.reshape(-1, BITS).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhash(shingle_words: int = SHINGLE_WORDS) -> Callable[[Column], Column]:
    """A function from a text column to its fingerprint as a signed 64-bit number."""

    def run(texts: pd.Series) -> pd.Series:
        values = [fingerprint(text if isinstance(text, str) else None, shingle_words) for text in texts]
        return pd.Series(np.array(values, np.uint64).view(np.int64))

    run.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    return F.pandas_udf(run, "long").asNondeterministic()


def _planes(values: np.ndarray) -> np.ndarray:
    """Bit planes of unsigned fingerprints: row b packs bit b of all of them, 64 to a word."""
    padded = np.zeros(-(-len(values) // 64) * 64, "<u8")
    padded[: len(values)] = values
    bits = np.unpackbits(padded.view(np.uint8), bitorder="little").reshape(-1, BITS)
    return np.ascontiguousarray(np.packbits(bits.T, axis=1, bitorder="little")).view("<u8")


def _shifted(planes: np.ndarray, by: int) -> np.ndarray:
    """``planes`` with position i holding what was at i + ``by``."""
    words, bits = divmod(by, 64)
    moved = np.zeros_like(planes)
    width = planes.shape[-1] - words
    if width > 0:
        moved[..., :width] = planes[..., words:] >> np.uint64(bits)
        if bits:
            moved[..., : width - 1] |= planes[..., words + 1 :] << np.uint64(64 - bits)
    return moved


def _close_at(planes: np.ndarray, by: int, paired: np.ndarray, radius: int) -> np.ndarray:
    """Positions i among ``paired`` whose fingerprint differs from that at i + ``by`` in at most ``radius`` bits."""
    flags = np.zeros(planes.shape[1] * 64, bool)
    flags[: len(paired)] = paired
    alive = np.packbits(flags, bitorder="little").view("<u8")
    blocks = np.flatnonzero(alive)
    alive = alive[blocks]
    width = int(radius).bit_length()
    preset = 2**width - 1 - radius  # the counter overflows at radius + 1 differing bits
    counter = [np.full(len(blocks), 2**64 - 1 if preset >> k & 1 else 0, np.uint64) for k in range(width)]
    for start in range(0, BITS, 8):
        some = planes[start : start + 8]
        for carry in (some ^ _shifted(some, by))[:, blocks]:
            for k in range(width):
                counter[k], carry = counter[k] ^ carry, counter[k] & carry
            alive = alive & ~carry
        going = alive != 0
        if not going.all():
            blocks, alive, counter = blocks[going], alive[going], [c[going] for c in counter]
        if not len(blocks):
            return blocks
    word, bit = np.nonzero(np.unpackbits(alive.view(np.uint8), bitorder="little").reshape(-1, 64))
    return blocks[word] * 64 + bit


def group_roots(values: np.ndarray, groups: np.ndarray, radius: int = RADIUS) -> np.ndarray:
    """For each fingerprint, the first position of its group that it is connected to by close pairs.

    ``groups`` numbers the groups from 0 in order.  For each distance s, all pairs (i, i + s) are compared
    together; groups no longer than s, or already in one piece, leave before the next distance.
    """
    root = np.arange(len(values))
    sizes = np.bincount(groups)
    starts = np.cumsum(sizes) - sizes
    after = np.repeat(starts + sizes, sizes) - root  # rows of the group from this one on
    rows, planes, by = root.copy(), _planes(values), 1
    open_groups = sizes > 1
    while True:
        staying = open_groups[groups[rows]]
        if not staying.any():
            return root
        if staying.sum() < 0.8 * len(rows):
            rows = rows[staying]
            planes = _planes(values[rows])
        at = _close_at(planes, by, (after[rows] > by) & open_groups[groups[rows]], radius)
        a, b = root[rows[at]], root[rows[at] + by]
        if len(apart := np.flatnonzero(a != b)):
            for i, j in zip(a[apart].tolist(), b[apart].tolist()):
                while root[i] != i:
                    i = root[i]
                while root[j] != j:
                    j = root[j]
                root[max(i, j)] = min(i, j)
            while (root != (shorter := root[root])).any():
                root = shorter
            open_groups &= np.maximum.reduceat(root, starts) != starts
        by += 1
        open_groups &= sizes > by


def _link_buckets(radius: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Links of rows sorted by bucket, part and node; the last bucket of a batch waits for the next one."""

    def links_of(rows: pd.DataFrame) -> pd.DataFrame:
        groups = rows.groupby(["bucket", "part"], sort=False).ngroup().to_numpy()
        node = rows["node"].to_numpy()
        root = group_roots(rows["fp"].to_numpy().view(np.uint64), groups, radius)
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pd.DataFrame({"a": node[linked], "b": node[root[linked]]})

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest = None
        for batch in batches:
            rows = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
            if len(rows):
                last = (rows["bucket"] == rows["bucket"].iloc[-1]) & (rows["part"] == rows["part"].iloc[-1])
                rest = rows[last]
                if not last.all():
                    yield links_of(rows[~last])
        if rest is not None:
            yield links_of(rest)

    return run


def link_fingerprints(distinct: DataFrame, radius: int = RADIUS, part_rows: int = PART_ROWS) -> DataFrame:
    """Links ``(a, b)`` that connect all nodes of ``distinct(fp, node)`` whose fingerprints are within ``radius``."""
    cuts = [round(BITS * k / (radius + SPARE_BLOCKS)) for k in range(radius + SPARE_BLOCKS + 1)]
    masks = [((1 << high) - 1) ^ ((1 << low) - 1) for low, high in zip(cuts, cuts[1:])]
    chosen = [sum(pair) for pair in combinations(masks, SPARE_BLOCKS)]
    signed = [mask - 2**BITS if mask >= 2 ** (BITS - 1) else mask for mask in chosen]
    keys = F.array(*(F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(mask))) for i, mask in enumerate(signed)))
    placed = distinct.select("fp", "node", F.explode(keys).alias("bucket"))
    # Only buckets over the limit are listed: at most one for each part_rows rows.
    large = placed.groupBy("bucket").count().filter(F.col("count") > part_rows)
    parts = F.ceil(F.coalesce("count", F.lit(1)) / part_rows).cast("int")
    own = F.pmod(F.xxhash64("fp"), parts).cast("int")
    other = F.explode(F.sequence(F.lit(0), parts - 1))
    placed = (
        placed.join(large, "bucket", "left")
        .select("fp", "node", "bucket", parts.alias("parts"), own.alias("own"), other.alias("other"))
        .select("fp", "node", "bucket", (F.least("own", "other") * F.col("parts") + F.greatest("own", "other")).cast("long").alias("part"))
    )
    return placed.repartition("bucket", "part").sortWithinPartitions("bucket", "part", "node").mapInPandas(_link_buckets(radius), "a long, b long")


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(id, fp, component_id)`` of every row: the least id reachable over links within ``radius`` bits.

    Null and empty texts share fingerprint 0 and are linked like any other.  Rows with a null id get the
    component of their fingerprint but never name one, unless all ids of a group are null.
    """
    prints = docs.select(F.col(id_col).alias("id"), simhash(shingle_words)(docs[text_col]).alias("fp")).checkpoint()
    distinct = prints.groupBy("fp").agg(F.min("id").alias("node")).filter("node is not null").checkpoint()
    moved = connected_components(link_fingerprints(distinct, radius))
    named = distinct.join(moved, "node", "left").select("fp", F.coalesce("component", "node").alias("component_id"))
    return prints.join(named, "fp", "left").select("id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS, id_col: str = "doc_id") -> DataFrame:
    """``docs`` with one document of each near-duplicate group: the one with the least id, or one without an id if none has any.

    Rows that share an id and a text are one document.  Rows that share only the id are judged by their texts.
    """
    keyed = docs.withColumn("_key", F.concat_ws(":", F.col(id_col).cast("string"), F.md5("text")))
    doc = F.struct(F.col(id_col).isNull().alias("unnamed"), F.col(id_col).alias("id"), F.col("_key").alias("key"))
    prints = keyed.select(doc.alias("doc"), simhash(shingle_words)(keyed["text"]).alias("fp"))
    distinct = prints.groupBy("fp").agg(F.min("doc").alias("doc")).withColumn("node", F.col("fp")).checkpoint()
    moved = connected_components(link_fingerprints(distinct, radius))
    groups = distinct.join(moved, "node", "left").groupBy(F.coalesce("component", "node").alias("component"))
    kept = groups.agg(F.min("doc").alias("doc")).select(F.col("doc.key").alias("_key"))
    return keyed.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")
