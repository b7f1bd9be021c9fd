"""How far the word use of each source departs from that of the other sources of its language.

Words are counted in one pass: each task counts in memory and, whenever that is full, writes a run of counts
sorted by term.  The runs are merged per shard of terms, in order, so that each term's counts in all sources
meet.  Of two sources, most terms occur in neither.  Their divergence is therefore that of two sources without
any term, plus corrections for the terms of each and for those that they share.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A term counts if this many documents of its language hold it.
MIN_DOCUMENTS = 10
# Terms listed for each source.
TOP_TERMS = 10
# Counts that a task holds before it writes them as a run.
HELD_COUNTS = 400_000
# Shared terms of two sources are summed once this many corrections have gathered.
_GATHERED = 1_000_000
_SHARE = 1_000_000_000

# Lower-cases A-Z and turns every other ASCII character that is no letter into a space.
_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256))


def _sorted_runs(held: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Counts of each term per language and source, in one run sorted by term for each of them."""

    def spill(counts: dict[tuple[str, str], tuple[Counter, Counter]]) -> Iterator[pa.RecordBatch]:
        for (lang, source), (terms, docs) in counts.items():
            names = pa.array(terms, pa.binary())
            columns = {
                "lang": pa.repeat(lang, len(names)),
                "term": names.cast(pa.string()),
                "source": pa.repeat(source, len(names)),
                "n": pa.array(terms.values(), pa.int64()),
                "docs": pa.array(map(docs.__getitem__, terms), pa.int64()),
            }
            run = pa.RecordBatch.from_pydict(columns).take(pc.sort_indices(names))
            for start in range(0, len(names), 50_000):
                yield run.slice(start, 50_000)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], tuple[Counter, Counter]] = {}
        size = 0
        for batch in batches:
            texts = batch["text"].cast(pa.binary())
            for lang, source, text in zip(batch["lang"].to_pylist(), batch["source"].to_pylist(), texts.to_pylist()):
                terms, docs = counts.setdefault((lang, source), (Counter(), Counter()))
                words = text.translate(_LETTERS).split()
                size -= len(terms)
                terms.update(words)
                docs.update(set(words))
                size += len(terms)
                if size > held:
                    yield from spill(counts)
                    counts, size = {}, 0
        yield from spill(counts)

    return run


def _starts(rows: pa.RecordBatch, names: list[str]) -> np.ndarray:
    """The places at which a value of ``names`` differs from that of the row before, and the first."""
    changed = np.ones(rows.num_rows, bool)
    before, after = rows.slice(0, rows.num_rows - 1), rows.slice(1)
    changed[1:] = np.logical_or.reduce([pc.not_equal(before[name], after[name]).to_numpy(zero_copy_only=False) for name in names])
    return np.flatnonzero(changed)


def _merge_runs(min_docs: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Per term, its sources and counts, from counts sorted by term, language and source."""

    def summed(rows: pa.RecordBatch) -> pa.RecordBatch:
        starts = _starts(rows, ["term", "lang", "source"])
        keys = rows.select(["lang", "term", "source"]).take(pa.array(starts))
        sums = [pa.array(np.add.reduceat(rows[name].to_numpy(), starts)) for name in ("n", "docs")]
        return pa.RecordBatch.from_arrays([*keys.columns, *sums], rows.schema.names)

    def terms(rows: pa.RecordBatch, starts: np.ndarray) -> pa.RecordBatch:
        kept = np.add.reduceat(rows["docs"].to_numpy(), starts) >= min_docs
        bounds = pa.array(np.append(starts, rows.num_rows), pa.int32())
        lang, term = (rows[name].take(pa.array(starts)) for name in ("lang", "term"))
        sources, counts = (pa.ListArray.from_arrays(bounds, rows[name]) for name in ("source", "n"))
        return pa.RecordBatch.from_arrays([lang, term, sources, counts], ["lang", "term", "sources", "counts"]).filter(pa.array(kept))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = summed(batch if held is None else pa.concat_batches([held, batch]))
            starts = _starts(rows, ["term", "lang"])
            # the last term may go on in the next batch
            held = rows.slice(starts[-1])
            if len(starts) > 1:
                yield terms(rows.slice(0, starts[-1]), starts[:-1])
        if held is not None:
            yield terms(held, np.array([0]))

    return run


def count_terms(docs: DataFrame, folder: str, min_docs: int = MIN_DOCUMENTS, held: int = HELD_COUNTS) -> DataFrame:
    """``(lang, term, sources, counts)`` for the terms in at least ``min_docs`` documents of a language, kept in ``folder``.

    ``docs`` has ``lang``, ``source`` and ``text``, none of them null.
    """
    runs = docs.select("lang", "source", "text").mapInArrow(_sorted_runs(held), "lang string, term string, source string, n long, docs long")
    # terms first: they differ within a few bytes, languages hardly ever do
    shards = runs.repartition("lang", "term").sortWithinPartitions("term", "lang", "source")
    merged = shards.mapInArrow(_merge_runs(min_docs), "lang string, term string, sources array<string>, counts array<long>")
    merged.write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _price(n: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term with ``n`` occurrences, in billionths."""
    wide = n.cast("decimal(20,0)") + 2
    return 1 + F.call_function("div", wide * F.lit(_SHARE).cast("decimal(10,0)"), total.cast("decimal(20,0)") + 2 * terms)


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


@lru_cache(maxsize=256)
def _few_pairs(n: int) -> tuple[np.ndarray, np.ndarray]:
    return np.triu_indices(n, 1)


def _pairs(n: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Every two of ``n`` places, in parts that fit in memory."""
    if n <= 64:
        yield _few_pairs(n)
        return
    for i in range(n - 1):
        yield np.full(n - 1 - i, i), np.arange(i + 1, n)


def _shared_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sums over terms of what their use in both of two sources adds to the corrections for each source."""

    def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
        return (p - q) ** 2 // (p + q)

    numbers: dict[tuple[str, str], int] = {}
    gathered: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    size = 0

    def totals() -> pd.DataFrame:
        names = list(numbers)
        first, second, values = (np.concatenate(column) for column in zip(*gathered))
        order = np.lexsort((second, first))
        first, second = first[order], second[order]
        starts = np.append(0, np.flatnonzero((first[1:] != first[:-1]) | (second[1:] != second[:-1])) + 1)
        sums = np.add.reduceat(values[order], starts)
        rows = [(*names[a], names[b][1], value) for a, b, value in zip(first[starts], second[starts], sums)]
        return pd.DataFrame(rows, columns=["lang", "source", "item", "value"])

    for batch in batches:
        for lang, sources, p, none in zip(batch["lang"], batch["source"], batch["p"], batch["none"]):
            ids = np.array([numbers.setdefault((lang, source), len(numbers)) for source in sources])
            for first, second in _pairs(len(ids)):
                pi, ni, pj, nj = p[first], none[first], p[second], none[second]
                value = distance(pi, pj) - distance(pi, nj) - distance(ni, pj) + distance(ni, nj)
                gathered.append((np.minimum(ids[first], ids[second]), np.maximum(ids[first], ids[second]), value))
                size += len(value)
                if size > _GATHERED:
                    yield totals()
                    gathered, size = [], 0
    if gathered:
        yield totals()


def source_divergence(docs: DataFrame, folder: str, min_docs: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)`` for every source of every language in ``docs``.

    Part ``pair`` gives the divergence from each other source of the language.  Part ``term`` gives the
    ``top_terms`` that the source uses more than its language does.  Each term's share ``p`` is smoothed and the
    divergence of two shares is ``(p - q)² / (p + q)``, in whole billionths.  Ranks go by value, then item.
    Nulls in ``lang``, ``source`` and ``text`` are empty texts.  ``folder`` is new and receives the counts.
    """
    docs = docs.select(*(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "source", "text")))
    terms = count_terms(docs, folder, min_docs)
    uses = terms.select("lang", "term", F.inline(F.arrays_zip(F.col("sources").alias("source"), F.col("counts").alias("n"))))
    sizes = terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum(F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n)).alias("all"))
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = groups.fillna(0, ["total", "terms", "all"]).withColumn(
        "none", F.when(F.col("terms") > 0, _price(F.lit(0), F.col("total"), F.col("terms"))).otherwise(1)
    )
    groups.write.parquet(f"{folder}-groups")
    groups = docs.sparkSession.read.parquet(f"{folder}-groups")
    priced = uses.join(groups, ["lang", "source"]).withColumn("p", _price(F.col("n"), F.col("total"), F.col("terms")))

    others = groups.select("lang", F.col("source").alias("item"), F.col("none").alias("other"))
    apart = groups.join(others, "lang").filter("source <> item")
    neither = apart.select("lang", "source", "item", (F.col("terms") * _distance(F.col("none"), F.col("other"))).alias("value"))
    levels = priced.groupBy("lang", "source", "none", "p").agg(F.count("*").alias("n"))
    change = F.col("n") * (_distance(F.col("p"), F.col("other")) - _distance(F.col("none"), F.col("other")))
    single = levels.join(others, "lang").filter("source <> item").groupBy("lang", "source", "item").agg(F.sum(change).alias("value"))
    both = priced.groupBy("lang", "term").agg(F.collect_list(F.struct("source", "p", "none")).alias("uses")).filter(F.size("uses") > 1)
    shared = both.select("lang", "uses.source", "uses.p", "uses.none").mapInPandas(_shared_terms, "lang string, source string, item string, value long")
    one_way = single.unionByName(shared)
    other_way = one_way.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")
    pairs = neither.unionByName(one_way).unionByName(other_way).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    in_all = terms.select("lang", "term", F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n).alias("uses"))
    typical = priced.join(in_all, ["lang", "term"]).withColumn("q", _price(F.col("uses"), F.col("all"), F.col("terms"))).filter("p > q")
    typical = typical.select("lang", "source", F.col("term").alias("item"), _distance(F.col("p"), F.col("q")).alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    pairs = pairs.withColumns({"part": F.lit("pair"), "rank": rank})
    typical = typical.withColumns({"part": F.lit("term"), "rank": rank}).filter(F.col("rank") <= top_terms)
    return pairs.select(*columns).unionByName(typical.select(*columns))
