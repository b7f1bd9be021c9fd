"""Removal of benchmark passages from training text.

The test items form a generalised suffix automaton.  Documents stream through it
word by word, and wherever the longest match reaches the window length, the
matched words are contaminated.  An item shorter than the window counts when the
document holds all of it.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import lru_cache, reduce

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicmart.llm.automaton import SuffixAutomaton
from civicmart.llm.text import normalised_words, per_text

WINDOW = 10
# Characters of test items held in memory at once; more items are worked through in shards of this size.
SHARD_CHARS = 2_000_000
_WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


class BenchmarkIndex:
    """Finds the windows of test items in sequences of normalised words."""

    def __init__(self, items: Iterable[tuple[str | None, str | None]], window: int = WINDOW) -> None:
        self.window = window
        self.owners: dict[tuple[bytes, ...], set[str | None]] = defaultdict(set)
        sequences = []
        for item_id, text in items:
            if words := normalised_words(text):
                size = min(window, len(words))
                for start in range(len(words) - size + 1):
                    self.owners[tuple(words[start : start + size])].add(item_id)
                sequences.append(words)
        self.automaton = SuffixAutomaton(sequences)
        self.vocabulary = {word for words in sequences for word in words}
        self.sizes = sorted({len(key) for key in self.owners}, reverse=True)
        self.runs = re.compile(b"\x01{%d,}" % min(self.sizes, default=1))

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str | None]]:
        """Disjoint, sorted spans of contaminated words and the ids of the items found.

        Only runs of words that all occur in some item go through the automaton,
        because any other word would reset it.
        """
        spans: list[tuple[int, int]] = []
        items: set[str | None] = set()
        if not self.sizes:
            return spans, items
        for run in self.runs.finditer(bytes(map(self.vocabulary.__contains__, words))):
            first = run.start()
            for end, length in enumerate(self.automaton.match_lengths(words[first : run.end()]), first + 1):
                for size in self.sizes:
                    if size <= length and (owners := self.owners.get(tuple(words[end - size : end]))):
                        items |= owners
                        start = end - size
                        while spans and start <= spans[-1][1]:
                            start = min(start, spans.pop()[0])
                        spans.append((start, end))
        return spans, items


@lru_cache(maxsize=1)
def _load(shard: Broadcast, window: int) -> BenchmarkIndex:
    """The index of a shard, which a process keeps until it needs another."""
    return BenchmarkIndex(shard.value, window)


def broadcast_items(benchmark: DataFrame, shard_chars: int = SHARD_CHARS) -> list[Broadcast]:
    """The test items in broadcast shards of about ``shard_chars`` characters.

    The size is counted first; the driver and each worker hold one shard at a time.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("id"), "text").filter("text is not null")
    total = items.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    shards = total // shard_chars + 1
    context = benchmark.sparkSession.sparkContext
    return [
        context.broadcast(tuple((row.id, row.text) for row in items.filter(F.pmod(F.hash("id", "text"), F.lit(shards)) == k).collect()))
        for k in range(shards)
    ]


def _search(shard: Broadcast, window: int) -> Callable[[Column], Column]:
    """A function from a text column to its words' number, their contaminated spans and the items found."""

    def setup() -> Callable[[str | None], tuple]:
        index = _load(shard, window)

        def search(text: str | None) -> tuple:
            words = normalised_words(text)
            spans, items = index.find(words)
            return len(words), [{"start": start, "end": end} for start, end in spans], sorted(items - {None})

        return search

    return per_text(setup, "n_words long, spans array<struct<start:int,end:int>>, item_ids array<string>")


def _search_all(docs: DataFrame, shards: list[Broadcast], window: int, text_col: str, found: str) -> DataFrame:
    """``docs`` with what ``_search`` finds in all shards as column ``found``.

    Each further shard is one more pass over the texts, in tasks of its own, so a process never changes shards within
    a task.  Only texts with a match are kept of these passes, and joined by their digest.
    """
    searched = docs.withColumn(found, _search(shards[0], window)(docs[text_col]))
    if len(shards) == 1:
        return searched
    key, texts = f"key_{found}", docs.select(F.sha2(text_col, 256).alias("key"), F.col(text_col).alias("text"))
    passes = [texts.select("key", _search(shard, window)("text").alias("f")).filter(F.size("f.spans") > 0) for shard in shards[1:]]
    hits = reduce(DataFrame.unionByName, passes).groupBy("key").agg(
        F.flatten(F.collect_set("f.spans")).alias(f"spans_{found}"), F.flatten(F.collect_set("f.item_ids")).alias(f"items_{found}")
    )
    joined = searched.withColumn(key, F.sha2(text_col, 256)).join(hits.withColumnRenamed("key", key), key, "left")
    spans = F.concat(F.col(found)["spans"], F.coalesce(f"spans_{found}", F.array()))
    items = F.array_sort(F.array_distinct(F.concat(F.col(found)["item_ids"], F.coalesce(f"items_{found}", F.array()))))
    all_found = F.struct(F.col(found)["n_words"].alias("n_words"), _merged(spans).alias("spans"), items.alias("item_ids"))
    return joined.select(*docs.columns, all_found.alias(found))


def _merged(spans: Column) -> Column:
    """Sorted spans of which none touch, from any."""
    pair = "struct<start:int,end:int>"

    def join(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        longer = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        touches = (F.size(done) > 0) & (span["start"] <= F.try_element_at(done, F.lit(-1))["end"])
        return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), F.array().cast(f"array<{pair}>"), join)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, text_col: str = "text", shard_chars: int = SHARD_CHARS
) -> DataFrame:
    """``docs`` with the column ``found``: ``struct<n_words, n_hit, item_ids>``.

    ``item_ids`` are the sorted distinct ids, as strings, of the items with a window in
    the text.  Null texts and null items have no words; items with a null id
    contaminate but are not listed.  Repeated rows are each judged; without items nothing is found.
    """
    found = _search_all(docs, broadcast_items(benchmark, shard_chars), window, text_col, "found")
    hit = F.aggregate("found.spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.withColumn("found", F.struct("found.n_words", hit.alias("n_hit"), "found.item_ids"))


def _cut(text: str, spans: list[tuple[int, int]]) -> str:
    """``text`` without the words of ``spans``."""
    places = [word.span() for word in _WORD.finditer(text)]
    for start, end in reversed(spans):
        text = text[: places[start][0]] + text[places[end - 1][1] :]
    return text


def _cut_all(texts: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series([_cut(text, [(s["start"], s["end"]) for s in cut]) if len(cut) else text for text, cut in zip(texts, spans)], dtype=object)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    max_coverage: float = 0.5,
    text_col: str = "text",
    shard_chars: int = SHARD_CHARS,
) -> DataFrame:
    """``docs`` without benchmark passages, with all their columns.

    Matched words are cut out of the text, again where the cut joined a new match.
    A document whose matched share exceeds ``max_coverage`` is dropped.  Null texts and
    texts without a match are returned unchanged, repeated rows as often as given.
    """
    shards = broadcast_items(benchmark, shard_chars)
    cleaned = "cleaned_" + "_".join(docs.columns)
    if len(shards) > 1:
        return _decontaminate_in_passes(docs, shards, window, max_coverage, text_col, cleaned)

    def setup() -> Callable[[str | None], tuple]:
        index = _load(shards[0], window)

        def clean(text: str | None) -> tuple:
            words = normalised_words(text)
            spans, _ = index.find(words)
            covered = sum(end - start for start, end in spans)
            if covered > max_coverage * len(words):
                return None, True
            while spans:
                text = _cut(text, spans)
                spans, _ = index.find(normalised_words(text))
            return text, False

        return clean

    return (
        docs.withColumn(cleaned, per_text(setup, "text string, dropped boolean")(docs[text_col]))
        .filter(~F.col(cleaned)["dropped"])
        .withColumn(text_col, F.col(cleaned)["text"])
        .drop(cleaned)
    )


def _decontaminate_in_passes(
    docs: DataFrame, shards: list[Broadcast], window: int, max_coverage: float, text_col: str, found: str
) -> DataFrame:
    """``decontaminate`` for items of many shards: all of them search before a text is cut, until nothing is found.

    Each round is written to the checkpoint folder.  Few texts need a second cut.
    """
    cut = F.pandas_udf(_cut_all, "string")
    columns, share = docs.columns, max_coverage
    while True:
        docs = _search_all(docs, shards, window, text_col, found).checkpoint()
        if docs.filter(F.size(F.col(found)["spans"]) > 0).isEmpty():
            return docs.select(*columns)
        covered = F.aggregate(F.col(found)["spans"], F.lit(0), lambda total, span: total + span["end"] - span["start"])
        docs = docs.filter(covered <= share * F.col(found)["n_words"])
        docs = docs.withColumn(text_col, cut(text_col, F.col(found)["spans"])).select(*columns)
        share = 1.0
