"""Removal of passages that occur earlier in the corpus.

Every window of words has an anchor: the few words in it whose hash is least.  Equal windows have
equal anchors, so only passages around anchors that occur twice can repeat.  These passages
are dealt out by anchor into reference shards.  In a shard, passages stream in document order
through a suffix automaton of the passages before them; where the longest match reaches the
window length, the matched words are a repeat.

Shards are dealt out rather than broadcast: each passage then meets only the references that it
can match, and no task holds the whole corpus.  Around an anchor with very many passages, single
windows are dealt out instead, by their hash; all but the first of equal windows are repeats.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.llm.automaton import SuffixAutomaton
from civicmart.llm.text import space_separated

WINDOW = 20
ANCHOR_WORDS = 5
# Passages of an anchor with more than this many are dealt out window by window.
PART_PASSAGES = 5000
# Windows that a task collects before it sets aside those that it has seen earlier.
_COLLECTED_WINDOWS = 500_000
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _hashes(values: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each run of ``size`` values."""
    total = np.zeros(len(values) - size + 1, np.uint64)
    for i in range(size):
        total = total * _FACTOR + values[i : i + len(total)]
    total ^= total >> np.uint64(29)
    total *= np.uint64(0xBF58476D1CE4E5B9)
    return total ^ total >> np.uint64(32)


def passages(words: list[bytes], window: int = WINDOW) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors, first windows and window counts of a text's passages, and which of these repeat an earlier one.

    A passage is a run of windows with the same anchor.  Each window belongs to one passage.
    """
    if len(words) < window:
        none = np.zeros(0, np.int64)
        return none, none, none, none.astype(bool)
    hashed = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    grams = _hashes(hashed, ANCHOR_WORDS)
    places = sliding_window_view(grams, window - ANCHOR_WORDS + 1).argmin(axis=1)
    places += np.arange(len(places))
    starts = np.flatnonzero(np.diff(places, prepend=-1))
    counts = np.diff(starts, append=len(places))
    windows = _hashes(hashed, window)
    keys = np.stack([windows[starts], windows[starts + counts - 1], counts.astype(np.uint64)], axis=1)
    order = np.lexsort((starts, *keys.T))
    again = np.zeros(len(starts), bool)
    again[order[1:]] = (keys[order[1:]] == keys[order[:-1]]).all(axis=1)
    return grams[places[starts]].view(np.int64), starts, counts, again


def _find_passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """``(anchor, id, start, windows, print)`` of each passage that doesn't repeat one of its own text.

    ``print`` tells texts apart, and an anchor's further passages in a text from its first.
    """
    for batch in batches:
        found: list[list[np.ndarray]] = [[] for _ in range(5)]
        for doc_id, text in zip(batch["id"], batch["text"]):
            anchors, starts, counts, again = passages(space_separated(text))
            new = ~again
            first = np.zeros(new.sum(), bool)
            first[np.unique(anchors[new], return_index=True)[1]] = True
            mark = xxhash.xxh32_intdigest(text or "") & ~1
            columns = anchors[new], np.full(len(first), doc_id), starts[new], counts[new], np.where(first, mark, mark | 1)
            for values, column in zip(found, columns):
                values.append(column)
        yield pd.DataFrame({name: np.concatenate(values) for name, values in zip(("anchor", "id", "start", "windows", "print"), found)})


def _first_windows(found: list[np.ndarray]) -> pd.DataFrame:
    """The windows of ``found``, which has rows of anchors, hashes, ids and starts, each marked if an equal one comes earlier.

    Marked windows need no further comparison, so they are dealt out by document.
    """
    rows = pd.DataFrame(np.concatenate(found, axis=1).T, columns=["anchor", "part", "id", "start"])
    rows = rows.sort_values(["anchor", "part", "id", "start"]).drop_duplicates()
    known = rows.duplicated(["anchor", "part"])
    return rows.assign(part=rows["part"].mask(known, rows["id"]), known=known, passage=None)[_PASSAGE]


def _cut_passages(window: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The words of the listed passages of each text, a few thousand at a time, or their windows if the anchor is split."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, single, collected = [], [], 0
        for batch in batches:
            for doc_id, text, listed in zip(batch["id"], batch["text"], batch["listed"]):
                if listed is None:
                    continue
                words = space_separated(text)
                hashes = None
                for p in listed:
                    if not p["split"]:
                        cut = b" ".join(words[p["start"] : p["start"] + p["windows"] - 1 + window])
                        rows.append((p["anchor"], 0, False, doc_id, p["start"], cut.decode()))
                        continue
                    if hashes is None:
                        hashes = _hashes(pd.util.hash_array(np.array(words, dtype=object), categorize=False), window).view(np.int64)
                    starts = np.arange(p["start"], p["start"] + p["windows"])
                    single.append(np.stack([np.full(len(starts), p["anchor"]), hashes[starts], np.full(len(starts), doc_id), starts]))
                    collected += len(starts)
                if len(rows) > 5000:
                    yield pd.DataFrame(rows, columns=_PASSAGE)
                    rows = []
                if collected > _COLLECTED_WINDOWS:
                    yield _first_windows(single)
                    single, collected = [], 0
        if rows:
            yield pd.DataFrame(rows, columns=_PASSAGE)
        if single:
            yield _first_windows(single)

    return run


_PASSAGE = ["anchor", "part", "known", "id", "start", "passage"]


class ReferenceShard:
    """The passages seen so far around one anchor."""

    def __init__(self, window: int) -> None:
        self.window = window
        self.seen: set[str] = set()
        self.waiting: list[str] | None = None
        self.automaton: SuffixAutomaton | None = None

    def repeats(self, passage: str) -> list[tuple[int, int]]:
        """Spans of words covered by windows of earlier passages; then adds the passage."""
        words = passage.split(" ")
        if passage in self.seen:
            return [(0, len(words))]
        self.seen.add(passage)
        if self.automaton is None:
            if self.waiting is None:  # most shards never see a second text
                self.waiting = words
                return []
            self.automaton = SuffixAutomaton([self.waiting])
        spans: list[tuple[int, int]] = []
        fresh = False
        for end, length in enumerate(self.automaton.match_lengths(words), 1):
            if length >= self.window:
                start = end - self.window
                if spans and start <= spans[-1][1]:
                    start = spans.pop()[0]
                spans.append((start, end))
            elif end >= self.window:
                fresh = True
        if fresh:
            self.automaton.add(words)
        return spans


def _find_repeats(window: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Repeats in passages and single windows sorted by anchor, part, id and start.

    Rows without a passage are windows: those that are known to repeat, and others whose part is their hash.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, current, last = ReferenceShard(window), None, None
        for batch in batches:
            rows = []
            for anchor, part, known, doc_id, start, passage in batch[_PASSAGE].itertuples(index=False, name=None):
                if known:
                    rows.append((doc_id, start, start + window))
                    continue
                fresh = (anchor, part) != current
                if fresh:
                    shard, current, last = ReferenceShard(window), (anchor, part), None
                if (doc_id, start) == last:  # the same document given twice
                    continue
                last = doc_id, start
                if passage is not None:
                    rows += [(doc_id, start + a, start + b) for a, b in shard.repeats(passage)]
                elif not fresh:
                    rows.append((doc_id, start, start + window))
            yield pd.DataFrame(rows, columns=["id", "start", "end"])

    return run


def _remove(window: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, copy, spans in zip(batch["id"], batch["text"], batch["copy"], batch["spans"]):
                words = space_separated(text)
                gone = np.zeros(len(words), bool)
                if copy is True and len(words) >= window:
                    gone[:] = True
                else:
                    _, starts, counts, again = passages(words, window)
                    for start, count in zip(starts[again], counts[again]):
                        gone[start : start + count - 1 + window] = True
                    for span in spans if spans is not None else ():
                        gone[span["start"] : span["end"]] = True
                kept = b" ".join(word for word, out in zip(words, gone.tolist()) if not out) if gone.any() else b" ".join(words)
                rows.append((doc_id, len(words), int(gone.sum()), kept.decode()))
            yield pd.DataFrame(rows, columns=["id", "n_words", "n_removed", "text"]).astype({"id": "Int64"})

    return run


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(id, n_words, n_removed, text)`` of every row, without the words of windows that also start earlier.

    Earlier means in a document with a smaller id, or before in the same one.  ``text`` holds the other words, joined
    by one space.  Ids are integers.  Null texts have no words.  Rows with a null id only lose what repeats in
    themselves.  Rows that share an id should share their text and are one document.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    prints = docs.select("id", F.md5("text").alias("md5"))
    copies = prints.join(prints.groupBy("md5").agg(F.min("id").alias("first")), "md5").filter("id > first")
    copies = copies.select("id", F.lit(True).alias("copy")).distinct()

    found = docs.filter("id is not null").mapInPandas(_find_passages, "anchor long, id long, start int, windows int, print long")
    shared = found.groupBy("anchor").agg(F.min("print").alias("low"), F.max("print").alias("high"), F.count("*").alias("n"))
    shared = shared.filter("low < high").select("anchor", (F.col("n") > PART_PASSAGES).alias("split"))
    listed = found.select("anchor", "id", "start", "windows").join(shared, "anchor").join(copies, "id", "left_anti")
    listed = listed.groupBy("id").agg(F.collect_set(F.struct("anchor", "start", "windows", "split")).alias("listed"))

    schema = "anchor long, part long, known boolean, id long, start int, passage string"
    cut = docs.join(listed, "id", "left").mapInPandas(_cut_passages(window), schema)
    dealt = cut.repartition("anchor", "part").sortWithinPartitions("anchor", "part", "id", "start")
    repeats = dealt.mapInPandas(_find_repeats(window), "id long, start int, end int")
    spans = repeats.groupBy("id").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    marked = docs.join(spans, "id", "left").join(copies, "id", "left")
    return marked.mapInPandas(_remove(window), "id long, n_words long, n_removed long, text string")
