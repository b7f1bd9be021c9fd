"""Removal of every long string that occurs more than once in a corpus, all its occurrences included.

A suffix array of text brings equal strings side by side.  No suffix array of the whole corpus is
built.  Each window of bytes has an anchor, the short string in it whose hash is least, and equal
windows have equal anchors.  Text is cut into passages, runs of windows with one anchor, and these are
dealt out by anchor into shards.  Passages that are equal as a whole are repeats; where one anchor has
different passages, their shard sorts its suffixes by induction (``induced_sort``) and compares neighbours.

Around an anchor with very many different passages, single windows are dealt out by their hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicmart.llm.induced_sort import suffix_order

WINDOW = 200
# Bytes of an anchor.
ANCHOR = 64
# Windows of one passage at most; text that repeats itself would otherwise form passages without end.
PASSAGE_WINDOWS = 512
# Different passages of one anchor, as many tasks see them, above which its windows are dealt out one by one.
PART_PASSAGES = 5000
# Windows whose anchors are looked up at once.
_SLICE = 1 << 20
# Bytes of passages whose suffixes are sorted together.
SHARD_BYTES = 2_000_000
# Ends passages that are sorted together; no UTF-8 text holds it.
_END = b"\xff"

_ROW = ["key", "print", "id", "mark", "start", "windows", "inner", "state"]
# What is known of a passage or window: it was seen once; it repeats and stands for equal ones; it repeats and others stand for it.
_ONCE, _REPEATS, _SETTLED = 0, 1, 2


def _hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of each string of ``size`` bytes; ``size`` is a power of two."""
    found, factor, length = data.astype(np.uint64) + np.uint64(1), 0x9E3779B97F4A7C15, 1
    while length < size:
        found = found[:-length] * np.uint64(factor) + found[length:]
        factor, length = factor * factor % 2**64, 2 * length
    found ^= found >> np.uint64(29)
    found *= np.uint64(0xBF58476D1CE4E5B9)
    return found ^ found >> np.uint64(32)


def _running_least(values: np.ndarray, size: int) -> np.ndarray:
    """The least of each ``size`` values in a row."""
    length = 1
    while 2 * length <= size:
        values, length = np.minimum(values[:-length], values[length:]), 2 * length
    return np.minimum(values[: len(values) - size + length], values[size - length :])


def passages(text: bytes, window: int, anchor: int) -> list[tuple[int, int, int, int, bool]]:
    """The passages of ``text`` as ``(key, print, start, windows, inner)``; each window belongs to one.

    The key is the anchor's hash, the print that of the whole passage.  ``inner`` tells whether the anchor occurs in
    it again, without which no two of its windows are equal.
    """
    found = []
    for begin in range(0, len(text) - window + 1, _SLICE):
        data = np.frombuffer(text, np.uint8, min(_SLICE + window - 1, len(text) - begin), begin)
        hashes = _hashes(data, anchor)
        least = _running_least(hashes, window - anchor + 1)
        starts = np.append(0, np.flatnonzero(least[1:] != least[:-1]) + 1)
        counts = np.diff(starts, append=len(least))
        if counts.max() > PASSAGE_WINDOWS:
            parts = -(-counts // PASSAGE_WINDOWS)
            number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
            starts = np.repeat(starts, parts) + number * PASSAGE_WINDOWS
            counts = np.diff(starts, append=len(least))
        for key, start, count in zip(least[starts].tolist(), starts.tolist(), counts.tolist()):
            first = begin + start + int(hashes[start : start + window - anchor + 1].argmin())
            start += begin
            end = start + count + window - 1
            inner = text.find(text[first : first + anchor], first + 1, end) >= 0
            found.append((key, xxhash.xxh3_64_intdigest(text[start:end]), start, count, inner))
    return found


def _set_aside_repeats(rows: pd.DataFrame) -> pd.DataFrame:
    """``rows`` with one row left to stand for those of equal key and print, so that no task receives very many.

    The others are settled and get keys of their own.
    """
    again = rows.duplicated(["key", "print"])
    first = rows.duplicated(["key", "print"], keep=False) & ~again
    state = rows["state"].mask(first, _REPEATS).mask(again, _SETTLED)
    return rows.assign(state=state, key=rows["key"].mask(again, rows["mark"] + rows["start"]))


def _find_passages(window: int, anchor: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for doc_id, mark, text in zip(batch["id"].tolist(), batch["mark"].tolist(), batch["text"]):
                for key, digest, start, count, inner in passages(text or b"", window, anchor):
                    found.append((key, digest, doc_id, mark, start, count, inner, _ONCE))
            yield _set_aside_repeats(_frame(found, _ROW))

    return run


def _frame(rows: list[tuple], columns: list[str]) -> pd.DataFrame:
    """Rows whose hashes may be given as unsigned numbers."""
    frame = pd.DataFrame(rows, columns=columns)
    hashes = {name: np.array([value % 2**64 for value in frame[name]], np.uint64).view(np.int64) for name in ("key", "print")}
    return frame.assign(**hashes)


def _compare_passages(limit: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """What becomes of each passage, from rows sorted by key and print.

    ``state`` tells whether it repeats as a whole; ``sort`` is 1 if its suffixes must be compared with those of the
    other passages of its key, and 2 if its windows are dealt out.  Others go if nothing repeats them.
    """

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = _set_aside_repeats(rows.assign(own=rows["key"]))
        standing = rows["state"] != _SETTLED
        prints = standing.groupby(rows["own"]).transform("sum")
        rows = rows.assign(key=rows["own"], sort=(standing & ((prints > 1) | rows["inner"])).astype(int))
        return rows[(rows["state"] != _ONCE) | (rows["sort"] > 0)]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, crowded = None, None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch])
            if crowded is not None:
                same = rows["key"] == crowded
                yield rows[same].assign(sort=2)[_PASSAGE]
                rows = rows[~same]
            if rows.empty:
                held = None
                continue
            last = rows["key"].iloc[-1]
            held, rows, crowded = rows[rows["key"] == last], rows[rows["key"] != last], None
            if not rows.empty:
                yield compare(rows)[_PASSAGE]
            if len(held) > limit:
                yield held.assign(sort=2)[_PASSAGE]
                held, crowded = None, last
        if held is not None:
            yield compare(held)[_PASSAGE]

    return run


_PASSAGE = ["key", "id", "mark", "start", "windows", "state", "sort"]


def _cut_passages(window: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The bytes of listed passages, the prints of windows to be dealt out, and passages that are known to repeat."""

    def rows_of(doc_id: int, mark: int, text: bytes, listed: list[dict]) -> Iterator[tuple]:
        for p in listed:
            start, windows, state = p["start"], p["windows"], p["state"]
            if state != _ONCE:
                yield mark + start, 0, doc_id, mark, start, windows, False, _SETTLED, None
            if p["sort"] == 1:
                yield p["key"], 0, doc_id, mark, start, windows, False, state, text[start : start + windows - 1 + window]
            elif p["sort"] == 2:
                for at in range(start, start + windows):
                    digest = xxhash.xxh3_64_intdigest(text[at : at + window])
                    yield p["key"], digest, doc_id, mark, at, 1, False, state, None

    def finish(rows: list[tuple]) -> pd.DataFrame:
        found = _frame(rows, [*_ROW, "passage"])
        single = found["passage"].isna() & (found["state"] != _SETTLED)
        return pd.concat([found[~single], _set_aside_repeats(found[single])])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[tuple] = []
        for batch in batches:
            for doc_id, mark, text, listed in zip(batch["id"], batch["mark"], batch["text"], batch["listed"]):
                for row in rows_of(doc_id, mark, text, listed):
                    rows.append(row)
                    if len(rows) >= 20_000:
                        yield finish(rows)
                        rows = []
        if rows:
            yield finish(rows)

    return run


def repeated_windows(texts: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray]:
    """Which windows of ``texts`` occur more than once in them, as ``(text number, start)``."""
    joined = _END.join(texts)
    order = suffix_order(np.append(np.frombuffer(joined, np.uint8).astype(np.int64) + 1, 0))
    begins = np.cumsum([0, *(len(text) + 1 for text in texts[:-1])])
    last = np.append(begins[1:] - 1, len(joined)) - window
    owner = np.searchsorted(begins, order, side="right") - 1
    order = order[order <= last[owner]]
    places = order.tolist()
    same = np.array([joined[a : a + window] == joined[b : b + window] for a, b in zip(places, places[1:])], bool)
    repeated = np.sort(order[np.append(same, False) | np.append(False, same)[: len(order)]])
    owner = np.searchsorted(begins, repeated, side="right") - 1
    return owner, repeated - begins[owner]


def _find_repeats(window: int, shard_bytes: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Repeated spans of passages and windows sorted by key and print."""

    def sort(rows: pd.DataFrame) -> pd.DataFrame:
        owner, starts = repeated_windows(rows["passage"].tolist(), window)
        joins = (np.diff(owner) == 0) & (np.diff(starts) == 1)
        first = np.append(True, ~joins)[: len(starts)]
        final = np.append(~joins, True)[: len(starts)]
        found = rows.iloc[owner[first]]
        spans = found.assign(start=found["start"] + starts[first], end=found["start"] + starts[final] + window)
        return spans[found["state"] == _ONCE]

    def windows(rows: pd.DataFrame) -> pd.DataFrame:
        settled = rows["state"] != _ONCE
        found = rows[settled | rows.duplicated(["key", "print"], keep=False)]
        return found.assign(end=found["start"] + found["windows"] - 1 + window)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, size = [], 0
        final = None
        for batch in batches:
            whole = batch["passage"].isna()
            single = batch[whole] if final is None else pd.concat([final, batch[whole]])
            if not single.empty:
                # the last window waits for an equal one in the next batch
                yield windows(single)[_SPAN]
                final = single.iloc[-1:]
            for _, rows in batch[~whole].groupby("key", sort=False):
                if size > shard_bytes and rows["key"].iloc[0] != held[-1]["key"].iloc[-1]:
                    yield sort(pd.concat(held))[_SPAN]
                    held, size = [], 0
                held.append(rows)
                size += rows["passage"].map(len).sum()
        if held:
            yield sort(pd.concat(held))[_SPAN]

    return run


_SPAN = ["id", "mark", "start", "end"]


def _remove(text: bytes | None, spans: list[dict] | None) -> tuple[int, int, int, bytes]:
    """Bytes, removed bytes, removed runs and the rest of a text."""
    text, kept, runs, end = text or b"", [], 0, 0
    for start, stop in sorted((span["start"], span["end"]) for span in (spans if spans is not None else ())):
        if start > end or not runs:
            runs += 1
            kept.append(text[end:start])
        end = max(end, stop)
    rest = b"".join([*kept, text[end:]])
    return len(text), len(text) - len(rest), runs, rest


def _without_spans(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([_remove(*row) for row in zip(texts, spans)], columns=["n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = WINDOW,
    anchor: int = ANCHOR,
    id_col: str = "doc_id",
    text_col: str = "text",
    part_passages: int = PART_PASSAGES,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """``(id, n_bytes, n_removed, n_spans, kept)`` of every row: its text without what occurs twice in the corpus.

    A byte goes if a string of ``window`` bytes around it also starts anywhere else, in the same text or another.
    ``kept`` holds the other bytes and may begin or end inside a character; ``n_spans`` counts the removed runs.
    Null texts are empty.  A row that is given twice repeats itself.  Ids are integers and may be null or equal.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("given"), F.col(text_col).cast("binary").alias("text"))
    rows = rows.withColumns({"id": F.coalesce("given", F.lit(0)), "mark": F.xxhash64("text", F.isnull("given"))})
    texts = rows.select("id", "mark", "text")
    row = "key long, print long, id long, mark long, start int, windows int, inner boolean, state int"
    found = texts.mapInPandas(_find_passages(window, anchor), row)
    dealt = found.repartition("key").sortWithinPartitions("key", "print")
    judged = dealt.mapInPandas(_compare_passages(part_passages), "key long, id long, mark long, start int, windows int, state int, sort int")
    listed = judged.groupBy("id", "mark").agg(F.collect_list(F.struct("key", "start", "windows", "state", "sort")).alias("listed"))

    cut = texts.join(listed, ["id", "mark"]).mapInPandas(_cut_passages(window), f"{row}, passage binary")
    shards = cut.repartition("key", "print").sortWithinPartitions("key", "print")
    spans = shards.mapInPandas(_find_repeats(window, shard_bytes), "id long, mark long, start int, end int")
    spans = spans.groupBy("id", "mark").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    remove = F.pandas_udf(_without_spans, "n_bytes long, n_removed long, n_spans long, kept binary").asNondeterministic()
    return rows.join(spans, ["id", "mark"], "left").select(F.col("given").alias("id"), remove("text", "spans").alias("rest")).select("id", "rest.*")
