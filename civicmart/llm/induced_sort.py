"""Suffix sorting by recursive induction, with queues that move to disk.

The suffixes that start at a local minimum of the text are sorted first: the strings between these
minima get names, and the text of names is sorted by the same method.  All other suffixes follow by
induction.  A scan in order hands each suffix's predecessor to the queue of its first symbol.  It
arrives there in order, so these queues together are a priority queue, and what they hold can wait
in a file.  Memory then holds the symbols themselves, but not the queues, which are many times larger.
"""

from __future__ import annotations

import tempfile
from array import array
from collections.abc import Iterator

import numpy as np

# Suffixes that all queues of one scan hold in memory before they move to the file.
HELD_SUFFIXES = 4_000_000


class DiskQueues:
    """First-in, first-out queues of suffixes, one per symbol, in memory up to ``held`` suffixes.

    The file is unnamed and goes with the queues.
    """

    def __init__(self, symbols: int, held: int) -> None:
        self.waiting: list[list[int]] = [[] for _ in range(symbols)]
        self.stored: dict[int, list[tuple[int, int]]] = {}
        self.held = held
        self.handed_out = 0
        self.file = None

    def take(self, symbol: int) -> Iterator[list[int]]:
        """The queue of ``symbol`` in parts.  The last part may grow while it is read."""
        for place, size in self.stored.pop(symbol, ()):
            self.file.seek(place)
            yield np.frombuffer(self.file.read(size), np.int64).tolist()
        yield self.waiting[symbol]

    def settle(self, symbol: int) -> None:
        """Forget the queue of ``symbol``, which has been read, and store the others if they may have grown too large."""
        self.handed_out += len(self.waiting[symbol])
        self.waiting[symbol] = []
        if self.handed_out >= self.held:
            self.handed_out = 0
            self.file = self.file or tempfile.TemporaryFile()
            for other, suffixes in enumerate(self.waiting):
                if suffixes:
                    data = np.array(suffixes, np.int64).tobytes()
                    self.stored.setdefault(other, []).append((self.file.seek(0, 2), len(data)))
                    self.file.write(data)
                    self.waiting[other] = []


def _rising(text: np.ndarray) -> np.ndarray:
    """Whether each suffix is smaller than the next one; the last, which is the least of all, counts as smaller."""
    change = np.append(np.diff(text), 1)
    places = np.where(change != 0, np.arange(len(text)), len(text) - 1)
    return change[np.minimum.accumulate(places[::-1])[::-1]] > 0


def _named_minima(text: np.ndarray, rising: np.ndarray, minima: np.ndarray) -> tuple[np.ndarray, int]:
    """A number for the string from each minimum to the next, in the order of these strings, and how many differ."""
    symbols = (text * 2 + rising).astype(">u4").tobytes()
    ends = np.append(minima[1:], minima[-1]) + 1
    strings = [symbols[4 * start : 4 * end] for start, end in zip(minima.tolist(), ends.tolist())]
    names = {string: name for name, string in enumerate(sorted(set(strings)))}
    return np.fromiter(map(names.__getitem__, strings), np.int64, len(strings)), len(names)


def suffix_order(text: np.ndarray, held: int = HELD_SUFFIXES) -> np.ndarray:
    """The start of each suffix of ``text`` in order.

    ``text`` holds whole numbers from 0.  It ends with its only 0.
    """
    text = np.asarray(text, np.int64)
    if len(text) == 1:
        return np.zeros(1, np.int64)
    rising = _rising(text)
    minima = np.flatnonzero(rising[1:] & ~rising[:-1]) + 1
    names, differing = _named_minima(text, rising, minima)
    minima = minima[np.argsort(names) if differing == len(names) else suffix_order(names, held)]
    return _induce(text, minima, held)


def _induce(text: np.ndarray, minima: np.ndarray, held: int) -> np.ndarray:
    """The order of all suffixes, given that of those that start at a minimum."""
    symbols = int(text.max()) + 1
    before = [-1, *text[:-1].tolist()]
    bounds = np.searchsorted(text[minima], np.arange(symbols + 1)).tolist()
    minima = array("q", minima.tobytes())
    falling, ends = array("q"), []
    queues = DiskQueues(symbols, held)
    waiting = queues.waiting
    for symbol in range(symbols):
        for part in queues.take(symbol):
            for suffix in part:
                if (other := before[suffix]) >= symbol:
                    waiting[other].append(suffix - 1)
            falling.extend(part)
        for suffix in minima[bounds[symbol] : bounds[symbol + 1]]:
            waiting[before[suffix]].append(suffix - 1)
        ends.append(len(falling))
        queues.settle(symbol)

    before[0] = symbols
    order = array("q")
    queues = DiskQueues(symbols, held)
    waiting = queues.waiting
    for symbol in range(symbols - 1, 0, -1):
        for part in queues.take(symbol):
            for suffix in part:
                if (other := before[suffix]) <= symbol:
                    waiting[other].append(suffix - 1)
            order.extend(part)
        last = falling[ends[symbol - 1] : ends[symbol]]
        last.reverse()
        for suffix in last:
            if (other := before[suffix]) < symbol:
                waiting[other].append(suffix - 1)
        order.extend(last)
        queues.settle(symbol)
    order.append(len(text) - 1)
    return np.frombuffer(order, np.int64)[::-1]
