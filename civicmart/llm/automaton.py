"""Generalised suffix automaton over sequences of any hashable symbols."""

from __future__ import annotations

from collections.abc import Hashable, Iterable


class SuffixAutomaton:
    """Recognises every substring of the sequences added to it.

    State 0 is the start.  A state count is at most twice the number of symbols
    added, so memory is proportional to the reference, not to what is streamed.
    """

    def __init__(self, sequences: Iterable[Iterable[Hashable]] = ()) -> None:
        self.edges: list[dict] = [{}]
        self.links: list[int] = [-1]
        self.lengths: list[int] = [0]
        for sequence in sequences:
            self.add(sequence)

    def add(self, sequence: Iterable[Hashable]) -> None:
        """Add every substring of ``sequence``."""
        last = 0
        for symbol in sequence:
            last = self._extend(last, symbol)

    def _state(self, length: int, edges: dict, link: int) -> int:
        self.edges.append(edges)
        self.links.append(link)
        self.lengths.append(length)
        return len(self.lengths) - 1

    def _extend(self, last: int, symbol: Hashable) -> int:
        edges, lengths = self.edges, self.lengths
        known = edges[last].get(symbol)
        if known is not None:
            return known if lengths[known] == lengths[last] + 1 else self._split(last, symbol, known)
        new, at = self._state(lengths[last] + 1, {}, 0), last
        while at != -1 and symbol not in edges[at]:
            edges[at][symbol] = new
            at = self.links[at]
        if at != -1:
            target = edges[at][symbol]
            self.links[new] = target if lengths[target] == lengths[at] + 1 else self._split(at, symbol, target)
        return new

    def _split(self, at: int, symbol: Hashable, target: int) -> int:
        """Give the shorter strings of ``target`` that end in ``symbol`` after ``at`` a state of their own."""
        copy = self._state(self.lengths[at] + 1, dict(self.edges[target]), self.links[target])
        self.links[target] = copy
        while at != -1 and self.edges[at].get(symbol) == target:
            self.edges[at][symbol] = copy
            at = self.links[at]
        return copy

    def match_lengths(self, sequence: Iterable[Hashable]) -> list[int]:
        """For each position, the length of the longest reference substring that ends there."""
        edges, links, lengths = self.edges, self.links, self.lengths
        state = length = 0
        found = []
        for symbol in sequence:
            while (target := edges[state].get(symbol)) is None and state:
                state = links[state]
                length = lengths[state]
            if target is not None:
                state, length = target, length + 1
            found.append(length)
        return found
