"""Language identification by cross-parsing entropy.

Each language has a suffix automaton of frequent words from labelled text.  A word is
parsed greedily into the fewest phrases that occur in those words, where a letter that
never occurs is a phrase of its own.  The language whose phrases per letter are fewest wins.
Phrases end at word ends, so a worker parses each distinct word once.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Mapping, Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicmart.llm.automaton import SuffixAutomaton
from civicmart.llm.text import per_text

UNDETERMINED = "und"
# Expected number of labelled texts that each language is learned from.
TRAINING_TEXTS = 400
# Most frequent words that each language's automaton holds.
LEXICON_WORDS = 3000
# Words whose phrase counts a worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000
_LETTERS = re.compile(r"[^\W\d_]+")
_COUNT_BITS = 48


def learn_lexicons(labelled: DataFrame, texts: int = TRAINING_TEXTS, words: int = LEXICON_WORDS) -> dict[str, list[str]]:
    """The most frequent words of each language of ``labelled(text, lang)``.

    A language is learned from about ``texts`` distinct texts, chosen by a hash of the text.
    Rows with a null language or text teach nothing.
    """
    labelled = labelled.filter("text is not null and lang is not null")
    counts = {row.lang: row.texts for row in labelled.groupBy("lang").agg(F.countDistinct(F.xxhash64("text")).alias("texts")).collect()}
    if not counts:
        return {}
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, min(1.0, texts / n))))
    place = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003
    chosen = labelled.filter(place < share[F.col("lang")]).select("lang", "text").distinct()
    tokens = chosen.select("lang", F.explode(F.regexp_extract_all(F.lower("text"), F.lit(r"(\p{L}+)"))).alias("word"))
    ranked = tokens.groupBy("lang", "word").count()
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("count"), "word"))
    lexicons: dict[str, list[str]] = {lang: [] for lang in sorted(counts)}
    for row in ranked.withColumn("rank", rank).filter(F.col("rank") <= words).orderBy("lang", "rank").collect():
        lexicons[row.lang].append(row.word)
    return {lang: found for lang, found in lexicons.items() if found}


class PhraseCounts(dict):
    """Phrases that each language needs for a word, packed into one number so that a text's counts are one sum."""

    def __init__(self, lexicons: Sequence[Sequence[str]]) -> None:
        self.automata = [SuffixAutomaton(lexicon) for lexicon in lexicons]

    def __missing__(self, word: str) -> int:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        packed = 0
        for i, automaton in enumerate(self.automata):
            packed |= phrases(automaton, word) << (i * _COUNT_BITS)
        self[word] = packed
        return packed


def phrases(automaton: SuffixAutomaton, word: str) -> int:
    """The number of phrases of the greedy parse of ``word``: each the longest match from where the last ended."""
    edges, count, at = automaton.edges, 0, 0
    while at < len(word):
        state, start = 0, at
        while at < len(word) and (state := edges[state].get(word[at])) is not None:
            at += 1
        at += at == start
        count += 1
    return count


@lru_cache(maxsize=1)
def _counter(lexicons: tuple[tuple[str, ...], ...]) -> PhraseCounts:
    return PhraseCounts(lexicons)


def identify_language(lexicons: Mapping[str, Sequence[str]]) -> Callable[[Column], Column]:
    """A function from a text column to ``struct<lang, score>``.

    ``score`` is 0 when the two best languages need equally many phrases and nears 1 as the
    best needs far fewer; ties go to the first name.  A null text, one without a letter, or an
    empty set of languages gives ``und`` and 0.
    """
    names = sorted(lexicons)
    words = tuple(tuple(lexicons[name]) for name in names)

    def setup() -> Callable[[str | None], tuple]:
        counter = _counter(words)

        def identify(text: str | None) -> tuple:
            found = _LETTERS.findall(text.lower()) if text else []
            if not names or not any(any(map(str.isalpha, word)) for word in found):
                return UNDETERMINED, 0.0
            total = sum(map(counter.__getitem__, found))
            needed = [total >> (i * _COUNT_BITS) & (1 << _COUNT_BITS) - 1 for i in range(len(names))]
            best = min(range(len(names)), key=needed.__getitem__)
            second = min((n for i, n in enumerate(needed) if i != best), default=None)
            return names[best], 1.0 if second is None else 1.0 - needed[best] / second

        return identify

    return per_text(setup, "lang string, score double")
