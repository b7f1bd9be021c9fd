"""Rule-based quality filter that runs its rules as a short-circuit cascade.

The cost and the rejections of every rule are measured on a small sample.  Rules
then run in the order of rejections per second of cost, and a document stops at
the first rule that rejects it.  The order changes the time taken, never the
verdict.
"""

from __future__ import annotations

import time
from collections import Counter
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame

from civicmart.llm.text import per_text, space_separated

SYMBOLS = b"#*$%&|<>"
WHITE_SPACE = b" \t\n\r\x0b\x0c"
# English insults; more than one in 200 words marks a document as abusive.
ABUSIVE_WORDS = frozenset(b"clown disgusting idiot loser moron pathetic scum stupid trash worthless".split())
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


class TextFacts:
    """Facts about one text, each derived when a rule or a reader first asks for it."""

    def __init__(self, text: str | None) -> None:
        self.text = text or ""

    @cached_property
    def encoded(self) -> bytes:
        return self.text.encode()

    @cached_property
    def words(self) -> list[bytes]:
        return space_separated(self.text)

    @cached_property
    def word_chars(self) -> int:
        blanks = len(self.encoded) - len(self.encoded.translate(None, WHITE_SPACE))
        return len(self.text) - blanks

    @cached_property
    def symbols(self) -> int:
        return len(self.encoded) - len(self.encoded.translate(None, SYMBOLS))

    @cached_property
    def lines(self) -> list[bytes]:
        """Lines that hold a word."""
        return [line for line in self.encoded.split(b"\n") if line.strip(WHITE_SPACE)]

    @cached_property
    def duplicate_lines(self) -> int:
        return len(self.lines) - len(set(self.lines))

    @cached_property
    def repeated_words(self) -> int:
        """Words inside 3-word windows that occur twice or more in the text."""
        windows = list(zip(self.words, self.words[1:], self.words[2:]))
        if len(set(windows)) == len(windows):
            return 0
        counts = Counter(windows)
        covered = end = 0
        for start, window in enumerate(windows):
            if counts[window] > 1:
                covered += start + 3 - max(start, end)
                end = start + 3
        return covered

    @cached_property
    def abusive_words(self) -> int:
        plain = self.encoded.lower().translate(bytes.maketrans(_PUNCTUATION, b" " * len(_PUNCTUATION))).split()
        return sum(map(ABUSIVE_WORDS.__contains__, plain))


@dataclass(frozen=True)
class Rule:
    """A named test that is true for texts to reject."""

    name: str
    rejects: Callable[[TextFacts], bool]


BASE_RULES = (
    Rule("few_words", lambda t: len(t.words) < 50),
    Rule("repeated_phrases", lambda t: 100 * t.repeated_words > 50 * len(t.words)),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("symbols", lambda t: 10 * t.symbols > len(t.words)),
    Rule("duplicate_lines", lambda t: 10 * t.duplicate_lines > 3 * len(t.lines)),
    Rule("word_length", lambda t: not 2 * len(t.words) <= t.word_chars <= 15 * len(t.words)),
    Rule("capitals", lambda t: 10 * sum(map(bytes.isupper, t.words)) > 3 * len(t.words)),
    Rule("abusive_words", lambda t: 200 * t.abusive_words > len(t.words)),
)


def order_rules(rules: Sequence[Rule], texts: Sequence[str | None]) -> list[Rule]:
    """``rules`` by rejections per second, each measured on the sample texts that the earlier ones keep.

    An empty sample leaves the given order.
    """
    measured = []
    for rule in rules:
        start = time.perf_counter()
        rejected = {i for i, text in enumerate(texts) if rule.rejects(TextFacts(text))}
        measured.append((rule, rejected, time.perf_counter() - start + 1e-9))
    ordered, gone = [], set()
    while measured:
        best = max(measured, key=lambda m: len(m[1] - gone) / m[2])
        measured.remove(best)
        ordered.append(best[0])
        gone |= best[1]
    return ordered


def sample_texts(docs: DataFrame, text_col: str = "text", rows: int = 300) -> list[str | None]:
    """At most ``rows`` texts, read from the first partitions that hold enough."""
    texts = docs.select(text_col)
    return [row[0] for row in texts.sample(0.1, seed=7).take(rows) or texts.take(rows)]


def judge_quality(ordered_rules: Sequence[Rule]) -> Callable[[Column], Column]:
    """A function from a text column to ``struct<kept, rejected_by>``.

    ``rejected_by`` names the first rule of the cascade that rejected the text.  A
    null text is judged as an empty one, which the default rules reject.
    """

    def first_rejection(text: str | None) -> tuple:
        facts = TextFacts(text)
        name = next((rule.name for rule in ordered_rules if rule.rejects(facts)), None)
        return name is None, name

    return per_text(lambda: first_rejection, "kept boolean, rejected_by string")


def judge_and_measure(ordered_rules: Sequence[Rule], base_rules: Sequence[Rule] = BASE_RULES) -> Callable[[Column], Column]:
    """Like ``judge_quality``, with the measures of every text for reports.

    ``base_failed`` tells whether one of ``base_rules`` rejects the text.  Facts that
    the cascade derived are reused, the rest are derived after its verdict.
    """

    def measure(text: str | None) -> tuple:
        facts = TextFacts(text)
        kept = not any(rule.rejects(facts) for rule in ordered_rules)
        base_failed = not kept and any(rule.rejects(facts) for rule in base_rules)
        return (
            len(facts.words), facts.word_chars, facts.symbols, facts.duplicate_lines, facts.repeated_words,
            base_failed, kept,
        )

    return per_text(
        lambda: measure,
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean",
    )


def keep_quality(docs: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES, text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text no rule rejects, with all their columns.

    Repeated rows are judged alike and each kept or dropped; an empty table stays empty.
    """
    judge = judge_quality(order_rules(rules, sample_texts(docs, text_col)))
    return docs.filter(judge(docs[text_col])["kept"])
