"""Quality classifier learned without labels from overlapping heuristics.

Heuristic labellers vote on every document.  Expectation-maximisation estimates from the
counts of their vote patterns how each labeller votes on bad and on good documents, which
gives every pattern a probability of being bad.  These probabilities are the training labels
of a linear scorer over hashed words and word shapes.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from civicmart.llm.quality_rules import TextFacts
from civicmart.llm.text import per_text

BAD, GOOD, ABSTAIN = 1, 0, 2
Labeller = Callable[[TextFacts], int]
# Expected numbers of documents that each linear scorer is fitted on, and that are judged to find them.
TRAINING_DOCUMENTS = 4000
CANDIDATE_DOCUMENTS = 40_000
HASH_BITS = 18
REMEMBERED_WORDS = 300_000
# Capital letters become A, digits 0, other letters and non-ASCII characters a; punctuation stays.
_CLASSES = bytes(
    65 if 65 <= code <= 90 else 48 if 48 <= code <= 57 else 97 if code >= 128 or 97 <= code <= 122 else code for code in range(256)
)
_RUN = re.compile(rb"(.)\1+", re.DOTALL)


def _vote(bad: bool, good: bool) -> int:
    return BAD if bad else GOOD if good else ABSTAIN


def _capitals(facts: TextFacts) -> int:
    return sum(map(bytes.isupper, facts.words))


JUNK_LABELLERS: tuple[Labeller, ...] = (
    lambda t: _vote(20 * t.symbols > len(t.words), t.symbols == 0),
    lambda t: _vote(2 * t.repeated_words > len(t.words), 10 * t.repeated_words <= len(t.words)),
    lambda t: _vote(3 * _capitals(t) > len(t.words), 20 * _capitals(t) <= len(t.words)),
    lambda t: _vote(3 * t.encoded.count(b"!") > len(t.words), b"!" not in t.encoded),
    lambda t: _vote(3 * t.duplicate_lines > len(t.lines), t.duplicate_lines == 0 and len(t.lines) > 2),
)
ABUSE_LABELLERS: tuple[Labeller, ...] = (
    lambda t: _vote(t.abusive_words > 0, t.abusive_words == 0),
    lambda t: _vote(t.abusive_words > 1, t.abusive_words == 0),
    lambda t: _vote(300 * t.abusive_words > len(t.words), t.abusive_words == 0),
)


def vote_patterns(docs: DataFrame, labellers: Mapping[str, Sequence[Labeller]], text_col: str = "text") -> dict[str, dict[str, int]]:
    """For each aspect, how many documents got each pattern of votes, counted over all documents."""

    def vote(text: str | None) -> tuple:
        facts = TextFacts(text)
        return tuple("".join(str(labeller(facts)) for labeller in group) for group in labellers.values())

    votes = docs.select(per_text(lambda: vote, ", ".join(f"{name} string" for name in labellers))(docs[text_col]).alias("v"))
    counts: dict[str, dict[str, int]] = {name: defaultdict(int) for name in labellers}
    for row in votes.groupBy("v").count().collect():
        for name, pattern in row["v"].asDict().items():
            counts[name][pattern] += row["count"]
    return counts


def estimate_labels(patterns: Mapping[str, int], rounds: int = 50) -> dict[str, float]:
    """The probability of being bad for each vote pattern, by expectation-maximisation.

    Starts from documents with any vote for bad leaning to bad.  One count of each vote is added per class.
    """
    names = sorted(patterns)
    if not names:
        return {}
    counts = np.array([patterns[name] for name in names], float)
    votes = np.array([[int(vote) for vote in name] for name in names])
    onehot = np.eye(3)[votes]
    bad = np.where((votes == BAD).any(axis=1), 0.9, 0.1)
    for _ in range(rounds):
        scores = []
        for share in (bad, 1 - bad):
            weight = counts * share
            rates = np.einsum("p,plv->lv", weight, onehot) + 1
            rates /= rates.sum(axis=1, keepdims=True)
            scores.append(np.log(weight.sum() + 1) + np.einsum("plv,lv->p", onehot, np.log(rates)))
        bad = 1 / (1 + np.exp(np.clip(scores[1] - scores[0], -50, 50)))
    return dict(zip(names, bad.tolist()))


class Features(dict):
    """Hashed indices of a word and of its shape, remembered per word."""

    def __missing__(self, word: bytes) -> tuple[int, int]:
        if len(self) > REMEMBERED_WORDS:
            self.clear()
        shape = _RUN.sub(rb"\1", word.translate(_CLASSES))
        plain = word.lower().strip(b".,;:!?\"'()")
        mask = (1 << HASH_BITS) - 1
        found = self[word] = xxhash.xxh32_intdigest(b"w" + plain) & mask, xxhash.xxh32_intdigest(b"s" + shape) & mask
        return found

    def of(self, text: str | None) -> np.ndarray:
        """Distinct feature indices of a text, with one for how often words follow themselves."""
        words = text.encode().split() if text else []
        indices = set(chain.from_iterable(map(self.__getitem__, set(words))))
        same = sum(a == b for a, b in pairwise(words))
        indices.add(10 * same // max(1, len(words)))
        return np.fromiter(indices, np.int64)


@dataclass(frozen=True)
class LinearScorer:
    """Weights over hashed features; a positive sum means bad."""

    weights: np.ndarray
    bias: float

    def probability(self, indices: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.weights[indices].sum() + self.bias, -50, 50))))


def fit_scorer(rows: Sequence[np.ndarray], labels: Sequence[float], steps: int = 200, penalty: float = 1e-3) -> LinearScorer:
    """Logistic regression on soft labels by AdaGrad over all rows; without rows every score is one half.

    The penalty on absolute weights leaves features at zero that only a few documents have, so that
    the scorer learns what bad documents share instead of remembering each by its rare words.
    """
    weights, bias = np.zeros(1 << HASH_BITS), 0.0
    if not len(rows):
        return LinearScorer(weights, bias)
    columns = np.concatenate(rows)
    sizes = np.array([len(row) for row in rows])
    owner = np.repeat(np.arange(len(rows)), sizes)
    target = np.asarray(labels, float)
    squares, bias_square = np.full(len(weights), 1e-8), 1e-8
    for _ in range(steps):
        margin = np.bincount(owner, weights[columns], len(rows)) + bias
        error = (1 / (1 + np.exp(-np.clip(margin, -50, 50))) - target) / len(rows)
        slope = np.bincount(columns, error[owner], len(weights))
        squares += slope**2
        bias_square += error.sum() ** 2
        rate = 0.1 / np.sqrt(squares)
        weights -= rate * slope
        weights = np.sign(weights) * np.maximum(np.abs(weights) - rate * penalty, 0)
        bias -= 0.1 * error.sum() / np.sqrt(bias_square)
    return LinearScorer(weights, float(bias))


def _training_rows(
    docs: DataFrame, labellers: Mapping[str, Sequence[Labeller]], patterns: Mapping[str, Mapping[str, int]],
    estimates: Mapping[str, Mapping[str, float]], rows: int, candidates: int, text_col: str,
) -> list[Row]:
    """Distinct feature lists, with the estimated label in each aspect that the document was drawn for.

    About ``candidates`` documents are judged, drawn by a hash of the text; of those, about half of
    ``rows`` are kept from the bad and from the good ones of each aspect, or all where there are fewer.
    """
    judged = min(1.0, candidates / max(1, sum(next(iter(patterns.values())).values())))
    shares = {}
    for name, counts in patterns.items():
        for bad in (False, True):
            size = judged * sum(count for pattern, count in counts.items() if (estimates[name][pattern] > 0.5) == bad)
            shares[name, bad] = min(1.0, rows / 2 / max(size, 1))

    def setup() -> Callable[[str | None], tuple]:
        features = _features()

        def draw(text: str | None) -> tuple:
            facts = TextFacts(text)
            place = xxhash.xxh32_intdigest(facts.encoded, seed=1) / 2**32
            labels = [estimates[name]["".join(str(labeller(facts)) for labeller in group)] for name, group in labellers.items()]
            drawn = [label if place < shares[name, label > 0.5] else None for name, label in zip(labellers, labels)]
            return (features.of(text) if any(label is not None for label in drawn) else None, *drawn)

        return draw

    schema = ", ".join(["features array<int>", *(f"{name} double" for name in labellers)])
    chosen = docs.filter(F.pmod(F.xxhash64(text_col), F.lit(1_000_003)) < judged * 1_000_003)
    return chosen.select(per_text(setup, schema)(chosen[text_col]).alias("d")).select("d.*").filter("features is not null").distinct().collect()


def train_scorers(
    docs: DataFrame,
    labellers: Mapping[str, Sequence[Labeller]],
    rows: int = TRAINING_DOCUMENTS,
    candidates: int = CANDIDATE_DOCUMENTS,
    text_col: str = "text",
) -> dict[str, LinearScorer]:
    """One scorer per aspect, fitted on about ``rows`` documents with labels estimated from all of them.

    Bad documents are rare, so as many of them as of good ones are drawn where there are enough.
    """
    patterns = vote_patterns(docs, labellers, text_col)
    estimates = {name: estimate_labels(counts) for name, counts in patterns.items()}
    drawn = _training_rows(docs, labellers, patterns, estimates, rows, candidates, text_col)
    scorers = {}
    for name in labellers:
        used = [row for row in drawn if row[name] is not None]
        scorers[name] = fit_scorer([np.array(row.features, np.int64) for row in used], [row[name] for row in used])
    return scorers


@lru_cache(maxsize=1)
def _features() -> Features:
    return Features()


def classify(scorers: Mapping[str, LinearScorer]) -> Callable[[Column], Column]:
    """A function from a text column to a struct with the probability of being bad in each aspect.

    A null text is scored as an empty one.
    """
    shared = {name: (scorer.weights.astype(np.float32), scorer.bias) for name, scorer in scorers.items()}

    def setup() -> Callable[[str | None], tuple]:
        features = _features()
        local = [LinearScorer(weights, bias) for weights, bias in shared.values()]

        def score(text: str | None) -> tuple:
            indices = features.of(text)
            return tuple(scorer.probability(indices) for scorer in local)

        return score

    return per_text(setup, ", ".join(f"{name} double" for name in scorers))
