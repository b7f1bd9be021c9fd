"""Main-text extraction from web pages.

A page is flattened into text blocks.  Each block is described by its word count and link
density, those of its neighbours, and the kind of section it stands in.  A decision tree,
trained on a small table of labelled blocks, tells article text from the rest.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

from pyspark.sql import Column

from civicmart.llm.text import per_text

BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre section "
    "select summary table tbody td tfoot th thead title tr ul".split()
)
VOID_TAGS = frozenset("area base br col embed hr img input link meta param source track wbr".split())
SKIPPED_TAGS = frozenset("button canvas head iframe math noscript object script select style svg template textarea title".split())
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
ARTICLE_TAGS = frozenset(("article", "main"))
# Words in class, id and role values that name a section's purpose, unless they only say which sections a layout has.
_SECTIONS = (
    r"ads|advert\w*|breadcrumbs?|comments?|contentinfo|cookies?|disqus|footer|masthead|nav|navbar|navigation|newsletter|replies|sidebar|sponsor\w*"
)
# Words that also occur in the names of wrappers and of article categories: they count alone or with one of these partners.
_PARTS = r"ad|banner|consent|menu|modal|notices?|popup|promo\w*|recommend\w*|related|respond|share|sharing|social|subscribe|toolbar|widget"
_PARTNERS = r"area|bar|block|box|buttons?|content|icons?|items?|links?|list|panel|posts?|articles?|stories|section|top|bottom|site|main|left|right"
BOILERPLATE_NAMES = re.compile(
    rf"(?:.*[-_])?(?:{_SECTIONS})(?:[-_].*)?|(?:(?:{_PARTNERS}|{_PARTS})[-_])*(?:{_PARTS})(?:[-_](?:{_PARTNERS}|{_PARTS}|\d+))*", re.IGNORECASE
)
_PAGE_HEADER = re.compile(r"(?:(?:site|page|global|main|top)[-_])?header", re.IGNORECASE)
_LAYOUT = re.compile(r"(?:^|[-_])(?:has|with|no|without)[-_]|^(?:category|tag|type|format)-", re.IGNORECASE)
# A tag that is never closed ends where the next one begins.
_VALUES = r"((?:[^<>\"']|\"[^\"]*\"|'[^']*')*)(?:>|(?=<))"
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|$)|<(script|style|textarea|title|noscript|iframe|template)\b{_VALUES}.*?(?:</\1\s*>|$)"
    rf"|<(/?)([a-z][^\s/<>]*){_VALUES}|<[!?][^<>]*>?",
    re.IGNORECASE | re.DOTALL,
)
_FORM = re.compile(r"<(/?)form\b", re.IGNORECASE)
_PAGE_PARTS = re.compile(r"<(?:article|main|h1|nav|header|footer)\b", re.IGNORECASE)
_NAMED = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.IGNORECASE)
_ATTRIBUTE = re.compile(r"([^\s=\"'/>]+)(?:\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s>]+))?")
_NOT_DISPLAYED = re.compile(r"display\s*:\s*none", re.IGNORECASE)
LABELLED_BLOCKS = Path(__file__).with_name("labelled_blocks.csv")
FEATURES = (
    "words", "link_density", "previous_words", "previous_link_density", "next_words", "next_link_density",
    "in_article", "in_boilerplate", "heading",
)


def names_boilerplate(value: str) -> bool:
    """Whether a class, id or role value marks a section that is not part of an article."""
    return any(
        _PAGE_HEADER.fullmatch(name) or not _LAYOUT.search(name) and BOILERPLATE_NAMES.fullmatch(name)
        for name in value.split()
    )


def is_hidden(attributes: str) -> bool:
    """Whether a tag's attributes hide it; the word in a class or another value does not."""
    lower = attributes.lower()
    if "hidden" not in lower and "display" not in lower:
        return False
    values = {name: value.strip("\"' ") for name, value in _ATTRIBUTE.findall(lower)}
    return "hidden" in values or values.get("aria-hidden") == "true" or bool(_NOT_DISPLAYED.search(values.get("style", "")))


def wrapping_forms(page: str) -> set[int]:
    """Where forms begin that hold the page itself: parts of a page's layout, or more than half of its source."""
    places = [(found.start(), bool(found[1])) for found in _FORM.finditer(page)]
    ends = [*(place for place, _ in places[1:]), len(page)]
    return {
        place for (place, closing), end in zip(places, ends) if not closing and (2 * (end - place) > len(page) or _PAGE_PARTS.search(page, place, end))
    }


@dataclass
class Block:
    """A run of text between block-level tags."""

    text: str
    words: int
    link_density: float
    in_article: bool
    in_boilerplate: bool
    heading: bool


def blocks(page: str) -> Iterator[Block]:
    """The text blocks of a page in order.

    Unclosed tags are closed by the end of the tag around them; stray end tags are ignored.
    """
    open_tags: list[tuple[str, bool, bool, bool]] = []  # name, in an article, in boilerplate, skipped
    parts: list[str] = []
    linked: list[str] = []
    at = links = 0
    context = ("", False, False, False)
    wrappers = wrapping_forms(page)

    def flush() -> Iterator[Block]:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            count = len(text.split(" "))
            share = len(html.unescape(" ".join(linked)).split()) / count
            yield Block(text, count, min(1.0, share), context[1], context[2], context[0] in _HEADINGS)
        parts.clear()
        linked.clear()

    for token in _TOKEN.finditer(page):
        if token.start() > at and not context[3]:
            parts.append(page[at : token.start()])
            if links:
                linked.append(page[at : token.start()])
        at = token.end()
        tag = (token[4] or "").lower()
        if not tag:
            continue
        if tag in BLOCK_TAGS:
            yield from flush()
        elif tag == "br":
            parts.append(" ")
        if token[3]:
            if tag == "a":
                links = 0
            elif tag not in VOID_TAGS and any(tag == name for name, *_ in open_tags):
                while open_tags.pop()[0] != tag:
                    pass
        elif tag == "a":
            links = int("href" in token[5].lower())
        elif tag in BLOCK_TAGS or tag in SKIPPED_TAGS or is_hidden(token[5]):
            if tag in VOID_TAGS or token[5].endswith("/") and tag not in BLOCK_TAGS:
                continue
            if tag in ("p", "li") or tag in _HEADINGS:  # these end an open paragraph
                if open_tags and open_tags[-1][0] in ("p", tag):
                    open_tags.pop()
            above = open_tags[-1] if open_tags else ("", False, False, False)
            named = any(names_boilerplate(" ".join(values)) for values in _NAMED.findall(token[5]))
            article = above[1] or tag in ARTICLE_TAGS
            aside = tag in BOILERPLATE_TAGS and token.start() not in wrappers or tag == "header" and not above[1] or named
            hidden = tag in SKIPPED_TAGS or is_hidden(token[5])
            open_tags.append((tag, article, above[2] or aside and tag not in ("body", "html"), above[3] or hidden))
        context = open_tags[-1] if open_tags else ("", False, False, False)
    if not context[3]:
        parts.append(page[at:])
    yield from flush()


_HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))


def features(found: Sequence[Block]) -> list[tuple[float, ...]]:
    """The values of ``FEATURES`` for each block; a missing neighbour has no words and no links.

    On a page without an article element outside boilerplate, every block counts as inside one.
    """
    unmarked = not any(b.in_article and not b.in_boilerplate for b in found)
    sides = [(0, 0.0), *((b.words, b.link_density) for b in found), (0, 0.0)]
    return [
        (*sides[i + 1], *sides[i], *sides[i + 2], float(b.in_article or unmarked), float(b.in_boilerplate), float(b.heading))
        for i, b in enumerate(found)
    ]


@dataclass(frozen=True)
class Split:
    """Rows whose feature is at most the limit go to ``low``, the others to ``high``."""

    feature: int
    limit: float
    low: Split | bool
    high: Split | bool


def train_tree(rows: Sequence[Sequence[float]], labels: Sequence[bool], depth: int = 5) -> Split | bool:
    """A decision tree that splits by the least Gini impurity; ties go to the first feature and limit."""
    positive = sum(labels)
    if not depth or positive in (0, len(labels)):
        return 2 * positive >= len(labels)
    best = None
    for feature in range(len(rows[0])):
        values = sorted({row[feature] for row in rows})
        for low, high in zip(values, values[1:]):
            limit = (low + high) / 2
            sides = [[y for row, y in zip(rows, labels) if (row[feature] <= limit) == side] for side in (True, False)]
            impurity = sum(sum(side) * (len(side) - sum(side)) / len(side) for side in sides)
            if best is None or impurity < best[0] - 1e-12:
                best = impurity, feature, limit
    if best is None:
        return 2 * positive >= len(labels)
    _, feature, limit = best
    low = [i for i, row in enumerate(rows) if row[feature] <= limit]
    high = [i for i, row in enumerate(rows) if row[feature] > limit]
    low_tree, high_tree = (train_tree([rows[i] for i in part], [labels[i] for i in part], depth - 1) for part in (low, high))
    return Split(feature, limit, low_tree, high_tree)


def decide(tree: Split | bool, row: Sequence[float]) -> bool:
    """The tree's verdict on one block."""
    while isinstance(tree, Split):
        tree = tree.low if row[tree.feature] <= tree.limit else tree.high
    return tree


def read_labelled_blocks(path: Path = LABELLED_BLOCKS) -> tuple[list[tuple[float, ...]], list[bool]]:
    """The feature rows and labels of a table with the columns of ``FEATURES`` and ``content``."""
    header, *lines = path.read_text().splitlines()
    if tuple(header.split(",")) != (*FEATURES, "content"):
        raise ValueError(f"{path} does not have the columns {FEATURES} and content")
    rows = [tuple(map(float, line.split(","))) for line in lines]
    return [row[:-1] for row in rows], [row[-1] == 1 for row in rows]


def main_text(tree: Split | bool) -> Callable[[Column], Column]:
    """A function from a column of pages to ``struct<text, n_chars>``.

    Blocks the tree accepts are joined by an empty line.  A null page, or one without such a block, gives an
    empty text.
    """

    def extract(page: str | None) -> tuple:
        found = list(blocks(page or ""))
        text = "\n\n".join(block.text for block, row in zip(found, features(found)) if decide(tree, row))
        return text, len(text)

    return per_text(lambda: extract, "text string, n_chars long")
