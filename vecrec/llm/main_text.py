"""Extracting the main text of web pages.

A page becomes a flat list of text blocks.  A decision tree, trained on a few
labelled pages, judges each block by its words and links, those of its
neighbours, and the kind of element that holds it.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements whose text is never shown as text of the page.
HIDDEN = ("script", "style", "noscript", "template", "textarea", "title", "svg", "iframe", "select")
#: Elements that stay within a line of text; every other tag ends a block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark q s samp small span "
    "strike strong sub sup time tt u var wbr".split()
)
#: Elements, or words in class, id or role, around text that is no main text.
ASIDE_TAGS = frozenset("nav header footer aside form menu dialog button".split())
ASIDE_WORDS = re.compile(
    r"(?<![a-z])(?<!no[-_])(?<!has[-_])(?<!with[-_])(?<!without[-_])(ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|foot(er)?|head(er)?|masthead|menu|modal"
    r"|nav\w*|newsletter|notices?|popup|promo\w*|related|repl(y|ies)|share|sharing|side-?bar|social|sponsor\w*|subscribe)(?![a-z])",
    re.IGNORECASE,
)
#: Of these, the ones whose elements may hold articles of their own: comments, and hints at other pages.
OTHERS_TAGS = ASIDE_TAGS - {"form"}
OTHERS_WORDS = re.compile(r"(?<![a-z])(ads?|advert\w*|comments?|disqus|promo\w*|related|repl(y|ies)|sponsor\w*)(?![a-z])", re.IGNORECASE)
#: The same for elements around main text.
MAIN_TAGS = frozenset(("article", "main"))
MAIN_WORDS = re.compile(r"(?<![a-z])(article|content|entry|main|post|story)(?![a-z])", re.IGNORECASE)
#: Elements whose end also ends what was left open inside them; others can't close these.
HOLDERS = ASIDE_TAGS | MAIN_TAGS | {"div", "section", "body", "html", "table", "ul", "ol"}

#: Attributes of a tag. One that is not closed ends before the next tag.
_ATTRIBUTES = r"""(?:[^<>"']+|"[^"]*"|'[^']*'|["'])*+"""
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)"
    rf"|<(?P<hidden>{'|'.join(HIDDEN)})\b(?:/>|{_ATTRIBUTES}(?:(?<=[\s\"']/)>|>.*?(?:</(?P=hidden)\s*>|\Z)))"
    rf"|<(?P<end>/?)(?P<tag>[a-z][^\s/<>]*)(?P<rest>{_ATTRIBUTES})(?:>|(?=<)|\Z)|<[!?/][^<>]*>",
    re.IGNORECASE | re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)


@dataclass
class Block:
    text: str
    words: int
    links: float
    main: int
    #: 0: none, 1: side matter, 2: side matter that may hold articles of its own.
    aside: int
    label: bool
    #: Numbers of the elements around it whose names alone speak of main text, and of side matter.
    named_main: tuple[int, ...] = ()
    named_aside: tuple[int, ...] = ()


def blocks(page: str | None) -> list[Block]:
    """The text blocks of a page in order, with white space made single and character references decoded.

    A wrapper marked as side matter may hold the whole page, so an ``article``
    or ``main`` inside it is none.  Only after the first such element are
    articles among comments, related pages and the like taken for what they are.
    Names are only hints, which :func:`weighed` checks against the words that
    the elements hold.
    """
    found, parts, link_parts = [], [], []
    stack: list[tuple] = [("", 0, 0, False, (), ())]
    link, at, page, begun = 0, 0, page or "", False

    def close() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        if text:
            words, linked = len(text.split()), len(html.unescape("".join(link_parts)).split())
            found.append(Block(text, words, min(1.0, linked / words), *stack[-1][1:]))
        parts.clear()
        link_parts.clear()

    def add(text: str) -> None:
        parts.append(text)
        if link:
            link_parts.append(text)

    for m in _TOKEN.finditer(page):
        add(page[at : m.start()])
        at, tag = m.end(), (m["tag"] or "").lower()
        if not tag:
            continue
        if tag in INLINE:
            if tag == "a":
                link = 0 if m["end"] else 1
                link_parts.append(" ")
            if tag == "br":
                add(" ")
            continue
        close()
        if m["end"]:
            for k in range(len(stack) - 1, 0, -1):
                if stack[k][0] == tag:
                    del stack[k:]
                    break
                if stack[k][0] in HOLDERS and tag not in HOLDERS:
                    break
        elif tag in HOLDERS:
            _, main, aside, label, named_main, named_aside = stack[-1]
            names = " ".join(_NAMES.findall(m["rest"]))
            if tag in MAIN_TAGS:
                if aside < 2 or not begun or tag == "main":
                    aside, named_aside = 0, ()
                begun, main = True, main + 1
            elif tag not in ("body", "html") and MAIN_WORDS.search(names):
                named_main += (at,)
            if tag in ASIDE_TAGS or tag not in ("body", "html") and OTHERS_WORDS.search(names):
                aside = max(aside, 2 if tag in OTHERS_TAGS or OTHERS_WORDS.search(names) else 1)
            elif tag not in ("body", "html") and ASIDE_WORDS.search(names):
                named_aside += (at,)
            label = "data-main" in m["rest"] or label and "data-side" not in m["rest"]
            stack.append((tag, main, aside, label, named_main, named_aside))
        link = 0
    add(page[at:])
    close()
    return weighed(found)


def weighed(found: list[Block]) -> list[Block]:
    """The blocks with ``main`` and ``aside`` settled by the names of elements too, where their size allows.

    An element with most of the unlinked words of a page is no side matter,
    whatever its name, and names for main text that leave most of these words
    out tell nothing.
    """
    free = [0.0 if b.aside else b.words * (1 - b.links) for b in found]
    held: dict[int, float] = {}
    for b, words in zip(found, free, strict=True):
        for element in b.named_aside:
            held[element] = held.get(element, 0.0) + words
    for b in found:
        if any(2 * held[element] <= sum(free) for element in b.named_aside):
            b.aside = max(b.aside, 1)
    open_words = [(b, words) for b, words in zip(found, free, strict=True) if not b.aside]
    named = sum(words for b, words in open_words if b.named_main)
    if 3 * named > sum(words for _, words in open_words):
        for b in found:
            b.main += len(b.named_main)
    return found


def features(found: list[Block]) -> np.ndarray:
    """For each block: its words and link density, those of both neighbours, and what holds it.

    The last two say whether an element for main text holds the block (0.5 if
    the page has none at all), and whether one for side matters does.
    """
    unknown = 0.0 if any(b.main and not b.aside for b in found) else 0.5
    own = np.array([[b.words, b.links] for b in found], float).reshape(-1, 2)
    edge = np.zeros((1, 2))
    held = np.array([[1.0 if b.main else unknown, b.aside > 0] for b in found], float).reshape(-1, 2)
    return np.hstack([own, np.vstack([edge, own])[:-1], np.vstack([own, edge])[1:], held])


class DecisionTree:
    """A classification tree: each split lowers the Gini impurity most; ties go to the first feature."""

    def __init__(self, x: np.ndarray, y: np.ndarray, depth: int = 5):
        self.value, self.split = float(y.mean()) if len(y) else 0.0, None
        if depth == 0 or self.value in (0.0, 1.0):
            return
        best = self.value * (1 - self.value) * len(y) - 1e-9
        for k in reversed(range(x.shape[1])):
            levels = np.unique(x[:, k])
            for cut in (levels[1:] + levels[:-1]) / 2:
                left = x[:, k] < cut
                cost = sum(p.mean() * (1 - p.mean()) * len(p) for p in (y[left], y[~left]))
                if cost < best - 1e-12:
                    best, self.split = cost, (k, cut)
        if self.split:
            left = x[:, self.split[0]] < self.split[1]
            self.low, self.high = (DecisionTree(x[s], y[s], depth - 1) for s in (left, ~left))

    def predict(self, x: np.ndarray) -> np.ndarray:
        if not self.split:
            return np.full(len(x), self.value >= 0.5)
        left = x[:, self.split[0]] < self.split[1]
        return np.where(left, self.low.predict(x), self.high.predict(x))


def labelled_pages() -> str:
    """The labelled pages that come with the package."""
    return resources.files(__package__).joinpath("labelled_pages.html").read_text("utf-8")


def train_block_tree(pages: str) -> DecisionTree:
    """Train on HTML pages whose main text lies in elements marked ``data-main``, apart from parts marked ``data-side``."""
    found = [blocks(p) for p in re.split(r"(?<=</html>)", pages)]
    return DecisionTree(np.vstack([features(f) for f in found]), np.array([b.label for f in found for b in f], float))


def extract_main_text(pages: DataFrame, tree: DecisionTree) -> DataFrame:
    """Add ``text``: the main text of ``html``, one line for each block, '' if there is none or html is null.

    All other columns stay as they are; an existing ``text`` is replaced.
    """
    pages = pages.drop("text")

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for page in batch.column("html").to_pylist():
                found = blocks(page)
                keep = tree.predict(features(found)) if found else []
                texts.append("\n".join(b.text for b, k in zip(found, keep, strict=True) if k))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, "text"])

    return pages.mapInArrow(extract, pages.withColumn("text", F.lit("")).schema)
