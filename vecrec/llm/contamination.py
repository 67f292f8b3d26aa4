"""Finding benchmark items in training text.

The items form an inverted index with BM25 weights.  Every passage of the
corpus is a query against it; upper bounds per block of items rule out nearly
all of them, and what is retrieved is verified on the words themselves, over a
span as long as the item.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

K1, B = 1.2, 0.75
#: Items, or parts of long ones, in one index. A larger benchmark is searched index by index, so what a task holds is bounded.
INDEX_ITEMS = 100_000
#: Parts that share one upper bound per term.
BLOCK_PARTS = 4
#: Pairs of passage and block whose bounds are held at once, and those scored exactly at once.
CELLS, NEAR = 1 << 20, 1 << 12
#: Words in a passage, and text bytes that a task looks at together.
PASSAGE, SLICE_BYTES = 64, 2 << 20
#: Words in the runs whose overlap is verified.
RUN = 3
_PLAIN = bytes(c if chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))


def _words(text: str | None) -> list[bytes]:
    return (text or "").lower().encode("utf-8", "surrogatepass").translate(_PLAIN).split()


def _runs(words: list[bytes], size: int) -> set[tuple[bytes, ...]]:
    return {tuple(words[i : i + size]) for i in range(len(words) - size + 1)}


def split_item(text: str | None) -> tuple[list[bytes], list[bytes]]:
    """Words of the question and of the answer: the last line or else the last sentence.

    An item of one sentence is cut in the middle.  A part of fewer than
    ``RUN`` words takes some of the other's, so that a short answer is looked
    for where it follows its question.
    """
    text = (text or "").strip()
    words = _words(text)
    at = len(words) // 2
    for mark in ("\n", ". ", "? ", "! "):
        question, _, answer = text.rpartition(mark)
        if _words(question) and _words(answer):
            at = len(_words(question))
            break
    return words[: max(at, RUN)], words[min(at, max(0, len(words) - RUN)) :]


def _cut(words: list[bytes]) -> list[tuple[int, int]]:
    """Borders of equal parts, none longer than a passage."""
    parts = math.ceil(len(words) / PASSAGE)
    return [(len(words) * k // parts, len(words) * (k + 1) // parts) for k in range(parts)]


def _entries(starts: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of a table grouped by key: for each entry of the given ``keys``, the place of its key and its own."""
    counts = starts[keys + 1] - starts[keys]
    row = np.repeat(np.arange(len(keys)), counts)
    return row, np.arange(len(row)) + np.repeat(starts[keys] - np.cumsum(counts) + counts, counts)


class ItemIndex:
    """Inverted index of benchmark items, long ones cut into parts of passage length, with BM25 weights.

    A weight is the term's share of the part's score against itself, so one
    threshold holds for all parts.  Parts of like length form blocks, and a
    posting holds the largest weight of a term in a block.  The commonest terms
    of a block have no postings as long as their weights add up to less than
    half the threshold: a passage without any other term of the block is
    never looked at, and for the others they count in full in the upper bound.
    Blocks whose bound reaches the threshold are scored exactly, so nothing is lost.
    """

    def __init__(self, items: list[tuple[int, str | None]], threshold: float):
        self.items = [(i, t) for i, t in items if _words(t)]
        self.threshold, self.terms, self.sizes, found = threshold, {}, [], []
        for k, (_, text) in enumerate(self.items):
            words = _words(text)
            self.sizes.append(len(words))
            numbers = np.array([self.terms.setdefault(w, len(self.terms)) for w in words])
            found += [(k, lo, hi, numbers[lo:hi]) for lo, hi in _cut(words)]
        found.sort(key=lambda part: part[2] - part[1])
        #: Item, first and last border of each part.
        self.parts = [part[:3] for part in found]
        if not found:
            return
        width, lengths = len(self.terms), np.array([hi - lo for _, lo, hi in self.parts])
        keys = np.repeat(np.arange(len(found)), lengths) * width + np.concatenate([part[3] for part in found])
        keys, times = np.unique(keys, return_counts=True)
        part, self.term = np.divmod(keys, width)
        spread = np.bincount(self.term)
        rarity = np.log(1 + (len(found) - spread + 0.5) / (spread + 0.5))[self.term]
        score = rarity * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths / lengths.mean())[part])
        self.weight = score / np.bincount(part, score)[part]
        self.starts = np.searchsorted(part, np.arange(len(found) + 1))

        keys, at = np.unique(part // BLOCK_PARTS * width + self.term, return_inverse=True)
        most = np.zeros(len(keys))
        np.maximum.at(most, at, self.weight)
        block, term = np.divmod(keys, width)
        order = np.lexsort((-spread[term], block))
        block, term, most = block[order], term[order], most[order]
        sums = np.cumsum(most)
        common = sums - (sums - most)[np.searchsorted(block, block)] < threshold / 2
        self.common = np.bincount(block, most * common)
        order = np.flatnonzero(~common)[np.argsort(term[~common], kind="stable")]
        self.block, self.most = block[order], most[order]
        self.postings = np.searchsorted(term[order], np.arange(width + 1))

    def halves(self, item: int) -> tuple[set[tuple[bytes, ...]], ...]:
        """Word runs of the question and of the answer."""
        return tuple(_runs(half, min(RUN, len(half))) for half in split_item(self.items[item][1]))

    def search(self, texts: list[str | None]) -> Iterator[tuple[int, int, int, float]]:
        """Every (text, passage, part, score) whose score reaches the threshold."""
        docs = [_words(t) for t in texts]
        passages = np.cumsum([0, *(math.ceil(len(d) / PASSAGE) for d in docs)])
        width, get = len(self.terms), self.terms.get
        terms = np.fromiter((get(w, width) for d in docs for w in d), np.int64, sum(map(len, docs)))
        known = np.flatnonzero(terms < width)
        if not len(known):
            return
        sizes = np.array([len(d) for d in docs])
        doc = np.repeat(np.arange(len(docs)), sizes)[known]
        owner = passages[doc] + (known - (np.cumsum(sizes) - sizes)[doc]) // PASSAGE
        pairs = np.unique(owner * width + terms[known])
        owner, terms = np.divmod(pairs, width)
        blocks = len(self.common)
        step = max(1, CELLS // blocks)
        for first in range(0, int(passages[-1]), step):
            rows = slice(*np.searchsorted(owner, [first, first + step]))
            row, at = _entries(self.postings, terms[rows])
            height = min(step, int(passages[-1]) - first)
            bounds = np.bincount((owner[rows][row] - first) * blocks + self.block[at], self.most[at], height * blocks)
            near = np.argwhere(bounds.reshape(height, blocks) + self.common >= self.threshold - 1e-9)
            for lo in range(0, len(near), NEAR):
                passage, block = near[lo : lo + NEAR].T
                part = (block[:, None] * BLOCK_PARTS + np.arange(BLOCK_PARTS)).ravel()
                passage = np.repeat(passage + first, BLOCK_PARTS)[part < len(self.parts)]
                part = part[part < len(self.parts)]
                row, at = _entries(self.starts, part)
                wanted = passage[row] * width + self.term[at]
                held = pairs[np.minimum(np.searchsorted(pairs, wanted), len(pairs) - 1)] == wanted
                scores = np.bincount(row, self.weight[at] * held, len(part))
                for k in np.flatnonzero(scores >= self.threshold).tolist():
                    text = int(np.searchsorted(passages, passage[k], "right")) - 1
                    yield text, int(passage[k] - passages[text]), int(part[k]), float(scores[k])


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    ends = np.cumsum([len(t or "") for t in batch.column("text").to_pylist()])
    lo = 0
    while lo < batch.num_rows:
        hi = max(lo + 1, int(np.searchsorted(ends, (ends[lo - 1] if lo else 0) + SLICE_BYTES)))
        yield batch.slice(lo, hi - lo)
        lo = hi


def benchmark_leaks(
    docs: DataFrame, items: DataFrame, threshold: float = 0.35, least_overlap: float = 0.5
) -> DataFrame:
    """Return ``doc_id, item_id, score, question_overlap, answer_overlap`` for each item found in a document.

    Items longer than a passage are indexed in parts.  A passage retrieves every
    part for which its BM25 score reaches ``threshold`` of the part's score
    against itself: a part cut by a passage border still has half its words on
    one side.  Then the text around the passage, wide enough for the whole item,
    must hold ``least_overlap`` of the three-word runs of both the question and
    the answer; an item of one or two words must stand there as a whole.  Case and punctuation don't count.  An item found in several
    passages gives one row, with its best overlaps; the score of a long item is
    the mean over its parts.

    Documents and items without words match nothing.  Equal items and repeated
    documents each give their own rows.  ``docs`` needs ``doc_id`` and
    ``text``, ``items`` needs ``item_id`` and ``text``.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    schema = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double"

    def finder(index: ItemIndex):
        def find(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in (p for batch in batches for p in _slices(batch)):
                held, found, joined, at, text = part.column("text").to_pylist(), {}, {}, -1, []
                for doc, passage, piece, score in index.search(held):
                    if doc != at:
                        at, text = doc, _words(held[doc])
                    item, lo, hi = index.parts[piece]
                    before, after = max(PASSAGE, hi), max(PASSAGE, index.sizes[item] - lo)
                    words = text[max(0, passage * PASSAGE - before) : (passage + 1) * PASSAGE + after]
                    runs = _runs(words, min(RUN, index.sizes[item]))
                    question, answer = (len(p & runs) / len(p) for p in index.halves(item))
                    if min(question, answer) >= least_overlap:
                        if index.sizes[item] > PASSAGE:
                            scores = joined.setdefault((doc, item), {})
                            scores[lo] = max(scores.get(lo, 0.0), score)
                            score = sum(scores.values()) / math.ceil(index.sizes[item] / PASSAGE)
                        new = (question + answer, score, question, answer)
                        found[doc, item] = max(found.get((doc, item), new), new)
                ids = part.column("doc_id")
                rows = [(ids[d].as_py(), index.items[i][0], *found[d, i][1:]) for d, i in sorted(found)]
                columns = zip(*rows, strict=True) if rows else [[]] * 5
                kinds = (pa.int64(), pa.int64(), pa.float64(), pa.float64(), pa.float64())
                arrays = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, schema.replace(",", "").split()[::2])

        return find

    words = F.size(F.split(F.coalesce("text", F.lit("")), r"[^\p{L}\p{N}]+"))
    parts = items.agg(F.sum(F.ceil(words / PASSAGE))).first()[0] or 0
    indexes = max(1, math.ceil(parts / INDEX_ITEMS))
    results = []
    for k in range(indexes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(indexes)) == k).select("item_id", "text")
        results.append(texts.mapInArrow(finder(ItemIndex([tuple(r) for r in part.collect()], threshold)), schema))
    return reduce(DataFrame.union, results)
