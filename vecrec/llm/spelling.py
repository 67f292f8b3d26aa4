"""Grouping spelling variants: words one edit apart, found through a reduced alphabet."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecrec.llm.storage import stored

#: A word: basic Latin letters and those of the Latin-1 block, the two signs between them included.
WORD = re.compile("[a-zÀ-ÿ]+")
#: Symbols that letters are reduced to.
SYMBOLS = 8
#: Distinct words that a task counts before it passes the counts on.
COUNTED = 1 << 18
#: Characters of a text that are split into words at once.
PIECE = 1 << 20
#: Hashes of reduced words that a task makes at once.
HASHES = 1 << 20
_BASE = 0x9E3779B97F4A7C15
_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def _words(text: str) -> Iterator[list[str]]:
    """Lists of the words of a text, cut between words."""
    text = text.encode("utf-8", "surrogatepass").translate(_LOWER).decode("utf-8", "surrogatepass")
    at = 0
    while at < len(text):
        run = WORD.match(text, min(at + PIECE, len(text)))
        end = run.end() if run else min(at + PIECE, len(text))
        yield WORD.findall(text, at, end)
        at = end


def word_counts(docs: DataFrame, least_length: int = 6, least_count: int = 5) -> DataFrame:
    """Count the words of all whole texts: ``word, n``.

    Words are longest runs of letters, with A-Z in lower case.  Those with
    fewer than ``least_length`` characters or ``least_count`` occurrences are
    left out.  Null texts have no words.  Words are counted within tasks before
    the shuffle, so a very frequent word adds one row per task.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def flushed() -> pa.RecordBatch:
            kept = [(w, n) for w, n in counts.items() if len(w) >= least_length]
            counts.clear()
            return pa.record_batch(
                {"word": pa.array([w for w, _ in kept], pa.string()), "n": pa.array([n for _, n in kept], pa.int64())}
            )

        for batch in batches:
            for text in batch["text"]:
                for words in _words(text.as_py() or ""):
                    counts.update(words)
                    if len(counts) > COUNTED:
                        yield flushed()
        yield flushed()

    counted = docs.select("text").mapInArrow(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def reduced_hashes(words: np.ndarray, neighbours: bool) -> np.ndarray:
    """Hashes of reduced words of one length, given as rows of code points.

    Letters become ``SYMBOLS`` symbols.  With ``neighbours``, each row holds the
    hashes of the reduced word itself and of every reduced word that lacks one
    of its symbols or has another one in its place.
    """
    symbols = words.astype(np.uint64) % np.uint64(SYMBOLS) + np.uint64(1)
    m, length = symbols.shape
    powers = np.full(length, _BASE, np.uint64)
    powers[-1] = 1
    powers = np.cumprod(powers[::-1], dtype=np.uint64)[::-1]  # the last symbol counts once
    terms = symbols * powers
    whole = terms.sum(axis=1, dtype=np.uint64)[:, None]
    if not neighbours:
        return whole
    tail = np.cumsum(terms[:, ::-1], axis=1, dtype=np.uint64)[:, ::-1]  # symbols from each place on
    after = np.concatenate([tail[:, 1:], np.zeros((m, 1), np.uint64)], axis=1)
    before = (whole - tail) * np.uint64(pow(_BASE, -1, 1 << 64))
    shifts = np.arange(1, SYMBOLS, dtype=np.uint64)
    others = (symbols[:, :, None] - np.uint64(1) + shifts) % np.uint64(SYMBOLS) + np.uint64(1)
    replaced = whole[:, :, None] + (others - symbols[:, :, None]) * powers[:, None]
    return np.concatenate([whole, before + after, replaced.reshape(m, -1)], axis=1)


def _hashed(words: DataFrame, neighbours: bool) -> DataFrame:
    """``source`` (hash of a reduced word) and ``reduced`` (hash of it or of a neighbour), both once per batch."""

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups: dict[int, list[str]] = {}
            for word in batch["word"].to_pylist():
                groups.setdefault(len(word), []).append(word)
            for length, group in groups.items():
                step = max(1, HASHES // (SYMBOLS * length + 1))
                for part in (group[lo : lo + step] for lo in range(0, len(group), step)):
                    points = np.frombuffer("".join(part).encode("utf-32-le"), np.uint32).reshape(len(part), length)
                    own = reduced_hashes(points, False)
                    if neighbours:
                        found = reduced_hashes(points[np.unique(own, return_index=True)[1]], True)
                        pairs = np.stack([np.repeat(found[:, 0], found.shape[1]), found.ravel()])
                        yield pa.record_batch({"source": pairs[0].view(np.int64), "reduced": pairs[1].view(np.int64)})
                    else:
                        yield pa.record_batch({"word": pa.array(part), "reduced": own[:, 0].view(np.int64)})

    return words.select("word").mapInArrow(hashed, "source long, reduced long" if neighbours else "word string, reduced long")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of distinct words one edit apart, each in both orders: ``word, near``.

    An edit inserts, deletes or replaces one character.  Reduced words of near
    words are equal or near too.  So the neighbourhoods of all reduced words
    are generated and joined with the reduced vocabulary, and the words behind
    each match are compared as they are.  A missing symbol need be tried on the
    longer word only; the shorter one finds the pair through it.

    Stored vocabularies are small in bytes but have many rows, so all joins
    here are merge joins: a broadcast would hold such a table in one process.
    """
    keyed = stored(_hashed(words, False), "reduced-words")
    reduced = keyed.select("reduced").distinct().hint("merge")
    hits = _hashed(words, True).join(reduced, "reduced").distinct()
    left = keyed.select(F.col("word").alias("a"), F.col("reduced").alias("source"))
    right = keyed.select(F.col("word").alias("b"), "reduced")
    pairs = hits.join(left.hint("merge"), "source").join(right.hint("merge"), "reduced")
    pairs = pairs.where((F.col("a") != F.col("b")) & (F.levenshtein("a", "b", 1) == 1)).select("a", "b")
    return pairs.union(pairs.select("b", "a")).distinct().toDF("word", "near")


def spelling_variants(words: DataFrame, factor: int = 5) -> DataFrame:
    """Trace rare words back to much more frequent ones that are spelt nearly alike.

    ``words`` has one row per word: ``word, n``.  A word's form is its most
    frequent near word (of equal ones the first in code-point order), if that
    is at least ``factor`` times as frequent; its root is where the forms lead.
    Returns ``word, form, root, n, n_near, form_n``: form and form_n are null
    for a word without form, whose root is the word itself.
    """
    if factor < 2:
        raise ValueError("factor must be 2 or more, or forms could lead in a circle")
    words = stored(words.select("word", "n"), "words")
    counts = words.toDF("near", "near_n")
    best = F.min(F.struct((-F.col("near_n")).alias("minus"), F.col("near").alias("form"))).alias("best")
    near = near_words(words).join(counts.hint("merge"), "near").groupBy("word").agg(F.count("*").alias("n_near"), best)
    joined = words.join(near.hint("merge"), "word", "left")
    form_n = -F.col("best.minus")
    fits = form_n >= factor * F.col("n")
    found = joined.select(
        "word",
        F.when(fits, F.col("best.form")).alias("form"),
        "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(fits, form_n).alias("form_n"),
    )
    found = stored(found, "word-forms")

    # Counts grow by the factor with each form, which bounds the length of a chain; each pass doubles the steps taken.
    least, most = words.agg(F.min("n"), F.max("n")).first()
    links = int(math.log(max(1, (most or 1) / max(1, least or 1)), factor)) + 1
    roots = found.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(links)) if links > 1 else 0):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(
            roots.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root")), "word-roots"
        )
    out = found.join(roots.hint("merge"), "word", "left")
    return out.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
