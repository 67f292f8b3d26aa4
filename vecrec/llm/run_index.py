"""Removing long byte strings that occurred earlier, found through run-length compressed suffix indexes.

The text is dealt out by content, so that equal strings meet in one task.  Each
task builds the Burrows-Wheeler transform of its pieces and keeps only the ends
of its runs; from them it streams, for every place, the longest match elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecrec.llm import hashing
from vecrec.llm.storage import shuffle_partitions, stored

#: Bytes of the strings that decide where a window goes; common phrases should be shorter.
ANCHOR = 32
#: Text bytes that a task hashes at once, and bytes of the pieces that it indexes.
CHUNK, BUCKET = 1 << 21, 1 << 20
#: Bytes of the longest piece.
PIECE = 255
#: Share and least count of sampled anchors from which on one counts as frequent, and the most that are sampled.
SHARE, FREQUENT, SAMPLED = 512, 32, 1 << 26
#: Bits of a hash that say whether an anchor is frequent.
FLAG_BITS = 24

RANGE = "key long, doc long, mark long, at long, n int, again boolean"


def _chunks(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[tuple[pa.RecordBatch, list[tuple[int, int, bytes]]]]:
    """Parts of texts, ``(row, start, bytes)``, in lists of bounded size; parts of one text share all windows between them."""
    for batch in batches:
        held, size = [], 0
        for row, text in enumerate(batch["text"]):
            data = text.as_py() or b""
            for start in range(0, len(data) - length + 1, CHUNK):
                held.append((row, start, data[start : start + CHUNK + length - 1]))
                size += len(held[-1][2])
                if size >= CHUNK:
                    yield batch, held
                    held, size = [], 0
        if held:
            yield batch, held


def _anchors(data: np.ndarray) -> np.ndarray:
    return hashing.windows(data.astype(np.uint64), ANCHOR)


def _frequent_anchors(docs: DataFrame, size: int, length: int) -> np.ndarray:
    """A flag for each leading part of a hash: whether anchors with it are frequent in a sample of all texts."""
    share = max(SHARE, size // SAMPLED)

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(0)
        for _, parts in _chunks(batches, length):
            data = np.frombuffer(b"".join(p[2] for p in parts), np.uint8)
            at = rng.integers(0, len(data) - ANCHOR + 1, len(data) // share + 1)
            found = _anchors(data[at[:, None] + np.arange(ANCHOR)].ravel())[::ANCHOR]
            yield pa.record_batch({"flag": (found >> np.uint64(64 - FLAG_BITS)).astype(np.int32)})

    counts = docs.select("text").mapInArrow(sample, "flag int").groupBy("flag").count()
    flags = np.zeros(1 << FLAG_BITS, bool)
    flags[[r.flag for r in counts.where(F.col("count") >= FREQUENT).select("flag").toLocalIterator()]] = True
    return np.packbits(flags)


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` consecutive values."""
    out, done = values, 1
    while done < width:
        step = min(done, width - done)
        out, done = np.minimum(out[:-step], out[step:]), done + step
    return out


def window_ranges(parts: list[bytes], length: int, frequent: np.ndarray) -> tuple[np.ndarray, ...]:
    """Deal the windows of some texts out by content: ``key, at, n, again`` of runs of windows with equal keys.

    A window's key is the smallest hash of the anchors in it, so equal windows
    have equal keys wherever they are.  Frequent anchors come last: only
    windows that lie wholly in a frequent passage, and so are equal, have them.
    ``again`` tells whether the anchor recurs within the run, as it must where
    a run holds equal windows.
    """
    data = np.frombuffer(b"".join(parts), np.uint8)
    hashes = _anchors(data)
    flag = hashes >> np.uint64(64 - FLAG_BITS)
    late = (frequent[flag >> np.uint64(3)] >> (np.uint8(7) - (flag & np.uint64(7)).astype(np.uint8))) & np.uint8(1)
    order = (hashes >> np.uint64(1)) | (late.astype(np.uint64) << np.uint64(63))
    keys = _smallest(order, length - ANCHOR + 1)
    entered = np.cumsum(order[length - ANCHOR :] == keys)
    sizes = np.fromiter(map(len, parts), np.int64, len(parts))
    ends = np.cumsum(sizes)
    cuts = np.concatenate([ends - sizes, np.maximum(ends - length + 1, ends - sizes)])
    starts = np.union1d(np.flatnonzero(keys[1:] != keys[:-1]) + 1, cuts[cuts < len(keys)])
    n = np.diff(np.append(starts, len(keys)))
    inside = starts + length <= ends[np.searchsorted(ends, starts, "right")]
    starts, n = starts[inside], n[inside]
    most = PIECE - length + 1
    pieces = -(-n // most)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    at = np.repeat(starts, pieces) + nth * most
    n = np.minimum(np.repeat(n, pieces) - nth * most, most)
    return keys[at], at, n, entered[at + n - 1] > entered[at]


def _recurring(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows in order of their key, those whose key or anchor recurs; holds back one row at a time."""
    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch["key"].to_numpy()
        keep = batch["again"].to_numpy(zero_copy_only=False) | (keys < 0)
        same = keys[1:] == keys[:-1]
        keep[1:] |= same
        keep[:-1] |= same
        if held is not None:
            again = held["key"][0] == batch["key"][0]
            keep[0] |= again
            yield held.filter(pa.array([again or last]))
        yield batch.slice(0, len(keys) - 1).filter(pa.array(keep[:-1]))
        held, last = batch.slice(len(keys) - 1), bool(keep[-1])
    if held is not None:
        yield held.filter(pa.array([last]))


class RunIndex:
    """Run-length compressed Burrows-Wheeler transform of some pieces of text, as samples at the ends of its runs.

    ``places`` are the places in the text whose suffix starts a run, in order;
    ``sources`` and ``lengths`` tell which suffix precedes each of them in
    lexicographic order and how many bytes both share.  Within a run the
    preceding suffixes move along with the text, so the samples determine
    both for all other places.
    """

    def __init__(self, pieces: list[bytes]):
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        n = int(sizes.sum())
        self.size, here = n, np.arange(n)
        ends = np.repeat(np.cumsum(sizes), sizes)
        # Each piece ends in zeros, and all its bytes are one higher. 0xFF is no byte of UTF-8.
        padded = np.frombuffer(bytes(8).join([*pieces, b""]), np.uint8)
        real = here + 8 * np.repeat(np.arange(len(pieces)), sizes)
        shifted = np.zeros(len(padded) + 8, np.uint64)
        shifted[real] = padded[real].astype(np.uint64) + np.uint64(1)
        first = np.zeros(n, np.uint64)
        for k in range(8):
            first = (first << np.uint64(8)) | shifted[real + k]
        alike = np.append(np.ones(n, np.int64), 0)  # the last one stands for the end of a piece
        width, ranks, tied = 8, [self._refined(alike, here, first)], here
        while True:
            tied = tied[np.bincount(ranks[-1])[ranks[-1][tied]] > 1]
            if width >= sizes.max(initial=0) or not len(tied):
                break
            after = np.where(tied + width < ends[tied], tied + width, n)
            ranks.append(self._refined(ranks[-1], tied, ranks[-1][tied] * np.int64(n + 1) + ranks[-1][after]))
            width *= 2
        # Equal suffixes stand in order of their place.
        order = np.empty(n, np.int64)
        order[self._refined(ranks[-1], tied, ranks[-1][tied] * np.int64(n + 1) + tied)[:n] - 1] = here

        starts = np.zeros(n + 1, bool)
        starts[np.cumsum(sizes) - sizes] = True
        before = np.where(starts[order], -1, shifted[real[order - 1]].astype(np.int64))
        heads = np.flatnonzero((before[1:] != before[:-1]) | (before[1:] < 0)) + 1
        places = np.concatenate([order[:1], order[heads]])
        sources = np.concatenate([order[:1], order[heads - 1]])
        lengths = self._shared(places, sources, ends, ranks, first)
        lengths[:1] = 0  # nothing precedes the first suffix
        by_place = np.argsort(places)
        self.places, self.sources, self.lengths = places[by_place], sources[by_place], lengths[by_place]

    @staticmethod
    def _refined(ranks: np.ndarray, tied: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """Ranks in which ``tied`` places, so far sharing theirs with others, are told apart by ``keys``.

        A rank is one more than the number of suffixes that come before, so
        places whose rank is theirs alone keep it.
        """
        order = np.argsort(keys)
        keys, places = keys[order], tied[order]
        before, nth, out = ranks[places], np.arange(len(places)), ranks.copy()
        differs, moves = np.ones((2, len(places)), bool)
        differs[1:], moves[1:] = keys[1:] != keys[:-1], before[1:] != before[:-1]
        starts, group = (np.maximum.accumulate(np.where(new, nth, 0)) for new in (differs, moves))
        out[places] = before + starts - group
        return out

    @staticmethod
    def _shared(a: np.ndarray, b: np.ndarray, ends: np.ndarray, ranks: list[np.ndarray], first: np.ndarray) -> np.ndarray:
        """Bytes that the suffixes at ``a`` and ``b`` share before either ends."""
        n, out = len(ends), np.zeros(len(a), np.int64)
        room = np.minimum(ends[a] - a, ends[b] - b)
        for level in range(len(ranks) - 1, -1, -1):
            fits = out + (8 << level) <= room
            same = fits & (ranks[level][np.where(fits, a + out, n)] == ranks[level][np.where(fits, b + out, n)])
            out += same * np.int64(8 << level)
        left = np.flatnonzero(out < room)
        differ = first[(a + out)[left]] ^ first[(b + out)[left]]
        for k in range(7):
            same = (differ >> np.uint64(56 - 8 * k)) == 0
            out[left] += same
        return np.minimum(out, room)

    def matches(self) -> tuple[np.ndarray, np.ndarray]:
        """For each place in the text: the length of its match with the preceding suffix, and where that one is."""
        here = np.arange(self.size)
        nearest = np.searchsorted(self.places, here, "right") - 1
        step = here - self.places[nearest]
        return self.lengths[nearest] - step, self.sources[nearest] + step


def first_windows(pieces: list[bytes], length: int) -> np.ndarray:
    """Whether each place starts a window of ``length`` bytes within its piece that starts nowhere earlier."""
    matched, source = RunIndex(pieces).matches()
    here = np.arange(len(matched))
    root = np.where(matched >= length, source, here)
    while True:  # equal windows follow each other in lexicographic order; lead all to the first of them
        further = root[root]
        if np.array_equal(further, root):
            break
        root = further
    sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
    inside = np.flatnonzero(here + length <= np.repeat(np.cumsum(sizes), sizes))
    earliest = np.full(len(here), -1)
    earliest[root[inside][::-1]] = inside[::-1]
    out = np.zeros(len(here), bool)
    out[inside] = earliest[root[inside]] == inside
    return out


def drop_repeated_bytes(docs: DataFrame, length: int = 100) -> DataFrame:
    """Remove every byte covered by a string of ``length`` bytes that starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or before it in the
    same document.  Texts count as UTF-8 bytes, matches stay within a document,
    and strings are judged on the input, not on what is left.  Returns
    ``doc_id, content, n_bytes, n_removed, n_spans``, one row per input row:
    ``content`` (binary) has the bytes that stay, ``n_spans`` counts the gaps.
    A null text is an empty one.  A null ``doc_id`` counts as the smallest.
    Rows equal in ``doc_id`` and text are one document and get the same result;
    rows equal in ``doc_id`` only are ordered by a hash of their text.  Extra
    columns are ignored.

    1. Every window goes to a key that depends on its content alone; runs of
       windows with one key stay together.  Runs that are alone with
       their key hold no repeat, and their text is left where it is.
    2. Of equal pieces in a batch of documents, only the earliest goes on, so a
       passage that a third of all documents share is one piece per batch.
    3. Pieces are gathered by key into groups of bounded size.  The index of
       those that share a key tells which windows start nowhere earlier.
    4. In each document, the other windows of repeated keys are removed.
    """
    if not ANCHOR <= length <= PIECE:
        raise ValueError(f"length must be from {ANCHOR} to {PIECE}")
    spark = docs.sparkSession
    docs = docs.select(
        "doc_id",
        F.coalesce("doc_id", F.lit(-(1 << 63))).cast("long").alias("doc"),
        F.xxhash64("text").alias("mark"),
        F.coalesce("text", F.lit("")).cast("binary").alias("text"),
    )
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    frequent = spark.sparkContext.broadcast(_frequent_anchors(docs, size, length))

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, parts in _chunks(batches, length):
            keys, at, n, again = window_ranges([p[2] for p in parts], length, frequent.value)
            ends = np.cumsum([len(p[2]) for p in parts])
            part = np.searchsorted(ends, at, "right")
            rows, starts = np.array([p[0] for p in parts])[part], np.array([p[1] for p in parts])[part]
            at = at - np.concatenate([[0], ends])[part] + starts
            doc, mark = (batch[c].to_numpy()[rows] for c in ("doc", "mark"))
            columns = {"key": keys.view(np.int64), "doc": doc, "mark": mark, "at": at, "n": n.astype(np.int32)}
            yield pa.record_batch(columns | {"again": again})

    # Frequent anchors recur for certain, so they need not meet, and are spread over all partitions.
    salt = F.when(F.col("key") < 0, F.xxhash64("doc", "at")).otherwise(0)
    found = docs.select("doc", "mark", "text").mapInArrow(ranges, RANGE)
    found = found.repartition("key", salt).sortWithinPartitions("key").mapInArrow(_recurring, RANGE)
    found = stored(found, "repeated-ranges")
    buckets = found.agg(F.sum(F.col("n") + length)).first()[0] or 0
    buckets = max(shuffle_partitions(spark), buckets // BUCKET)

    def cut_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first: dict[tuple[int, bool, bytes], tuple[int, int, int]] = {}
            for doc, mark, text, wanted in zip(*(batch[c] for c in ("doc", "mark", "text", "ranges")), strict=True):
                doc, mark, data = doc.as_py(), mark.as_py(), text.as_py()
                for r in wanted.as_py():
                    piece = (r["key"], r["again"], data[r["at"] : r["at"] + r["n"] + length - 1])
                    place = (doc, mark, r["at"])
                    first[piece] = min(first.get(piece, place), place)
            columns = [*zip(*first, strict=True), *zip(*first.values(), strict=True)] if first else [[]] * 6
            kinds = (pa.int64(), pa.bool_(), pa.binary(), pa.int64(), pa.int64(), pa.int64())
            columns = [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)]
            yield pa.record_batch(columns, ["key", "again", "piece", "doc", "mark", "at"])

    per_doc = found.groupBy("doc", "mark").agg(F.collect_set(F.struct("key", "at", "n", "again")).alias("ranges"))
    # Takes all columns of the documents, so that both joins can use one shuffle of them.
    pieces = docs.join(per_doc, ["doc", "mark"]).mapInArrow(
        cut_out, "key long, again boolean, piece binary, doc long, mark long, at long"
    )

    def kept(table: pa.Table) -> pa.Table:
        table = table.sort_by([("doc", "ascending"), ("mark", "ascending"), ("at", "ascending")])
        places: dict[bytes, int] = {}
        for i, piece in enumerate(table["piece"].to_pylist()):
            places.setdefault(piece, i)
        table = table.take(pa.array(places.values(), pa.int64()))
        # A piece that is alone with its anchor, which it holds once, repeats nothing.
        _, group, counts = np.unique(table["key"].to_numpy(), return_inverse=True, return_counts=True)
        alone = (counts[group] == 1) & ~table["again"].to_numpy()
        single, table = table.filter(pa.array(alone)), table.filter(pa.array(~alone))
        texts = table["piece"].to_pylist()
        first = np.concatenate([[False], first_windows(texts, length), [False]])
        edges = np.flatnonzero(first[1:] != first[:-1])
        starts, n = edges[::2], edges[1::2] - edges[::2]  # no window starts in the last bytes of a piece
        ends = np.cumsum([0, *map(len, texts)])
        owner = np.searchsorted(ends, starts, "right") - 1
        columns = {c: np.concatenate([single[c].to_numpy(), table[c].to_numpy()[owner]]) for c in ("doc", "mark", "at")}
        columns["at"][len(single) :] += starts - ends[owner]
        whole = np.array([len(p) - length + 1 for p in single["piece"].to_pylist()], np.int64)
        return pa.table(columns | {"n": np.concatenate([whole, n]).astype(np.int32)})

    firsts = pieces.groupBy(F.pmod("key", F.lit(buckets)).alias("bucket")).applyInArrow(kept, "doc long, mark long, at long, n int")
    marks = found.select("doc", "mark", "at", "n", F.lit(1).alias("sign")).union(firsts.withColumn("sign", F.lit(-1)))
    marks = marks.groupBy("doc", "mark").agg(F.collect_set(F.struct("at", "n", "sign")).alias("marks"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, counts = [], []
            for text, wanted in zip(batch["text"], batch["marks"], strict=True):
                data, spans = text.as_py(), []
                if wanted.is_valid:
                    spans = repeated_spans(pa.RecordBatch.from_struct_array(wanted.values), len(data), length)
                edges = [0, *(e for span in spans for e in span), len(data)]
                contents.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
                counts.append((len(data), len(data) - len(contents[-1]), len(spans)))
            n_bytes, n_removed, n_spans = (pa.array(c, pa.int64()) for c in zip(*counts, strict=True)) if counts else [[]] * 3
            yield pa.record_batch(
                [batch["doc_id"], pa.array(contents, pa.binary()), n_bytes, n_removed, n_spans],
                ["doc_id", "content", "n_bytes", "n_removed", "n_spans"],
            )

    return (
        docs.join(marks, ["doc", "mark"], "left")
        .mapInArrow(cut, "doc_id long, content binary, n_bytes long, n_removed long, n_spans long")
    )


def repeated_spans(marks: pa.RecordBatch, size: int, length: int) -> list[tuple[int, int]]:
    """The bytes covered by windows that lie in a repeated range (sign 1) and are not the first ones (sign -1)."""
    at, n, sign = (marks[c].to_numpy() for c in ("at", "n", "sign"))
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, at, sign)
    np.add.at(change, at + n, -sign)
    gone = np.concatenate([[False], np.cumsum(change) > 0])
    edges = np.flatnonzero(gone[1:] != gone[:-1])
    spans: list[tuple[int, int]] = []
    for start, end in zip(edges[::2].tolist(), (edges[1::2] + length - 1).tolist(), strict=True):
        if spans and start <= spans[-1][1]:
            spans[-1] = (spans[-1][0], end)
        else:
            spans.append((start, end))
    return spans
