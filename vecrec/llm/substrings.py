"""Removing passages that occurred earlier in the corpus.

A passage is a window of consecutive words.  Sketches of all windows say which
may repeat; only those are grouped exactly.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecrec.llm import hashing
from vecrec.llm.storage import shuffle_partitions

#: Rows of the count-min sketch.
DEPTH = 2
#: Cells that one merging task holds.
SHARD_CELLS = 1 << 25
#: Text bytes of the documents that one task handles together.
BLOCK_BYTES = 6 << 20


def _compressed(cells: np.ndarray) -> bytes:
    """Sorted cell numbers as gaps, their bytes by significance, compressed."""
    gaps = np.diff(cells, prepend=0).astype("<u4")
    return pa.compress(gaps.view(np.uint8).reshape(-1, 4).T.tobytes(), codec="zstd", asbytes=True)


def _expanded(data: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(data, 4 * n, codec="zstd", asbytes=True), np.uint8)
    return np.cumsum(np.ascontiguousarray(planes.reshape(4, n).T).view("<u4").ravel(), dtype=np.int64)


class _Block:
    """All windows of a group of documents, in order of document id and start."""

    def __init__(self, docs: pa.Table, length: int):
        order = pc.sort_indices(docs, [("doc_id", "ascending"), ("text", "ascending")], null_placement="at_start")
        docs = docs.take(order)
        self.ids = docs["doc_id"]
        self.words = [hashing.words(t) for t in docs["text"].to_pylist()]
        sizes = np.fromiter(map(len, self.words), np.int64, len(self.words))
        self.first = np.concatenate([[0], np.cumsum(sizes)])
        hashes = np.concatenate([hashing.word_hashes(w) for w in self.words] or [np.empty(0, np.uint64)])
        ends = np.repeat(self.first[1:], sizes)
        self.at = np.flatnonzero(np.arange(len(hashes)) + length <= ends)
        self.key, self.check = (hashing.windows(hashes, length, b)[self.at] for b in hashing.BASES)

    def cells(self, row: int, width_bits: int) -> np.ndarray:
        mixed = self.key if row == 0 else hashing.mix(self.key + np.uint64(row))
        return (mixed >> np.uint64(64 - width_bits)).astype(np.int64)

    def later(self) -> np.ndarray:
        """Whether each window's words start earlier within this group."""
        order = np.lexsort((self.check, self.key))
        same = (self.key[order][1:] == self.key[order][:-1]) & (self.check[order][1:] == self.check[order][:-1])
        out = np.zeros(len(order), bool)
        out[order[1:][same]] = True
        return out



def drop_repeated_passages(docs: DataFrame, length: int = 20) -> DataFrame:
    """Remove every word covered by a window of ``length`` words that starts earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id``, or before it in the
    same document.  Windows are judged on the input, not on what is left.
    Returns ``doc_id, text, n_words, n_removed``, one row per input row: text
    has the kept words joined by one space, '' for null or empty text.  Extra
    columns are ignored.  Rows that share a ``doc_id`` are ordered by their
    text; a null ``doc_id`` counts as the smallest.

    1. Documents are dealt into groups of bounded size.  Each group counts its
       windows in a sparse count-min sketch as wide as the corpus has bytes.
    2. The partition sketches are merged by cell range.  Each group learns
       which of its cells count two or more; no merged sketch goes to one place.
    3. Windows that count two or more in every sketch row may repeat.  The
       first of each group is compared exactly, by a 128-bit hash of its words,
       with those of the other groups, so a passage that a third of all
       documents share gives one row per group, not one per document.

    The sketch only overestimates, so no repeated window is lost.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(16, math.ceil(math.log2(size + 1)))
    span = min(SHARD_CELLS, 1 << bits)
    blocks = max(shuffle_partitions(spark), size // BLOCK_BYTES)
    dealt = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)).cast("int"))

    def sketch(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        block, rows = _Block(table, length), []
        for row in range(DEPTH):
            cells = np.sort(block.cells(row, bits))
            shards, starts = np.unique(cells // span, return_index=True)
            for shard, lo, hi in zip(shards.tolist(), starts, [*starts[1:], len(cells)], strict=True):
                rows.append((row, shard, key[0].as_py(), int(hi - lo), _compressed(cells[lo:hi] - shard * span)))
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        kinds = (pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.binary())
        return pa.table(
            [pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["row", "shard", "block", "n", "cells"]
        )

    def merge(parts: pa.Table) -> pa.Table:
        once, twice = np.zeros(span, bool), np.zeros(span, bool)
        packed = list(zip(parts["cells"].to_pylist(), parts["n"].to_pylist(), strict=True))
        for data, n in packed:
            cells = _expanded(data, n)
            twice[cells[once[cells]]] = True
            twice[cells[1:][cells[1:] == cells[:-1]]] = True
            once[cells] = True
        flags = [np.packbits(twice[_expanded(data, n)]).tobytes() for data, n in packed]
        return parts.select(["row", "shard", "block", "n"]).append_column("flags", pa.array(flags, pa.binary()))

    def suspects(table: pa.Table, answers: pa.Table) -> pa.Table:
        block = _Block(table, length)
        maybe = ~block.later()
        answers = answers.sort_by([("row", "ascending"), ("shard", "ascending")])
        for row in range(DEPTH):
            mine = [
                np.unpackbits(np.frombuffer(a["flags"], np.uint8), count=a["n"]).astype(bool)
                for a in answers.to_pylist()
                if a["row"] == row
            ]
            if mine:
                order = np.argsort(block.cells(row, bits), kind="stable")
                maybe[order] &= np.concatenate(mine)
        at = block.at[maybe]
        owner = np.searchsorted(block.first, at, "right") - 1
        return pa.table(
            {
                "key": block.key[maybe].view(np.int64),
                "check": block.check[maybe].view(np.int64),
                "doc_id": block.ids.take(pa.array(owner)),
                "at": at,
                "block": np.full(len(at), table["block"][0].as_py() if len(at) else 0, np.int32),
            }
        )

    def cut(table: pa.Table, repeats: pa.Table) -> pa.Table:
        block = _Block(table, length)
        starts = np.concatenate([block.at[block.later()], repeats["at"].to_numpy()])
        edges = np.zeros(block.first[-1] + 1, np.int64)
        np.add.at(edges, starts, 1)
        np.add.at(edges, starts + length, -1)
        gone = np.cumsum(edges) > 0
        texts, removed = [], []
        for words, lo in zip(block.words, block.first.tolist(), strict=False):
            mask = gone[lo : lo + len(words)]
            removed.append(int(mask.sum()))
            if removed[-1]:
                words = [words[i] for i in np.flatnonzero(~mask).tolist()]
            texts.append(b" ".join(words).decode("utf-8", "surrogatepass"))
        return pa.table(
            {
                "doc_id": block.ids,
                "text": pa.array(texts, pa.string()),
                "n_words": pa.array(np.diff(block.first), pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
            }
        )

    grouped = dealt.groupBy("block")
    sketches = grouped.applyInArrow(sketch, "row int, shard long, block int, n int, cells binary")
    answers = sketches.groupBy("row", "shard").applyInArrow(merge, "row int, shard long, block int, n int, flags binary")
    maybe = grouped.cogroup(answers.groupBy("block")).applyInArrow(
        suspects, "key long, check long, doc_id long, at long, block int"
    )
    rank = F.row_number().over(Window.partitionBy("key", "check").orderBy("doc_id", "at"))
    repeats = maybe.withColumn("rank", rank).where("rank > 1").select("block", "at")
    return grouped.cogroup(repeats.groupBy("block")).applyInArrow(
        cut, "doc_id long, text string, n_words long, n_removed long"
    )
