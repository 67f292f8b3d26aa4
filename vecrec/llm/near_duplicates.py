"""Grouping documents with nearly the same text.

Circulant MinHash signatures find the candidates; every link is then confirmed
on the full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecrec.llm import hashing
from vecrec.llm.components import connected_components
from vecrec.llm.storage import shuffle_partitions, stored

#: Signature bands and coordinates in each: two sets with a Jaccard similarity of 0.8 share no band once in 300,000 times.
BANDS, ROWS = 32, 5
#: Documents of one family that a task compares with each other.
TILE = 128
#: Bits of the filter that keeps texts without candidates from being shuffled.
FILTER_BITS = 1 << 26
#: Documents of a large family that join each of its tiles, on average.
ANCHORS = 8


def shingles(text: str | None, length: int) -> np.ndarray:
    """Distinct shingle hashes in ascending order; a text of fewer words is one shingle, an empty one has none."""
    hashes = hashing.word_hashes(hashing.words(text, lower=True))
    return np.unique(hashing.windows(hashes, min(length, len(hashes)))) if len(hashes) else hashes


def _permuted(x: np.ndarray) -> np.ndarray:
    """A fixed permutation of the 32-bit numbers, in place."""
    for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
        x ^= x >> np.uint32(shift)
        x *= np.uint32(factor)
    x ^= x >> np.uint32(16)
    return x


def signature(shingle_hashes: np.ndarray, size: int) -> np.ndarray:
    """Circulant MinHash: one permutation scatters the elements, a second one,
    shifted by k places round the circle, gives coordinate k as its minimum."""
    scattered = _permuted((shingle_hashes >> np.uint64(32)).astype(np.uint32))
    shifts = np.arange(1, size + 1, dtype=np.uint32)[:, None]
    out = np.full(size, 0xFFFFFFFF, np.uint32)
    for lo in range(0, len(scattered), 2048):
        np.minimum(out, _permuted(scattered[None, lo : lo + 2048] - shifts).min(axis=1), out=out)
    return out


def _sketched(length: int, bands: int, rows: int):
    powers = np.array([pow(hashing.BASES[0], k, 1 << 64) for k in range(rows)], np.uint64)

    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, first, second, keys = [], [], [], []
            for text in batch.column("text").to_pylist():
                found = shingles(text, length)
                sizes.append(len(found))
                first.append(int(found.sum(dtype=np.uint64).view(np.int64)))
                second.append(int(hashing.mix(found + np.uint64(1)).sum(dtype=np.uint64).view(np.int64)))
                if len(found):
                    cells = signature(found, bands * rows).reshape(bands, rows).astype(np.uint64)
                    mixed = hashing.mix((cells * powers).sum(axis=1) + np.arange(bands, dtype=np.uint64))
                    keys.append(mixed.view(np.int64))
                else:
                    keys.append(None)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(first, pa.int64()),
                    pa.array(second, pa.int64()),
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )

    return sketch


def _links(sets: list[np.ndarray], percent: int, left: np.ndarray | None = None) -> Iterator[tuple[int, int]]:
    """A spanning forest of the pairs with ``100 * intersection >= percent * union``.

    With ``left`` given, only pairs between those sets and the others count.
    """
    sizes = np.array([len(s) for s in sets])
    _, columns, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    rows = np.repeat(np.arange(len(sets)), sizes)
    shared = counts[columns] > 1
    rows, columns = rows[shared], np.unique(columns[shared], return_inverse=True)[1]
    both = np.zeros((len(sets), len(sets)), np.float64)
    order = np.argsort(columns, kind="stable")
    rows, columns = rows[order], columns[order]
    width = 1 << 15
    for lo in range(0, int(columns[-1]) + 1 if len(columns) else 0, width):
        part = slice(*np.searchsorted(columns, [lo, lo + width]))
        held = np.zeros((len(sets), width), np.float32)
        held[rows[part], columns[part] - lo] = 1
        both += held @ held.T
    linked = 100 * both >= percent * (sizes[:, None] + sizes[None, :] - both)
    if left is not None:
        linked &= left[:, None] != left[None, :]
    root = list(range(len(sets)))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    for i, j in np.argwhere(np.triu(linked, 1)).tolist():
        a, b = find(i), find(j)
        if a != b:
            root[b] = a
            yield i, j


def _confirmed(groups: DataFrame, length: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` within each (family, tile, side_tile) of ``groups(rep, text, family, tile, side_tile, side)``."""
    keys = ["family", "tile", "side_tile"]
    tasks = 4 * shuffle_partitions(groups.sparkSession)

    def confirm(table: pa.Table) -> pa.Table:
        table = table.sort_by([(k, "ascending") for k in keys])
        marks = np.stack([table[k].to_numpy() for k in keys])
        cuts = [0, *(np.flatnonzero((marks[:, 1:] != marks[:, :-1]).any(axis=0)) + 1), table.num_rows]
        reps, side, a, b = table["rep"].to_numpy(), table["side"].to_numpy(), [], []
        for lo, hi in zip(cuts[:-1], cuts[1:], strict=True):
            sets = [shingles(t, length) for t in table["text"].slice(lo, hi - lo).to_pylist()]
            for i, j in _links(sets, percent, side[lo:hi] if side[lo] >= 0 else None):
                a.append(reps[lo + i])
                b.append(reps[lo + j])
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    dealt = groups.withColumn("task", F.pmod(F.xxhash64(*keys), F.lit(tasks)))
    return dealt.groupBy("task").applyInArrow(confirm, "a long, b long")


def _perhaps_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` may be in ``ids(rep)``: all that are, and a few others.

    A bitmap of hashed ids goes to every task. It never takes more than
    ``FILTER_BITS``, and keeps most texts out of the join that follows.
    """

    def slot(column: str) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(FILTER_BITS)) + 1

    part, place = F.bitmap_bucket_number(slot("rep")), F.bitmap_bit_position(slot("rep"))
    bitmaps = ids.groupBy(part.alias("part")).agg(F.bitmap_construct_agg(place).alias("bits"))
    place = F.bitmap_bit_position(slot("doc_id"))
    byte = F.conv(F.hex(F.substring("bits", (F.floor(place / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = docs.join(F.broadcast(bitmaps), F.bitmap_bucket_number(slot("doc_id")) == F.col("part"))
    return marked.where(F.getbit(byte, (place % 8).cast("int")) == 1).select(docs.columns)


def near_duplicates(
    docs: DataFrame, length: int = 5, percent: int = 80, bands: int = BANDS, rows: int = ROWS
) -> DataFrame:
    """Group documents linked by near-equal word shingles.

    Two documents are linked if their sets of ``length``-word shingles (A-Z
    lower-cased) have ``100 * intersection >= percent * union``.  Returns
    ``doc_id, n_shingles, component_id, kept``: the smallest ``doc_id``
    reachable over links, and whether it is the document's own.  Documents
    without words are linked with nothing.  Extra columns are ignored; a row
    without ``doc_id`` is kept, has no component and is linked with nothing.

    1. Documents with equal shingle sets are one class, represented by its
       smallest id; only classes go on.
    2. Classes that share a signature band are joined into candidate families.
    3. Each family is cut into tiles of bounded size.  Full sets are compared
       within a tile, and a few anchor documents in every tile tie the tiles
       together.
    4. In a family of several tiles, documents still outside its largest
       component are compared with all others of the family.  Two documents of
       one component need no comparison, so no link that matters is lost.
    """
    schema = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    sketches = stored(texts.mapInArrow(_sketched(length, bands, rows), schema), "signatures")
    same_set = ["set_a", "set_b", "n_shingles"]
    usable = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = usable.groupBy(*same_set).agg(F.min("doc_id").alias("rep"))

    reps = usable.join(classes.select("rep").distinct(), F.col("doc_id") == F.col("rep"), "left_semi")
    keys = reps.select("doc_id", F.posexplode("bands").alias("band", "key")).drop("band")
    shared = keys.groupBy("key").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("last")).where("a < last")
    candidates = keys.join(shared, "key").where("doc_id > a").select("a", F.col("doc_id").alias("b"))
    families = connected_components(candidates).toDF("rep", "family")

    sizes = families.groupBy("family").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"), F.count("*").alias("size"))
    families = families.join(sizes, "family").withColumn("draw", F.xxhash64("rep", F.lit(7)))
    named = _perhaps_among(texts, families).join(families, F.col("doc_id") == F.col("rep")).drop("doc_id")
    named = stored(named, "families")
    anchor = (F.col("tiles") > 1) & (F.pmod("draw", "size") < ANCHORS)
    own = F.pmod(F.xxhash64("rep"), "tiles").cast("int")
    tile = F.when(anchor, F.sequence(F.lit(0), F.col("tiles") - 1)).otherwise(F.array(own))
    alone = named.select("rep", "text", "family", F.explode(tile).alias("tile"), F.lit(0).alias("side_tile"), F.lit(-1).alias("side"))
    links = stored(_confirmed(alone, length, percent), "links")
    found = connected_components(links).toDF("rep", "part")

    large = named.where("tiles > 1")
    if not large.isEmpty():
        parts = large.drop("text").join(found, "rep", "left").withColumn("part", F.coalesce("part", "rep"))
        counts = parts.groupBy("family", "part").agg(F.count("*").alias("n"))
        largest = counts.groupBy("family").agg(F.max(F.struct("n", "part"))["part"].alias("largest"))
        rest = parts.join(largest, "family").where("part != largest").select("rep")
        state = large.join(rest.withColumn("out", F.lit(1)), "rep", "left")
        outside = state.where("out = 1")
        n_out = outside.groupBy("family").agg(F.ceil(F.count("*") / TILE).cast("int").alias("out_tiles"))
        state = state.join(n_out, "family")
        all_tiles = F.sequence(F.lit(0), F.col("out_tiles") - 1)
        inner = state.select("rep", "text", "family", own.alias("tile"), F.explode(all_tiles).alias("side_tile"), F.lit(0).alias("side"))
        outer = state.where("out = 1").select(
            "rep", "text", "family",
            F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("tile"),
            F.pmod(F.xxhash64("rep"), "out_tiles").cast("int").alias("side_tile"),
            F.lit(1).alias("side"),
        )
        more = _confirmed(inner.union(outer), length, percent)
        found = connected_components(links.union(more)).toDF("rep", "part")

    out = sketches.join(classes, same_set, "left").join(found, "rep", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("part", "rep", "doc_id"))
    return out.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("component_id") == F.col("doc_id"), F.lit(True))
    )
