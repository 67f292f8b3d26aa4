"""Grouping near-duplicate embeddings within a label.

Randomly rotated vectors are reduced to one bit per dimension plus a
correction factor.  The resulting estimates of the cosine, with their
confidence bounds, decide which pairs are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecrec.llm.components import connected_components
from vecrec.llm.storage import stored

#: Vectors in a tile, and rows of it compared at once.
TILE, ROWS = 2048, 512
#: Standard deviations of the estimate that a pair may lie below the threshold before it is ruled out.
CONFIDENCE = 6.0


class BinaryCodes:
    """One-bit codes of unit vectors under a random rotation, with their correction factors.

    For a code x of vector o and any unit vector q, ``<x, q> / <x, o>`` is an
    unbiased estimate of ``<o, q>``; its error shrinks with the square root of
    the dimension.
    """

    def __init__(self, units: np.ndarray, seed: int = 0):
        dim = units.shape[1]
        rotation = np.linalg.qr(np.random.default_rng(seed).normal(size=(dim, dim)))[0]
        self.turned = (units @ rotation).astype(np.float32)
        self.codes = np.where(self.turned >= 0, 1, -1).astype(np.float32) / np.float32(np.sqrt(dim))
        self.factor = np.maximum((self.codes * self.turned).sum(axis=1), 1e-6)
        self.error = np.sqrt(np.maximum(0, 1 - self.factor**2)) / self.factor / np.sqrt(max(1, dim - 1))


def linked_pairs(left: np.ndarray, right: np.ndarray, least: float, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Index pairs of unit vectors with a cosine of ``least`` or more; with ``same``, each pair once."""
    a, b = BinaryCodes(left), BinaryCodes(right)
    for lo in range(0, len(left), ROWS):
        estimate = a.turned[lo : lo + ROWS] @ b.codes.T / b.factor
        i, j = np.nonzero(estimate >= least - CONFIDENCE * b.error - 1e-4)
        i += lo
        if same:
            i, j = i[i < j], j[i < j]
        for at in range(0, len(i), 1 << 16):
            x, y = i[at : at + (1 << 16)], j[at : at + (1 << 16)]
            found = np.einsum("ij,ij->i", left[x], right[y]) >= least
            yield x[found], y[found]


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """Link vectors of equal ``label`` whose cosine is ``least`` or more.

    Returns ``vec_id, n_links, component_id, kept`` for each row: the number of
    other vectors linked directly, the smallest ``vec_id`` reachable, and
    whether it is the row's own.  Vectors that are null, empty, zero or hold
    null or non-finite components, and rows without label, are linked with
    nothing, and so are vectors of different length.

    Equal vectors of a label are one class, however many they are.  Classes are
    compared in pairs of tiles, so a task holds two tiles, and the pairs
    themselves never leave it: only counts and a spanning forest do.  Every
    pair of a label is estimated, so the work grows with the square of the
    distinct vectors of a label.
    """
    values = F.col("embedding").cast("array<double>")
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("label").isNotNull() & ~bad & F.exists("v", lambda x: x != 0)
    rows = vectors.select("vec_id", "label", values.alias("v"))
    same = ["label", "set_a", "set_b"]
    keyed = rows.withColumn("set_a", F.when(usable, F.xxhash64("v"))).withColumn("set_b", F.xxhash64(F.lit(1), "v"))
    first = F.min(F.struct("vec_id", "v"))
    classes = keyed.where("set_a IS NOT NULL").groupBy(*same).agg(first.alias("first"), F.count("*").alias("n"))
    classes = stored(classes.select(*same, "first.*", "n", F.size("first.v").alias("dim")), "vector-classes")

    tiles = classes.groupBy("label", "dim").agg(F.ceil(F.count("*") / TILE).cast("int").alias("tiles"))
    dealt = classes.join(F.broadcast(tiles) if tiles.count() < 10_000 else tiles, ["label", "dim"])
    dealt = dealt.withColumn("tile", F.pmod(F.xxhash64("vec_id"), "tiles").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other")
    dealt = dealt.select("vec_id", "v", "n", "label", "dim", "tile", other)
    dealt = dealt.withColumn("low", F.least("tile", "other")).withColumn("high", F.greatest("tile", "other"))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("tile")
        ids, n, tile = (table[c].to_numpy() for c in ("vec_id", "n", "tile"))
        units = table["v"].combine_chunks().flatten().to_numpy().reshape(len(ids), -1)
        units = units / np.abs(units).max(axis=1, keepdims=True)
        units = units / np.sqrt(np.einsum("ij,ij->i", units, units))[:, None]
        low, high = table["low"][0].as_py(), table["high"][0].as_py()
        cut = 0 if low == high else int(np.searchsorted(tile, high))
        links, nearest = np.zeros(len(ids), np.int64), np.arange(len(ids))

        def root(i: int) -> int:
            while nearest[i] != i:
                nearest[i] = nearest[nearest[i]]
                i = nearest[i]
            return i

        for x, y in linked_pairs(units if low == high else units[:cut], units[cut:], least, low == high):
            y = y + cut
            np.add.at(links, x, n[y])
            np.add.at(links, y, n[x])
            for i, j in zip(x.tolist(), y.tolist(), strict=True):
                i, j = root(i), root(j)
                nearest[max(i, j)] = min(i, j)
        some = np.flatnonzero(links)
        return pa.table({"a": ids[some], "b": ids[[root(i) for i in some.tolist()]], "links": links[some]})

    found = dealt.groupBy("label", "dim", "low", "high").applyInArrow(compare, "a long, b long, links long")
    found = stored(found, "vector-links")
    counts = found.groupBy("a").agg(F.sum("links").alias("links")).toDF("first_id", "links")
    parts = connected_components(found.select("a", "b")).toDF("first_id", "part")
    classes = classes.select(*same, F.col("vec_id").alias("first_id"), "n")
    classes = classes.join(counts, "first_id", "left").join(parts, "first_id", "left")
    out = keyed.drop("v").join(classes, same, "left")
    component = F.coalesce("part", "first_id", "vec_id")
    return out.select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("n") - 1, F.lit(0))).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )
