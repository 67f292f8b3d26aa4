"""Mining hard negatives: for each anchor and positive, the best-scored vectors of other labels just below it."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecrec.llm.storage import stored

#: Rows and anchors that one task compares, and scores that it holds at once.
TILE, SCORES = 8192, 1 << 22
PAIR = "anchor_id long, id long, score double"


def _unique(table: pa.Table, scale: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Table]:
    """Ids, labels and integer vectors of a tile in order of id, each id once."""
    table = table.sort_by([("vec_id", "ascending"), ("label", "ascending"), ("mark", "ascending")])
    table = table.take(pa.array(np.unique(table["vec_id"].to_numpy(), return_index=True)[1]))
    values = table["v"].combine_chunks().flatten().to_numpy().reshape(table.num_rows, -1)
    return table["vec_id"].to_numpy(), table["label"].to_numpy(), np.floor(values * scale), table


def _pairs(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.Table:
    columns = [np.concatenate(c) for c in zip(*found, strict=True)] if found else [[]] * 3
    kinds = (pa.int64(), pa.int64(), pa.float64())
    return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], ["anchor_id", "id", "score"])


def hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: float = 256.0
) -> DataFrame:
    """Return the hardest negatives for each anchor and each of its positives.

    ``vectors`` has ``vec_id, embedding, label``; ``anchors`` says which rows
    are anchors.  A score is the inner product of two vectors after each
    component x became ``floor(scale * x)``.  An anchor's positives are its
    ``positives`` best-scored other rows of the same label.  A row of another
    label is a negative for a positive if its score is at most the positive's
    and at least ``percent`` % of it; the ``negatives`` best ones are returned.
    Ties go to the smaller ``vec_id``.

    Returns ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``.  Rows without id, label or vector, or with a null or
    non-finite component, take no part.  Rows that share a ``vec_id`` count
    once.  Vectors of different length are not compared.  Extra columns are
    ignored.  Scores beyond 2**53 are rounded.

    1. Rows and anchors are dealt into tiles, and each pair of tiles is one
       task.  It returns its best positives per anchor.
    2. With an anchor's positives known, each pair of tiles returns only the
       negatives that can be among the first below one of them, so an anchor
       adds a few rows per tile to the shuffle, not one per vector.
    3. The scored pairs are shuffled by anchor and sorted within partitions by
       the packed key (anchor, descending score, kind, id).  One pass over the
       sorted rows opens a window at each positive and emits the negatives that
       follow; it holds the open windows only.
    """
    v = F.col("embedding").cast("array<double>")
    bad = F.exists("v", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = vectors.select("vec_id", F.col("label").cast("long").alias("label"), v.alias("v"), anchors.alias("anchor"))
    rows = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & ~bad & (F.size("v") > 0))
    rows = rows.select("*", F.size("v").alias("dim"), F.xxhash64("v").alias("mark"))
    n, n_anchors = rows.agg(F.count("*"), F.count_if("anchor")).first()
    row_tiles, anchor_tiles = max(1, -(-n // TILE)), max(1, -(-n_anchors // TILE))
    cell = ["dim", "row_tile", "anchor_tile"]

    def dealt(df: DataFrame, own: str, own_tiles: int, other: str, other_tiles: int) -> DataFrame:
        df = df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(own_tiles)).cast("int"))
        return df.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(other_tiles - 1))))

    tiles = dealt(rows.drop("anchor"), "row_tile", row_tiles, "anchor_tile", anchor_tiles).groupBy(*cell)
    chosen = rows.where("anchor").drop("anchor")
    chosen = chosen.toDF(*chosen.columns)  # columns of its own, apart from those of the tiles

    def best_positives(table: pa.Table, anchor_table: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if table.num_rows and anchor_table.num_rows:
            ids, labels, values, _ = _unique(table, scale)
            anchor_ids, anchor_labels, anchor_values, _ = _unique(anchor_table, scale)
            for label in np.unique(anchor_labels):
                mine, same = np.flatnonzero(anchor_labels == label), np.flatnonzero(labels == label)
                step = max(1, SCORES // max(1, len(same)))
                for part in (mine[lo : lo + step] for lo in range(0, len(mine), step)):
                    scores = anchor_values[part] @ values[same].T
                    scores[anchor_ids[part][:, None] == ids[same]] = -np.inf
                    for _ in range(min(positives, len(same))):
                        best = scores.argmax(axis=1)  # the first of equal scores has the smallest id
                        top = scores[np.arange(len(part)), best]
                        scores[np.arange(len(part)), best] = -np.inf
                        some = top > -np.inf
                        found.append((anchor_ids[part][some], ids[same][best[some]], top[some]))
        return _pairs(found)

    anchor_rows = dealt(chosen, "anchor_tile", anchor_tiles, "row_tile", row_tiles)
    first = tiles.cogroup(anchor_rows.groupBy(*cell)).applyInArrow(best_positives, PAIR)
    ranked = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("minus"), "id"))), 1, positives)
    first = stored(first.groupBy("anchor_id").agg(ranked.alias("best")), "positives")

    def next_negatives(table: pa.Table, anchor_table: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        if table.num_rows and anchor_table.num_rows:
            ids, labels, values, _ = _unique(table, scale)
            anchor_ids, anchor_labels, anchor_values, anchor_table = _unique(anchor_table, scale)
            tops = [np.array(t) for t in anchor_table["tops"].to_pylist()]
            high, low = np.array([t[0] for t in tops]), np.array([t[-1] for t in tops])
            step = max(1, SCORES // len(ids))
            for lo in range(0, len(anchor_ids), step):
                part = slice(lo, lo + step)
                scores = anchor_values[part] @ values.T
                fits = (scores <= high[part, None]) & (100 * scores >= percent * low[part, None])
                i, j = np.nonzero(fits & (anchor_labels[part, None] != labels))
                minus = -scores[i, j]
                order = np.lexsort((j, minus, i))
                i, j, minus = i[order], j[order], minus[order]
                edges = np.searchsorted(i, np.arange(len(scores) + 1))
                for at in np.flatnonzero(np.diff(edges)):
                    mine = slice(edges[at], edges[at + 1])
                    starts = np.searchsorted(minus[mine], -tops[lo + at])
                    take = np.unique(starts[:, None] + np.arange(negatives))
                    take = take[take < edges[at + 1] - edges[at]]
                    found.append((np.full(len(take), anchor_ids[lo + at]), ids[j[mine][take]], -minus[mine][take]))
        return _pairs(found)

    tops = F.transform("best", lambda b: -b["minus"]).alias("tops")
    with_tops = chosen.join(first.select(F.col("anchor_id").alias("vec_id"), tops), "vec_id")
    anchor_rows = dealt(with_tops, "anchor_tile", anchor_tiles, "row_tile", row_tiles)
    second = tiles.cogroup(anchor_rows.groupBy(*cell)).applyInArrow(next_negatives, PAIR)

    best = first.select("anchor_id", F.explode("best").alias("b"))
    scored = best.select("anchor_id", "b.minus", F.lit(0).alias("kind"), "b.id").union(
        second.select("anchor_id", -F.col("score"), F.lit(1), "id")
    )
    packed = scored.select("anchor_id", F.struct("anchor_id", "minus", "kind", "id").alias("key"))
    packed = packed.repartition("anchor_id").sortWithinPartitions("key").select("key.*")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, open_windows = None, []
        for batch in batches:
            out = []
            for anchor, minus, kind, other in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if anchor != current:
                    current, open_windows = anchor, []
                if kind == 0:
                    open_windows.append([other, -minus, 0])
                    continue
                for window in open_windows:
                    if window[2] < negatives and percent * window[1] <= -100 * minus:
                        window[2] += 1
                        out.append((anchor, window[0], window[2], other, int(window[1]), int(-minus)))
            columns = zip(*out, strict=True) if out else [[]] * 6
            yield pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, result, strict=True)], schema=result)

    names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    result = pa.schema([(name, pa.int32() if name == "rank" else pa.int64()) for name in names])
    return packed.mapInArrow(windows, ", ".join(f"{f.name} {'int' if f.name == 'rank' else 'long'}" for f in result))
