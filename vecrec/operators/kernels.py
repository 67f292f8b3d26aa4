"""Task-side kernels run by Arrow-batched Python workers.

Everything here executes inside executors.  The module registers itself to
be pickled by value, so the functions travel with the task and the package
does not have to be installed on every executor.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PRODUCT_CHUNK = 2_048
#: Scores that a kernel holds at once.
MAX_SCORES = 1 << 23
#: Pairs that a kernel returns at once where it returns them all.
MAX_PAIRS = 1 << 19


def to_matrix(column: pa.ChunkedArray | pa.Array, dim: int) -> np.ndarray:
    arr = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return values.reshape(len(arr), dim)


def cell_kernel(
    k: int | None,
    dim: int,
    key_cols: Sequence[str],
    payload: Sequence[str],
    out_schema: pa.Schema,
    product_chunk: int = PRODUCT_CHUNK,
):
    """Build the per-cell scoring function for ``applyInArrow``.

    With ``k`` set, each query keeps its best ``k`` products of the cell by
    similarity descending, then row_id descending.  With ``k`` None every
    pair is returned (the full score matrix).
    """

    def kernel(products: pa.Table, queries: pa.Table) -> pa.Table:
        if products.num_rows == 0 or queries.num_rows == 0:
            return out_schema.empty_table()
        rid = products.column("row_id").to_numpy()
        uniq, first = np.unique(rid, return_index=True)
        if len(uniq) != len(rid):
            products = products.take(pa.array(first))
            rid = uniq
        vecs = to_matrix(products.column("embedding"), dim)
        norms = np.sqrt(np.einsum("ij,ij->i", vecs, vecs))
        inv = np.divide(1.0, norms, out=np.zeros_like(norms), where=norms > 0)
        qv = to_matrix(queries.column("query_embedding"), dim)
        m, n = qv.shape[0], vecs.shape[0]

        if k is None:
            sims = (qv @ vecs.T) * inv
            qi = np.repeat(np.arange(m), n)
            pi = np.tile(np.arange(n), m)
            flat = sims.ravel()
        else:
            kk = min(k, n)
            best_s = np.empty((m, 0))
            best_i = np.empty((m, 0), dtype=np.int64)
            chunk = max(1, min(product_chunk, MAX_SCORES // m))
            for start in range(0, n, chunk):
                stop = min(n, start + chunk)
                sims = (qv @ vecs[start:stop].T) * inv[start:stop]
                width = stop - start
                if width > kk:
                    idx = np.argpartition(-sims, kk - 1, axis=1)[:, :kk]
                else:
                    idx = np.broadcast_to(np.arange(width), (m, width))
                cand_s = np.take_along_axis(sims, idx, axis=1)
                all_s = np.hstack([best_s, cand_s])
                all_i = np.hstack([best_i, idx + start])
                order = np.lexsort((-rid[all_i], -all_s), axis=1)[:, :kk]
                best_s = np.take_along_axis(all_s, order, axis=1)
                best_i = np.take_along_axis(all_i, order, axis=1)
            qi = np.repeat(np.arange(m), kk)
            pi = best_i.ravel()
            flat = best_s.ravel()

        q_idx, p_idx = pa.array(qi), pa.array(pi)
        cols = [queries.column(c).take(q_idx) for c in key_cols]
        cols += [pa.array(rid[pi], pa.int64()), pa.array(flat, pa.float64())]
        cols += [products.column(c).take(p_idx) for c in payload]
        return pa.Table.from_arrays(cols, schema=out_schema)

    return kernel


def per_value(kernel, column: str):
    """The same function, applied apart to the products of each value of ``column``."""

    def run(products: pa.Table, queries: pa.Table) -> pa.Table:
        codes = products.column(column).combine_chunks().dictionary_encode().indices.fill_null(-1).to_numpy()
        order = np.argsort(codes, kind="stable")
        products, edges = products.take(pa.array(order)), np.flatnonzero(np.diff(codes[order])) + 1
        parts = zip([0, *edges.tolist()], [*edges.tolist(), len(codes)], strict=True)
        return pa.concat_tables([kernel(products.slice(lo, hi - lo), queries) for lo, hi in parts])

    return run


def _best_cells(points: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    sims = points @ centroids.T
    cell = np.argmax(sims, axis=1)
    return cell, sims[np.arange(len(cell)), cell]


def cell_partial_sums(centroids: np.ndarray, dim: int):
    """``mapInArrow`` function: per partition, each cell's member count and
    vector sum under the nearest-centroid assignment (one row per cell)."""
    c = centroids.shape[0]

    def run(batches):
        counts = np.zeros(c, dtype=np.int64)
        sums = np.zeros((c, dim))
        for batch in batches:
            if batch.num_rows == 0:
                continue
            pts = to_matrix(batch.column("unit_embedding"), dim)
            cell, _ = _best_cells(pts, centroids)
            counts += np.bincount(cell, minlength=c)
            np.add.at(sums, cell, pts)
        live = np.nonzero(counts)[0]
        if len(live):
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(live.astype(np.int32)),
                    pa.array(counts[live]),
                    pa.array(list(sums[live]), pa.list_(pa.float64())),
                ],
                names=["cell", "n", "s"],
            )

    return run


def add_cell_sums(dim: int):
    """Grouped ``applyInArrow`` function: total count and vector sum of a cell."""

    def run(table: pa.Table) -> pa.Table:
        sums = to_matrix(table.column("s"), dim).sum(axis=0)
        return pa.Table.from_arrays(
            [
                pa.array([table.column("cell")[0].as_py()], pa.int32()),
                pa.array([int(np.asarray(table.column("n").to_numpy()).sum())], pa.int64()),
                pa.array([sums], pa.list_(pa.float64())),
            ],
            names=["cell", "n", "s"],
        )

    return run


def assign_cells(centroids: np.ndarray, dim: int):
    """``mapInArrow`` function: each point's cell and its similarity to it."""

    def run(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            pts = to_matrix(batch.column("unit_embedding"), dim)
            cell, sim = _best_cells(pts, centroids)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_id"), pa.array(cell.astype(np.int32)), pa.array(sim)],
                names=["row_id", "cell", "centroid_similarity"],
            )

    return run


def attach_cells(centroids: np.ndarray, dim: int):
    """``mapInArrow`` function: the rows as they are, with the ``cell`` of their ``embedding``."""

    def run(batches):
        for batch in batches:
            cell, _ = _best_cells(to_matrix(batch.column("embedding"), dim), centroids)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(cell.astype(np.int32))], names=[*batch.schema.names, "cell"]
            )

    return run


class Budget(NamedTuple):
    """Candidates that a query's cells must hold: ``near`` for queries that similar to a centroid, else ``far``."""

    far: int
    near: int
    near_similarity: float


def probe_groups(
    centroids: np.ndarray, members: np.ndarray, group: np.ndarray, budget: Budget, min_probe: int, key: str, dim: int
):
    """``mapInArrow`` function: one ``(key, group, cells)`` row per group of cells
    that a query probes, with the cells of it (see :func:`probe_mask`).

    ``group`` holds each cell's group and never falls from one cell to the next.
    """

    def run(batches):
        for batch in batches:
            if batch.num_rows == 0:
                continue
            q = to_matrix(batch.column("query_embedding"), dim)
            rows, cells = np.nonzero(probe_mask(q, centroids, members, budget, min_probe))
            groups = group[cells]
            first = np.flatnonzero(np.diff(rows, prepend=-1) | np.diff(groups, prepend=-1))
            edges = np.append(first, len(rows)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(key).take(pa.array(rows[first])),
                    pa.array(groups[first].astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(edges), pa.array(cells.astype(np.int32))),
                ],
                names=[key, "group", "cells"],
            )

    return run


def probe_group_kernel(k: int, dim: int, key: str, payload: Sequence[str], out_schema: pa.Schema):
    """Cogrouped ``applyInArrow`` function over one group of cells: each query's
    best ``k`` products among the ``cells`` that it probes."""

    def run(products: pa.Table, queries: pa.Table) -> pa.Table:
        if products.num_rows == 0 or queries.num_rows == 0:
            return out_schema.empty_table()
        rid, first = np.unique(products.column("row_id").to_numpy(), return_index=True)
        if len(first) < products.num_rows:
            products = products.take(pa.array(first))
        else:
            rid = products.column("row_id").to_numpy()
        top = RunningTopK(to_matrix(queries.column("query_embedding"), dim), k)
        top.add_table(products.select(list(payload)))
        vecs, cells = to_matrix(products.column("embedding"), dim), products.column("cell").to_numpy()
        probed = queries.column("cells").combine_chunks()
        asking = np.repeat(np.arange(len(probed)), probed.value_lengths().to_numpy())
        probed = probed.flatten().to_numpy()
        for cell in np.unique(cells):
            rows = asking[probed == cell]
            if len(rows):
                sel = np.flatnonzero(cells == cell)
                top.score(vecs[sel], rid[sel], sel, rows)
        return top.result(queries.select([key]), out_schema)

    return run


class RunningTopK:
    """Best ``k`` products per query over the products scored so far.

    Order: similarity descending, then row_id descending.  Products are
    scored in chunks, against all queries or a chosen subset of them.
    """

    def __init__(self, queries: np.ndarray, k: int):
        m = queries.shape[0]
        self.q, self.k = queries, k
        self.sims = np.full((m, k), -np.inf)
        self.rids = np.full((m, k), -1, dtype=np.int64)
        self.idx = np.full((m, k), -1, dtype=np.int64)
        self.tables: list[pa.Table] = []
        self.offset = 0

    def add_table(self, table: pa.Table) -> int:
        """Keep a batch's payload; returns the position of its first row."""
        self.tables.append(table)
        base = self.offset
        self.offset += table.num_rows
        return base

    def score(self, vecs: np.ndarray, rid: np.ndarray, positions: np.ndarray, rows=None, chunk: int = PRODUCT_CHUNK) -> None:
        """Score products (``positions`` index the kept payload) for query ``rows``."""
        every = np.arange(len(self.q)) if rows is None else rows
        q = self.q if rows is None else self.q[rows]
        norms = np.sqrt(np.einsum("ij,ij->i", vecs, vecs))
        inv = np.divide(1.0, norms, out=np.zeros_like(norms), where=norms > 0)
        chunk = max(1, min(chunk, MAX_SCORES // max(1, len(q))))
        for start in range(0, len(rid), chunk):
            stop = min(len(rid), start + chunk)
            sims = (q @ vecs[start:stop].T) * inv[start:stop]
            # Only queries that gain a product, or tie with their last one, are ranked anew.
            gains = sims.max(axis=1) >= self.sims[every, -1]
            rows, sims = every[gains], sims[gains]
            m, width = len(rows), stop - start
            kk = min(self.k, width)
            if width > kk:
                pick = np.argpartition(-sims, kk - 1, axis=1)[:, :kk]
            else:
                pick = np.broadcast_to(np.arange(width), (m, width))
            all_s = np.hstack([self.sims[rows], np.take_along_axis(sims, pick, axis=1)])
            all_r = np.hstack([self.rids[rows], rid[pick + start]])
            all_i = np.hstack([self.idx[rows], positions[pick + start]])
            order = np.lexsort((-all_r, -all_s), axis=1)[:, : self.k]
            self.sims[rows] = np.take_along_axis(all_s, order, axis=1)
            self.rids[rows] = np.take_along_axis(all_r, order, axis=1)
            self.idx[rows] = np.take_along_axis(all_i, order, axis=1)

    def result(self, keys: pa.Table, out_schema: pa.Schema) -> pa.Table:
        filled = self.idx >= 0
        if not self.tables or not filled.any():
            return out_schema.empty_table()
        payload = pa.concat_tables(self.tables) if len(self.tables) > 1 else self.tables[0]
        qi = pa.array(np.nonzero(filled)[0])
        pi = pa.array(self.idx[filled])
        cols = [keys.column(i).take(qi) for i in range(keys.num_columns)]
        cols += [pa.array(self.rids[filled], pa.int64()), pa.array(self.sims[filled], pa.float64())]
        cols += [payload.column(i).take(pi) for i in range(payload.num_columns)]
        return pa.Table.from_arrays(cols, schema=out_schema)


def _first_sightings(batch: pa.RecordBatch, seen: np.ndarray) -> tuple[pa.Table, np.ndarray]:
    """The batch without products already seen in this partition, and the ids."""
    rid = batch.column("row_id").to_numpy()
    _, first = np.unique(rid, return_index=True)
    keep = np.zeros(len(rid), dtype=bool)
    keep[first] = True
    keep &= ~np.isin(rid, seen)
    table = pa.Table.from_batches([batch])
    if not keep.all():
        table = table.filter(pa.array(keep))
        rid = rid[keep]
    return table, rid


def scan_kernel(k: int, dim: int, shared, payload: Sequence[str], out_schema: pa.Schema):
    """``mapInArrow`` function: each partition's best ``k`` products per query.

    ``shared`` is a broadcast of ``(keys, vectors)`` for one bounded block of
    queries: an Arrow table of the query keys and their unit vectors.
    Copies of a product inside the partition are scored once.
    """

    def run(batches):
        keys, qv = shared.value
        top = RunningTopK(qv, k)
        seen = np.empty(0, dtype=np.int64)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            table, rid = _first_sightings(batch, seen)
            if table.num_rows == 0:
                continue
            seen = np.concatenate([seen, rid])
            base = top.add_table(table.select(list(payload)))
            top.score(to_matrix(table.column("embedding"), dim), rid, base + np.arange(len(rid)))
        for b in top.result(keys, out_schema).to_batches():
            yield b

    return run


def _pairs(keys: pa.Array, owner: np.ndarray, rid: np.ndarray, sims: np.ndarray, schema: pa.Schema, pairs: int):
    """Batches of all pairs of ``keys`` and products, from the products' similarities to the keys' vectors."""
    many = max(1, pairs // len(keys))
    for at in range(0, len(rid), many):
        for lo in range(0, len(keys), pairs):
            part, few = keys.slice(lo, pairs), rid[at : at + many]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([part] * len(few)),
                    pa.array(np.repeat(few, len(part))),
                    pa.array(sims[at : at + many].take(owner[lo : lo + pairs], axis=1).ravel()),
                ],
                schema=schema,
            )


def pair_scan_kernel(dim: int, shared, out_schema: pa.Schema, pairs: int = MAX_PAIRS):
    """``mapInArrow`` function: every (query key, product) pair with its similarity, about ``pairs`` rows at a time.

    ``shared`` is a broadcast of ``(keys, owner, vectors)``: the query keys, and
    for each of them the position of its unit vector.  Keys with equal vectors
    share one.
    """

    def run(batches):
        keys, owner, qv = shared.value
        if len(keys) == 0:
            return
        chunk = max(1, min(PRODUCT_CHUNK, MAX_SCORES // len(qv)))
        for batch in batches:
            vecs, rid = to_matrix(batch.column("embedding"), dim), batch.column("row_id").to_numpy()
            norms = np.sqrt(np.einsum("ij,ij->i", vecs, vecs))
            inv = np.divide(1.0, norms, out=np.zeros_like(norms), where=norms > 0)
            for start in range(0, len(rid), chunk):
                sims = (vecs[start : start + chunk] @ qv.T) * inv[start : start + chunk, None]
                yield from _pairs(keys, owner, rid[start : start + chunk], sims, out_schema, pairs)

    return run


def probe_mask(q: np.ndarray, centroids: np.ndarray, members: np.ndarray, budget: Budget, min_probe: int) -> np.ndarray:
    """``(queries, cells)`` booleans: the cells each query probes.

    Cells are taken in order of centroid similarity until their members
    reach ``budget`` candidates (and at least ``min_probe`` cells).
    """
    c = centroids.shape[0]
    if len(q) > (step := max(1, MAX_SCORES // c)):
        parts = (q[at : at + step] for at in range(0, len(q), step))
        return np.concatenate([probe_mask(part, centroids, members, budget, min_probe) for part in parts])
    sims = q @ centroids.T
    order = np.argsort(-sims, axis=1, kind="stable")
    reach = np.cumsum(members[order], axis=1)
    wanted = np.where(sims.max(axis=1, initial=-1.0) >= budget.near_similarity, budget.near, budget.far)
    need = np.minimum(np.argmax(reach >= wanted[:, None], axis=1) + 1, c)
    need = np.where(reach[:, -1] < wanted, c, need)
    need = np.maximum(need, min(min_probe, c))
    mask = np.zeros((q.shape[0], c), dtype=bool)
    ranks = np.argsort(order, axis=1)
    mask[ranks < need[:, None]] = True
    return mask


def first_efforts(q: np.ndarray, centroids: np.ndarray, members: np.ndarray, efforts: Sequence[int]) -> np.ndarray:
    """``(queries, cells)`` numbers: the position in ``efforts`` of the first one that probes the cell.

    ``efforts`` are ascending numbers of candidates.  Each probes the cells that :func:`probe_mask`
    gives for it, which a larger one probes too.
    """
    if len(q) > (step := max(1, MAX_SCORES // centroids.shape[0])):
        parts = (q[at : at + step] for at in range(0, len(q), step))
        return np.concatenate([first_efforts(part, centroids, members, efforts) for part in parts])
    order = np.argsort(-(q @ centroids.T), axis=1, kind="stable")
    before = np.cumsum(members[order], axis=1) - members[order]
    first = np.empty(order.shape, dtype=np.int16)
    np.put_along_axis(first, order, np.searchsorted(efforts, before, side="right").astype(np.int16), axis=1)
    first[np.arange(len(q)), order[:, 0]] = 0
    return first


def effort_scan_kernel(k: int, dim: int, shared, n_efforts: int, out_schema: pa.Schema):
    """``mapInArrow`` function over indexed products: what each query can find with each effort.

    ``shared`` is a broadcast of ``(keys, vectors, first)``, ``first`` being :func:`first_efforts`'s
    matrix.  A product is scored once and returned with the ``first`` effort that finds it, if it is
    among the best ``k`` of its partition for that effort.
    """

    def run(batches):
        keys, qv, first = shared.value
        tops = [RunningTopK(qv, k) for _ in range(n_efforts)]
        for batch in batches:
            cells, rid = batch.column("cell").to_numpy(), batch.column("row_id").to_numpy()
            vecs = to_matrix(batch.column("embedding"), dim)
            for cell in np.unique(cells):
                sel = np.flatnonzero(cells == cell)
                for effort in np.unique(first[:, cell][first[:, cell] < n_efforts]):
                    tops[effort].score(vecs[sel], rid[sel], sel, np.flatnonzero(first[:, cell] == effort))
        best = np.full((len(qv), k), -np.inf)
        for effort, top in enumerate(tops):
            rows, places = np.nonzero((top.idx >= 0) & (top.sims >= best[:, -1:]))
            best = -np.sort(-np.hstack([best, top.sims]), axis=1)[:, :k]
            found = [pa.array(top.rids[rows, places]), pa.array(top.sims[rows, places])]
            found += [pa.array(np.full(len(rows), effort, dtype=np.int32))]
            table = pa.Table.from_arrays([keys.column(0).take(pa.array(rows)), *found], schema=out_schema)
            yield from table.to_batches()

    return run


def probe_scan_kernel(k: int, dim: int, shared, payload: Sequence[str], out_schema: pa.Schema):
    """``mapInArrow`` function over indexed products (with ``cell``): each
    partition's best ``k`` products per query among the cells it probes.

    ``shared`` is a broadcast of ``(keys, vectors, probe)`` for one bounded
    block of queries, ``probe`` being :func:`probe_mask`'s matrix.
    """

    def run(batches):
        keys, qv, probe = shared.value
        top = RunningTopK(qv, k)
        seen = np.empty(0, dtype=np.int64)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            table, rid = _first_sightings(batch, seen)
            if table.num_rows == 0:
                continue
            seen = np.concatenate([seen, rid])
            base = top.add_table(table.select(list(payload)))
            vecs = to_matrix(table.column("embedding"), dim)
            cells = table.column("cell").to_numpy()
            for cell in np.unique(cells):
                rows = np.nonzero(probe[:, cell])[0]
                if len(rows) == 0:
                    continue
                sel = np.nonzero(cells == cell)[0]
                top.score(vecs[sel], rid[sel], base + sel, rows)
        for b in top.result(keys, out_schema).to_batches():
            yield b

    return run
