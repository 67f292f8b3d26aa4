"""Approximate search through an inverted cell index.

The catalog's unit vectors are partitioned into cells by spherical
k-means (Jegou, Douze and Schmid's inverted file).  A query scores the
centroids and probes cells in order of similarity until their members reach
a candidate budget; only those cells' products are scored exactly.  Returned
similarities are always the true cosine values.

An index has about as many cells as the square root of its products, so both
the centroids and the members of a cell grow slowly.  Its cells are learned in
two levels from a bounded sample; one pass then places all products.

Scale properties:

* the centroid table has at most ``MAX_CELLS`` rows, so it is the one thing
  shipped to every task;
* many queries meet the products in groups of neighbouring cells.  A query goes
  to the few groups that it probes and brings its best products back from each,
  so what is moved does not grow with the number of cells;
* a group much larger than ``slice_rows`` is split into sub-slices by a hash of
  row_id, and queries probing it are copied to each sub-slice, so a cell
  holding a third of the catalog still spreads over many tasks;
* zero vectors have similarity 0 with every query, so they are kept out of
  the cells; the ``n`` of them with the largest row_id (the only ones that
  can ever win a tie at 0) join every query's candidates.

:func:`train_cells` settles a fixed number of cells exactly instead.  It iterates
full passes over the vectors.  Each pass computes partial sums per cell inside
tasks (``c`` rows per partition) and adds them per cell, so only ``c``
centroids ever reach the driver.
"""

from __future__ import annotations

import math
import uuid
from dataclasses import dataclass, replace
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from vecrec.functions.embedding import DEFAULT_DIM, embed_text_set
from vecrec.functions.vectors import is_zero_vector, with_unit_vector
from vecrec.operators.kernels import (
    Budget,
    add_cell_sums,
    assign_cells,
    attach_cells,
    cell_partial_sums,
    effort_scan_kernel,
    first_efforts,
    probe_group_kernel,
    probe_groups,
    probe_mask,
    probe_scan_kernel,
    to_matrix,
)
from vecrec.operators.products import ATTRIBUTES, MIN_PRICE, distinct_products, price_passes, valid_products, valid_rows
from vecrec.operators.recommend import RESULT_COLUMNS, distinct_queries, fan_out, text_counts
from vecrec.operators.search import (
    BLOCK_ROWS,
    SCAN_WAVES,
    exact_top_k,
    first_k_passing,
    plan_blocks,
    scan_tasks,
    top_k,
)
from vecrec.session import complete_folder, default_parallelism

CELLS = 64
MAX_ITER = 1000
TOL = 1e-12
CANDIDATE_FACTOR = 10
MIN_CANDIDATES = 200
# An index has at most MAX_CELLS cells, learned from about SAMPLE_PER_CELL products
# each: at most 65,536 vectors, 100 MB of 384 single-precision components.
MAX_CELLS = 4_096
SAMPLE_PER_CELL = 16
SAMPLE_PASSES = 10
# A new index is searched exactly for TRIALS random directions and for TRIALS of
# its products.  How far a search must probe to find RECALL_GOAL of their
# TRIAL_DEPTH nearest products becomes its default effort: one for queries that
# lie as near to a cell as products do, one for all others.
RECALL_GOAL = 0.95
TRIALS = 64
TRIAL_DEPTH = 20
#: Products that one task places in their cells.
PLACED_ROWS = 8_192
#: Products, and query vectors, that meet in one task where the queries exceed a broadcast block.
GROUP_ROWS = 65_536
LEAST_GROUP = 256
#: Rows of each of two answers that one task compares.
COMPARED_ROWS = 1 << 18


@dataclass
class CellIndex:
    """Trained cells and the catalog rows they hold.

    ``centroids``: ``(c, dim)`` unit vectors; ``members``: products per cell;
    ``products``: valid non-zero products with ``cell`` and payload;
    ``zeros``: valid zero-vector products with payload;
    ``probe_fraction``: share of the products that a search looks at by default;
    ``near_fraction``: the same for queries whose similarity to the best centroid
    is ``near_similarity`` or more; ``effort``: products that a search looks at
    instead, once that has been measured on real queries; ``kept``: what a new index
    keeps on the executors' disks until it is saved.
    """

    centroids: np.ndarray
    members: np.ndarray
    products: DataFrame
    zeros: DataFrame
    dim: int
    probe_fraction: float = 1.0
    near_fraction: float = 1.0
    near_similarity: float = float("inf")
    effort: int | None = None
    kept: DataFrame | None = None

    def cells_table(self) -> DataFrame:
        spark = self.products.sparkSession
        effort = (self.probe_fraction, self.near_fraction, self.near_similarity)
        rows = [(i, self.centroids[i].tolist(), int(self.members[i]), *effort) for i in range(len(self.members))]
        return spark.createDataFrame(
            rows,
            "cell int, centroid array<double>, members long, "
            "probe_fraction double, near_fraction double, near_similarity double",
        )


def unit_directions(catalog: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """Valid, distinct, non-zero products scaled to unit length."""
    prods = valid_products(catalog, dim).where(~is_zero_vector(F.col("embedding")))
    return with_unit_vector(prods, "embedding", "unit_embedding")


def _cell_sums(points: DataFrame, centroids: np.ndarray, dim: int) -> tuple[np.ndarray, np.ndarray]:
    partial = points.select("unit_embedding").mapInArrow(
        cell_partial_sums(centroids, dim), "cell int, n long, s array<double>"
    )
    total = partial.groupBy("cell").applyInArrow(add_cell_sums(dim), "cell int, n long, s array<double>")
    c = centroids.shape[0]
    counts, sums = np.zeros(c, dtype=np.int64), np.zeros((c, dim))
    for row in total.collect():
        counts[row["cell"]] = row["n"]
        sums[row["cell"]] = np.asarray(row["s"])
    return counts, sums


def _assignments(points: DataFrame, centroids: np.ndarray, dim: int) -> DataFrame:
    return points.select("row_id", "unit_embedding").mapInArrow(
        assign_cells(centroids, dim), "row_id long, cell int, centroid_similarity double"
    )


def spherical_kmeans(
    points: DataFrame, c: int = CELLS, dim: int = DEFAULT_DIM, max_iter: int = MAX_ITER, seed: int = 42
) -> tuple[np.ndarray, np.ndarray]:
    """Centroids and member counts of ``c`` cells over unit vectors.

    Starts from the ``c`` points with the smallest seeded hash of row_id and
    alternates assignment and re-centring until the centroids stop moving.
    An empty cell is re-seeded with the point that fits its own cell worst;
    when every point already coincides with a centroid (repeated directions),
    the cell shares the centroid of the fullest one and takes one of its points.
    """
    n_points = points.count()
    c = max(1, min(c, n_points))
    seeds = (
        points.orderBy(F.xxhash64(F.col("row_id"), F.lit(seed)), "row_id")
        .limit(c)
        .select("unit_embedding")
        .collect()
    )
    centroids = np.array([r[0] for r in seeds], dtype=np.float64)
    wanted = c
    for _ in range(max_iter):
        counts, sums = _cell_sums(points, centroids, dim)
        empty = np.nonzero(counts == 0)[0]
        if len(empty):
            worst = (
                _assignments(points, centroids, dim)
                .orderBy("centroid_similarity", "row_id")
                .limit(len(empty))
                .join(points, "row_id")
                .select("centroid_similarity", "unit_embedding")
                .collect()
            )
            retire = []
            for cell, row in zip(empty, worst + [None] * len(empty)):
                if row is not None and row[0] < 1.0 - 1e-9:
                    centroids[cell] = np.asarray(row[1])
                else:
                    # Every point already sits on a centroid (repeated
                    # directions): fewer distinct cells exist than asked for.
                    retire.append(cell)
            if retire:
                centroids = np.delete(centroids, retire, axis=0)
            continue
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        new = np.where(norms > 0, sums / np.where(norms > 0, norms, 1.0), centroids)
        moved = float(np.max(np.abs(new - centroids)))
        centroids = new
        if moved < TOL:
            break
    else:
        raise RuntimeError(f"the cells have not settled after {max_iter} passes; raise max_iter")
    counts, _ = _cell_sums(points, centroids, dim)
    for _ in range(min(wanted, n_points) - len(centroids)):
        fullest = int(np.argmax(counts))
        counts[fullest] -= 1
        centroids, counts = np.vstack([centroids, centroids[fullest]]), np.append(counts, 1)
    return centroids, counts


def train_cells(catalog: DataFrame, c: int = CELLS, dim: int = DEFAULT_DIM, seed: int = 42) -> tuple[DataFrame, DataFrame]:
    """``(cells, assignment)``: cell centroids with members, and each product's cell."""
    points = unit_directions(catalog, dim).select("row_id", "unit_embedding").persist(StorageLevel.MEMORY_AND_DISK)
    centroids, counts = spherical_kmeans(points, c, dim, seed=seed)
    points.unpersist()
    spark = catalog.sparkSession
    cells = spark.createDataFrame(
        [(i, [float(x) for x in centroids[i]], int(counts[i])) for i in range(len(counts))],
        "cell int, centroid array<double>, members long",
    )
    assigned = _assignments(unit_directions(catalog, dim), centroids, dim)
    # Cells that share a centroid come after the first of them, which all their products fall to.
    first = np.argmax(np.isclose(centroids @ centroids.T, 1.0, rtol=0, atol=1e-12), axis=1)
    twins: dict[int, list[int]] = {}
    for cell in np.flatnonzero(first != np.arange(len(first))).tolist():
        twins.setdefault(int(first[cell]), []).append(cell)
    for cell, others in twins.items():
        moved = assigned.where(F.col("cell") == cell).orderBy("row_id").limit(len(others)).select("row_id").collect()
        for other, row in zip(others, moved, strict=True):
            assigned = assigned.withColumn("cell", F.when(F.col("row_id") == row[0], other).otherwise(F.col("cell")))
    return cells, assigned


def _settled(points: np.ndarray, c: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``c`` centroids of unit vectors after a few k-means passes, and each vector's one."""
    centroids = points[rng.choice(len(points), min(c, len(points)), replace=False)]
    for _ in range(SAMPLE_PASSES):
        own = np.argmax(points @ centroids.T, axis=1)
        order = np.argsort(own, kind="stable")
        cells, starts = np.unique(own[order], return_index=True)
        sums = np.add.reduceat(points[order], starts, axis=0)  # cells without vectors go
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.divide(sums, norms, out=centroids[cells], where=norms > 0)
    return centroids, np.argmax(points @ centroids.T, axis=1)


def cell_tree(sample: np.ndarray, c: int, seed: int = 42) -> np.ndarray:
    """About ``c`` centroids of a sample of unit vectors, learned in two levels.

    The sample is split into about the square root of ``c`` groups, and each
    group into cells in proportion to its vectors.  This takes the square root
    of the comparisons that ``c`` cells at once would.
    """
    if not len(sample):
        return sample.astype(np.float64)
    rng = np.random.default_rng(seed)
    _, group = _settled(sample, math.isqrt(c), rng)
    parts = [sample[group == g] for g in np.unique(group)]
    cells = [_settled(part, max(1, round(c * len(part) / len(sample))), rng)[0] for part in parts]
    return np.concatenate(cells).astype(np.float64)


def build_cell_index(
    catalog: DataFrame,
    c: int | None = None,
    dim: int = DEFAULT_DIM,
    payload: tuple[str, ...] = ATTRIBUTES,
    seed: int = 42,
) -> CellIndex:
    """Learn about ``c`` cells (default: the square root of the products) and attach each valid product's cell."""
    spark, rows = catalog.sparkSession, max(1, catalog.count())
    c = c or min(MAX_CELLS, max(1, math.isqrt(rows)))
    parts, _ = plan_blocks(rows, 1, default_parallelism(spark), PLACED_ROWS)
    dealt = valid_rows(catalog, dim).select("row_id", "embedding", *payload).repartition(parts, "row_id")
    prods = distinct_products(dealt)
    zero = is_zero_vector(F.col("embedding"))
    chosen = F.pmod(F.xxhash64("row_id", F.lit(seed)), F.lit(rows)) < SAMPLE_PER_CELL * c
    points = with_unit_vector(prods.where(~zero & chosen), "embedding", "unit_embedding")
    table = points.select(F.col("unit_embedding").cast("array<float>").alias("v")).limit(2 * SAMPLE_PER_CELL * c).toArrow()
    sample = table["v"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(-1, dim)
    centroids = cell_tree(sample, c, seed)
    if not len(centroids):  # no product of the sample has a direction
        centroids = np.eye(1, dim)
    schema = StructType([*prods.schema.fields, StructField("cell", IntegerType())])
    # Every step below reads all vectors; without a copy, each would bring repeated rows together anew.
    kept = prods.mapInArrow(attach_cells(centroids, dim), schema).persist(StorageLevel.DISK_ONLY)
    indexed = kept.where(~zero)
    members = np.zeros(len(centroids), dtype=np.int64)
    for cell, n in indexed.groupBy("cell").count().collect():
        members[cell] = n
    index = CellIndex(centroids, members, indexed, kept.where(zero).drop("cell"), dim, kept=kept)

    rng = np.random.default_rng(seed)
    own = sample[rng.permutation(len(sample))[:TRIALS]].astype(np.float64)
    directions = rng.standard_normal((TRIALS, dim))
    trials = np.concatenate([directions, own])
    trials /= np.linalg.norm(trials, axis=1, keepdims=True)
    frame = spark.createDataFrame([(str(i), t.tolist()) for i, t in enumerate(trials)], "query string, query_embedding array<double>")
    costs = probing_costs(index, frame)
    total = max(1, int(members.sum()))
    far, near = ([n for q, n in costs if (int(q) < TRIALS) == kind] for kind in (True, False))
    nearness = (trials[TRIALS:] @ centroids.T).max(axis=1)
    return replace(
        index,
        probe_fraction=_sufficient(far) / total,
        near_fraction=_sufficient(near) / total,
        near_similarity=float(np.quantile(nearness, 1 - RECALL_GOAL)) if len(nearness) else float("inf"),
    )


def _sufficient(costs: list[int], recall: float = RECALL_GOAL) -> int:
    return int(np.quantile(costs, recall, method="higher")) if costs else 0


def sufficient_candidates(
    index: CellIndex, trials: DataFrame, n: int = TRIAL_DEPTH, recall: float = RECALL_GOAL
) -> int:
    """Candidates per query with which a search finds ``recall`` of the ``n`` nearest products."""
    return _sufficient([cost for _, cost in probing_costs(index, trials, n)], recall)


def probing_costs(index: CellIndex, trials: DataFrame, n: int = TRIAL_DEPTH) -> list[tuple[str, int]]:
    """For each of the ``n`` nearest products of each query: the query, and the candidates it takes to find it.

    ``trials(query, query_embedding)`` is a small set of queries, at most one
    broadcast block, that is searched exactly.  A search finds a product once
    it probes as far as the product's cell, so what a product costs is the
    members of all cells up to that one.
    """
    hits = exact_top_k(trials, index.products, n, ["query"], ["cell"], index.dim).select("query", "cell").collect()
    if not hits:
        return []
    table = trials.toArrow()
    row = {query: i for i, query in enumerate(table["query"].to_pylist())}
    order = np.argsort(-(to_matrix(table["query_embedding"], index.dim) @ index.centroids.T), axis=1, kind="stable")
    reach = np.cumsum(index.members[order], axis=1)
    place = np.argsort(order, axis=1)
    return [(h["query"], int(reach[row[h["query"]], place[row[h["query"]], h["cell"]]])) for h in hits]


def save_cell_index(index: CellIndex, path: str) -> CellIndex:
    """Write the index (products partitioned by cell, plus the cell table) and reload it."""
    spark = index.products.sparkSession
    # Ranges of cells keep the files few; a range ends within a cell that is larger than a partition.
    products = index.products.repartitionByRange("cell", F.xxhash64("row_id"))
    products.write.partitionBy("cell").parquet(f"{path}/products")
    index.zeros.write.parquet(f"{path}/zeros")
    index.cells_table().write.parquet(f"{path}/cells")
    if index.kept is not None:
        index.kept.unpersist()
    return load_cell_index(spark, path, index.dim)


def cell_index_for(catalog: DataFrame, folder: str, c: int | None = None, dim: int = DEFAULT_DIM, seed: int = 42) -> CellIndex:
    """Load the index kept below ``folder``, building and storing it first if no complete one is there."""
    path = complete_folder(catalog.sparkSession, folder, "cells/_SUCCESS")
    if path:
        return load_cell_index(catalog.sparkSession, path, dim)
    return save_cell_index(build_cell_index(catalog, c, dim, seed=seed), f"{folder}/{uuid.uuid4().hex}")


def load_cell_index(spark, path: str, dim: int = DEFAULT_DIM) -> CellIndex:
    cells = spark.read.parquet(f"{path}/cells").orderBy("cell").collect()
    centroids = np.array([r["centroid"] for r in cells], dtype=np.float64)
    members = np.array([r["members"] for r in cells], dtype=np.int64)
    products, zeros = spark.read.parquet(f"{path}/products"), spark.read.parquet(f"{path}/zeros")
    effort = (cells[0][name] for name in ("probe_fraction", "near_fraction", "near_similarity"))
    return CellIndex(centroids, members, products, zeros, dim, *effort)


def search_cells(
    index: CellIndex,
    query_vecs: DataFrame,
    n: int,
    key_cols: tuple[str, ...] = ("query",),
    payload: tuple[str, ...] = (),
    candidates: int | None = None,
    probe_fraction: float | None = None,
    min_probe: int = 1,
    slice_rows: int = GROUP_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """About the ``n`` nearest products per query: ``keys, rank, row_id, similarity, payload``.

    Each query probes cells, best centroid first, until they hold at least
    ``candidates`` products.  The default is the largest of ``10 n``, 200 and
    ``probe_fraction`` of the indexed catalog.  Unless that is given here, the
    index names it, or the effort measured on real queries: a smaller share for
    queries that lie as near to a cell as products do.
    """
    key = key_cols[0]
    total = max(1, int(index.members.sum()))
    measured = index.probe_fraction if index.effort is None else index.effort / total
    shares = (measured, min(measured, index.near_fraction)) if probe_fraction is None else (probe_fraction,) * 2
    budget = Budget(
        *(candidates or max(CANDIDATE_FACTOR * n, MIN_CANDIDATES, math.ceil(share * total)) for share in shares),
        index.near_similarity,
    )
    n_queries = query_vecs.count()
    if n_queries <= block_rows:
        cands = _probe_in_place(index, query_vecs, n, key, list(payload), budget, min_probe, block_rows)
        rows = scan_tasks(index.products) * n_queries * n
    else:
        cands, rows = _probe_grouped(index, query_vecs, n_queries, n, key, list(payload), budget, min_probe, slice_rows)
    return top_k(_with_zeros(cands, index, query_vecs, n, key, list(payload)), n, [key], rows)


def search_efforts(
    index: CellIndex, query_vecs: DataFrame, n: int, efforts: list[int], key: str = "query", block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """What :func:`search_cells` finds with each number of candidates: ``key, effort, rank, row_id, similarity``.

    ``efforts`` ascend.  A larger one probes all cells that a smaller one does, so
    one pass over the index serves them all, unless the queries exceed one broadcast block.
    """
    columns = [key, "effort", "rank", "row_id", "similarity"]
    n_queries = query_vecs.count()
    if n_queries > block_rows:
        each = [search_cells(index, query_vecs, n, (key,), candidates=e).withColumn("effort", F.lit(e).cast("long")) for e in efforts]
        return reduce(DataFrame.unionByName, each).select(columns)
    block = query_vecs.select(key, "query_embedding").toArrow()
    qv = to_matrix(block.column("query_embedding"), index.dim) if block.num_rows else np.empty((0, index.dim))
    first = first_efforts(qv, index.centroids, index.members, efforts)
    shared = query_vecs.sparkSession.sparkContext.broadcast((block.select([key]), qv, first))
    schema, _ = _hit_schemas(index, query_vecs, key, [])
    schema = StructType([*schema.fields, StructField("first", IntegerType())])
    arrow_schema = pa.schema([pa.field(f.name, to_arrow_type(f.dataType)) for f in schema.fields])
    tasks = scan_tasks(index.products)
    scanned = index.products.select("row_id", "embedding", "cell").coalesce(tasks)
    cands = scanned.mapInArrow(effort_scan_kernel(n, index.dim, shared, len(efforts), arrow_schema), schema)
    zeros = _with_zeros(cands.drop("first").limit(0), index, query_vecs, n, key, []).withColumn("first", F.lit(0))
    rows = n_queries * n * len(efforts)
    once = top_k(cands.unionByName(zeros), n, [key, "first"], tasks * rows).drop("rank")
    later = F.slice(F.array(*[F.lit(e).cast("long") for e in efforts]), F.col("first") + 1, len(efforts))
    return top_k(once.withColumn("effort", F.explode(later)), n, [key, "effort"], rows * len(efforts) // 2).select(columns)


def _with_zeros(cands: DataFrame, index: CellIndex, query_vecs: DataFrame, n: int, key: str, payload: list) -> DataFrame:
    """The candidates and, for every query, the zero vectors that can rank.

    These are at most ``n``: they tie at 0 and the largest row_ids win.
    """
    zeros = index.zeros.orderBy(F.desc("row_id")).limit(n).select("row_id", *payload).collect()
    if zeros:
        fields = ["row_id", *payload]
        lits = F.array(*[
            F.struct(*[F.lit(r[f]).cast(index.zeros.schema[f].dataType).alias(f) for f in fields]) for r in zeros
        ])
        zero_cands = query_vecs.select(key, F.explode(lits).alias("_z")).select(
            key, "_z.row_id", F.lit(0.0).alias("similarity"), *[f"_z.{f}" for f in payload]
        )
        cands = cands.unionByName(zero_cands)
    return cands


def _hit_schemas(index: CellIndex, query_vecs: DataFrame, key: str, payload: list) -> tuple[StructType, pa.Schema]:
    schema = StructType(
        [query_vecs.schema[key], StructField("row_id", LongType()), StructField("similarity", DoubleType())]
        + [index.products.schema[c] for c in payload]
    )
    return schema, pa.schema([pa.field(f.name, to_arrow_type(f.dataType)) for f in schema.fields])


def _probe_in_place(
    index: CellIndex, query_vecs: DataFrame, n: int, key: str, payload: list, budget: Budget, min_probe: int, block_rows: int
) -> DataFrame:
    """One block of queries: the block and its probe sets are broadcast, the
    index scan is pruned to probed cells, and products are scored in place."""
    spark = query_vecs.sparkSession
    block = query_vecs.select(key, "query_embedding").toArrow()
    if block.num_rows > block_rows:
        raise ValueError(f"{block.num_rows} queries exceed one broadcast block of {block_rows}")
    qv = to_matrix(block.column("query_embedding"), index.dim) if block.num_rows else np.empty((0, index.dim))
    probe = probe_mask(qv, index.centroids, index.members, budget, min_probe)
    probed = [int(c) for c in np.nonzero(probe.any(axis=0))[0]]
    shared = spark.sparkContext.broadcast((block.select([key]), qv, probe))
    schema, arrow_schema = _hit_schemas(index, query_vecs, key, payload)
    products = index.products.where(F.col("cell").isin(probed)).select("row_id", "embedding", "cell", *payload)
    return products.coalesce(scan_tasks(products)).mapInArrow(probe_scan_kernel(n, index.dim, shared, payload, arrow_schema), schema)


def group_plan(products: int, queries: int, tasks: int, most: int = GROUP_ROWS) -> tuple[int, int]:
    """Groups of products, and blocks of the queries that meet each, that move the fewest vectors.

    Every product is copied to each block and every query to each group.  No
    task gets more than ``most`` of either, and there are about ``tasks`` or more.
    A catalog is not split into groups of fewer than ``LEAST_GROUP`` products.
    """
    least, blocks = max(1, math.ceil(products / most)), max(1, math.ceil(queries / most))
    tasks = max(tasks, least * blocks)
    groups = min(round(math.sqrt(tasks * products / max(1, queries))), tasks // blocks, products // LEAST_GROUP)
    groups = max(least, groups)
    return groups, max(blocks, tasks // groups)


def _probe_grouped(
    index: CellIndex,
    query_vecs: DataFrame,
    n_queries: int,
    n: int,
    key: str,
    payload: list,
    budget: Budget,
    min_probe: int,
    slice_rows: int,
) -> tuple[DataFrame, int]:
    """Many queries: each meets the products of its probed cells in cogrouped
    (group of cells, sub-slice, query block) groups.  Also returns how many
    candidates there are at most.

    Cells that follow each other lie near each other, so a query's cells are in few groups.
    """
    total = int(index.members.sum())
    asked = math.ceil(n_queries * min(1.0, budget.far / max(1, total)))
    slices, blocks = group_plan(total, asked, SCAN_WAVES * default_parallelism(query_vecs.sparkSession), slice_rows)
    rows = max(1, math.ceil(total / slices))
    group = (np.maximum(np.cumsum(index.members), 1) - 1) // rows
    probes = query_vecs.select(key, "query_embedding").mapInArrow(
        probe_groups(index.centroids, index.members, group, budget, min_probe, key, index.dim),
        StructType([query_vecs.schema[key], *StructType.fromDDL("group int, cells array<int>").fields]),
    )
    asking = dict(probes.groupBy("group").count().collect())
    sizes = np.bincount(group, weights=index.members)
    subs = [max(1, math.ceil(size / (2 * rows))) for size in sizes]
    n_sub = _looked_up(subs, "group")
    askers = [asking.get(g, 0) for g in range(len(sizes))]
    n_blk = _looked_up([max(1, min(some, max(blocks, math.ceil(some / GROUP_ROWS)))) for some in askers], "group")

    cell_group = ["group", "_sub", "_blk"]
    prods = (
        index.products.select("row_id", "embedding", "cell", *payload)
        .withColumn("group", _looked_up(group, "cell"))
        .withColumn("_sub", F.pmod(F.xxhash64("row_id"), n_sub).cast("int"))
        .withColumn("_blk", F.explode(F.sequence(F.lit(0), n_blk - 1)))
    )
    qs = (
        probes.join(query_vecs.select(key, "query_embedding"), key)
        .withColumn("_sub", F.explode(F.sequence(F.lit(0), n_sub - 1)))
        .withColumn("_blk", F.pmod(F.xxhash64(key), n_blk).cast("int"))
    )
    schema, arrow_schema = _hit_schemas(index, query_vecs, key, payload)
    kernel = probe_group_kernel(n, index.dim, key, payload, arrow_schema)
    cands = prods.groupBy(*cell_group).cogroup(qs.groupBy(*cell_group)).applyInArrow(kernel, schema)
    return cands, n * sum(subs[g] * asked for g, asked in asking.items())


def _looked_up(values, column: str):
    """The entry of ``values`` at the position that ``column`` holds."""
    return F.element_at(F.array(*[F.lit(int(v)) for v in values]), F.col(column) + 1)


def ann_neighbours(
    queries: DataFrame,
    catalog: DataFrame,
    n: int = 20,
    index: CellIndex | None = None,
    c: int | None = None,
    dim: int = DEFAULT_DIM,
    candidates: int | None = None,
) -> DataFrame:
    """Per query id: about the ``n`` nearest valid products through the cell index.

    ``candidates`` is the search effort: products scored per query.
    """
    index = index or build_cell_index(catalog, c, dim)
    q = distinct_queries(queries, queries.count())
    counts = text_counts(q)
    vecs = embed_text_set(counts, dim)
    hits = search_cells(index, vecs, n, ("query",), candidates=candidates).select("query", "rank", "row_id", "similarity")
    return fan_out(q, hits, counts).select("query_id", "rank", "row_id", "similarity")


def recommend_ann(
    queries: DataFrame,
    catalog: DataFrame,
    k: int = 10,
    overfetch: int = 2,
    min_price: float = MIN_PRICE,
    index: CellIndex | None = None,
    c: int | None = None,
    dim: int = DEFAULT_DIM,
    candidates: int | None = None,
) -> DataFrame:
    """Approximate service: the best ``overfetch * k``, price filter, first ``k``.

    ``candidates`` is the search effort: products scored per query.
    """
    index = index or build_cell_index(catalog, c, dim)
    q = distinct_queries(queries, queries.count())
    counts = text_counts(q)
    vecs = embed_text_set(counts, dim)
    hits = search_cells(index, vecs, overfetch * k, ("query",), ATTRIBUTES, candidates)
    kept = first_k_passing(hits, price_passes(F.col("price"), min_price), k, ["query"])
    return fan_out(q, kept, counts).select(*RESULT_COLUMNS)


def recall_report(approx: DataFrame, exact: DataFrame, rows: int | None = None) -> DataFrame:
    """Per query id: how many of the exact answer's products the approximate one found.

    Both inputs hold ``query_id, row_id``; ``recall`` is found / exact (NULL
    when the exact answer is empty).  Answers repeat so much that their size in a
    shuffle says little about the memory it takes to compare them, so they are
    spread by their number where ``rows`` tells how many each input holds at most.
    """
    parts = [] if rows is None else [max(1, math.ceil(rows / COMPARED_ROWS))]
    ex = exact.select("query_id", "row_id", F.lit(1).alias("_e"), F.lit(0).alias("_a"))
    ap = approx.select("query_id", "row_id", F.lit(0).alias("_e"), F.lit(1).alias("_a"))
    both = ex.union(ap).repartition(*parts, "query_id").groupBy("query_id", "row_id")
    known = F.col("query_id").isNotNull() & F.col("row_id").isNotNull()
    pairs = both.agg(F.sum("_e").alias("_e"), F.sum("_a").alias("_a")).withColumn(
        "_both", F.when(known, F.col("_e") * F.col("_a")).otherwise(0)
    )
    out = pairs.groupBy("query_id").agg(
        F.sum(F.greatest("_e", "_both")).alias("exact_results"),
        F.sum(F.greatest("_a", "_both")).alias("approx_results"),
        F.sum("_both").alias("found"),
    )
    return out.withColumn("recall", F.try_divide(F.col("found").cast("double"), F.col("exact_results")))
