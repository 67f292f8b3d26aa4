"""Cosine search of query vectors against product vectors.

Exact search compares every query with every product.  Two plans, chosen by
a count of the query vectors:

**One block of queries** (at most ``BLOCK_ROWS``, about 50 MB of vectors): the
block is broadcast and every product partition is scored where it is
stored, keeping its best ``k`` per query.  The catalog's vectors never move.

**More queries**: neither side can be broadcast, so the work is laid out as a
blocked matrix product (the same scheme as MLlib's ``BlockMatrix.multiply``):

* products are hashed on ``row_id`` into ``S`` slices of bounded size;
* query vectors are hashed on their key into ``B`` blocks of bounded size;
* cell ``(b, s)`` receives slice ``s`` and block ``b``: products are
  replicated ``B`` times and queries ``S`` times, never pairs of rows;
* a cogrouped Arrow kernel multiplies the two matrices of a cell in chunks
  and keeps only each query's best ``k`` products of that slice;
* a ranking window over at most ``S * k`` candidates per query gives the
  final top ``k`` (Spark plans it with a partial ``WindowGroupLimit``).

Task memory is bounded by the vectors of one slice and one block whatever the
catalog or query volume.  Slices and blocks are equally large, which moves the
fewest vectors for that memory.  Copies of a product (equal ``row_id``) hash to the
same slice, so the kernel drops repeats there instead of paying an extra
shuffle of the vectors.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from vecrec.functions.embedding import DEFAULT_DIM
from vecrec.operators.kernels import cell_kernel, pair_scan_kernel, per_value, scan_kernel, to_matrix
from vecrec.session import default_parallelism

#: Query vectors that one broadcast may hold.
BLOCK_ROWS = 16_384
#: Query keys that share one broadcast with their vectors, where every pair is returned.
BLOCK_KEYS = 1 << 22
#: Products and query vectors that meet in one task.
SLICE_ROWS = CELL_QUERIES = 32_768
#: The same where every pair is returned, so that a task returns at most a million rows at once.
PAIR_SLICE_ROWS = PAIR_CELL_QUERIES = 1_024
#: Candidates that one task ranks.
RANK_ROWS = 1 << 17
#: Tasks per task slot that score products in place.
SCAN_WAVES = 2


def _out_schema(query_vecs: DataFrame, products: DataFrame, key_cols, payload) -> StructType:
    fields = [query_vecs.schema[c] for c in key_cols]
    fields += [StructField("row_id", LongType()), StructField("similarity", DoubleType())]
    fields += [products.schema[c] for c in payload]
    return StructType(fields)


def plan_blocks(
    n_products: int,
    n_queries: int,
    parallelism: int,
    slice_rows: int = SLICE_ROWS,
    block_rows: int = CELL_QUERIES,
) -> tuple[int, int]:
    """Choose ``(slices, blocks)`` so every cell fits task memory.

    There are several cells per task slot (while each slice keeps a few
    hundred products) so small catalogs still use every core.
    """
    blocks = max(1, math.ceil(n_queries / block_rows))
    slices = max(1, math.ceil(n_products / slice_rows))
    # Several cells per task slot keep every core busy when cells hash
    # unevenly onto shuffle partitions; each slice keeps >= 256 products.
    slices = max(slices, min(math.ceil(4 * parallelism / blocks), max(1, n_products // 256)))
    return slices, blocks


def _slice_of(products: DataFrame, slices: int, n_products: int, per: str | None):
    """The slice of each product, the same for all its copies.

    With ``per``, products that share its value lie in as few slices as hold
    them: each slice returns ``k`` products per query for every value in it.
    """
    if per is None or slices == 1:
        return F.pmod(F.xxhash64("row_id"), F.lit(slices)).cast("int")
    rows = max(1, n_products // slices)
    place, start = F.pmod(F.xxhash64(per), F.lit(slices)), 0
    # Values with more products than a slice holds; there are at most as many as slices.
    for value, n in products.groupBy(per).count().where(F.col("count") > rows).collect():
        parts = min(slices, math.ceil(n / rows))
        spread = F.pmod(F.lit(start) + F.pmod(F.xxhash64("row_id"), F.lit(parts)), F.lit(slices))
        place, start = F.when(F.col(per).eqNullSafe(F.lit(value)), spread).otherwise(place), start + parts
    return place.cast("int")


def score_cells(
    query_vecs: DataFrame,
    products: DataFrame,
    k: int | None,
    key_cols: Sequence[str] = ("query",),
    payload: Sequence[str] = (),
    dim: int = DEFAULT_DIM,
    slices: int | None = None,
    blocks: int | None = None,
    n_products: int | None = None,
    per: str | None = None,
) -> DataFrame:
    """Per-cell candidates: ``key_cols, row_id, similarity, payload...``.

    ``query_vecs`` holds ``key_cols`` and a unit ``query_embedding``;
    ``products`` holds ``row_id``, ``embedding`` (any norm, ``dim`` finite
    components) and the ``payload`` columns to carry along with each hit.
    With ``k`` None the result is every (query, product) pair.
    ``n_products`` is an upper bound on the product rows (for example the
    raw catalog's row count, which Parquet answers from metadata).
    ``per`` names a payload column: ``k`` then counts for each of its values.
    """
    return _scored(query_vecs, products, k, key_cols, payload, dim, slices, blocks, n_products, per)[0]


def _scored(
    query_vecs: DataFrame, products: DataFrame, k, key_cols, payload, dim: int, slices, blocks, n_products, per
) -> tuple[DataFrame, int | None]:
    """The candidates of :func:`score_cells`, and how many there are at most, if that is known."""
    key_cols, payload, rows = list(key_cols), list(payload), None
    if k is not None and slices is None and blocks is None and per is None:
        n_query = query_vecs.count()
        if n_query <= BLOCK_ROWS:
            rows = scan_tasks(products) * n_query * k
            return broadcast_score(query_vecs, products, k, key_cols, payload, dim), rows
    if slices is None or blocks is None:
        n_prod = n_products = n_products if n_products is not None else products.count()
        n_query = 1 if blocks is not None else query_vecs.count()
        sizes = (PAIR_SLICE_ROWS, PAIR_CELL_QUERIES) if k is None else (SLICE_ROWS, CELL_QUERIES)
        s, b = plan_blocks(n_prod, n_query, default_parallelism(products.sparkSession), *sizes)
        rows = s * n_query * k if k is not None and per is None and slices is None and blocks is None else None
        slices, blocks = slices or s, blocks or b
    if per is not None and n_products is None:
        n_products = products.count()
    prods = products.select("row_id", "embedding", *payload)
    prods = prods.withColumn("_slc", _slice_of(prods, slices, n_products, per))
    prods = prods.withColumn("_blk", _spread(blocks))
    qs = query_vecs.select(*key_cols, "query_embedding").withColumn(
        "_blk", F.pmod(F.xxhash64(*key_cols), F.lit(blocks)).cast("int") if blocks > 1 else F.lit(0)
    )
    qs = qs.withColumn("_slc", _spread(slices))
    return cogroup_score(qs, prods, ["_blk", "_slc"], k, key_cols, payload, dim, per), rows


def scan_tasks(products: DataFrame) -> int:
    """How many tasks score products in place, at most."""
    return SCAN_WAVES * default_parallelism(products.sparkSession)


def broadcast_score(
    query_vecs: DataFrame,
    products: DataFrame,
    k: int,
    key_cols: Sequence[str],
    payload: Sequence[str] = (),
    dim: int = DEFAULT_DIM,
) -> DataFrame:
    """Candidates when all queries fit one block: the block is broadcast and
    the products are scored where they are stored, without moving them.

    Only call with at most ``BLOCK_ROWS`` queries (callers check the count);
    the broadcast is then at most ``BLOCK_ROWS * dim * 8`` bytes.  Each
    task returns its best ``k`` per query, so there are no more tasks than keep all
    slots busy, and candidates do not grow with the products.  Copies of a product in
    different partitions give identical candidates, which :func:`top_k`
    collapses.
    """
    key_cols, payload = list(key_cols), list(payload)
    spark = products.sparkSession
    block = query_vecs.select(*key_cols, "query_embedding").toArrow()
    if block.num_rows > BLOCK_ROWS:
        raise ValueError(f"{block.num_rows} queries exceed one broadcast block of {BLOCK_ROWS}")
    keys = block.select(key_cols)
    vectors = to_matrix(block.column("query_embedding"), dim) if block.num_rows else np.empty((0, dim))
    shared = spark.sparkContext.broadcast((keys, vectors))
    schema = _out_schema(query_vecs, products, key_cols, payload)
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields])
    return products.select("row_id", "embedding", *payload).coalesce(scan_tasks(products)).mapInArrow(
        scan_kernel(k, dim, shared, payload, arrow_schema), schema
    )


def _spread(n: int):
    """Copy a row into parts 0..n-1 (one part needs no copy)."""
    return F.explode(F.sequence(F.lit(0), F.lit(n - 1))) if n > 1 else F.lit(0)


def cogroup_score(
    queries: DataFrame,
    products: DataFrame,
    group_cols: Sequence[str],
    k: int | None,
    key_cols: Sequence[str],
    payload: Sequence[str] = (),
    dim: int = DEFAULT_DIM,
    per: str | None = None,
) -> DataFrame:
    """Score each group's queries against the same group's products.

    Both inputs carry ``group_cols``; the caller decides which products a
    query meets by the groups it places them in.  Each group is one task
    holding one product slice and one query block.
    """
    key_cols, payload, group_cols = list(key_cols), list(payload), list(group_cols)
    schema = _out_schema(queries, products, key_cols, payload)
    kernel = cell_kernel(k, dim, key_cols, payload, pa.schema([
        pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields
    ]))
    kernel = per_value(kernel, per) if per else kernel
    return (
        products.select(*group_cols, "row_id", "embedding", *payload)
        .groupBy(*group_cols)
        .cogroup(queries.select(*group_cols, *key_cols, "query_embedding").groupBy(*group_cols))
        .applyInArrow(kernel, schema)
    )


def _arrow_type(dt):
    from pyspark.sql.pandas.types import to_arrow_type

    return to_arrow_type(dt)


def rank_window(key_cols: Sequence[str]) -> Window:
    """Best first: similarity descending, ties broken by row_id descending."""
    return Window.partitionBy(*key_cols).orderBy(F.desc("similarity"), F.desc("row_id"))


def top_k(scored: DataFrame, k: int, key_cols: Sequence[str] = ("query",), rows: int | None = None) -> DataFrame:
    """Keep each key's ``k`` best rows with their ``rank`` 1..k.

    A product found through several copies counts once, with its highest
    similarity: copies scored in different batches can differ in the last bit.
    Both windows use one shuffle by key.  Candidates are so alike that their size
    in a shuffle says little about the memory it takes to rank them, so they are
    spread by their number where ``rows`` tells how many there are at most.
    """
    key_cols = list(key_cols)
    parts = [] if rows is None else [max(1, math.ceil(rows / RANK_ROWS))]
    copies = Window.partitionBy(*key_cols, "row_id").orderBy(F.desc("similarity"))
    once = scored.repartition(*parts, *key_cols).withColumn("_copy", F.row_number().over(copies)).where("_copy = 1")
    ranked = once.drop("_copy").withColumn("rank", F.row_number().over(rank_window(key_cols)))
    return ranked.where(F.col("rank") <= k)


def exact_top_k(
    query_vecs: DataFrame,
    products: DataFrame,
    k: int,
    key_cols: Sequence[str] = ("query",),
    payload: Sequence[str] = (),
    dim: int = DEFAULT_DIM,
    slices: int | None = None,
    blocks: int | None = None,
    n_products: int | None = None,
    per: str | None = None,
) -> DataFrame:
    """Each query's ``k`` most similar products, ranked 1..min(k, products).

    With ``per``, the ``k`` most similar ones of each value of that payload
    column, ranked apart.  Products are not dealt out by it, so a value that
    most products share is no larger task.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    cands, rows = _scored(query_vecs, products, k, key_cols, payload, dim, slices, blocks, n_products, per)
    return top_k(cands, k, [*key_cols, per] if per else key_cols, rows)


def score_all(
    query_vecs: DataFrame,
    products: DataFrame,
    key_cols: Sequence[str] = ("query",),
    dim: int = DEFAULT_DIM,
    slices: int | None = None,
    blocks: int | None = None,
    n_products: int | None = None,
) -> DataFrame:
    """Similarity of every (query, product) pair: the full score matrix."""
    return score_cells(query_vecs, products, None, key_cols, (), dim, slices, blocks, n_products)


def score_all_in_place(
    query_vecs: DataFrame, products: DataFrame, key: str, dim: int = DEFAULT_DIM, n_products: int | None = None
) -> DataFrame:
    """The full score matrix of one block of queries: ``key, row_id, similarity``.

    ``query_vecs`` holds distinct unit vectors, ``query_embedding``, each with the
    array ``key`` of all queries that share it.  Both are broadcast, so only
    call with at most ``BLOCK_ROWS`` vectors and ``BLOCK_KEYS`` queries (callers
    check the counts).  Products move once, to bring copies together; pairs are
    returned bit by bit as they are scored, and neither kept nor moved.
    """
    spark = products.sparkSession
    block = query_vecs.select(key, "query_embedding").toArrow()
    keys = block.column(key).combine_chunks()
    if len(block) > BLOCK_ROWS or len(keys.flatten()) > BLOCK_KEYS:
        raise ValueError(f"{len(block)} vectors of {len(keys.flatten())} queries exceed one broadcast block")
    owner = np.repeat(np.arange(len(keys)), keys.value_lengths().to_numpy())
    vectors = to_matrix(block.column("query_embedding"), dim) if len(block) else np.empty((0, dim))
    shared = spark.sparkContext.broadcast((keys.flatten(), owner, vectors))
    schema = StructType([
        StructField(key, query_vecs.schema[key].dataType.elementType),
        StructField("row_id", LongType()),
        StructField("similarity", DoubleType()),
    ])
    arrow_schema = pa.schema([pa.field(f.name, _arrow_type(f.dataType)) for f in schema.fields])
    n_products = n_products if n_products is not None else products.count()
    slices, _ = plan_blocks(n_products, 1, default_parallelism(spark))
    once = products.select("row_id", "embedding").repartition(slices, "row_id").dropDuplicates(["row_id"])
    return once.mapInArrow(pair_scan_kernel(dim, shared, arrow_schema), schema)


def first_k_passing(ranked: DataFrame, passes, k: int, key_cols: Sequence[str] = ("query",)) -> DataFrame:
    """Walk each key's ranked candidates, keep those where ``passes`` holds, stop at ``k``.

    ``rank`` is renumbered 1..m over the kept rows.  The running count shares
    the ranking window's partitioning, so it adds no shuffle.
    """
    w = rank_window(key_cols).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    kept = ranked.withColumn("_pass", F.coalesce(passes, F.lit(False))).withColumn(
        "_kept", F.sum(F.col("_pass").cast("int")).over(w)
    )
    return (
        kept.where(F.col("_pass") & (F.col("_kept") <= k))
        .withColumn("rank", F.col("_kept").cast("int"))
        .drop("_pass", "_kept")
    )
