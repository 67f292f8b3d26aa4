"""Seeded synthetic product catalog, generated in parallel by Spark.

Matches the distributions of the service's generator rather than its exact
values: ids ``prod_NNNNNN``, names ``Product N``, a category drawn uniformly
from four, a price uniform on [10, 1000) and a ``dim``-component vector of
independent standard normals (not normalised).

Every random draw is a hash of ``(seed, row_id, column, component)``, so a
row's values do not depend on how the rows are partitioned; ``rand(seed)``
would change with the partition layout.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vecrec.functions.embedding import DEFAULT_DIM
from vecrec.operators.catalog_reports import KNOWN_CATEGORIES
from vecrec.sources.tables import write_parquet

_TWO_POW_53 = float(2**53)
#: Products of one catalog that a task makes at a time.
CHUNK_ROWS = 10_000


def _uniform(seed: Column, *parts: Column | str) -> Column:
    """A uniform draw in (0, 1) from a 64-bit hash of the given parts."""
    h = F.xxhash64(seed, *[F.lit(p) if isinstance(p, str) else p for p in parts])
    return (F.pmod(h, F.lit(2**53)).cast("double") + F.lit(0.5)) / F.lit(_TWO_POW_53)


def generate_catalog(
    spark: SparkSession,
    n: int = 500_000,
    dim: int = DEFAULT_DIM,
    seed: int = 42,
    partitions: int | None = None,
) -> DataFrame:
    """``row_id, product_id, name, category, price, embedding`` for ``n`` products."""
    ids = spark.range(0, n, 1, partitions or spark.sparkContext.defaultParallelism).withColumnRenamed(
        "id", "row_id"
    )
    return ids.select("row_id", *_product_columns(F.lit(seed).cast("long"), dim))


def catalogs_from_specs(specs: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """The catalogs that ``specs(catalog_id, seed, n_products)`` orders, in one table.

    Equal seeds give equal products.  Large catalogs are made in chunks, so
    that one order spreads over many tasks.
    """
    chunks = F.sequence(F.lit(0).cast("long"), F.floor((F.col("n_products") - 1) / CHUNK_ROWS))
    wanted = specs.distinct().where("n_products > 0").select("*", F.explode(chunks).alias("chunk"))
    first = F.col("chunk") * CHUNK_ROWS
    last = F.least(first + CHUNK_ROWS, "n_products") - 1
    tasks = 4 * specs.sparkSession.sparkContext.defaultParallelism
    rows = wanted.repartition(tasks, "catalog_id", "chunk").select(
        "catalog_id", "seed", F.explode(F.sequence(first, last)).alias("row_id")
    )
    return rows.select("catalog_id", "row_id", *_product_columns(F.col("seed"), dim))


def _product_columns(seed: Column, dim: int) -> list[Column]:
    """All columns of a product but its ``row_id``, drawn from ``seed`` and that."""
    rid = F.col("row_id")
    cats = F.array(*[F.lit(c) for c in KNOWN_CATEGORIES])
    pick = (F.floor(_uniform(seed, rid, "category") * len(KNOWN_CATEGORIES)) + 1).cast("int")

    def normal(j: Column) -> Column:
        u1 = _uniform(seed, rid, "embedding_u1", j)
        u2 = _uniform(seed, rid, "embedding_u2", j)
        return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)

    return [
        F.format_string("prod_%06d", rid).alias("product_id"),
        F.format_string("Product %d", rid).alias("name"),
        F.element_at(cats, pick).alias("category"),
        (F.lit(10.0) + _uniform(seed, rid, "price") * F.lit(990.0)).alias("price"),
        F.transform(F.sequence(F.lit(0), F.lit(dim - 1)), normal).alias("embedding"),
    ]


def write_catalog(df: DataFrame, path: str) -> None:
    """Write the catalog to ``path`` as Parquet."""
    write_parquet(df, path)
