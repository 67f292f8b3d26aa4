"""Catalog preparation: validity, repeats, projections and the price filter."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecrec.functions.embedding import DEFAULT_DIM
from vecrec.functions.vectors import vector_problem, with_unit_vector

ATTRIBUTES = ("product_id", "name", "category", "price")
MIN_PRICE = 20.0


def valid_rows(catalog: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """Rows whose embedding has exactly ``dim`` finite components.

    Repeats of a row_id are kept; consumers that partition by row_id drop
    them where the copies meet, which saves a shuffle of the vectors.
    """
    return catalog.where(vector_problem(F.col("embedding"), dim).isNull())


def distinct_products(df: DataFrame) -> DataFrame:
    """One row per row_id.  Rows equal in row_id are copies of one product."""
    return df.dropDuplicates(["row_id"])


def valid_products(catalog: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """One row per product with a searchable vector."""
    return distinct_products(valid_rows(catalog, dim))


def project_vectors(catalog: DataFrame) -> DataFrame:
    """Only what scoring needs: the key and the vector as array<double>."""
    return catalog.select("row_id", F.col("embedding").cast("array<double>").alias("embedding"))


def project_attributes(catalog: DataFrame) -> DataFrame:
    """The product details returned with each hit, keyed by row_id."""
    return catalog.select("row_id", *ATTRIBUTES)


def price_passes(price: Column, min_price: float = MIN_PRICE) -> Column:
    """Strictly above ``min_price``; NaN fails (Spark orders NaN above every
    number, so ``NaN > 20`` alone would be true).

    NULL prices give NULL, which ``where`` treats as failing; the predicate is
    left un-wrapped so that Parquet scans can push it down.  Coalesce it when
    counting.
    """
    return (price > F.lit(min_price)) & ~F.isnan(price)


def filter_price(df: DataFrame, min_price: float = MIN_PRICE) -> DataFrame:
    return df.where(price_passes(F.col("price"), min_price))


def products_above_price(catalog: DataFrame, min_price: float = MIN_PRICE) -> DataFrame:
    """Distinct products priced strictly above ``min_price``, vector ignored.

    The price predicate is applied before the de-duplicating shuffle, so it
    is pushed into the Parquet scan and only passing rows move.
    """
    return distinct_products(filter_price(project_attributes(catalog), min_price))


def unit_vectors(catalog: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """``row_id, unit_embedding`` for every valid product; zero vectors stay zero."""
    vecs = valid_products(project_vectors(catalog), dim)
    return with_unit_vector(vecs, "embedding", "unit_embedding").select("row_id", "unit_embedding")


# --- Reference SQL (DuckDB, raw tables registered as views) ------------------

VALID_PRODUCTS_SQL = """
SELECT DISTINCT ON (row_id) *
FROM product_catalog
WHERE embedding IS NOT NULL AND len(embedding) = 384
  AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
"""

PRODUCTS_ABOVE_PRICE_SQL = """
SELECT DISTINCT ON (row_id) row_id, product_id, name, category, price
FROM product_catalog
WHERE price > 20.0 AND NOT isnan(price)
"""

UNIT_VECTOR_STORE_SQL = f"""
WITH v AS ({VALID_PRODUCTS_SQL}),
n AS (SELECT row_id, embedding, sqrt(list_sum(list_transform(embedding, lambda x: x * x))) AS norm FROM v)
SELECT row_id,
       CASE WHEN norm > 0 THEN list_transform(embedding, lambda x: x / norm)
            ELSE list_transform(embedding, lambda x: 0.0) END AS unit_embedding
FROM n
"""
