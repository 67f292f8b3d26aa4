"""Answers to queries that arrive as vectors: within categories, and before and after a change of the catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecrec.functions.embedding import DEFAULT_DIM
from vecrec.functions.vectors import is_zero_vector, with_unit_vector
from vecrec.operators.products import ATTRIBUTES, MIN_PRICE, filter_price, price_passes, valid_rows
from vecrec.operators.search import exact_top_k, top_k


def query_directions(queries: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """``vector_id, query_embedding`` (unit length) of each query whose vector has a direction; repeated rows are one."""
    usable = valid_rows(queries, dim).where(~is_zero_vector(F.col("embedding"))).dropDuplicates(["vector_id"])
    return with_unit_vector(usable, "embedding", "query_embedding").select("vector_id", "query_embedding")


def recommend_in_category(
    queries: DataFrame, catalog: DataFrame, k: int = 10, min_price: float = MIN_PRICE, dim: int = DEFAULT_DIM
) -> DataFrame:
    """Per query and category: the ``k`` most similar products of that category priced above ``min_price``.

    Categories are compared exactly as stored; products without one are left
    out.  Products that may not be recommended are dropped before the search,
    so every query gets ``k`` products of each category that has as many.
    """
    eligible = filter_price(valid_rows(catalog, dim), min_price).where("category IS NOT NULL")
    found = exact_top_k(
        query_directions(queries, dim), eligible, k, ["vector_id"], ATTRIBUTES, dim, n_products=catalog.count(), per="category"
    )
    return found.select("vector_id", "category", "rank", "row_id", "product_id", "name", "price", "similarity")


def latest_changes(changes: DataFrame) -> DataFrame:
    """The change that decides about each product: the one with the latest ``changed_at``, then the greatest ``change_id``.

    The result does not depend on the order of arrival or on repeated rows.
    """
    values = F.struct(*[c for c in changes.columns if c != "row_id"])
    last = F.max_by(values, F.struct("changed_at", "change_id")).alias("last")
    return changes.groupBy("row_id").agg(last).select("row_id", "last.*")


def preview_update(
    queries: DataFrame,
    catalog: DataFrame,
    changes: DataFrame,
    k: int = 10,
    min_price: float = MIN_PRICE,
    dim: int = DEFAULT_DIM,
) -> DataFrame:
    """Products that would enter or leave each query's recommendations if ``changes`` were published.

    Recommendations are the ``k`` most similar products, without those priced
    ``min_price`` or less.  One search serves both catalogs: it ranks products
    that stay as they are, replaced ones and new ones apart, and each catalog's
    answer is merged from two of the three.
    """
    columns = ["row_id", "embedding", *ATTRIBUTES]
    last = latest_changes(changes)
    old = catalog.join(last.select("row_id", F.lit("old").alias("changed")), "row_id", "left")
    old = old.select(*columns, F.coalesce("changed", F.lit("both")).alias("version"))
    new = last.where("NOT removed").select(*columns, F.lit("new").alias("version"))
    products = valid_rows(old.unionByName(new), dim)
    found = exact_top_k(
        query_directions(queries, dim), products, k, ["vector_id"], ["name", "price", "version"], dim, per="version"
    ).drop("rank")

    versions = F.when(F.col("version") == "both", F.array(F.lit("old"), F.lit("new"))).otherwise(F.array("version"))
    answers = top_k(found.withColumn("catalog", F.explode(versions)), k, ["vector_id", "catalog"])
    answers = answers.where(price_passes(F.col("price"), min_price))
    one = F.first(F.struct("catalog", "name", "price", "similarity")).alias("only")
    changed = answers.groupBy("vector_id", "row_id").agg(F.count("*").alias("n"), one).where("n = 1")
    change = F.when(F.col("only.catalog") == "new", "entered").otherwise("left")
    return changed.select("vector_id", "row_id", change.alias("change"), "only.name", "only.price", "only.similarity")


# --- Reference SQL (DuckDB, raw tables registered as views) ------------------

_USABLE = "embedding IS NOT NULL AND len(embedding) = 384 AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0"
_DIRECTION = f"{_USABLE} AND len(list_filter(embedding, lambda x: x <> 0)) > 0"
_SIMILARITY = "coalesce(list_cosine_similarity(q.embedding, p.embedding), 0)"

RECOMMEND_IN_CATEGORY_SQL = f"""
WITH q AS (SELECT DISTINCT ON (vector_id) vector_id, embedding FROM query_vectors WHERE {_DIRECTION}),
p AS (
    SELECT DISTINCT ON (row_id) * FROM product_catalog
    WHERE {_USABLE} AND category IS NOT NULL AND price > 20.0 AND NOT isnan(price)
),
s AS (
    SELECT q.vector_id, p.category, p.row_id, p.product_id, p.name, p.price,
           CASE WHEN len(list_filter(p.embedding, lambda x: x <> 0)) = 0 THEN 0 ELSE {_SIMILARITY} END AS similarity
    FROM q, p
)
SELECT vector_id, category,
       row_number() OVER (PARTITION BY vector_id, category ORDER BY similarity DESC, row_id DESC)::INT AS rank,
       row_id, product_id, name, price, similarity
FROM s QUALIFY rank <= 10
"""

PREVIEW_UPDATE_SQL = f"""
WITH q AS (SELECT DISTINCT ON (vector_id) vector_id, embedding FROM query_vectors WHERE {_DIRECTION}),
last AS (SELECT * FROM product_changes QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) = 1),
old AS (SELECT DISTINCT ON (row_id) row_id, name, price, embedding FROM product_catalog),
p AS (
    SELECT 'left' AS change, * FROM old
    UNION ALL SELECT 'entered', * FROM old WHERE row_id NOT IN (SELECT row_id FROM last)
    UNION ALL SELECT 'entered', row_id, name, price, embedding FROM last WHERE NOT removed
),
s AS (
    SELECT q.vector_id, p.row_id, p.change, p.name, p.price,
           CASE WHEN len(list_filter(p.embedding, lambda x: x <> 0)) = 0 THEN 0 ELSE {_SIMILARITY} END AS similarity
    FROM q, (SELECT * FROM p WHERE {_USABLE}) p
),
a AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY vector_id, change ORDER BY similarity DESC, row_id DESC) AS rank FROM s
    ) WHERE rank <= 10 AND price > 20.0 AND NOT isnan(price)
)
SELECT vector_id, row_id, change, name, price, similarity
FROM a QUALIFY count(*) OVER (PARTITION BY vector_id, row_id) = 1
"""
