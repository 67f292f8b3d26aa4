"""Reports over the raw product catalog: data problems, size, category lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecrec.functions.embedding import DEFAULT_DIM
from vecrec.functions.vectors import all_finite, is_zero_vector

# The category vocabulary the catalog is generated from; anything else is unknown.
KNOWN_CATEGORIES = ("electronics", "books", "clothing", "home")

PROBLEMS = (
    "repeated_row",
    "null_embedding",
    "wrong_length",
    "non_finite_component",
    "zero_vector",
    "null_price",
    "nan_price",
    "null_category",
    "unknown_category",
)


def catalog_quality_report(catalog: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """Distinct products having each data problem; always one row per problem.

    Flags are computed row by row before the shuffle, so only ``row_id`` and
    nine booleans move; the final aggregate is a single row then unpivoted.
    """
    e, price, cat = F.col("embedding"), F.col("price"), F.col("category")
    full = e.isNotNull() & (F.size(e) == dim)
    flags = {
        "null_embedding": e.isNull(),
        "wrong_length": e.isNotNull() & (F.size(e) != dim),
        "non_finite_component": full & ~all_finite(e),
        "zero_vector": full & is_zero_vector(e),
        "null_price": price.isNull(),
        "nan_price": F.coalesce(F.isnan(price), F.lit(False)),
        "null_category": cat.isNull(),
        "unknown_category": cat.isNotNull() & ~cat.isin(*KNOWN_CATEGORIES),
    }
    rows = catalog.select("row_id", *[F.coalesce(c, F.lit(False)).alias(n) for n, c in flags.items()])
    per_product = rows.groupBy("row_id").agg(
        (F.count(F.lit(1)) > 1).alias("repeated_row"), *[F.max(n).alias(n) for n in flags]
    )
    totals = per_product.agg(*[F.count(F.when(F.col(p), 1)).alias(p) for p in PROBLEMS])
    stack = ", ".join(f"'{p}', `{p}`" for p in PROBLEMS)
    return totals.selectExpr(f"stack({len(PROBLEMS)}, {stack}) as (problem, products)").select(
        "problem", F.col("products").cast("long")
    )


def catalog_stats(catalog: DataFrame) -> DataFrame:
    """One row: total rows, distinct products, dimension range and vector MiB.

    Only ``row_id`` and the vector length are shuffled to de-duplicate.
    """
    per_product = catalog.select("row_id", F.size("embedding").alias("_dim"), F.col("embedding").isNull().alias("_null")).groupBy(
        "row_id"
    ).agg(F.count(F.lit(1)).alias("_rows"), F.first(F.when(~F.col("_null"), F.col("_dim")), True).alias("_dim"))
    return per_product.agg(
        F.sum("_rows").cast("long").alias("total_rows"),
        F.count(F.lit(1)).cast("long").alias("products"),
        F.min("_dim").cast("int").alias("min_dim"),
        F.max("_dim").cast("int").alias("max_dim"),
        (F.coalesce(F.sum("_dim"), F.lit(0)).cast("double") * 8.0 / float(2**20)).alias("vector_mib"),
    )


def category_index(catalog: DataFrame) -> DataFrame:
    """Per category value exactly as stored: its products' row_ids, ascending.

    Repeats are removed by a shuffle on ``(category, row_id)`` only.  The
    output holds one array per category by definition; for catalogs too large
    for one row per category, write :func:`category_members` partitioned by
    category instead.
    """
    members = category_members(catalog)
    return members.groupBy("category").agg(F.array_sort(F.collect_list("row_id")).alias("row_ids"))


def category_members(catalog: DataFrame) -> DataFrame:
    """``category, row_id`` once per distinct product (long form of the index)."""
    return catalog.select("row_id", "category").dropDuplicates(["row_id"])


def write_category_index(catalog: DataFrame, path: str) -> None:
    """Store the long form in one folder per category, sorted by row_id within.

    The folder column ``category_key`` is the category with a leading ``=``,
    or ``null``: a folder name can hold neither null nor the empty string. The
    files keep ``category`` itself. Readers filtering on the key read only its
    folder, and no category is ever gathered into one row or task.
    """
    key = F.coalesce(F.concat(F.lit("="), "category"), F.lit("null"))
    members = category_members(catalog).withColumn("category_key", key)
    members.repartitionByRange("category_key", "row_id").sortWithinPartitions("category_key", "row_id").write.mode(
        "overwrite"
    ).partitionBy("category_key").parquet(path)


# --- Reference SQL (DuckDB, raw tables registered as views) ------------------

CATALOG_QUALITY_REPORT_SQL = """
WITH flags AS (
    SELECT row_id,
           count(*) > 1 AS repeated_row,
           bool_or(embedding IS NULL) AS null_embedding,
           bool_or(embedding IS NOT NULL AND len(embedding) <> 384) AS wrong_length,
           bool_or(len(embedding) = 384
                   AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) > 0) AS non_finite_component,
           bool_or(len(embedding) = 384 AND len(list_filter(embedding, lambda x: x <> 0)) = 0) AS zero_vector,
           bool_or(price IS NULL) AS null_price,
           bool_or(isnan(price)) AS nan_price,
           bool_or(category IS NULL) AS null_category,
           bool_or(category NOT IN ('electronics', 'books', 'clothing', 'home')) AS unknown_category
    FROM product_catalog GROUP BY row_id
)
SELECT problem, count(*) FILTER (WHERE flag) AS products
FROM flags
UNPIVOT (flag FOR problem IN (repeated_row, null_embedding, wrong_length, non_finite_component,
                              zero_vector, null_price, nan_price, null_category, unknown_category))
GROUP BY problem
"""

CATALOG_STATS_SQL = """
WITH p AS (SELECT DISTINCT ON (row_id) row_id, len(embedding) AS dim FROM product_catalog)
SELECT (SELECT count(*) FROM product_catalog) AS total_rows,
       count(*) AS products,
       min(dim)::INTEGER AS min_dim,
       max(dim)::INTEGER AS max_dim,
       coalesce(sum(dim), 0) * 8 / 1048576.0 AS vector_mib
FROM p
"""

CATEGORY_INDEX_SQL = """
SELECT category, list(row_id ORDER BY row_id) AS row_ids
FROM (SELECT DISTINCT ON (row_id) row_id, category FROM product_catalog)
GROUP BY category
"""
