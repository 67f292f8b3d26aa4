"""Service responses: ordered results plus the query, count and optimisation tag.

One response per query id and service.  The services table is a small
deployment config (one row per running service); its rows are read once
and expanded into literal columns, so no join against it is needed.  The
search runs once for the largest fetch any service needs, and each service
then applies its own ``top_k``, ``min_price`` (and ``overfetch``) rules to
those ranked candidates.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecrec.functions.embedding import DEFAULT_DIM, embed_text_set
from vecrec.operators import ann
from vecrec.operators.products import ATTRIBUTES
from vecrec.operators.recommend import distinct_queries, fan_out, text_counts, text_hits

#: Responses whose documents one task sorts by route and writes.
DOCUMENT_ROWS = 50_000


def _service_rows(services: DataFrame, approximate: bool) -> list:
    cond = F.col("index_params").isNotNull() if approximate else F.col("index_params").isNull()
    return services.where(cond).select("route", "optimization", "top_k", "min_price", "overfetch").collect()


def _service_array(rows) -> F.Column:
    return F.array(*[
        F.struct(
            F.lit(r["route"]).alias("route"),
            F.lit(r["optimization"]).cast("string").alias("optimization"),
            F.lit(r["top_k"]).cast("int").alias("top_k"),
            F.lit(r["min_price"]).cast("double").alias("min_price"),
            F.lit(r["overfetch"] or 1).cast("int").alias("fetch_factor"),
        )
        for r in rows
    ])


def _assemble(queries: DataFrame, counts: DataFrame, hits: DataFrame, rows) -> DataFrame:
    """Apply each service's rules to per-text ranked hits and nest the results."""
    spark = queries.sparkSession
    if not rows:
        return spark.createDataFrame([], _EMPTY_SCHEMA)
    svc = _service_array(rows)
    per = hits.select("*", F.explode(svc).alias("_s")).select(
        "*", "_s.route", "_s.top_k", "_s.min_price", "_s.fetch_factor"
    ).drop("_s")
    per = per.where(F.col("rank") <= F.col("top_k") * F.col("fetch_factor")).where(
        F.coalesce((F.col("price") > F.col("min_price")) & ~F.isnan("price"), F.lit(False))
    )
    w = Window.partitionBy("query", "route").orderBy("rank")
    per = per.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= F.col("top_k"))
    item = F.struct("_r", "product_id", "name", "category", "price", "similarity")
    nested = per.groupBy("query", "route").agg(
        F.array_sort(F.collect_list(item)).alias("_items")
    )
    texts = counts.select("query", F.explode(svc).alias("_s")).select(
        "query", "_s.route", "_s.optimization"
    )
    per_text = texts.join(nested, ["query", "route"], "left").select(
        "query",
        "route",
        "optimization",
        F.transform(
            F.coalesce(F.col("_items"), F.array().cast(nested.schema["_items"].dataType)),
            lambda s: F.struct(
                s["product_id"].alias("product_id"),
                s["name"].alias("name"),
                s["category"].alias("category"),
                s["price"].alias("price"),
                s["similarity"].alias("similarity"),
            ),
        ).alias("results"),
    )
    out = fan_out(queries, per_text, counts)
    return out.select(
        "query_id", "route", "query", F.size("results").alias("num_results"), "optimization", "results"
    )


_EMPTY_SCHEMA = (
    "query_id long, route string, query string, num_results int, optimization string, "
    "results array<struct<product_id:string,name:string,category:string,price:double,similarity:double>>"
)


def exact_responses(queries: DataFrame, catalog: DataFrame, services: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """Responses of every exact service (services without index settings)."""
    rows = _service_rows(services, approximate=False)
    fetch = max([r["top_k"] for r in rows] or [1])
    q, counts, hits = text_hits(queries, catalog, fetch, dim)
    return _assemble(q, counts, hits, rows)


def ann_responses(
    queries: DataFrame,
    catalog: DataFrame,
    services: DataFrame,
    index: ann.CellIndex | None = None,
    dim: int = DEFAULT_DIM,
) -> DataFrame:
    """Responses of every approximate service, from cell-index candidates."""
    rows = _service_rows(services, approximate=True)
    fetch = max([r["top_k"] * (r["overfetch"] or 1) for r in rows] or [1])
    index = index or ann.build_cell_index(catalog, dim=dim)
    q = distinct_queries(queries, queries.count())
    counts = text_counts(q)
    vecs = embed_text_set(counts, dim)
    hits = ann.search_cells(index, vecs, fetch, ("query",), ATTRIBUTES)
    return _assemble(q, counts, hits, rows)


def response_documents(responses: DataFrame) -> DataFrame:
    """One JSON document per response: ``results`` plus ``metadata``.

    ``to_json`` leaves out NULL fields, so the slow service's response has no
    ``optimization`` key, as its API does.
    """
    meta = F.struct("query", "num_results", "optimization").alias("metadata")
    return responses.select(
        "query_id", "route", F.to_json(F.struct("results", meta)).alias("document")
    )


def write_documents(responses: DataFrame, path: str) -> DataFrame:
    """Store the responses, then their JSON documents; return the stored responses.

    The responses are computed once: the documents are derived from the
    stored table rather than by running the search a second time.  Equal
    results make that table small, so its documents are spread by their number.
    """
    from vecrec.sources.tables import write_and_read_back

    stored = write_and_read_back(responses.sparkSession, responses, f"{path}/responses")
    parts = max(1, math.ceil(stored.count() / DOCUMENT_ROWS))
    documents = response_documents(stored.repartition(parts, "query_id")).select("route", "document")
    documents.write.partitionBy("route").text(f"{path}/documents")
    return stored


# --- Reference SQL (DuckDB, raw tables registered as views) ------------------


def _responses_sql() -> str:
    from vecrec.operators.recommend import _ALL_QUERIES, _ALL_TEXTS, _scored_sql

    return _scored_sql(_ALL_TEXTS, _ALL_QUERIES) + """
, svc AS (SELECT route, optimization, top_k, min_price FROM services WHERE index_params IS NULL),
kept AS (
    SELECT ranked.query_id, svc.route, ranked.r, product_id, name, category, price, similarity,
           row_number() OVER (PARTITION BY ranked.query_id, svc.route ORDER BY ranked.r) AS k
    FROM ranked JOIN svc ON ranked.r <= svc.top_k
    WHERE price > svc.min_price AND NOT isnan(price)
),
agg AS (
    SELECT query_id, route,
           list({'product_id': product_id, 'name': name, 'category': category,
                 'price': price, 'similarity': similarity} ORDER BY r) AS results
    FROM kept GROUP BY query_id, route
)
SELECT q.query_id, svc.route, q.query, coalesce(len(agg.results), 0)::INTEGER AS num_results,
       svc.optimization, coalesce(agg.results, []) AS results
FROM q CROSS JOIN svc LEFT JOIN agg ON agg.query_id = q.query_id AND agg.route = svc.route
"""


EXACT_RESPONSES_SQL = _responses_sql()
