"""What a stored cell index is used for besides answering queries: products like
a product, measuring the search effort, and serving all services from stored data."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecrec.functions.vectors import with_unit_vector
from vecrec.operators.ann import TRIALS, CellIndex, recommend_ann, search_cells, search_efforts, sufficient_candidates
from vecrec.operators.recommend import RESULT_COLUMNS, recommend_exact
from vecrec.operators.search import exact_top_k

LEAST_EFFORT = 25


def similar_products(index: CellIndex, k: int = 10) -> DataFrame:
    """``row_id, rank, similar_row_id, similarity``: the ``k`` nearest others of every product.

    Products without a direction (zero vectors) are left out on both sides.
    How far to probe is settled on ``TRIALS`` of the products themselves,
    which lie much closer to their neighbours than search queries do.
    """
    spark = index.products.sparkSession
    index = replace(index, zeros=index.zeros.limit(0))
    vectors = with_unit_vector(index.products, "embedding", "query_embedding").select(
        F.col("row_id").alias("query"), "query_embedding"
    )
    trials = spark.createDataFrame(vectors.orderBy(F.xxhash64("query"), "query").limit(TRIALS).toArrow())
    effort = max(10 * k, sufficient_candidates(index, trials, k + 1))
    # one more than wanted, as a product also finds itself
    found = search_cells(index, vectors, k + 1, candidates=effort).where("row_id != query")
    rank = F.row_number().over(Window.partitionBy("query").orderBy("rank"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select(F.col("query").alias("row_id"), "rank", F.col("row_id").alias("similar_row_id"), "similarity")


def effort_report(texts: DataFrame, index: CellIndex, n: int = 20, recall: float = 0.9) -> DataFrame:
    """``effort, queries, recall, chosen``: what each search effort finds of the ``n`` nearest products.

    ``texts`` holds each distinct ``query`` with its ``query_embedding`` and
    ``_n``, the number of queries that ask it.  Effort is the number of
    products scored per query; it doubles until it covers the catalog.  The
    smallest one that reaches ``recall`` is chosen.  Without queries or
    products there are no rows.
    """
    products = index.products.select("row_id", "embedding").unionByName(index.zeros.select("row_id", "embedding"))
    size = products.count()
    efforts = [LEAST_EFFORT]
    while efforts[-1] < size:
        efforts.append(2 * efforts[-1])
    vectors = texts.select("query", "query_embedding")
    # a product as similar as the last exact one is as good an answer
    exact = exact_top_k(vectors, products, n, dim=index.dim).groupBy("query").agg(
        (F.min("similarity") - 1e-12).alias("least"), F.count("*").alias("wanted")
    )
    found = search_efforts(index, vectors, n, efforts)
    per_text = (
        found.join(exact.join(texts.select("query", "_n"), "query"), "query")
        .groupBy("effort", "query", "_n", "wanted")
        .agg(F.count_if(F.col("similarity") >= F.col("least")).alias("right"))
    )
    report = per_text.groupBy("effort").agg(
        F.sum("_n").alias("queries"), (F.sum(F.col("_n") * F.col("right") / F.col("wanted")) / F.sum("_n")).alias("recall")
    )
    first = F.min(F.when(F.col("recall") >= recall, F.col("effort"))).over(Window.partitionBy())
    return report.withColumn("chosen", F.coalesce(F.col("effort") == first, F.lit(False)))


def serve_all(queries: DataFrame, catalog: DataFrame, services: DataFrame, index: CellIndex) -> DataFrame:
    """Every service's answer to every query: ``service_id`` and the recommendation columns.

    Services are configuration, a handful of rows.  Those with equal settings
    share one search.  A service without index settings answers exactly.
    """
    settings: dict[tuple, list[int]] = {}
    for s in services.distinct().collect():
        exact = s["index_params"] is None
        key = (exact, s["top_k"], s["min_price"], s["overfetch"] or (1 if exact else 2))
        settings.setdefault(key, []).append(s["service_id"])
    answers = []
    for (exact, k, price, overfetch), ids in settings.items():
        if exact:
            found = recommend_exact(queries, catalog, k, price, overfetch, index.dim)
        else:
            found = recommend_ann(queries, catalog, k, overfetch, price, index, dim=index.dim)
        service = F.explode(F.array(*[F.lit(i).cast("long") for i in ids])).alias("service_id")
        answers.append(found.select(service, *RESULT_COLUMNS))
    if not answers:
        none = recommend_exact(queries.limit(0), catalog.limit(0), dim=index.dim)
        return none.select(F.lit(0).cast("long").alias("service_id"), *RESULT_COLUMNS)
    return reduce(DataFrame.unionByName, answers)
