"""Named jobs: each reads the raw tables from a data folder and returns a DataFrame.

Every job takes ``(spark, data_dir)`` where ``data_dir`` holds one Parquet
table per name (``product_catalog.parquet``, ``search_queries.parquet``,
``request_log.parquet``, ``services.parquet``...).  Jobs that produce a
stored table write it below the session's shared folder
(``spark.checkpoint.dir``) and return it as read back.
"""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecrec.functions.embedding import DEFAULT_DIM, embed_distinct_queries, embed_text_set
from vecrec.functions.vectors import with_unit_vector
from vecrec.operators import ann, catalog_reports, index_use, latency, recommend, responses, run_review, run_statistics, vector_queries
from vecrec.operators.products import products_above_price, unit_vectors
from vecrec.session import exists, files_fingerprint, new_table_path, shared_dir
from vecrec.sources import generate, ingest
from vecrec.sources.tables import read_table, stream_source, table_path, write_and_read_back, write_parquet, written_once
from vecrec.streaming import changing_catalog, latency_stream, recommend_stream


def _catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_catalog")


def _queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_queries")


def _log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "request_log")


def _services(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "services")


# --- ingestion --------------------------------------------------------------


def load_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean catalog (valid vectors, one row per product), written and read back."""
    out = new_table_path(spark, "catalog")
    return ingest.write_ingested(ingest.clean_catalog(_catalog(spark, data_dir)), out)


def ingest_search_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queries table (one row per query id with text), written and read back."""
    out = new_table_path(spark, "queries")
    return ingest.write_ingested(ingest.clean_queries(_queries(spark, data_dir)), out)


def ingest_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Request table (one row per request, URL split, validity marked), written and read back."""
    out = new_table_path(spark, "requests")
    return ingest.write_ingested(ingest.clean_request_log(_log(spark, data_dir)), out)


# --- catalog ----------------------------------------------------------------


def generate_catalogs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthetic catalogs for tests, as ``catalog_specs`` orders them; their unit vectors are written beside them."""
    path = new_table_path(spark, "generated")
    made = generate.catalogs_from_specs(read_table(spark, data_dir, "catalog_specs"))
    stored = write_and_read_back(spark, made, f"{path}/catalogs")
    units = with_unit_vector(stored, "embedding", "unit_embedding")
    write_parquet(units.select("catalog_id", "row_id", "unit_embedding"), f"{path}/unit-vectors")
    return stored


def catalog_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_reports.catalog_quality_report(_catalog(spark, data_dir))


def catalog_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_reports.catalog_stats(_catalog(spark, data_dir))


def category_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return catalog_reports.category_index(_catalog(spark, data_dir))


def products_above_min_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return products_above_price(_catalog(spark, data_dir))


def build_unit_vector_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit-length vectors of every valid product, written and read back."""
    return write_and_read_back(spark, unit_vectors(_catalog(spark, data_dir)), new_table_path(spark, "unit-vectors"))


# --- exact search -----------------------------------------------------------


def embed_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return embed_distinct_queries(_queries(spark, data_dir))


def score_all(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.score_matrix(_queries(spark, data_dir), _catalog(spark, data_dir))


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.exact_neighbours(_queries(spark, data_dir), _catalog(spark, data_dir), k=10)


def recommend_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagship: exact top 10, then price > 20; results table written and read back."""
    res = recommend.recommend_exact(_queries(spark, data_dir), _catalog(spark, data_dir))
    return write_and_read_back(spark, res, new_table_path(spark, "recommendations"))


def recommend_default_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.recommend_text(_catalog(spark, data_dir), recommend.DEFAULT_QUERY)


def recommend_exact_overfetch(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.recommend_exact(_queries(spark, data_dir), _catalog(spark, data_dir), overfetch=2)


def recommend_in_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """For category pages: each query's ten best products of every category that may be recommended."""
    return vector_queries.recommend_in_category(read_table(spark, data_dir, "query_vectors"), _catalog(spark, data_dir))


def preview_catalog_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """What would enter and leave each query's recommendations if the pending product changes were published."""
    changes = read_table(spark, data_dir, "product_changes")
    return vector_queries.preview_update(read_table(spark, data_dir, "query_vectors"), _catalog(spark, data_dir), changes)


def short_result_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.short_result_report(_queries(spark, data_dir), _catalog(spark, data_dir))


def build_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Responses of the exact services; JSON documents written beside them."""
    out = responses.exact_responses(
        _queries(spark, data_dir), _catalog(spark, data_dir), _services(spark, data_dir)
    )
    return responses.write_documents(out, new_table_path(spark, "responses"))


# --- approximate search -----------------------------------------------------


def train_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells with centroids and members; each product's cell written beside them."""
    cells, assignment = ann.train_cells(_catalog(spark, data_dir))
    path = new_table_path(spark, "cells")
    write_parquet(assignment, f"{path}/assignment")
    return write_and_read_back(spark, cells, f"{path}/cells")


def _index(spark: SparkSession, data_dir: str) -> ann.CellIndex:
    """The catalog's cell index, built once per catalog version and reused.

    It is stored below the shared folder under a fingerprint of the catalog
    files and the index settings, so every job over the same catalog loads
    the same index and a rewritten catalog gets a fresh one.
    """
    path = _prepared_path(spark, data_dir, f"cell-index-c{ann.MAX_CELLS}-d{DEFAULT_DIM}-r{ann.RECALL_GOAL}")
    index = ann.cell_index_for(_catalog(spark, data_dir), path)
    efforts = _prepared_path(spark, data_dir, "search-effort")
    if not exists(spark, efforts):
        return index
    # Reports on several sets of queries may be there; the largest effort suffices for all.
    return replace(index, effort=spark.read.parquet(f"{efforts}/*").where("chosen").agg(F.max("effort")).first()[0])


def _prepared_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where data derived from this version of the catalog are kept."""
    key = files_fingerprint(spark, table_path(data_dir, "product_catalog"))
    return f"{shared_dir(spark)}/vecrec/prepared/{key}/{name}"


def _prepared_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean catalog, written once per catalog version and reused."""
    folder = _prepared_path(spark, data_dir, "catalog")
    return written_once(spark, folder, lambda: ingest.clean_catalog(_catalog(spark, data_dir)).clean)


def build_ann_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid product's cell in the index that the approximate searches load.

    The index is built unless one of this catalog is stored already.  Zero
    vectors belong to no cell; every search considers them.
    """
    index = _index(spark, data_dir)
    zeros = index.zeros.select("row_id", F.lit(None).cast("int").alias("cell"))
    return index.products.select("row_id", "cell").unionByName(zeros)


def similar_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most similar others of every product, for product pages; written and read back."""
    found = index_use.similar_products(_index(spark, data_dir), k=10)
    return write_and_read_back(spark, found, new_table_path(spark, "similar-products"))


def tune_search_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall of the stored index at each search effort, and the smallest that suffices.

    The report is stored beside the index, where later searches find the chosen effort.
    """
    queries = _queries(spark, data_dir)
    counts = recommend.text_counts(recommend.distinct_queries(queries, queries.count()))
    texts = embed_text_set(counts).join(counts, "query")
    texts = write_and_read_back(spark, texts, new_table_path(spark, "query-vectors"))
    report = index_use.effort_report(texts, _index(spark, data_dir), n=20)
    return write_and_read_back(spark, report, f"{_prepared_path(spark, data_dir, 'search-effort')}/{uuid.uuid4().hex}")


def serve_prepared_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """All services' answers to all queries, from the stored catalog and index; written and read back."""
    catalog, index = _prepared_catalog(spark, data_dir), _index(spark, data_dir)
    answers = index_use.serve_all(_queries(spark, data_dir), catalog, _services(spark, data_dir), index)
    return write_and_read_back(spark, answers, new_table_path(spark, "served"))


def ann_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return ann.ann_neighbours(_queries(spark, data_dir), _catalog(spark, data_dir), n=20, index=_index(spark, data_dir))


def recommend_ann(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate service results, written and read back."""
    res = ann.recommend_ann(_queries(spark, data_dir), _catalog(spark, data_dir), index=_index(spark, data_dir))
    return write_and_read_back(spark, res, new_table_path(spark, "ann-recommendations"))


def build_ann_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    out = responses.ann_responses(
        _queries(spark, data_dir), _catalog(spark, data_dir), _services(spark, data_dir), _index(spark, data_dir)
    )
    return responses.write_documents(out, new_table_path(spark, "ann-responses"))


def ann_recall_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query id: recall@20 of the cell index against exact search."""
    queries, catalog = _queries(spark, data_dir), _catalog(spark, data_dir)
    approx = ann.ann_neighbours(queries, catalog, n=20, index=_index(spark, data_dir))
    exact = recommend.exact_neighbours(queries, catalog, k=20)
    return ann.recall_report(approx, exact, rows=20 * queries.count())


# --- streaming --------------------------------------------------------------


def recommend_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base = new_table_path(spark, "recommend-stream")
    source, file_glob = stream_source(spark, data_dir, "search_queries")
    return recommend_stream.run_to_completion(spark, source, _catalog(spark, data_dir), base, file_glob=file_glob)


def recommend_ann_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base = new_table_path(spark, "recommend-ann-stream")
    source, file_glob = stream_source(spark, data_dir, "search_queries")
    return recommend_stream.run_to_completion(
        spark,
        source,
        _catalog(spark, data_dir),
        base,
        approximate=True,
        file_glob=file_glob,
        index=_index(spark, data_dir),
    )


def serve_changing_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answers from a catalog and index that followed all product changes; written and read back."""
    base, index = new_table_path(spark, "changing-catalog"), _index(spark, data_dir)
    source, file_glob = stream_source(spark, data_dir, "product_changes")
    changing_catalog.follow(spark, source, index, base, file_glob=file_glob)
    _, current = changing_catalog.store_current(_catalog(spark, data_dir), index, base, f"{base}/current")
    answers = changing_catalog.recommend_by_vector(read_table(spark, data_dir, "query_vectors"), current)
    return write_and_read_back(spark, answers, f"{base}/answers")


def latency_summary_stream_job(spark: SparkSession, data_dir: str) -> DataFrame:
    base = new_table_path(spark, "latency-stream")
    source, file_glob = stream_source(spark, data_dir, "request_log")
    return latency_stream.run_to_completion(spark, source, base, file_glob=file_glob)


# --- load-test reports ------------------------------------------------------


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return latency.latency_summary(_log(spark, data_dir))


def latency_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return latency.latency_quantiles(_log(spark, data_dir))


def latency_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return latency.latency_quantiles_approx(_log(spark, data_dir))


def benchmark_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return latency.benchmark_report(_log(spark, data_dir))


def speedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return latency.speedup_report(_log(spark, data_dir))


def load_test_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_review.load_test_review(_log(spark, data_dir), read_table(spark, data_dir, "benchmark_runs"))


def latency_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each route's latency percentiles over seven days of comparable runs; summaries are stored once per log."""
    key = files_fingerprint(spark, table_path(data_dir, "request_log"))
    folder = f"{shared_dir(spark)}/vecrec/prepared/{key}/run-sketches"
    sketches = written_once(spark, folder, lambda: run_statistics.run_sketches(_log(spark, data_dir)))
    return run_statistics.latency_trend(sketches, read_table(spark, data_dir, "benchmark_runs"))


def speedup_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per run and optimised route: its speedup over the slow service, with a 95 % confidence interval."""
    return run_statistics.speedup_confidence(_log(spark, data_dir))


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return latency.request_outcomes(_log(spark, data_dir))


def latency_served_within(spark: SparkSession, data_dir: str) -> DataFrame:
    return latency.latency_served_within(_log(spark, data_dir))


def connection_times(spark: SparkSession, data_dir: str) -> DataFrame:
    return latency.connection_times(_log(spark, data_dir))


def wall_clock_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    return latency.wall_clock_throughput(_log(spark, data_dir))


def transfer_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return latency.transfer_report(_log(spark, data_dir))


def misrouted_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return latency.misrouted_requests(_log(spark, data_dir), _services(spark, data_dir))


def failure_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return latency.failure_reasons(_log(spark, data_dir))


def latency_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return latency.latency_samples(_log(spark, data_dir))


def concurrency_scaling(spark: SparkSession, data_dir: str) -> DataFrame:
    return latency.concurrency_scaling(_log(spark, data_dir))


def compare_endpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    return latency.compare_endpoints(_log(spark, data_dir))

