"""DuckDB statements of what jobs return, keyed by job name.

Each statement reads the raw tables registered as DuckDB views under their
table names.  The SQL itself lives beside the code of each job.
"""

from vecrec.functions.embedding import QUERY_VECTORS_SQL
from vecrec.operators import catalog_reports, latency, products, responses, run_review, vector_queries
from vecrec.sources import ingest

REFERENCE_SQL: dict[str, str] = {
    "load_catalog": ingest.CLEAN_CATALOG_SQL,
    "ingest_search_queries": ingest.CLEAN_QUERIES_SQL,
    "ingest_request_log": ingest.CLEAN_REQUEST_LOG_SQL,
    "catalog_quality_report": catalog_reports.CATALOG_QUALITY_REPORT_SQL,
    "catalog_stats": catalog_reports.CATALOG_STATS_SQL,
    "category_index": catalog_reports.CATEGORY_INDEX_SQL,
    "products_above_price": products.PRODUCTS_ABOVE_PRICE_SQL,
    "build_unit_vector_store": products.UNIT_VECTOR_STORE_SQL,
    "embed_queries": QUERY_VECTORS_SQL,
    "recommend_in_category": vector_queries.RECOMMEND_IN_CATEGORY_SQL,
    "preview_catalog_update": vector_queries.PREVIEW_UPDATE_SQL,
    "build_responses": responses.EXACT_RESPONSES_SQL,
    "latency_summary": latency.LATENCY_SUMMARY_SQL,
    "latency_summary_stream": latency.LATENCY_SUMMARY_SQL,
    "latency_quantiles": latency.LATENCY_QUANTILES_SQL,
    "benchmark_report": latency.BENCHMARK_REPORT_SQL,
    "speedup_report": latency.SPEEDUP_REPORT_SQL,
    "request_outcomes": latency.REQUEST_OUTCOMES_SQL,
    "latency_served_within": latency.LATENCY_SERVED_WITHIN_SQL,
    "connection_times": latency.CONNECTION_TIMES_SQL,
    "wall_clock_throughput": latency.WALL_CLOCK_THROUGHPUT_SQL,
    "transfer_report": latency.TRANSFER_REPORT_SQL,
    "misrouted_requests": latency.MISROUTED_REQUESTS_SQL,
    "failure_reasons": latency.FAILURE_REASONS_SQL,
    "latency_samples": latency.LATENCY_SAMPLES_SQL,
    "concurrency_scaling": latency.CONCURRENCY_SCALING_SQL,
    "load_test_review": run_review.LOAD_TEST_REVIEW_SQL,
}

# Key columns of each job's output, for comparing row sets.
KEYS: dict[str, tuple[str, ...]] = {
    "load_catalog": ("row_id",),
    "ingest_search_queries": ("query_id",),
    "ingest_request_log": ("request_id",),
    "catalog_quality_report": ("problem",),
    "catalog_stats": (),
    "category_index": ("category",),
    "products_above_price": ("row_id",),
    "build_unit_vector_store": ("row_id",),
    "embed_queries": ("query",),
    "score_all": ("query_id", "row_id"),
    "exact_top_k": ("query_id", "rank"),
    "recommend_exact": ("query_id", "rank"),
    "recommend_default_query": ("rank",),
    "recommend_exact_overfetch": ("query_id", "rank"),
    "short_result_report": ("query_id",),
    "recommend_in_category": ("vector_id", "category", "rank"),
    "preview_catalog_update": ("vector_id", "row_id"),
    "build_responses": ("query_id", "route"),
    "recommend_stream": ("query_id", "rank"),
    "latency_summary": ("endpoint", "concurrent_requests"),
    "latency_summary_stream": ("endpoint", "concurrent_requests"),
    "latency_quantiles": ("endpoint", "concurrent_requests"),
    "benchmark_report": ("run_id", "endpoint"),
    "speedup_report": ("run_id",),
    "request_outcomes": ("run_id", "endpoint"),
    "latency_served_within": ("run_id", "endpoint", "percent"),
    "connection_times": ("run_id", "endpoint", "phase"),
    "wall_clock_throughput": ("run_id", "endpoint"),
    "transfer_report": ("run_id", "endpoint"),
    "misrouted_requests": ("run_id", "endpoint"),
    "failure_reasons": ("endpoint", "error"),
    "latency_samples": ("run_id", "endpoint"),
    "concurrency_scaling": ("route", "concurrent_requests"),
    "load_test_review": ("run_id", "route"),
}
