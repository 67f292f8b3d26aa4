"""Every job with a DuckDB statement of its result matches it at sf0.01."""

import pytest

from tests.compare import assert_match, duck
from vecrec.plans import jobs
from vecrec.plans.reference_sql import KEYS, REFERENCE_SQL

JOBS = {
    "load_catalog": jobs.load_catalog,
    "ingest_search_queries": jobs.ingest_search_queries,
    "ingest_request_log": jobs.ingest_request_log,
    "catalog_quality_report": jobs.catalog_quality_report,
    "catalog_stats": jobs.catalog_stats,
    "category_index": jobs.category_index,
    "products_above_price": jobs.products_above_min_price,
    "build_unit_vector_store": jobs.build_unit_vector_store,
    "embed_queries": jobs.embed_queries,
    "score_all": jobs.score_all,
    "exact_top_k": jobs.exact_top_k,
    "recommend_exact": jobs.recommend_exact,
    "recommend_default_query": jobs.recommend_default_query,
    "recommend_exact_overfetch": jobs.recommend_exact_overfetch,
    "short_result_report": jobs.short_result_report,
    "recommend_in_category": jobs.recommend_in_category,
    "preview_catalog_update": jobs.preview_catalog_update,
    "build_responses": jobs.build_responses,
    "recommend_stream": jobs.recommend_stream_job,
    "latency_summary": jobs.latency_summary,
    "latency_summary_stream": jobs.latency_summary_stream_job,
    "latency_quantiles": jobs.latency_quantiles,
    "benchmark_report": jobs.benchmark_report,
    "speedup_report": jobs.speedup_report,
    "request_outcomes": jobs.request_outcomes,
    "latency_served_within": jobs.latency_served_within,
    "connection_times": jobs.connection_times,
    "wall_clock_throughput": jobs.wall_clock_throughput,
    "transfer_report": jobs.transfer_report,
    "misrouted_requests": jobs.misrouted_requests,
    "failure_reasons": jobs.failure_reasons,
    "latency_samples": jobs.latency_samples,
    "concurrency_scaling": jobs.concurrency_scaling,
    "load_test_review": jobs.load_test_review,
}

RANKED = {"exact_top_k", "recommend_exact", "recommend_default_query", "recommend_exact_overfetch", "recommend_stream"}
RANKED |= {"recommend_in_category", "preview_catalog_update"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference(spark, data_root, folder, name):
    import os

    data_dir = os.path.join(data_root, folder)
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    got = JOBS[name](spark, data_dir).toPandas()
    want = duck(REFERENCE_SQL[name], data_dir)
    assert_match(got, want, KEYS[name], tie_col="similarity" if name in RANKED else None)
