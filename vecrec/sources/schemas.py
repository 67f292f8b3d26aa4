"""Declared schemas of the raw input tables.

Reading with a declared schema keeps type drift in upstream files from
silently changing results, and lets Spark skip schema inference at scale.
Timestamps are wall-clock times without a time zone.
"""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

PRODUCT_CATALOG = StructType(
    [
        StructField("row_id", LongType()),
        StructField("product_id", StringType()),
        StructField("name", StringType()),
        StructField("category", StringType()),
        StructField("price", DoubleType()),
        StructField("embedding", ArrayType(DoubleType())),
    ]
)

SEARCH_QUERIES = StructType(
    [
        StructField("query_id", LongType()),
        StructField("query", StringType()),
        StructField("submitted_at", TimestampNTZType()),
    ]
)

REQUEST_LOG = StructType(
    [
        StructField("request_id", LongType()),
        StructField("run_id", LongType()),
        StructField("endpoint", StringType()),
        StructField("query", StringType()),
        StructField("concurrent_requests", IntegerType()),
        StructField("iteration", IntegerType()),
        StructField("batch", IntegerType()),
        StructField("started_at", TimestampNTZType()),
        StructField("connect_s", DoubleType()),
        StructField("first_byte_s", DoubleType()),
        StructField("latency_s", DoubleType()),
        StructField("status", IntegerType()),
        StructField("response_bytes", IntegerType()),
        StructField("error", StringType()),
        StructField("logged_at", TimestampNTZType()),
    ]
)

BENCHMARK_RUNS = StructType(
    [
        StructField("run_id", LongType()),
        StructField("started_at", TimestampNTZType()),
        StructField("label", StringType()),
        StructField("concurrency", IntegerType()),
        StructField("iterations", IntegerType()),
        StructField("query_set", StringType()),
        StructField("routes", ArrayType(StringType())),
        StructField("notes", StringType()),
    ]
)

SERVICES = StructType(
    [
        StructField("service_id", LongType()),
        StructField("route", StringType()),
        StructField("port", IntegerType()),
        StructField("optimization", StringType()),
        StructField("top_k", IntegerType()),
        StructField("min_price", DoubleType()),
        StructField("overfetch", IntegerType()),
        StructField(
            "index_params",
            StructType(
                [
                    StructField("m", IntegerType()),
                    StructField("ef_construction", IntegerType()),
                    StructField("ef", IntegerType()),
                ]
            ),
        ),
    ]
)

CATALOG_SPECS = StructType(
    [
        StructField("catalog_id", LongType()),
        StructField("seed", LongType()),
        StructField("n_products", LongType()),
    ]
)

QUERY_VECTORS = StructType(
    [
        StructField("vector_id", LongType()),
        StructField("query", StringType()),
        StructField("embedding", ArrayType(DoubleType())),
    ]
)

PRODUCT_CHANGES = StructType(
    [
        StructField("change_id", LongType()),
        StructField("row_id", LongType()),
        StructField("changed_at", TimestampNTZType()),
        StructField("removed", BooleanType()),
        *PRODUCT_CATALOG.fields[1:],
        StructField("delivery", LongType()),
    ]
)

TABLES = {
    "product_catalog": PRODUCT_CATALOG,
    "search_queries": SEARCH_QUERIES,
    "request_log": REQUEST_LOG,
    "benchmark_runs": BENCHMARK_RUNS,
    "services": SERVICES,
    "catalog_specs": CATALOG_SPECS,
    "query_vectors": QUERY_VECTORS,
    "product_changes": PRODUCT_CHANGES,
}
