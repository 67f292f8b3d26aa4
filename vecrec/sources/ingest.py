"""Ingestion jobs: read raw files with declared schemas, quarantine unusable
rows with a reason, collapse repeats, and write the clean tables searches
and reports read.

Each job returns the tagged rows (one per key, ``reason`` set for rows put
aside); :func:`write_ingested` stores them in one pass, partitioned into
clean and quarantined rows, and returns the clean table as read back from
storage, which is what downstream jobs consume.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecrec.functions.embedding import DEFAULT_DIM
from vecrec.functions.endpoints import (
    endpoint_host,
    endpoint_ok,
    endpoint_port,
    endpoint_route,
    is_valid_latency,
)
from vecrec.functions.vectors import vector_problem
from vecrec.session import exists
from vecrec.sources.tables import write_parquet

CATALOG_COLUMNS = ("row_id", "product_id", "name", "category", "price", "embedding")
QUERY_COLUMNS = ("query_id", "query", "submitted_at")
REQUEST_COLUMNS = (
    "request_id",
    "run_id",
    "endpoint",
    "host",
    "port",
    "route",
    "query",
    "concurrent_requests",
    "iteration",
    "batch",
    "started_at",
    "connect_s",
    "first_byte_s",
    "latency_s",
    "valid",
    "status",
    "response_bytes",
    "error",
    "logged_at",
)


@dataclass
class Ingested:
    """One row per key with the output ``columns`` and ``reason``.

    ``reason`` is NULL for clean rows and names the problem for rows set
    aside.  Copies share their key and their content, so collapsing repeats
    before the split keeps exactly one row per key on either side.
    """

    tagged: DataFrame
    columns: tuple[str, ...]

    @property
    def clean(self) -> DataFrame:
        return self.tagged.where(F.col("reason").isNull()).select(*self.columns)

    @property
    def quarantine(self) -> DataFrame:
        return self.tagged.where(F.col("reason").isNotNull())


def clean_catalog(raw: DataFrame, dim: int = DEFAULT_DIM) -> Ingested:
    """Valid products once each; invalid rows tagged with ``reason``.

    Invalid reasons: ``null_embedding``, ``wrong_length``,
    ``non_finite_component``.  Zero vectors are valid.  Other columns are
    kept unchanged (odd categories and NaN prices stay).
    """
    tagged = raw.select(*CATALOG_COLUMNS).dropDuplicates(["row_id"]).withColumn(
        "reason", vector_problem(F.col("embedding"), dim)
    )
    return Ingested(tagged, CATALOG_COLUMNS)


def clean_queries(raw: DataFrame) -> Ingested:
    """One row per query_id; rows without text tagged ``null_query``.

    Text is kept byte for byte: empty and blank queries are legitimate input.
    Redeliveries are exact copies, so a hash distinct over all columns is the
    same as de-duplicating on query_id, and cheaper than keeping first values.
    """
    tagged = raw.select(*QUERY_COLUMNS).distinct().withColumn(
        "reason", F.when(F.col("query").isNull(), F.lit("null_query"))
    )
    return Ingested(tagged, QUERY_COLUMNS)


def clean_request_log(raw: DataFrame) -> Ingested:
    """One row per request_id with host, port, route and ``valid``.

    Lines whose endpoint is not ``http://HOST:PORT/PATH`` are tagged
    ``malformed_endpoint``.  Re-shipped lines are exact copies, so a hash
    distinct over all columns is the same as de-duplicating on request_id.
    """
    tagged = (
        raw.distinct()
        .withColumn("host", endpoint_host(F.col("endpoint")))
        .withColumn("port", endpoint_port(F.col("endpoint")))
        .withColumn("route", endpoint_route(F.col("endpoint")))
        .withColumn("valid", is_valid_latency(F.col("latency_s")))
        .withColumn("reason", F.when(~endpoint_ok(F.col("endpoint")), F.lit("malformed_endpoint")))
    )
    return Ingested(tagged, REQUEST_COLUMNS)


def write_ingested(ingested: Ingested, path: str) -> DataFrame:
    """Write clean and set-aside rows in one pass; return the clean table as stored.

    The tagged rows are written once, partitioned by ``ingest_state`` (``clean`` or
    ``quarantine``), so the input is read and de-duplicated only once.  The
    clean table is ``path/ingest_state=clean``.
    """
    state = F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    tagged = ingested.tagged.select(*ingested.columns, "reason").withColumn("ingest_state", state)
    write_parquet(tagged, path, partition_by=("ingest_state",))
    spark = ingested.tagged.sparkSession
    schema = ingested.clean.schema
    if not exists(spark, f"{path}/ingest_state=clean"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/ingest_state=clean")


# --- Reference SQL (DuckDB, raw tables registered as views) ------------------

CLEAN_CATALOG_SQL = """
SELECT DISTINCT ON (row_id) row_id, product_id, name, category, price, embedding
FROM product_catalog
WHERE embedding IS NOT NULL AND len(embedding) = 384
  AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0
"""

CLEAN_QUERIES_SQL = """
SELECT DISTINCT ON (query_id) query_id, query, submitted_at
FROM search_queries WHERE query IS NOT NULL
"""

CLEAN_REQUEST_LOG_SQL = """
WITH r AS (SELECT DISTINCT ON (request_id) * FROM request_log),
p AS (
    SELECT *, regexp_extract(endpoint, '^http://([^/:]+):([0-9]{1,5})/(.*)$', ['host', 'port', 'path']) AS u
    FROM r WHERE regexp_full_match(endpoint, '^http://([^/:]+):([0-9]{1,5})/(.*)$')
)
SELECT request_id, run_id, endpoint, u.host AS host, u.port::INTEGER AS port, '/' || u.path AS route,
       query, concurrent_requests, iteration, batch, started_at, connect_s, first_byte_s, latency_s,
       isfinite(latency_s) AS valid, status, response_bytes, error, logged_at
FROM p
"""
