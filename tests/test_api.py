"""Smaller building blocks: generator, detail lookup, summary speedup, valid requests."""

import pytest
from pyspark.sql import functions as F

from vecrec.operators import latency
from vecrec.sources.generate import generate_catalog


def test_generator_independent_of_partitioning(spark):
    a = {r["row_id"]: r for r in generate_catalog(spark, 50, dim=8, partitions=1).collect()}
    b = {r["row_id"]: r for r in generate_catalog(spark, 50, dim=8, partitions=7).collect()}
    assert a == b
    row = a[7]
    assert row["product_id"] == "prod_000007" and row["name"] == "Product 7"
    assert row["category"] in ("electronics", "books", "clothing", "home")
    assert 10 <= row["price"] < 1000 and len(row["embedding"]) == 8


def test_ids_keep_all_digits_past_six(spark):
    df = spark.range(1234567, 1234568).select(F.format_string("prod_%06d", "id").alias("p"))
    assert df.collect()[0]["p"] == "prod_1234567"


def test_speedup_between(spark):
    summary = spark.createDataFrame(
        [("slow", 5, 2.0), ("fast", 5, 0.5), ("slow", 1, 1.0), ("fast", 1, None)],
        "endpoint string, concurrent_requests int, mean_latency double",
    )
    rows = {r["concurrent_requests"]: r for r in latency.speedup_between(summary, "slow", "fast").collect()}
    assert rows[5]["speedup"] == pytest.approx(4.0) and rows[5]["reduction_pct"] == pytest.approx(75.0)
    assert rows[1]["speedup"] is None


def test_valid_requests_drop_failures_and_copies(spark):
    rows = [(1, 0.5), (1, 0.5), (2, float("inf")), (3, 1.5)]
    log = spark.createDataFrame(rows, "request_id long, latency_s double")
    got = sorted(r["request_id"] for r in latency.valid_requests(log, ["request_id"]).collect())
    assert got == [1, 3]
