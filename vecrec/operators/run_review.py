"""Review of load-test runs: what was served, how fast, and against which earlier run."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecrec.functions.endpoints import endpoint_route
from vecrec.operators.latency import BASELINE_ROUTE, distinct_requests


def load_test_review(log: DataFrame, runs: DataFrame, baseline: str = BASELINE_ROUTE) -> DataFrame:
    """One row per run and route that it targeted, also where nothing was logged.

    Only requests with a finite latency and a 2xx status count as served: a
    fast 404 from a wrong port says nothing about a route.  ``speedup`` is
    against the run's ``baseline`` route; ``change_pct`` is against the last
    earlier run of equal concurrency that was served on this route, and is
    positive when this run is slower.

    Requests are aggregated before anything is joined, so what the joins and
    the window see grows with the runs, not with the log.
    """
    requests = distinct_requests(log, ["run_id", "endpoint", "status"])
    served = F.col("valid") & F.col("status").between(200, 299)
    measured = requests.groupBy("run_id", endpoint_route(F.col("endpoint")).alias("route")).agg(
        F.count("*").alias("requests"),
        F.count_if(served).alias("served"),
        F.avg(F.when(served, F.col("latency_s"))).alias("mean_latency"),
    )
    runs = runs.select("run_id", "started_at", "label", "concurrency", "routes").distinct()
    targeted = runs.select("run_id", F.explode(F.array_distinct("routes")).alias("route")).where("route IS NOT NULL")
    # routes that were called without being targeted stay until the earlier runs are known
    pairs = targeted.withColumn("targeted", F.lit(True)).join(measured, ["run_id", "route"], "full")

    by_run = Window.partitionBy("run_id")
    earlier = (
        Window.partitionBy("route", "concurrency")
        .orderBy("started_at", "run_id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    usable = (F.col("served") > 0) & F.col("concurrency").isNotNull()
    last = F.last(F.when(usable, F.struct("run_id", "mean_latency")), ignorenulls=True).over(earlier)
    rows = (
        pairs.join(runs.drop("routes"), "run_id")
        .withColumn("slow", F.max(F.when(F.col("route") == baseline, F.col("mean_latency"))).over(by_run))
        .withColumn("previous", last)
        .where("targeted")
    )
    before = F.col("previous.mean_latency")
    return rows.select(
        "run_id",
        "route",
        "label",
        "concurrency",
        F.coalesce("requests", F.lit(0)).alias("requests"),
        F.coalesce("served", F.lit(0)).alias("served"),
        "mean_latency",
        F.try_divide("slow", "mean_latency").alias("speedup"),
        F.col("previous.run_id").alias("previous_run_id"),
        (F.try_divide(F.col("mean_latency") - before, before) * 100).alias("change_pct"),
    )


# --- Reference SQL (DuckDB, raw tables registered as views) ------------------

LOAD_TEST_REVIEW_SQL = """
WITH requests AS (
    SELECT DISTINCT ON (request_id) *, regexp_extract(endpoint, '^http://[^/:]+:[0-9]+(/.*)$', 1) AS route,
           coalesce(isfinite(latency_s) AND status BETWEEN 200 AND 299, false) AS ok
    FROM request_log
),
measured AS (
    SELECT run_id, route, count(*) AS requests, count(*) FILTER (WHERE ok) AS served,
           avg(latency_s) FILTER (WHERE ok) AS mean_latency
    FROM requests GROUP BY run_id, route
),
runs AS (SELECT DISTINCT run_id, started_at, label, concurrency, routes FROM benchmark_runs),
targeted AS (SELECT DISTINCT run_id, unnest(routes) AS route FROM runs),
earlier AS (
    SELECT t.run_id, t.route, p.run_id AS previous_run_id, m.mean_latency AS previous
    FROM targeted t JOIN runs r ON r.run_id = t.run_id
    JOIN runs p ON p.concurrency = r.concurrency AND (p.started_at, p.run_id) < (r.started_at, r.run_id)
    JOIN measured m ON m.run_id = p.run_id AND m.route = t.route AND m.served > 0
    QUALIFY row_number() OVER (PARTITION BY t.run_id, t.route ORDER BY p.started_at DESC, p.run_id DESC) = 1
)
SELECT t.run_id, t.route, r.label, r.concurrency, coalesce(m.requests, 0)::BIGINT AS requests,
       coalesce(m.served, 0)::BIGINT AS served, m.mean_latency,
       slow.mean_latency / nullif(m.mean_latency, 0) AS speedup, e.previous_run_id,
       (m.mean_latency - e.previous) / nullif(e.previous, 0) * 100 AS change_pct
FROM targeted t JOIN runs r ON r.run_id = t.run_id
LEFT JOIN measured m ON m.run_id = t.run_id AND m.route = t.route
LEFT JOIN measured slow ON slow.run_id = t.run_id AND slow.route = '/recommendations/slow'
LEFT JOIN earlier e ON e.run_id = t.run_id AND e.route = t.route
WHERE t.route IS NOT NULL
"""
