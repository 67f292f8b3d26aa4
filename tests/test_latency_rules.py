"""Latency statistics on made-up request logs with known answers."""

import datetime as dt
import statistics

import pytest

from vecrec.operators import latency

INF = float("inf")
T0 = dt.datetime(2026, 3, 1, 12, 0, 0)
COLS = (
    "request_id long, run_id long, endpoint string, query string, concurrent_requests int, "
    "iteration int, batch int, started_at timestamp_ntz, connect_s double, first_byte_s double, "
    "latency_s double, status int, response_bytes int, error string, logged_at timestamp_ntz"
)


def _log(spark, latencies, endpoint="http://h:8001/recommendations/slow", run_id=1, start_id=0):
    rows = []
    for i, lat in enumerate(latencies):
        ok = lat != INF
        rows.append(
            (
                start_id + i, run_id, endpoint, "electronics", 5, 1, 1, T0 + dt.timedelta(seconds=i),
                0.001 if ok else None, lat / 2 if ok else None, lat, 200 if ok else None,
                1000 if ok else None, None if ok else "TimeoutError", T0,
            )
        )
    return spark.createDataFrame(rows, COLS)


@pytest.mark.parametrize(
    "values,p95,p99",
    [
        (list(range(1, 25)), 23.75, 24.75),
        ([1.0, 3.0], 4.7, 4.94),
        ([3.0], 3.0, 3.0),
    ],
)
def test_exclusive_percentiles(spark, values, p95, p99):
    row = latency.latency_quantiles(_log(spark, [float(v) for v in values])).collect()[0]
    assert row["p95_latency"] == pytest.approx(p95, abs=1e-12)
    assert row["p99_latency"] == pytest.approx(p99, abs=1e-12)
    if len(values) > 1:
        q = statistics.quantiles(values, n=100, method="exclusive")
        assert row["p95_latency"] == pytest.approx(q[94], abs=1e-9)
        assert row["p99_latency"] == pytest.approx(q[98], abs=1e-9)


def test_all_failed_endpoint(spark):
    log = _log(spark, [INF, INF, INF])
    row = latency.benchmark_report(log).collect()[0]
    assert row["total_requests"] == 0 and row["error"] == "All requests failed"
    assert row["mean_latency"] is None and row["p95_latency"] is None and row["throughput"] is None
    q = latency.latency_quantiles(log).collect()[0]
    assert q["p95_latency"] is None


def test_summary_median_throughput_and_reshipped_lines(spark):
    log = _log(spark, [1.0, 2.0, 4.0, 10.0, INF])
    log = log.unionByName(log.limit(2))  # re-shipped copies count once
    row = latency.latency_summary(log).collect()[0]
    assert row["total_requests"] == 4
    assert row["median_latency"] == pytest.approx(3.0)
    assert row["mean_latency"] == pytest.approx(4.25)
    assert row["throughput"] == pytest.approx(4 / 17.0)


def test_served_within_positions(spark):
    vals = [float(v) for v in range(1, 11)]
    rows = {r["percent"]: r["latency_ms"] for r in latency.latency_served_within(_log(spark, vals)).collect()}
    assert rows[50] == 5000.0 and rows[66] == 7000.0 and rows[100] == 10000.0 and rows[99] == 10000.0


def test_large_group_spans_partitions(spark):
    vals = [float((i * 7919) % 1000) / 10 for i in range(3000)]
    log = _log(spark, vals).repartition(7)
    row = latency.latency_summary(log).collect()[0]
    assert row["median_latency"] == pytest.approx(statistics.median(vals))
    q = latency.latency_quantiles(log).collect()[0]
    want = statistics.quantiles(vals, n=100, method="exclusive")
    assert q["p95_latency"] == pytest.approx(want[94]) and q["p99_latency"] == pytest.approx(want[98])


def test_speedup_null_when_candidate_missing(spark):
    row = latency.speedup_report(_log(spark, [1.0, 2.0])).collect()[0]
    assert row["baseline_mean"] == pytest.approx(1.5)
    assert row["candidate_mean"] is None and row["speedup"] is None and row["reduction_pct"] is None


def test_approx_quantiles_within_rank_error(spark):
    vals = [float(i) for i in range(1, 2001)]
    row = latency.latency_quantiles_approx(_log(spark, vals)).collect()[0]
    n = len(vals)
    for p, col in [(0.5, "p50_latency"), (0.95, "p95_latency"), (0.99, "p99_latency")]:
        lo, hi = max(1, int((p - 0.01) * n)), min(n, int((p + 0.01) * n) + 1)
        assert vals[lo - 1] <= row[col] <= vals[hi - 1]


def test_endpoints_are_compared_across_runs(spark):
    v1 = "http://h:8002/recommendations/optimized-v1"
    log = _log(spark, [1.0, 2.0]).union(_log(spark, [3.0, INF], run_id=2, start_id=10))
    log = log.union(_log(spark, [INF, INF], endpoint=v1, start_id=20))
    rows = {r["endpoint"]: r for r in latency.compare_endpoints(log).collect()}
    slow, failed = rows["http://h:8001/recommendations/slow"], rows[v1]
    assert (slow["total_requests"], slow["mean_latency"], slow["median_latency"]) == (3, 2.0, 2.0)
    assert slow["p95_latency"] == pytest.approx(3.8) and slow["error"] is None
    assert failed["total_requests"] == 0 and failed["mean_latency"] is None
    assert failed["error"] == "All requests failed"
