"""Order statistics agree with Python's statistics module on random samples,
whatever the partitioning."""

import datetime as dt
import statistics

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vecrec.operators import latency

T0 = dt.datetime(2026, 3, 1)
COLS = "request_id long, run_id long, endpoint string, concurrent_requests int, started_at timestamp_ntz, latency_s double"


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    groups=st.lists(
        st.lists(st.integers(min_value=0, max_value=50_000).map(lambda v: v / 1000), min_size=1, max_size=60),
        min_size=1,
        max_size=3,
    ),
    parts=st.integers(min_value=1, max_value=6),
)
def test_median_and_percentiles_match_statistics(spark, groups, parts):
    rows, rid = [], 0
    for g, values in enumerate(groups):
        for v in values:
            rows.append((rid, 1, f"http://h:800{g}/r", 5, T0, float(v)))
            rid += 1
    log = spark.createDataFrame(rows, COLS).repartition(parts)
    got = {r["endpoint"]: r for r in latency.benchmark_report(log).collect()}
    for g, values in enumerate(groups):
        row = got[f"http://h:800{g}/r"]
        assert row["total_requests"] == len(values)
        assert row["median_latency"] == pytest.approx(statistics.median(values), abs=1e-12)
        if len(values) > 1:
            q = statistics.quantiles(values, n=100, method="exclusive")
            assert row["p95_latency"] == pytest.approx(q[94], abs=1e-9)
            assert row["p99_latency"] == pytest.approx(q[98], abs=1e-9)
        else:
            assert row["p95_latency"] == values[0] and row["p99_latency"] == values[0]
