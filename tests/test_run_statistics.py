"""Latency trends against exact percentiles, and speedup intervals against plain redraws."""

import math

import numpy as np
import pytest

from tests.compare import duck
from vecrec.operators import run_statistics
from vecrec.plans import jobs

SERVED = """
SELECT DISTINCT ON (request_id) run_id, '/' || regexp_extract(endpoint, '^http://[^/]+/(.*)$', 1, 's') AS route, latency_s
FROM request_log WHERE status BETWEEN 200 AND 299 AND isfinite(latency_s)
"""


def test_trend_percentiles_lie_within_one_percent_of_ranks(spark, sf001):
    served = duck(SERVED, sf001)
    runs = duck("SELECT run_id, started_at, concurrency FROM benchmark_runs", sf001)
    want = {}
    for run in runs.itertuples():
        age = run.started_at - runs.started_at
        window = runs[(runs.concurrency == run.concurrency) & (age.dt.total_seconds().between(0, 168 * 3600))].run_id
        for route, values in served[served.run_id.isin(window)].groupby("route").latency_s:
            want[run.run_id, route] = np.sort(values.to_numpy())
    got = {(r.run_id, r.route): r for r in jobs.latency_trend(spark, sf001).collect()}
    assert got.keys() == want.keys()
    for key, values in want.items():
        n = len(values)
        assert got[key].requests == n
        for p in (0.50, 0.95, 0.99):
            low, high = max(1, math.floor((p - 0.01) * n)), min(n, math.ceil((p + 0.01) * n))
            assert values[low - 1] <= got[key][f"p{round(100 * p)}"] <= values[high - 1]


@pytest.mark.parametrize("redrawn", [2048, 50])
def test_intervals_cut_off_the_tails_of_redrawn_speedups(spark, sf001, monkeypatch, redrawn):
    monkeypatch.setattr(run_statistics, "REDRAWN", redrawn)
    served = duck(SERVED + " AND latency_s > 0", sf001)
    rng, seen = np.random.default_rng(1), set()
    rows = jobs.speedup_confidence(spark, sf001).collect()
    for row in rows:
        slow, own = (
            served[(served.run_id == row.run_id) & (served.route == route)].latency_s.to_numpy()
            for route in ("/recommendations/slow", row.route)
        )
        assert min(len(slow), len(own)) >= 20 and row.speedup == pytest.approx(slow.mean() / own.mean())
        seen.add((row.run_id, row.route))
        if redrawn < 100 and min(len(slow), len(own)) < 20 * redrawn:
            continue  # so few parts are meant for long logs only
        means = [rng.choice(v, (4000, len(v))).mean(axis=1) for v in (slow, own)]
        redraws = means[0] / means[1]
        for below, at in ((redraws < row.low, redraws <= row.low), (redraws > row.high, redraws >= row.high)):
            assert below.mean() <= 0.05 and at.mean() >= 0.01
    sizes = served.groupby(["run_id", "route"]).size()
    enough = {k for k, n in sizes.items() if n >= 20}
    want = {(run, route) for run, route in enough if route != "/recommendations/slow" and (run, "/recommendations/slow") in enough}
    assert seen == want


def test_parts_estimate_the_spread_of_long_logs():
    rng = np.random.default_rng(3)
    values = rng.lognormal(size=100_000)
    means = run_statistics.redrawn_means(values, np.ones(len(values)), rng)
    assert means.std() == pytest.approx(values.std() / np.sqrt(len(values)), rel=0.1)
