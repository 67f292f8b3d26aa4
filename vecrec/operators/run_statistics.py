"""Statistics over load-test runs that need no look at single requests: sketches per run, and intervals of speedups."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecrec.functions.endpoints import endpoint_route
from vecrec.operators.latency import BASELINE_ROUTE, distinct_requests

#: Size of a quantile sketch: ranks are off by about 0.2 %.
SKETCH_SIZE = 1600
#: Parts that the requests of a run and route are summed in, and parts that are redrawn.
PARTS, REDRAWN = 1 << 16, 2048
#: Redrawn speedups per run and route.
DRAWS = 2000
LEAST_SERVED = 20


def served_requests(log: DataFrame) -> DataFrame:
    """``run_id, route, request_id, latency_s`` of each request answered with a 2xx status; copies count once."""
    requests = distinct_requests(log, ["run_id", "endpoint", "status"]).where("valid AND status BETWEEN 200 AND 299")
    return requests.select("run_id", endpoint_route(F.col("endpoint")).alias("route"), "request_id", "latency_s")


def run_sketches(log: DataFrame) -> DataFrame:
    """Per run and route: the number of served requests and a mergeable sketch of their latencies."""
    sketch = F.kll_sketch_agg_double("latency_s", F.lit(SKETCH_SIZE)).alias("sketch")
    return served_requests(log).groupBy("run_id", "route").agg(F.count("*").alias("requests"), sketch)


def latency_trend(sketches: DataFrame, runs: DataFrame, hours: int = 168) -> DataFrame:
    """Latency percentiles of each route over the comparable runs of the last ``hours``, up to each run.

    Comparable runs have equal concurrency.  Percentiles come from the merged
    sketches of :func:`run_sketches`, so their cost does not depend on the log.
    """
    runs = runs.select("run_id", "started_at", "concurrency").distinct()
    member = runs.toDF("member_id", "member_start", "member_concurrency")
    start = F.col("started_at") - F.expr(f"INTERVAL {int(hours)} HOURS")
    window = runs.join(
        member,
        (F.col("concurrency") == F.col("member_concurrency")) & F.col("member_start").between(start, F.col("started_at")),
    ).select("run_id", "member_id")
    found = window.join(sketches.withColumnRenamed("run_id", "member_id"), "member_id").where("route IS NOT NULL")
    merged = found.groupBy("run_id", "route").agg(
        F.sum("requests").alias("requests"), F.kll_merge_agg_double("sketch", F.lit(SKETCH_SIZE)).alias("sketch")
    )
    percentiles = [F.kll_sketch_get_quantile_double("sketch", F.lit(p / 100)).alias(f"p{p}") for p in (50, 95, 99)]
    return merged.select("run_id", "route", "requests", *percentiles)


def redrawn_means(sums: np.ndarray, counts: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """``DRAWS`` means of samples drawn with replacement, given values summed in parts of one or more."""
    if len(sums) > REDRAWN:
        part = rng.permutation(len(sums)) % REDRAWN
        sums, counts = (np.bincount(part, weights=w) for w in (sums, counts))
    drawn = rng.integers(0, len(sums), (DRAWS, len(sums)))
    return sums[drawn].sum(axis=1) / counts[drawn].sum(axis=1)


def speedup_confidence(log: DataFrame, baseline: str = BASELINE_ROUTE) -> DataFrame:
    """Per run and route: its speedup over the ``baseline`` route with a 95 % bootstrap interval.

    ``speedup`` is the ratio of the mean latencies of served requests.  ``low``
    and ``high`` are the 2.5th and 97.5th percentiles of that ratio when both
    routes' requests are redrawn with replacement.  Runs and routes with fewer
    than 20 served requests on either side are left out.

    Requests are summed in up to 65,536 parts per run and route before they
    meet, so a task's input is bounded however long the log.  Up to 2,048 parts are
    redrawn: as good as single requests where there are no more of them, and a
    sound estimate of the same interval where there are.
    """
    part = F.pmod(F.xxhash64("request_id"), F.lit(PARTS)).alias("part")
    served = served_requests(log).where("latency_s > 0 AND route IS NOT NULL")
    parts = served.groupBy("run_id", "route", part).agg(F.sum("latency_s").alias("total"), F.count("*").alias("n"))

    def intervals(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.sort_by([("route", "ascending"), ("part", "ascending")])
        routes = np.array(table["route"].to_pylist(), dtype=object)
        sums, counts = table["total"].to_numpy(), table["n"].to_numpy()
        rng, rows = np.random.default_rng(abs(key[0].as_py())), []
        slow = routes == baseline
        if counts[slow].sum() >= LEAST_SERVED:
            slow_mean, slow_means = sums[slow].sum() / counts[slow].sum(), redrawn_means(sums[slow], counts[slow], rng)
            for route in sorted(set(routes) - {baseline}):
                own = routes == route
                if counts[own].sum() >= LEAST_SERVED:
                    low, high = np.percentile(slow_means / redrawn_means(sums[own], counts[own], rng), [2.5, 97.5])
                    rows.append((key[0].as_py(), route, slow_mean * counts[own].sum() / sums[own].sum(), low, high))
        columns = zip(*rows, strict=True) if rows else [[]] * 5
        kinds = (pa.int64(), pa.string(), pa.float64(), pa.float64(), pa.float64())
        names = ["run_id", "route", "speedup", "low", "high"]
        return pa.table([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)

    return parts.groupBy("run_id").applyInArrow(intervals, "run_id long, route string, speedup double, low double, high double")
