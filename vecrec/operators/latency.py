"""Load-test reports over the request log.

Every report de-duplicates re-shipped log lines on ``request_id`` first
(re-shipped lines are identical copies).  A request is valid when its latency
is finite; failures carry ``+Infinity``.  Algebraic statistics (count, sum,
mean, min, max, standard deviation) use Spark's partial aggregation, so a hot
endpoint is pre-aggregated in every task before the shuffle.  Order
statistics (median, percentiles, served-within) use the range-sorted
positions of :mod:`vecrec.functions.quantiles`, never a per-group buffer.

Definitions kept from the load tester:

* ``throughput`` = valid requests / sum of their latencies (it ignores
  concurrency);
* p95 and p99 use the exclusive method, so p99 may exceed the maximum;
* an endpoint without a valid request reports ``All requests failed``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vecrec.functions.endpoints import (
    endpoint_port,
    endpoint_route,
    is_failed,
    is_valid_latency,
    micros_since_epoch,
)
from vecrec.functions.quantiles import (
    SERVED_WITHIN_PERCENTS,
    RankedValues,
    exclusive_positions,
    exclusive_value,
    median_positions,
    median_value,
    served_within_positions,
)

BASELINE_ROUTE = "/recommendations/slow"
CANDIDATE_ROUTE = "/recommendations/optimized-v2"
ALL_FAILED = "All requests failed"
APPROX_ACCURACY = 10_000


def distinct_requests(log: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """One row per request_id with ``columns``, plus ``valid`` (finite latency).

    Re-shipped lines are exact copies, so a hash ``distinct`` over the
    request id and the columns a report needs collapses them; projecting
    first keeps column pruning (the scan reads only those columns) and the
    map-side partial aggregate drops nearby copies before the shuffle.  The
    ingested request table (which already carries ``valid`` and is unique
    per request) is used as it is, without another shuffle.
    """
    cols = ["request_id"] + [c for c in (columns or log.columns) if c not in ("request_id", "valid")]
    if "latency_s" not in cols:
        cols.append("latency_s")
    if "valid" in log.columns and "route" in log.columns:
        return log.select(*cols, "valid")
    return log.select(*cols).distinct().withColumn("valid", is_valid_latency(F.col("latency_s")))


def valid_requests(log: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Distinct requests that succeeded (finite latency); failures are ``+Infinity``.

    Statistics that must still report all-failed groups use
    ``when(valid, latency_s)`` inside their aggregates instead.
    """
    return distinct_requests(log, columns).where("valid")


def _valid_latency() -> Column:
    return F.when(F.col("valid"), F.col("latency_s"))


def _valid_stats(log: DataFrame, keys: Sequence[str], percents: Sequence[int]) -> DataFrame:
    """Per group with a valid request: n, mean, min, max, sum, median and percentiles.

    The valid latencies are de-duplicated and range-sorted once into a
    checkpointed table; every statistic below is read from it.
    """
    keys = list(keys)
    valid = distinct_requests(log, keys).where("valid").select(*keys, "latency_s")
    ranked = RankedValues(valid, keys, "latency_s")
    agg = ranked.table.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        F.avg("latency_s").alias("mean_latency"),
        F.min("latency_s").alias("min_latency"),
        F.max("latency_s").alias("max_latency"),
        F.sum("latency_s").alias("_sum"),
    )
    n = F.col("n")
    wanted = median_positions(n)
    for p in percents:
        wanted += exclusive_positions(n, p)
    names = ["med_lo", "med_hi"] + [f"p{p}_{s}" for p in percents for s in ("lo", "hi")]
    wide = ranked.pick_wide(F.array(*wanted), names, agg.select(*keys, "n"))
    return agg.join(wide, keys).select(
        *keys,
        "n",
        "mean_latency",
        "min_latency",
        "max_latency",
        "_sum",
        median_value(F.col("med_lo"), F.col("med_hi")).alias("median_latency"),
        *[exclusive_value(n, p, F.col(f"p{p}_lo"), F.col(f"p{p}_hi")).alias(f"p{p}_latency") for p in percents],
    )


def _groups(log: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Groups present in the log (copies do not change which groups exist,
    so no de-duplication is needed), with the run's client concurrency."""
    return log.groupBy(*keys).agg(F.max("concurrent_requests").alias("_concurrency"))


def _report(log: DataFrame, keys: Sequence[str], percents: Sequence[int]) -> DataFrame:
    keys = list(keys)
    stats = _valid_stats(log, keys, percents)
    return _groups(log, keys).join(stats, keys, "left").select(
        "*",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("total_requests"),
        F.try_divide(F.col("n").cast("double"), F.col("_sum")).alias("throughput"),
        F.when(F.col("n").isNull(), F.lit(ALL_FAILED)).alias("error"),
    )


def latency_summary(log: DataFrame, keys: Sequence[str] = ("endpoint", "concurrent_requests")) -> DataFrame:
    """Per group: count, mean, median, min, max and throughput of valid latencies."""
    return _report(log, keys, ()).select(
        *keys, "total_requests", "mean_latency", "median_latency", "min_latency", "max_latency", "throughput"
    )


def latency_quantiles(log: DataFrame, keys: Sequence[str] = ("endpoint", "concurrent_requests")) -> DataFrame:
    """Per group: exclusive-method p95 and p99 of valid latencies."""
    return _report(log, keys, (95, 99)).select(*keys, "p95_latency", "p99_latency")


def benchmark_report(log: DataFrame) -> DataFrame:
    """The load tester's report: one row per run and endpoint."""
    keys = ["run_id", "endpoint"]
    return _report(log, keys, (95, 99)).select(
        *keys,
        F.col("_concurrency").alias("concurrent_requests"),
        "total_requests",
        "mean_latency",
        "median_latency",
        "p95_latency",
        "p99_latency",
        "min_latency",
        "max_latency",
        "throughput",
        "error",
    )


def compare_endpoints(log: DataFrame) -> DataFrame:
    """Per endpoint and concurrency across runs: summary plus percentiles and error."""
    keys = ["endpoint", "concurrent_requests"]
    return _report(log, keys, (95, 99)).select(
        *keys,
        "total_requests",
        "mean_latency",
        "median_latency",
        "min_latency",
        "max_latency",
        "throughput",
        "p95_latency",
        "p99_latency",
        "error",
    )


def speedup_report(
    log: DataFrame, baseline: str = BASELINE_ROUTE, candidate: str = CANDIDATE_ROUTE
) -> DataFrame:
    """Per run: baseline and candidate mean latency, percent reduction, speedup."""
    reqs = distinct_requests(log, ["run_id", "endpoint"]).withColumn("route", endpoint_route(F.col("endpoint")))
    lat = _valid_latency()
    per_run = reqs.groupBy("run_id").agg(
        F.avg(F.when(F.col("route") == baseline, lat)).alias("baseline_mean"),
        F.avg(F.when(F.col("route") == candidate, lat)).alias("candidate_mean"),
    )
    b, c = F.col("baseline_mean"), F.col("candidate_mean")
    return per_run.select(
        "run_id",
        "baseline_mean",
        "candidate_mean",
        F.try_divide(b - c, b) * F.lit(100.0),
        F.try_divide(b, c),
    ).toDF("run_id", "baseline_mean", "candidate_mean", "reduction_pct", "speedup")


def speedup_between(summary: DataFrame, baseline: str, candidate: str, key: str = "endpoint") -> DataFrame:
    """Reduction and speedup of ``candidate`` over ``baseline`` in a summary table.

    ``summary`` holds ``key`` and ``mean_latency`` (for example the
    endpoint comparison).  One row per baseline/candidate pairing of equal
    remaining keys; NULL when either side had no successful request.
    """
    other = [c for c in summary.columns if c not in (key, "mean_latency")]
    base = summary.where(F.col(key) == baseline).select(*other, F.col("mean_latency").alias("baseline_mean"))
    cand = summary.where(F.col(key) == candidate).select(*other, F.col("mean_latency").alias("candidate_mean"))
    b, c = F.col("baseline_mean"), F.col("candidate_mean")
    return base.join(cand, other, "full").select(
        *other,
        "baseline_mean",
        "candidate_mean",
        (F.try_divide(b - c, b) * F.lit(100.0)).alias("reduction_pct"),
        F.try_divide(b, c).alias("speedup"),
    )


def request_outcomes(log: DataFrame) -> DataFrame:
    """Per run and endpoint: requests, completed, failed and completed non-2xx."""
    reqs = distinct_requests(log, ["run_id", "endpoint", "status"])
    completed = F.col("valid")
    non_2xx = completed & ~F.coalesce(F.col("status").between(200, 299), F.lit(False))
    return reqs.groupBy("run_id", "endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(completed, 1)).alias("completed"),
        F.count(F.when(~completed, 1)).alias("failed"),
        F.count(F.when(non_2xx, 1)).alias("non_2xx"),
    )


def latency_served_within(log: DataFrame, percents: Sequence[int] = SERVED_WITHIN_PERCENTS) -> DataFrame:
    """Per run and endpoint: latency (ms) within which each percent was served."""
    keys = ["run_id", "endpoint"]
    valid = distinct_requests(log, keys).where("valid").select(*keys, "latency_s")
    ranked = RankedValues(valid, keys, "latency_s")
    picked = ranked.pick(F.array(*served_within_positions(F.col("n"), percents)))
    return picked.select(
        *keys,
        F.substring("name", 2, 3).cast("int").alias("percent"),
        (F.col("latency_s") * F.lit(1000.0)).alias("latency_ms"),
    )


def connection_times(log: DataFrame) -> DataFrame:
    """Per run, endpoint and phase: min, mean, sd, median and max in milliseconds."""
    keys = ["run_id", "endpoint"]
    valid = distinct_requests(log, [*keys, "connect_s", "first_byte_s"]).where("valid")
    ms = F.lit(1000.0)
    phases = F.array(
        F.struct(F.lit("connect").alias("phase"), (F.col("connect_s") * ms).alias("ms")),
        F.struct(F.lit("processing").alias("phase"), ((F.col("latency_s") - F.col("connect_s")) * ms).alias("ms")),
        F.struct(F.lit("waiting").alias("phase"), ((F.col("first_byte_s") - F.col("connect_s")) * ms).alias("ms")),
        F.struct(F.lit("total").alias("phase"), (F.col("latency_s") * ms).alias("ms")),
    )
    long = (
        valid.select(*keys, F.explode(phases).alias("_p"))
        .select(*keys, "_p.phase", "_p.ms")
        .where(F.col("ms").isNotNull())
    )
    gk = [*keys, "phase"]
    ranked = RankedValues(long, gk, "ms")
    basic = ranked.table.groupBy(*gk).agg(
        F.count(F.lit(1)).alias("n"),
        F.min("ms").alias("min_ms"),
        F.avg("ms").alias("mean_ms"),
        F.stddev_samp("ms").alias("sd_ms"),
        F.max("ms").alias("max_ms"),
    )
    med = ranked.pick_wide(F.array(*median_positions(F.col("n"))), ["med_lo", "med_hi"], basic.select(*gk, "n"))
    return basic.join(med, gk).select(
        *gk, "min_ms", "mean_ms", "sd_ms", median_value(F.col("med_lo"), F.col("med_hi")).alias("median_ms"), "max_ms"
    )


ELAPSED_COLUMNS = ("run_id", "endpoint", "started_at", "concurrent_requests", "response_bytes")


def _elapsed(reqs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Latest valid finish minus earliest start, per group, in seconds.

    Times are kept in microseconds until the difference is taken, so the
    start times' size does not cost precision in the result.
    """
    start = micros_since_epoch("started_at")
    finish = F.when(F.col("valid"), start + F.col("latency_s") * F.lit(1e6))
    return reqs.groupBy(*keys).agg(
        F.count(F.when(F.col("valid"), 1)).alias("completed"),
        F.max("concurrent_requests").alias("concurrent_requests"),
        ((F.max(finish) - F.min(start)) / F.lit(1e6)).alias("_elapsed"),
        F.sum(F.when(F.col("valid"), F.col("response_bytes"))).alias("_bytes"),
        F.avg(F.when(F.col("valid"), F.col("response_bytes"))).alias("mean_body_bytes"),
    )


def wall_clock_throughput(log: DataFrame) -> DataFrame:
    """Per run and endpoint: elapsed time, requests per second, time per request."""
    keys = ["run_id", "endpoint"]
    g = _elapsed(distinct_requests(log, ELAPSED_COLUMNS), keys)
    done = F.col("completed") > 0
    t = F.when(done, F.col("_elapsed"))
    return g.select(
        *keys,
        "concurrent_requests",
        "completed",
        t.alias("time_taken_s"),
        F.when(done, F.try_divide(F.col("completed").cast("double"), t)).alias("requests_per_s"),
        F.when(done, F.col("concurrent_requests") * t * 1000.0 / F.col("completed")).alias("time_per_request_ms"),
        F.when(done, t * 1000.0 / F.col("completed")).alias("time_per_request_across_ms"),
    )


def transfer_report(log: DataFrame) -> DataFrame:
    """Per run and endpoint: body bytes received and transfer rate in KB/s."""
    keys = ["run_id", "endpoint"]
    g = _elapsed(distinct_requests(log, ELAPSED_COLUMNS), keys)
    has = F.col("_bytes").isNotNull()
    return g.select(
        *keys,
        F.coalesce(F.col("_bytes"), F.lit(0)).cast("long").alias("body_bytes"),
        "mean_body_bytes",
        F.when(has, F.try_divide(F.col("_bytes") / F.lit(1024.0), F.col("_elapsed"))).alias("transfer_kb_per_s"),
    )


def misrouted_requests(log: DataFrame, services: DataFrame) -> DataFrame:
    """Endpoints that called a known route on another service's port.

    The log is aggregated to one row per run and endpoint before the URL is
    parsed and matched to the services, so the join sees only small inputs.
    """
    per = distinct_requests(log, ["run_id", "endpoint", "status"]).groupBy("run_id", "endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(F.col("valid"), 1)).alias("completed"),
        F.count(F.when(F.col("status") == 404, 1)).alias("not_found"),
    )
    per = per.withColumn("route", endpoint_route(F.col("endpoint"))).withColumn(
        "called_port", endpoint_port(F.col("endpoint"))
    )
    svc = services.select("route", F.col("port").alias("service_port"))
    return per.join(svc, "route").where(F.col("called_port") != F.col("service_port")).select(
        "run_id", "endpoint", "route", "called_port", "service_port", "requests", "completed", "not_found"
    )


def failure_reasons(log: DataFrame) -> DataFrame:
    """Per endpoint and exact error text: number of failed requests."""
    reqs = distinct_requests(log, ["endpoint", "error"]).where(is_failed(F.col("latency_s")))
    return reqs.groupBy("endpoint", "error").agg(F.count(F.lit(1)).alias("failed"))


def latency_samples(log: DataFrame) -> DataFrame:
    """Per run and endpoint: valid latencies ordered by start time, then id.

    One array per load-test run and endpoint; a run's size is fixed by its
    design (concurrency x iterations x queries), which bounds the array.
    """
    reqs = distinct_requests(log, ["run_id", "endpoint", "started_at"])
    item = F.when(F.col("valid"), F.struct("started_at", "request_id", "latency_s"))
    return reqs.groupBy("run_id", "endpoint").agg(
        F.transform(F.array_sort(F.collect_list(item)), lambda s: s["latency_s"]).alias("samples")
    )


def concurrency_scaling(log: DataFrame) -> DataFrame:
    """Per route and concurrency: mean valid latency and slowdown against concurrency 1."""
    reqs = distinct_requests(log, ["endpoint", "concurrent_requests"]).withColumn(
        "route", endpoint_route(F.col("endpoint"))
    )
    lat = _valid_latency()
    g = reqs.groupBy("route", "concurrent_requests").agg(
        F.count(lat).alias("total_requests"), F.avg(lat).alias("mean_latency")
    )
    base = F.max(F.when(F.col("concurrent_requests") == 1, F.col("mean_latency"))).over(
        Window.partitionBy("route")
    )
    return g.withColumn("slowdown", F.try_divide(F.col("mean_latency"), base))


def latency_quantiles_approx(
    log: DataFrame,
    keys: Sequence[str] = ("endpoint", "concurrent_requests"),
    accuracy: int = APPROX_ACCURACY,
) -> DataFrame:
    """Per group: approximate p50, p95 and p99 from mergeable sketches.

    ``percentile_approx`` returns observed values with rank error about
    ``1 / accuracy`` of the group size, and merges partial sketches across
    tasks, so it scales to logs too large to sort.
    """
    keys = list(keys)
    reqs = distinct_requests(log, keys)
    pct = F.percentile_approx(_valid_latency(), [0.5, 0.95, 0.99], accuracy)
    return reqs.groupBy(*keys).agg(pct.alias("_q")).select(
        *keys,
        F.col("_q")[0].alias("p50_latency"),
        F.col("_q")[1].alias("p95_latency"),
        F.col("_q")[2].alias("p99_latency"),
    )


# --- Reference SQL (DuckDB, raw tables registered as views) ------------------
# Independent statements of what the reports above return; the tests run
# them in DuckDB and compare.

_REQUESTS_SQL = """
requests AS (
    SELECT *, isfinite(latency_s) AS valid
    FROM (SELECT DISTINCT ON (request_id) * FROM request_log)
)"""


def _exclusive_sql(alias: str, pct: int, keys: str, n: str) -> tuple[str, str]:
    """Column expression and joins for an exclusive-method percentile."""
    j = f"greatest(least(({pct} * ({n} + 1)) // 100, {n} - 1), 1)"
    joins = (
        f" LEFT JOIN ranked {alias}_lo ON {keys.format(t=alias + '_lo')} AND {alias}_lo.i = {j}"
        f" LEFT JOIN ranked {alias}_hi ON {keys.format(t=alias + '_hi')} AND {alias}_hi.i = least({j} + 1, {n})"
    )
    expr = (
        f"CASE WHEN {n} = 1 THEN {alias}_lo.x ELSE {alias}_lo.x + "
        f"(({pct} * ({n} + 1) - {j} * 100) / 100.0) * ({alias}_hi.x - {alias}_lo.x) END"
    )
    return expr, joins


def _quantile_sql(group: list[str], select_extra: str = "", with_error: bool = False) -> str:
    keys = " AND ".join(f"{{t}}.{k} = g.{k}" for k in group)
    cols = ", ".join(group)
    e95, j95 = _exclusive_sql("q95", 95, keys, "g.n")
    e99, j99 = _exclusive_sql("q99", 99, keys, "g.n")
    return f"""
WITH {_REQUESTS_SQL.strip()},
ranked AS (
    SELECT {cols}, latency_s AS x,
           row_number() OVER (PARTITION BY {cols} ORDER BY latency_s) AS i
    FROM requests WHERE valid
),
g AS (
    SELECT {cols}, count(*) FILTER (WHERE valid) AS n {select_extra}
    FROM requests GROUP BY {cols}
)
SELECT g.*, {e95} AS p95_latency, {e99} AS p99_latency
FROM g {j95} {j99}
"""


LATENCY_SUMMARY_SQL = f"""
WITH {_REQUESTS_SQL.strip()}
SELECT endpoint, concurrent_requests,
       count(*) FILTER (WHERE valid) AS total_requests,
       avg(latency_s) FILTER (WHERE valid) AS mean_latency,
       median(latency_s) FILTER (WHERE valid) AS median_latency,
       min(latency_s) FILTER (WHERE valid) AS min_latency,
       max(latency_s) FILTER (WHERE valid) AS max_latency,
       count(*) FILTER (WHERE valid) / sum(latency_s) FILTER (WHERE valid) AS throughput
FROM requests
GROUP BY endpoint, concurrent_requests
"""

LATENCY_QUANTILES_SQL = (
    "SELECT endpoint, concurrent_requests, p95_latency, p99_latency FROM ("
    + _quantile_sql(["endpoint", "concurrent_requests"])
    + ")"
)

BENCHMARK_REPORT_SQL = f"""
WITH q AS ({_quantile_sql(["run_id", "endpoint"])}),
{_REQUESTS_SQL.strip()},
s AS (
    SELECT run_id, endpoint,
           max(concurrent_requests) AS concurrent_requests,
           count(*) FILTER (WHERE valid) AS total_requests,
           avg(latency_s) FILTER (WHERE valid) AS mean_latency,
           median(latency_s) FILTER (WHERE valid) AS median_latency,
           min(latency_s) FILTER (WHERE valid) AS min_latency,
           max(latency_s) FILTER (WHERE valid) AS max_latency,
           count(*) FILTER (WHERE valid) / sum(latency_s) FILTER (WHERE valid) AS throughput
    FROM requests GROUP BY run_id, endpoint
)
SELECT s.run_id, s.endpoint, concurrent_requests, total_requests, mean_latency, median_latency,
       q.p95_latency, q.p99_latency, min_latency, max_latency, throughput,
       CASE WHEN total_requests = 0 THEN 'All requests failed' END AS error
FROM s JOIN q ON q.run_id = s.run_id AND q.endpoint = s.endpoint
"""

SPEEDUP_REPORT_SQL = f"""
WITH {_REQUESTS_SQL.strip()},
r AS (SELECT *, regexp_extract(endpoint, '^http://[^/:]+:[0-9]+(/.*)$', 1) AS route FROM requests),
m AS (
    SELECT run_id,
           avg(latency_s) FILTER (WHERE valid AND route = '/recommendations/slow') AS baseline_mean,
           avg(latency_s) FILTER (WHERE valid AND route = '/recommendations/optimized-v2') AS candidate_mean
    FROM r GROUP BY run_id
)
SELECT run_id, baseline_mean, candidate_mean,
       (baseline_mean - candidate_mean) / baseline_mean * 100 AS reduction_pct,
       baseline_mean / candidate_mean AS speedup
FROM m
"""

REQUEST_OUTCOMES_SQL = f"""
WITH {_REQUESTS_SQL.strip()}
SELECT run_id, endpoint, count(*) AS requests,
       count(*) FILTER (WHERE valid) AS completed,
       count(*) FILTER (WHERE NOT valid) AS failed,
       count(*) FILTER (WHERE valid AND NOT coalesce(status BETWEEN 200 AND 299, false)) AS non_2xx
FROM requests GROUP BY run_id, endpoint
"""

LATENCY_SERVED_WITHIN_SQL = f"""
WITH {_REQUESTS_SQL.strip()},
ranked AS (
    SELECT run_id, endpoint, latency_s,
           row_number() OVER (PARTITION BY run_id, endpoint ORDER BY latency_s) AS i,
           count(*) OVER (PARTITION BY run_id, endpoint) AS n
    FROM requests WHERE valid
),
pcts AS (SELECT unnest([50, 66, 75, 80, 90, 95, 98, 99, 100]) AS percent)
SELECT run_id, endpoint, percent, latency_s * 1000 AS latency_ms
FROM ranked JOIN pcts ON i = ceil(percent * n / 100.0)
"""

CONNECTION_TIMES_SQL = f"""
WITH {_REQUESTS_SQL.strip()},
phases AS (
    SELECT run_id, endpoint, 'connect' AS phase, connect_s * 1000 AS ms FROM requests WHERE valid
    UNION ALL SELECT run_id, endpoint, 'processing', (latency_s - connect_s) * 1000 FROM requests WHERE valid
    UNION ALL SELECT run_id, endpoint, 'waiting', (first_byte_s - connect_s) * 1000 FROM requests WHERE valid
    UNION ALL SELECT run_id, endpoint, 'total', latency_s * 1000 FROM requests WHERE valid
)
SELECT run_id, endpoint, phase, min(ms) AS min_ms, avg(ms) AS mean_ms, stddev_samp(ms) AS sd_ms,
       median(ms) AS median_ms, max(ms) AS max_ms
FROM phases WHERE ms IS NOT NULL
GROUP BY run_id, endpoint, phase
"""

_ELAPSED_SQL = f"""
WITH {_REQUESTS_SQL.strip()},
e AS (
    SELECT run_id, endpoint,
           max(concurrent_requests) AS concurrent_requests,
           count(*) FILTER (WHERE valid) AS completed,
           (max(epoch_us(started_at) + latency_s * 1e6) FILTER (WHERE valid) - min(epoch_us(started_at))) / 1e6 AS t,
           sum(response_bytes) FILTER (WHERE valid) AS body,
           avg(response_bytes) FILTER (WHERE valid) AS mean_body_bytes
    FROM requests GROUP BY run_id, endpoint
)"""

WALL_CLOCK_THROUGHPUT_SQL = f"""
{_ELAPSED_SQL}
SELECT run_id, endpoint, concurrent_requests, completed,
       CASE WHEN completed > 0 THEN t END AS time_taken_s,
       CASE WHEN completed > 0 THEN completed / t END AS requests_per_s,
       CASE WHEN completed > 0 THEN concurrent_requests * t * 1000 / completed END AS time_per_request_ms,
       CASE WHEN completed > 0 THEN t * 1000 / completed END AS time_per_request_across_ms
FROM e
"""

TRANSFER_REPORT_SQL = f"""
{_ELAPSED_SQL}
SELECT run_id, endpoint, coalesce(body, 0) AS body_bytes, mean_body_bytes,
       CASE WHEN body IS NOT NULL THEN body / 1024.0 / t END AS transfer_kb_per_s
FROM e
"""

MISROUTED_REQUESTS_SQL = f"""
WITH {_REQUESTS_SQL.strip()},
r AS (
    SELECT *, regexp_extract(endpoint, '^http://[^/:]+:([0-9]+)/', 1)::INTEGER AS called_port,
           regexp_extract(endpoint, '^http://[^/:]+:[0-9]+(/.*)$', 1) AS route
    FROM requests
)
SELECT run_id, endpoint, r.route, called_port, s.port AS service_port,
       count(*) AS requests,
       count(*) FILTER (WHERE valid) AS completed,
       count(*) FILTER (WHERE status = 404) AS not_found
FROM r JOIN services s ON s.route = r.route
WHERE called_port <> s.port
GROUP BY run_id, endpoint, r.route, called_port, s.port
"""

FAILURE_REASONS_SQL = f"""
WITH {_REQUESTS_SQL.strip()}
SELECT endpoint, error, count(*) AS failed
FROM requests WHERE latency_s = 'infinity'::DOUBLE
GROUP BY endpoint, error
"""

LATENCY_SAMPLES_SQL = f"""
WITH {_REQUESTS_SQL.strip()}
SELECT run_id, endpoint,
       coalesce(list(latency_s ORDER BY started_at, request_id) FILTER (WHERE valid), []) AS samples
FROM requests GROUP BY run_id, endpoint
"""

CONCURRENCY_SCALING_SQL = f"""
WITH {_REQUESTS_SQL.strip()},
r AS (SELECT *, regexp_extract(endpoint, '^http://[^/:]+:[0-9]+(/.*)$', 1) AS route FROM requests),
g AS (
    SELECT route, concurrent_requests, count(*) FILTER (WHERE valid) AS total_requests,
           avg(latency_s) FILTER (WHERE valid) AS mean_latency
    FROM r GROUP BY route, concurrent_requests
)
SELECT g.*, g.mean_latency / b.mean_latency AS slowdown
FROM g LEFT JOIN g b ON b.route = g.route AND b.concurrent_requests = 1
"""
