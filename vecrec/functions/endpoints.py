"""Parsing of load-test endpoint URLs and request validity."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# http://HOST:PORT/PATH with a numeric port; PATH may be empty or contain anything.
ENDPOINT_PATTERN = r"(?s)^http://([^/:]+):([0-9]{1,5})/(.*)$"

INF = float("inf")


def endpoint_ok(endpoint: Column) -> Column:
    return F.coalesce(endpoint.rlike(ENDPOINT_PATTERN), F.lit(False))


def endpoint_host(endpoint: Column) -> Column:
    return F.when(endpoint_ok(endpoint), F.regexp_extract(endpoint, ENDPOINT_PATTERN, 1))


def endpoint_port(endpoint: Column) -> Column:
    return F.when(endpoint_ok(endpoint), F.regexp_extract(endpoint, ENDPOINT_PATTERN, 2).cast("int"))


def endpoint_route(endpoint: Column) -> Column:
    """``'/' + PATH``: the path part, from the first '/' after host and port."""
    return F.when(
        endpoint_ok(endpoint), F.concat(F.lit("/"), F.regexp_extract(endpoint, ENDPOINT_PATTERN, 3))
    )


def is_valid_latency(latency: Column) -> Column:
    """A request succeeded when its latency is finite; +Infinity marks failure."""
    return F.coalesce(~F.isnan(latency) & (F.abs(latency) < F.lit(INF)), F.lit(False))


def is_failed(latency: Column) -> Column:
    return F.coalesce(latency == F.lit(INF), F.lit(False))


def micros_since_epoch(column: str) -> Column:
    """Microseconds of a time-zone-free timestamp column (exact, as a long),
    independent of the session time zone."""
    return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{column}`)")
