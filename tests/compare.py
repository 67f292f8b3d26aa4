"""Row-set comparison of job output against reference output."""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pandas as pd

TABLES = (
    "product_catalog",
    "search_queries",
    "request_log",
    "benchmark_runs",
    "services",
    "query_vectors",
    "product_changes",
)


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).df()


def _same(a, b, tol: float) -> bool:
    if hasattr(a, "asDict"):
        a = a.asDict(recursive=True)
    if hasattr(b, "asDict"):
        b = b.asDict(recursive=True)
    if isinstance(a, float) and math.isnan(a) or a is None or a is pd.NaT:
        return b is None or b is pd.NaT or (isinstance(b, float) and math.isnan(b))
    if isinstance(a, (list, tuple, np.ndarray)):
        if b is None or isinstance(b, float):
            return False
        a, b = [_plain(x) for x in a], [_plain(y) for y in b]
        if a and isinstance(a[0], dict) and "similarity" in a[0]:
            # ranked results: items whose similarities tie (within 1e-12) may come in either order
            a, b = _tie_order(a), _tie_order(b)
        return len(a) == len(b) and all(_same(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, dict):
        return isinstance(b, dict) and a.keys() == b.keys() and all(_same(a[k], b[k], tol) for k in a)
    if isinstance(a, (float, np.floating)) or isinstance(b, (float, np.floating)):
        if b is None:
            return False
        fa, fb = float(a), float(b)
        if math.isinf(fa) or math.isinf(fb):
            return fa == fb
        return abs(fa - fb) <= tol * max(1.0, abs(fa), abs(fb))
    if isinstance(a, pd.Timestamp) or isinstance(b, pd.Timestamp):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def _plain(x):
    return x.asDict(recursive=True) if hasattr(x, "asDict") else x


def _tie_order(items: list[dict]) -> list[dict]:
    return sorted(items, key=lambda d: (-round(d["similarity"], 11), str(d.get("product_id"))))


def _records(df: pd.DataFrame) -> list[dict]:
    out = []
    for rec in df.to_dict("records"):
        out.append({k: (None if v is pd.NA else v) for k, v in rec.items()})
    return out


def assert_match(
    got: pd.DataFrame,
    want: pd.DataFrame,
    keys: tuple[str, ...],
    tol: float = 1e-9,
    tie_col: str | None = None,
) -> None:
    """Same columns and rows, matched on ``keys``.

    With ``tie_col``, rows whose ``row_id`` differs are accepted when their
    ``tie_col`` values are equal within 1e-12 (ties may fall either way).
    """
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    if keys:
        got = got.sort_values(list(keys), kind="stable").reset_index(drop=True)
        want = want.sort_values(list(keys), kind="stable").reset_index(drop=True)
    bad = []
    for g, w in zip(_records(got), _records(want)):
        for c in got.columns:
            if _same(g[c], w[c], tol):
                continue
            if tie_col and c in ("row_id", "product_id", "name", "category", "price") and abs(
                g[tie_col] - w[tie_col]
            ) < 1e-12:
                continue
            bad.append((c, {k: g[k] for k in keys}, g[c], w[c]))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"
