"""Exact top-k agrees with a NumPy brute force on random catalogs, on both plans."""

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from vecrec.operators.search import exact_top_k

DIM = 4


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(seed=st.integers(min_value=0, max_value=10_000), n=st.integers(min_value=1, max_value=40), k=st.integers(1, 8))
def test_top_k_matches_brute_force(spark, seed, n, k):
    rng = np.random.default_rng(seed)
    vecs = rng.integers(-3, 4, size=(n, DIM)).astype(float)  # small integers: zero vectors and exact ties occur
    rows = [(i, [float(x) for x in vecs[i]]) for i in range(n)]
    rows += rows[: n // 3]  # copies of some products
    products = spark.createDataFrame(rows, "row_id long, embedding array<double>").repartition(3)
    qv = rng.normal(size=(3, DIM))
    qv /= np.linalg.norm(qv, axis=1, keepdims=True)
    queries = spark.createDataFrame([(f"q{j}", [float(x) for x in qv[j]]) for j in range(3)], "query string, query_embedding array<double>")

    norms = np.linalg.norm(vecs, axis=1)
    sims = np.where(norms > 0, (qv @ vecs.T) / np.where(norms > 0, norms, 1), 0.0)
    for plan in ({}, {"slices": 2, "blocks": 2}):
        got = exact_top_k(queries, products, k, ["query"], dim=DIM, **plan).collect()
        for j in range(3):
            mine = sorted((r["rank"], r["similarity"]) for r in got if r["query"] == f"q{j}")
            want = np.sort(sims[j])[::-1][: min(k, n)]
            assert [r for r, _ in mine] == list(range(1, min(k, n) + 1))
            assert np.allclose([s for _, s in mine], want, atol=1e-12)
