"""Cell-index search: recall, k-means laws, and equality with exact search."""

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from vecrec.functions.embedding import embed_text_set
from vecrec.operators import ann
from vecrec.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(spark, sf001):
    return read_table(spark, sf001, "search_queries"), read_table(spark, sf001, "product_catalog")


@pytest.fixture(scope="module")
def index(tables):
    return ann.build_cell_index(tables[1], c=16)


def test_recommend_ann_rules(tables, index):
    queries, catalog = tables
    res = ann.recommend_ann(queries, catalog, index=index).collect()
    assert all(r["price"] > 20 for r in res)
    by_q = {}
    for r in res:
        by_q.setdefault(r["query_id"], []).append(r)
    for rows in by_q.values():
        rows.sort(key=lambda r: r["rank"])
        assert [r["rank"] for r in rows] == list(range(1, len(rows) + 1))
        assert len(rows) <= 10
        sims = [r["similarity"] for r in rows]
        assert sims == sorted(sims, reverse=True)


def test_kmeans_laws(spark, tables):
    _, catalog = tables
    cells, assignment = ann.train_cells(catalog, c=8)
    cells = cells.orderBy("cell").collect()
    cent = np.array([r["centroid"] for r in cells])
    members = np.array([r["members"] for r in cells])
    points = ann.unit_directions(catalog).select("row_id", "unit_embedding").collect()
    x = np.array([r["unit_embedding"] for r in points])
    assert (members >= 1).all() and members.sum() == len(x)
    assert np.allclose(np.linalg.norm(cent, axis=1), 1.0, atol=1e-9)
    sims = x @ cent.T
    cell_of = {r["row_id"]: r["cell"] for r in assignment.collect()}
    own = np.array([cell_of[r["row_id"]] for r in points])
    assert (sims.max(axis=1) - sims[np.arange(len(x)), own] <= 1e-9).all()
    for c in range(len(cent)):
        mean = x[own == c].sum(axis=0)
        assert np.allclose(mean / np.linalg.norm(mean), cent[c], atol=1e-6)


def test_in_place_and_blocked_probing_agree(tables, index):
    queries, _ = tables
    vecs = embed_text_set(queries.where("query IS NOT NULL").select("query").distinct())
    in_place = ann.search_cells(index, vecs, 15, ("query",))
    blocked = ann.search_cells(index, vecs, 15, ("query",), block_rows=50)
    a = {(r["query"], r["rank"]): (r["row_id"], r["similarity"]) for r in in_place.collect()}
    b = {(r["query"], r["rank"]): (r["row_id"], r["similarity"]) for r in blocked.collect()}
    assert a.keys() == b.keys()
    assert all(abs(a[k][1] - b[k][1]) < 1e-12 for k in a)


def test_grouped_probing_brings_back_few_candidates(tables, index, monkeypatch):
    """A query's best products are chosen among all its cells of a group, not in each cell."""
    queries, _ = tables
    vecs = embed_text_set(queries.where("query IS NOT NULL").select("query").distinct())
    monkeypatch.setattr(ann, "top_k", lambda found, *_: found)
    found = ann.search_cells(replace(index, zeros=index.zeros.limit(0)), vecs, 15, ("query",), block_rows=50)
    assert len(index.members) > 1
    assert found.groupBy("query").count().agg({"count": "max"}).first()[0] == 15


def test_recall_report_compares_answers_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(ann, "COMPARED_ROWS", 100)
    exact = spark.range(500).selectExpr("id AS query_id", "explode(sequence(0L, id % 4)) AS row_id").where("query_id != 3")
    approx = spark.range(500).selectExpr("id AS query_id", "explode(sequence(1L, 2L)) AS row_id")
    report = ann.recall_report(approx, exact, rows=1250)
    want = {i: (i % 4 + 1, 2, min(i % 4, 2), min(i % 4, 2) / (i % 4 + 1)) for i in range(500)} | {3: (0, 2, 0, None)}
    assert {r[0]: tuple(r[1:]) for r in report.collect()} == want
    tasks = report.groupBy(F.spark_partition_id()).count().collect()
    assert len(tasks) > 8 and max(r["count"] for r in tasks) < 100
