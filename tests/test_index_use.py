"""Jobs that share one stored index, against brute force."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from vecrec.operators import ann, index_use
from vecrec.plans import jobs
from vecrec.sources.generate import generate_catalog
from vecrec.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_similar_products(spark, data_dir):
    found = jobs.similar_products(spark, data_dir).toPandas()
    points = ann.unit_directions(read_table(spark, data_dir, "product_catalog")).select("row_id", "unit_embedding").collect()
    ids = np.array([p[0] for p in points])
    x = np.array([p[1] for p in points])
    sims = x @ x.T
    np.fill_diagonal(sims, -2)
    k = min(10, len(ids) - 1)
    at = {r: i for i, r in enumerate(ids.tolist())}
    assert found.groupby("row_id").size().to_dict() == dict.fromkeys(ids.tolist(), k)
    assert (found["row_id"] != found["similar_row_id"]).all()
    assert not found.duplicated(["row_id", "similar_row_id"]).any()
    rows, others = found["row_id"].map(at).to_numpy(), found["similar_row_id"].map(at).to_numpy()
    assert np.allclose(found["similarity"], sims[rows, others], atol=1e-12)
    least = np.sort(sims, axis=1)[:, -k] - 1e-12
    assert (found["similarity"].to_numpy() >= least[rows]).mean() >= 0.9


@pytest.fixture(scope="module")
def small_index(spark):
    return ann.build_cell_index(generate_catalog(spark, 3000, dim=48, seed=3), c=16, dim=48)


@pytest.fixture(scope="module")
def directions(spark):
    vectors = np.random.default_rng(6).standard_normal((60, 48))
    rows = [(str(i), (v / np.linalg.norm(v)).tolist()) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "query string, query_embedding array<double>")


@pytest.mark.parametrize("block_rows", [60, 10])
def test_one_pass_finds_what_a_search_with_each_effort_finds(spark, small_index, directions, block_rows):
    efforts = [25, 400, 1600, 3200]
    found = ann.search_efforts(small_index, directions, 5, efforts, block_rows=block_rows).collect()
    got = sorted((r["effort"], r["query"], r["rank"], r["row_id"]) for r in found)
    each = [(e, ann.search_cells(small_index, directions, 5, candidates=e).collect()) for e in efforts]
    assert got == sorted((e, r["query"], r["rank"], r["row_id"]) for e, rows in each for r in rows)


def test_queries_beyond_one_block_find_the_same(small_index, directions):
    def found(**sizes):
        hits = ann.search_cells(small_index, directions, 5, **sizes).collect()
        return sorted((r["query"], r["rank"], r["row_id"]) for r in hits)

    assert found(block_rows=10, slice_rows=300) == found(block_rows=10) == found()


@pytest.mark.parametrize(("products", "queries"), [(120_400, 40_000), (722_400, 240_000), (100, 1_000_000), (1_000_000, 1), (0, 0)])
def test_groups_move_few_vectors(products, queries):
    groups, blocks = ann.group_plan(products, queries, 24)
    assert groups >= 1 and blocks >= 1
    assert products <= groups * ann.GROUP_ROWS and queries <= blocks * ann.GROUP_ROWS
    assert products * blocks + queries * groups <= products + 48 * queries + 24 * ann.GROUP_ROWS


def test_no_services(spark, sf001):
    queries, catalog = read_table(spark, sf001, "search_queries"), read_table(spark, sf001, "product_catalog")
    services = read_table(spark, sf001, "services").limit(0)
    index = ann.CellIndex(np.empty((0, 384)), np.empty(0, int), catalog.limit(0), catalog.limit(0), 384)
    assert index_use.serve_all(queries, catalog, services, index).count() == 0


def test_generated_catalogs(spark, sf001):
    made = jobs.generate_catalogs(spark, sf001)
    specs = read_table(spark, sf001, "catalog_specs").collect()
    sizes = {r["catalog_id"]: r["count"] for r in made.groupBy("catalog_id").count().collect()}
    assert sizes == {s["catalog_id"]: s["n_products"] for s in specs if s["n_products"] > 0}
    seeds = {(s["seed"], s["n_products"]) for s in specs if s["n_products"] > 0}
    assert made.select("embedding").distinct().count() == sum(n for _, n in seeds)
    largest = max(sizes, key=sizes.get)
    stats = made.where(F.col("catalog_id") == largest).select("price", F.explode("embedding").alias("x"))
    row = stats.agg(F.avg("x"), F.var_samp("x"), F.min("price"), F.max("price"), F.count("*").alias("n")).first()
    assert abs(row[0]) < 6 / row["n"] ** 0.5 and abs(row[1] - 1) < 6 * (2 / row["n"]) ** 0.5
    assert row[2] >= 10 and row[3] < 1000
