"""The catalog and index that follow product changes, against the final catalog searched exactly."""

import os

import pytest
from pyspark.sql import functions as F

from vecrec.operators import ann
from vecrec.operators.products import ATTRIBUTES, price_passes, valid_products
from vecrec.operators.search import exact_top_k, first_k_passing
from vecrec.operators.vector_queries import query_directions
from vecrec.plans import jobs
from vecrec.sources.tables import read_table
from vecrec.streaming import changing_catalog


def _expected_catalog(data_dir):
    from tests.compare import duck

    last = duck(
        "SELECT * EXCLUDE embedding FROM product_changes "
        "QUALIFY row_number() OVER (PARTITION BY row_id ORDER BY changed_at DESC, change_id DESC) = 1",
        data_dir,
    )
    old = duck("SELECT DISTINCT ON (row_id) row_id, name FROM product_catalog", data_dir)
    names = dict(zip(old.row_id, old.name, strict=True))
    for change in last.itertuples():
        names.pop(change.row_id, None)
        if not change.removed:
            names[change.row_id] = change.name
    return names


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request, data_root):
    path = os.path.join(data_root, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def test_changes_in_several_deliveries_and_a_restart(spark, data_dir, tmp_path):
    catalog, changes = read_table(spark, data_dir, "product_catalog"), read_table(spark, data_dir, "product_changes")
    source, base = str(tmp_path / "arriving"), str(tmp_path / "state")
    index = ann.save_cell_index(ann.build_cell_index(catalog), str(tmp_path / "index"))
    # Later deliveries first: the order of arrival must not matter.
    for part in (2, 1, 0):
        changes.where(F.col("delivery") % 3 == part).coalesce(1).write.mode("append").parquet(source)
        changing_catalog.follow(spark, source, index, base)
    changing_catalog.follow(spark, source, index, base)  # nothing new
    stored, current = changing_catalog.store_current(catalog, index, base, str(tmp_path / "current"))
    rows = stored.select("row_id", "name").collect()
    want = _expected_catalog(data_dir)
    assert len(rows) == len(want) and {r.row_id: r.name for r in rows} == want

    valid = valid_products(stored)
    indexed = current.products.select("row_id", *ATTRIBUTES).union(current.zeros.select("row_id", *ATTRIBUTES))
    assert sorted(r.row_id for r in indexed.collect()) == sorted(r.row_id for r in valid.select("row_id").collect())
    assert current.members.sum() == current.products.count()


def test_answers_come_from_current_products(spark, data_dir, tmp_path):
    got = jobs.serve_changing_catalog(spark, data_dir)
    catalog, changes = read_table(spark, data_dir, "product_catalog"), read_table(spark, data_dir, "product_changes")
    current = changing_catalog.current_catalog(catalog, changing_catalog.latest_changes(changes))
    queries = query_directions(read_table(spark, data_dir, "query_vectors"))
    hits = exact_top_k(queries, valid_products(current), 20, ["vector_id"], ATTRIBUTES)
    exact = first_k_passing(hits, price_passes(F.col("price")), 10, ["vector_id"])
    ids = [df.select(F.col("vector_id").alias("query_id"), "row_id") for df in (got, exact)]
    recall = ann.recall_report(*ids).where("exact_results > 0").agg(F.avg("recall")).first()[0]
    assert recall >= 0.9
    outdated = got.join(current.select("row_id", "name", "category"), "row_id", "left_anti").count()
    assert outdated == 0 and got.where("NOT price > 20").count() == 0
    ranks = got.groupBy("vector_id").agg(F.max("rank").alias("last"), F.count("*").alias("n"))
    assert ranks.where("last != n OR n > 10").count() == 0


def test_later_searches_use_the_measured_effort(spark, data_dir):
    chosen = jobs.tune_search_effort(spark, data_dir).where("chosen").first()
    index = jobs._index(spark, data_dir)
    assert index.effort == chosen.effort
