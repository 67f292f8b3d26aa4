"""What ingestion sets aside, and the documents that services return."""

import json

import pytest

from vecrec.operators import responses
from vecrec.operators.responses import response_documents
from vecrec.sources import ingest
from vecrec.sources.tables import write_parquet, written_once


def test_unusable_products_are_set_aside_with_a_reason(spark):
    nan = float("nan")
    vectors = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, None), (3, [1.0]), (4, [1.0, nan]), (5, [0.0, 0.0])]
    rows = [(i, f"prod_{i:06d}", "made up", "books", 30.0, v) for i, v in vectors]
    schema = "row_id long, product_id string, name string, category string, price double, embedding array<double>"
    split = ingest.clean_catalog(spark.createDataFrame(rows, schema), dim=2)
    assert sorted(r["row_id"] for r in split.clean.collect()) == [1, 5]
    reasons = {r["row_id"]: r["reason"] for r in split.quarantine.collect()}
    assert reasons == {2: "null_embedding", 3: "wrong_length", 4: "non_finite_component"}


def test_response_documents(spark):
    item = "struct<product_id:string,name:string,category:string,price:double,similarity:double>"
    schema = f"query_id long, route string, query string, num_results int, optimization string, results array<{item}>"
    found = [("prod_000001", "A", "books", 30.0, 0.5)]
    rows = [(1, "/slow", 'say "hi"', 1, None, found), (1, "/fast", 'say "hi"', 0, "v1", [])]
    got = {r["route"]: json.loads(r["document"]) for r in response_documents(spark.createDataFrame(rows, schema)).collect()}
    result = {"product_id": "prod_000001", "name": "A", "category": "books", "price": 30.0, "similarity": 0.5}
    assert got["/slow"] == {"results": [result], "metadata": {"query": 'say "hi"', "num_results": 1}}
    assert got["/fast"] == {"results": [], "metadata": {"query": 'say "hi"', "num_results": 0, "optimization": "v1"}}


def test_tables_are_kept_and_never_overwritten(spark, tmp_path):
    folder = str(tmp_path / "kept")
    (tmp_path / "kept" / "0-cut-short").mkdir(parents=True)  # an attempt without its success marker
    assert written_once(spark, folder, lambda: spark.range(3)).count() == 3
    assert written_once(spark, folder, lambda: spark.range(9)).count() == 3
    write_parquet(spark.range(1), str(tmp_path / "mine"))
    with pytest.raises(Exception, match="already exists|PATH_ALREADY_EXISTS"):
        write_parquet(spark.range(2), str(tmp_path / "mine"))


def test_documents_are_written_by_several_tasks(spark, tmp_path, monkeypatch):
    """Equal results take little room once stored, yet their documents are not one task's work."""
    monkeypatch.setattr(responses, "DOCUMENT_ROWS", 100)
    item = "named_struct('product_id', 'p', 'name', 'made up', 'category', 'books', 'price', 30D, 'similarity', 1D)"
    columns = ("id AS query_id", "'/route' AS route", "'a' AS query", "1 AS num_results", "'v2' AS optimization", f"array({item}) AS results")
    stored = responses.write_documents(spark.range(1000).selectExpr(*columns), str(tmp_path / "out"))
    written = list((tmp_path / "out" / "documents").glob("route=*/part-*"))
    assert stored.count() == sum(len(f.read_text().splitlines()) for f in written) == 1000
    assert max(len(f.read_text().splitlines()) for f in written) < 300
