"""Hot-key splitting and stored tables round-trip."""

from pyspark.sql import functions as F
from vecrec.operators.catalog_reports import category_index, write_category_index
from vecrec.operators.products import unit_vectors
from vecrec.sources.tables import read_table, read_unit_vectors, write_unit_vectors


def _most_in_a_task(df):
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def test_category_index_store(spark, sf001, tmp_path):
    catalog = read_table(spark, sf001, "product_catalog")
    path = str(tmp_path / "categories")
    write_category_index(catalog, path)
    stored = spark.read.parquet(path)
    want = {
        (r["category"], tuple(r["row_ids"])) for r in category_index(catalog).collect()
    }
    got = {}
    for r in stored.collect():
        got.setdefault(r["category"], []).append(r["row_id"])
    assert {(c, tuple(sorted(v))) for c, v in got.items()} == want


def test_unit_vector_store_round_trip(spark, sf001, tmp_path):
    vecs = unit_vectors(read_table(spark, sf001, "product_catalog"))
    path = str(tmp_path / "unit")
    write_unit_vectors(vecs, path)
    back = read_unit_vectors(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, vecs.collect()))
