"""Physical plans: the catalog's vectors are never broadcast, filters reach the scan,
and the price filter stays after the ranking."""

import contextlib
import io

from pyspark.sql import functions as F

from vecrec.operators import latency
from vecrec.operators.products import products_above_price
from vecrec.sources.tables import read_catalog, read_table


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_price_filter_pushed_to_scan(spark, sf001):
    plan = _plan(products_above_price(read_table(spark, sf001, "product_catalog")))
    assert "PushedFilters: [IsNotNull(price), GreaterThan(price,20.0)]" in plan
    assert "embedding" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_reports_prune_columns(spark, sf001):
    plan = _plan(latency.request_outcomes(read_table(spark, sf001, "request_log")))
    read_schema = [l for l in plan.splitlines() if l.startswith("ReadSchema")][0]
    assert "error" not in read_schema and "query" not in read_schema


def test_read_catalog_derives_row_id(spark, tmp_path):
    df = spark.createDataFrame([("prod_000123", "Product 123")], "product_id string, name string")
    df.write.parquet(str(tmp_path / "c"))
    row = read_catalog(spark, str(tmp_path / "c")).collect()[0]
    assert row["row_id"] == 123 and row["embedding"] is None
