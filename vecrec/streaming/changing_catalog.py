"""Keep the stored catalog and its cell index current while product changes stream in.

The index that was built over the exported catalog stays as it is.  Each
micro-batch appends one segment: the deciding change of every product in it,
with the cell that its new vector falls to.  What is current follows from the
index and the segments together: products with a change are hidden in the
index and, unless removed, replaced by their latest change, however late older
ones arrive.  :func:`store_current` merges both into a new version, so that
searches read one table again.

A segment is written under its batch id and the stream's checkpoint records
progress, so a restart neither loses nor repeats a change.
"""

from __future__ import annotations

from dataclasses import replace

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from vecrec.functions.vectors import is_zero_vector, vector_problem
from vecrec.operators.ann import CellIndex, save_cell_index, search_cells
from vecrec.operators.kernels import attach_cells
from vecrec.operators.products import ATTRIBUTES, MIN_PRICE, price_passes
from vecrec.operators.search import first_k_passing
from vecrec.operators.vector_queries import latest_changes, query_directions
from vecrec.session import exists
from vecrec.sources.schemas import PRODUCT_CHANGES
from vecrec.sources.tables import read_stream, write_and_read_back, write_parquet

SEGMENT = StructType([*PRODUCT_CHANGES.fields, StructField("cell", IntegerType())])


def with_cells(changes: DataFrame, index: CellIndex) -> DataFrame:
    """The changes with the ``cell`` of their vector; null where it has no direction or is unusable."""
    directed = F.coalesce(vector_problem(F.col("embedding"), index.dim).isNull() & ~is_zero_vector(F.col("embedding")), F.lit(False))
    schema = StructType([*changes.schema.fields, StructField("cell", IntegerType())])
    placed = changes.where(directed).mapInArrow(attach_cells(index.centroids, index.dim), schema)
    return placed.unionByName(changes.where(~directed).withColumn("cell", F.lit(None).cast("int")))


def append_segment(index: CellIndex, base: str):
    """The ``foreachBatch`` function that stores each batch's deciding changes."""

    def run(batch: DataFrame, batch_id: int) -> None:
        segment = with_cells(latest_changes(batch), index).select(SEGMENT.names)
        write_parquet(segment, f"{base}/segments/batch_id={batch_id}", replace=True)

    return run


def follow(
    spark: SparkSession, source: str, index: CellIndex, base: str, max_files: int | None = None, file_glob: str | None = None
) -> None:
    """Take in all changes that have arrived in ``source`` since the last call with the same ``base``."""
    stream = read_stream(spark, source, "product_changes", max_files, file_glob)
    writer = stream.writeStream.foreachBatch(append_segment(index, base)).option("checkpointLocation", f"{base}/checkpoint")
    writer.trigger(availableNow=True).start().awaitTermination()


def changes_so_far(spark: SparkSession, base: str) -> DataFrame:
    """The deciding change of each product over all segments."""
    if not exists(spark, f"{base}/segments"):
        return spark.createDataFrame([], SEGMENT)
    return latest_changes(spark.read.schema(SEGMENT).parquet(f"{base}/segments").select(SEGMENT.names))


def current_catalog(catalog: DataFrame, changes: DataFrame) -> DataFrame:
    """The catalog after ``changes``, one row per product."""
    kept = catalog.dropDuplicates(["row_id"]).join(changes.select("row_id"), "row_id", "left_anti")
    return kept.unionByName(changes.where("NOT removed").select(kept.columns))


def current_index(index: CellIndex, changes: DataFrame) -> CellIndex:
    """The index after ``changes``: same cells, with the products that are in them now."""
    added = changes.where("NOT removed")
    usable = added.where(vector_problem(F.col("embedding"), index.dim).isNull())

    def now(products: DataFrame, new: DataFrame) -> DataFrame:
        kept = products.join(changes.select("row_id"), "row_id", "left_anti")
        return kept.unionByName(new.select(kept.columns))

    products = now(index.products, usable.where("cell IS NOT NULL"))
    members = np.zeros_like(index.members)
    for cell, n in products.groupBy("cell").count().collect():
        members[cell] = n
    return replace(index, products=products, zeros=now(index.zeros, usable.where("cell IS NULL")), members=members)


def store_current(catalog: DataFrame, index: CellIndex, base: str, path: str) -> tuple[DataFrame, CellIndex]:
    """Write the current catalog and index below ``path`` and return them as read back."""
    spark = catalog.sparkSession
    changes = changes_so_far(spark, base)
    stored = write_and_read_back(spark, current_catalog(catalog, changes), f"{path}/catalog")
    return stored, save_cell_index(current_index(index, changes), f"{path}/index")


def recommend_by_vector(
    queries: DataFrame, index: CellIndex, k: int = 10, overfetch: int = 2, min_price: float = MIN_PRICE
) -> DataFrame:
    """Per query vector: of the ``overfetch * k`` nearest products, the first ``k`` priced above ``min_price``."""
    hits = search_cells(index, query_directions(queries, index.dim), overfetch * k, ("vector_id",), ATTRIBUTES)
    kept = first_k_passing(hits, price_passes(F.col("price"), min_price), k, ["vector_id"])
    return kept.select("vector_id", "rank", "row_id", *ATTRIBUTES, "similarity")
