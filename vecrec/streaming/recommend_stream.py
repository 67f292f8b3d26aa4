"""Answer queries as they arrive, against a catalog prepared once.

The catalog side is prepared before the stream starts and stored in the
shared folder: the valid products for exact search, or the cell index for
approximate search.  Then:

1. the stream's state store holds the query ids answered so far and lets each
   id through once, however late a redelivery comes.  A batch looks up only its
   own ids, so it costs the same after a million batches as after one;
2. each micro-batch stores its new queries once in ``queries/batch_id=N``, as every
   further pass over the batch would go through the state store again. It answers
   them with the batch search and overwrites ``results/batch_id=N``.

Writes are keyed by batch id, and the stream's checkpoint records progress
together with the state, so a restart neither loses nor repeats a batch, and a
replayed batch replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecrec.functions.embedding import DEFAULT_DIM
from vecrec.operators import ann
from vecrec.operators.products import valid_rows
from vecrec.operators.recommend import RESULT_COLUMNS, distinct_queries, recommend_exact
from vecrec.session import exists, state_on_disk
from vecrec.sources.tables import read_stream, write_parquet, written_once

ANSWERS = (
    "query_id long, rank int, row_id long, product_id string, name string, "
    "category string, price double, similarity double"
)


def prepare_catalog(catalog: DataFrame, path: str, approximate: bool = False, dim: int = DEFAULT_DIM):
    """Store the search side once; returns what each batch searches against."""
    spark = catalog.sparkSession
    if approximate:
        return ann.cell_index_for(catalog, path, dim=dim)
    return written_once(spark, path, lambda: valid_rows(catalog, dim).dropDuplicates(["row_id"]))


def answer_batch(prepared, base: str, approximate: bool, dim: int = DEFAULT_DIM):
    """The ``foreachBatch`` function writing each batch's new answers."""

    # Not the session of the batches: streams with state run without adaptive execution.
    spark = (prepared.products if approximate else prepared).sparkSession

    def run(batch: DataFrame, batch_id: int) -> None:
        path = f"{base}/queries/batch_id={batch_id}"
        write_parquet(distinct_queries(batch), path, replace=True)
        queries = spark.read.schema("query_id long, query string").parquet(path)
        if approximate:
            res = ann.recommend_ann(queries, None, index=prepared, dim=dim)
        else:
            res = recommend_exact(queries, prepared, dim=dim)
        write_parquet(res.select(*RESULT_COLUMNS), f"{base}/results/batch_id={batch_id}", replace=True)

    return run


def start(
    spark: SparkSession,
    source: str,
    catalog: DataFrame,
    base: str,
    approximate: bool = False,
    dim: int = DEFAULT_DIM,
    available_now: bool = True,
    max_files: int | None = None,
    file_glob: str | None = None,
    index=None,
):
    """Start the stream over Parquet query files arriving in ``source``.

    ``index`` may pass an already stored cell index for approximate search;
    otherwise the search side is prepared below ``base`` once.
    """
    prepared = index if (approximate and index is not None) else prepare_catalog(
        catalog, f"{base}/catalog", approximate, dim
    )
    stream = read_stream(spark, source, "search_queries", max_files, file_glob)
    new = stream.where(F.col("query").isNotNull()).select("query_id", "query").dropDuplicates(["query_id"])
    writer = (
        new.writeStream.foreachBatch(answer_batch(prepared, base, approximate, dim))
        .option("checkpointLocation", f"{base}/checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    with state_on_disk(spark):
        return writer.start()


def results(spark: SparkSession, base: str) -> DataFrame:
    """Every answer written so far."""
    if not exists(spark, f"{base}/results"):
        return spark.createDataFrame([], ANSWERS)
    return spark.read.schema(ANSWERS).parquet(f"{base}/results").select(*RESULT_COLUMNS)


def run_to_completion(
    spark: SparkSession,
    source: str,
    catalog: DataFrame,
    base: str,
    approximate: bool = False,
    file_glob: str | None = None,
    index=None,
) -> DataFrame:
    """Process everything available in ``source`` and return all answers."""
    query = start(spark, source, catalog, base, approximate, file_glob=file_glob, index=index)
    query.awaitTermination()
    return results(spark, base)
