"""Readers and writers for the package's tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vecrec.session import complete_folder, is_folder
from vecrec.sources.schemas import PRODUCT_CATALOG, TABLES


#: Bytes of files that one micro-batch of a stream takes in; a larger file is a batch of its own.
BATCH_BYTES = 1 << 30


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside a data folder."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table with its declared schema (no inference)."""
    return spark.read.schema(TABLES[name]).parquet(table_path(root, name))


def read_stream(
    spark: SparkSession, folder: str, name: str, max_files: int | None = None, file_glob: str | None = None
) -> DataFrame:
    """Read Parquet files of table ``name`` arriving in ``folder`` as a stream.

    A micro-batch takes in up to ``BATCH_BYTES`` of files, so a backlog of many
    small files is worked off in few batches, or ``max_files`` files if given.
    ``file_glob`` restricts the stream to matching file names, for folders
    that hold several tables.
    """
    reader = spark.readStream.schema(TABLES[name])
    reader = reader.option("maxFilesPerTrigger", max_files) if max_files else reader.option("maxBytesPerTrigger", BATCH_BYTES)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(folder)


def stream_source(spark: SparkSession, root: str, name: str) -> tuple[str, str | None]:
    """Where to stream table ``name`` of a data folder from: a folder and a file-name filter.

    A table stored as a folder of part files is streamed from that folder. A
    single file is found by its name in the data folder, as streams read
    folders only.
    """
    path = table_path(root, name)
    return (path, None) if is_folder(spark, path) else (root, f"{name}.parquet")


def write_parquet(df: DataFrame, path: str, partition_by: tuple[str, ...] = (), replace: bool = False) -> None:
    """Write ``df`` to ``path`` as Parquet, optionally partitioned.

    What is there already is an error, unless ``replace`` says that it is an
    earlier attempt at the same output.
    """
    writer = df.write.mode("overwrite" if replace else "error")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_read_back(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and return the table as read back from storage.

    The written table is the product of the job; returning its read-back form
    lets callers check that storage preserved every row and type.
    """
    write_parquet(df, path)
    return spark.read.schema(df.schema).parquet(path)


def written_once(spark: SparkSession, folder: str, make: Callable[[], DataFrame]) -> DataFrame:
    """The table kept below ``folder``; made and written first if no complete one is there."""
    path = complete_folder(spark, folder)
    if path is None:
        path = f"{folder}/{uuid.uuid4().hex}"
        write_parquet(make(), path)
    return spark.read.parquet(path)


def read_catalog(spark: SparkSession, path: str) -> DataFrame:
    """Read a product catalog with its declared schema.

    Files written without ``row_id`` (the position was implicit) get it from
    the digits of ``product_id`` (``prod_000123`` is row 123).
    """
    df = spark.read.schema(PRODUCT_CATALOG).parquet(path)
    derived = F.regexp_extract(F.col("product_id"), r"^prod_(\d+)$", 1)
    return df.withColumn(
        "row_id", F.coalesce(F.col("row_id"), F.when(derived != "", derived.cast("long")))
    )


def write_unit_vectors(df: DataFrame, path: str) -> None:
    """Store ``row_id, unit_embedding`` rows for reuse by later searches."""
    write_parquet(df.select("row_id", "unit_embedding"), path)


def read_unit_vectors(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema("row_id long, unit_embedding array<double>").parquet(path)
