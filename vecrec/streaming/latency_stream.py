"""Keep the per-endpoint latency summary current while log lines stream in.

Each micro-batch:

1. collapses re-shipped lines within the batch and drops requests stored by
   earlier batches, so copies count once however far apart they arrive, and
   late lines count like any other.  Copies name the same run, so only stored
   requests of the batch's range of runs are read;
2. stores the new requests as ``requests/batch_id=N``, sorted by latency;
3. adds them to the counts per group and latency level, a small table kept
   as ``levels/batch_id=N``, which gives every statistic but the median;
4. reads the stored latencies of just the levels that hold the medians of the
   (endpoint, concurrency) groups it touched, and writes the new snapshot as
   ``summary/batch_id=N`` (untouched groups are carried over).

Writes are keyed by batch id and progress is checkpointed, so a restart
loses and repeats nothing and a replayed batch replaces its own output.
The current summary is the snapshot of the highest batch id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vecrec.functions.endpoints import is_valid_latency
from vecrec.functions.quantiles import RankedValues, median_value
from vecrec.session import child_names, exists, shuffle_partitions
from vecrec.sources.tables import read_stream, write_parquet

KEYS = ["endpoint", "concurrent_requests"]
#: Latency levels for each factor of e; neighbouring levels differ by about 3 %.
LEVELS = 32
REQUESTS = "request_id long, run_id long, endpoint string, concurrent_requests int, latency_s double, level int"
COUNTS = "endpoint string, concurrent_requests int, level int, n long, total double, low double, high double"
SUMMARY = (
    "endpoint string, concurrent_requests int, total_requests long, mean_latency double, "
    "median_latency double, min_latency double, max_latency double, throughput double"
)


def _latest_snapshot(
    spark: SparkSession, base: str, before: int | None = None, name: str = "summary", schema: str = SUMMARY
) -> DataFrame | None:
    """The stored table ``name`` of the last batch, or of the last one ``before`` a given batch."""
    folder = f"{base}/{name}"

    def complete(batch_id: int) -> bool:
        return exists(spark, f"{folder}/batch_id={batch_id}/_SUCCESS")

    found = before - 1 if before else None  # every batch writes, so a batch finds its predecessor without a listing
    if found is None or not complete(found):
        ids = (int(d.split("=", 1)[1]) for d in child_names(spark, folder) if d.startswith("batch_id="))
        ids = sorted((i for i in ids if before is None or i < before), reverse=True)
        found = next(filter(complete, ids), None)
    return None if found is None else spark.read.schema(schema).parquet(f"{folder}/batch_id={found}")


def _level(latency: Column) -> Column:
    """A number that never falls as latency grows; null for failed requests."""
    positive = F.floor(F.ln(latency) * LEVELS).cast("int")
    return F.when(is_valid_latency(latency), F.when(latency > 0, positive).otherwise(-(1 << 30)))


def _new_requests(batch: DataFrame, base: str, batch_id: int) -> DataFrame:
    """The requests of a batch that no earlier batch stored, once each."""
    spark = batch.sparkSession
    new = batch.dropDuplicates(["request_id"])
    if not exists(spark, f"{base}/requests"):
        return new
    first, last = batch.agg(F.min("run_id"), F.max("run_id")).first()
    # a declared schema: the folder may exist without data files
    known = spark.read.schema(f"{REQUESTS}, batch_id int").parquet(f"{base}/requests")
    same_runs = F.col("run_id").isNull() | F.col("run_id").between(first, last)
    known = known.where((F.col("batch_id") < batch_id) & same_runs)
    return new.join(known.select("request_id"), "request_id", "left_anti")


def _medians(counts: DataFrame, requests: DataFrame) -> DataFrame:
    """``KEYS, median_latency`` of the groups in ``counts``, from the stored requests of their middle levels."""
    group = Window.partitionBy(*KEYS)
    upto = F.sum("n").over(group.orderBy("level").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = counts.where("n > 0").withColumn("upto", upto).withColumn("size", F.sum("n").over(group))
    middle = F.explode(F.array(F.floor((F.col("size") + 1) / 2), F.floor(F.col("size") / 2) + 1))
    wanted = ranked.withColumn("at", middle).where("at > upto - n AND at <= upto")
    wanted = wanted.select(*KEYS, "level", (F.col("at") - F.col("upto") + F.col("n")).alias("pos")).distinct()
    levels = [r[0] for r in wanted.select("level").distinct().collect()]  # a few hundred at most
    values = requests.where(F.col("level").isin(levels)).join(wanted, [*KEYS, "level"], "left_semi")
    found = RankedValues(values, [*KEYS, "level"], "latency_s").positions().join(wanted, [*KEYS, "level", "pos"])
    return found.groupBy(*KEYS).agg(median_value(F.min("latency_s"), F.max("latency_s")).alias("median_latency"))


def update_batch(base: str):
    """The ``foreachBatch`` function maintaining the stored requests and summary."""

    def run(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = _new_requests(batch, base, batch_id).withColumn("level", _level(F.col("latency_s")))
        new = new.select("request_id", "run_id", *KEYS, "latency_s", "level")
        by_latency = new.repartitionByRange(shuffle_partitions(spark), "latency_s").sortWithinPartitions("latency_s")
        write_parquet(by_latency, f"{base}/requests/batch_id={batch_id}", replace=True)
        # explicit schemas: a batch without new requests leaves no data files
        added = spark.read.schema(REQUESTS).parquet(f"{base}/requests/batch_id={batch_id}")
        latency = F.when(F.col("level").isNotNull(), F.col("latency_s"))
        counts = added.groupBy(*KEYS, "level").agg(
            F.count(latency).alias("n"), F.sum(latency).alias("total"), F.min(latency).alias("low"), F.max(latency).alias("high")
        )
        earlier = _latest_snapshot(spark, base, batch_id, "levels", COUNTS)
        if earlier is not None:
            counts = earlier.unionByName(counts).groupBy(*KEYS, "level").agg(
                F.sum("n").alias("n"), F.sum("total").alias("total"), F.min("low").alias("low"), F.max("high").alias("high")
            )
        write_parquet(counts, f"{base}/levels/batch_id={batch_id}", replace=True)

        touched = added.select(*KEYS).distinct()
        counts = spark.read.schema(COUNTS).parquet(f"{base}/levels/batch_id={batch_id}").join(touched, KEYS, "left_semi")
        stored = spark.read.schema(f"{REQUESTS}, batch_id int").parquet(f"{base}/requests")
        medians = _medians(counts, stored.where(F.col("batch_id") <= batch_id))
        totals = counts.groupBy(*KEYS).agg(
            F.sum("n").alias("total_requests"), F.sum("total").alias("total"),
            F.min("low").alias("min_latency"), F.max("high").alias("max_latency"),
        )
        fresh = totals.join(medians, KEYS, "left").select(
            *KEYS,
            "total_requests",
            F.try_divide("total", "total_requests").alias("mean_latency"),
            "median_latency",
            "min_latency",
            "max_latency",
            F.try_divide(F.col("total_requests").cast("double"), F.col("total")).alias("throughput"),
        )
        previous = _latest_snapshot(spark, base, before=batch_id)
        if previous is not None:
            fresh = previous.join(touched, KEYS, "left_anti").unionByName(fresh)
        write_parquet(fresh, f"{base}/summary/batch_id={batch_id}", replace=True)

    return run


def start(
    spark: SparkSession,
    source: str,
    base: str,
    available_now: bool = True,
    max_files: int | None = None,
    file_glob: str | None = None,
):
    stream = read_stream(spark, source, "request_log", max_files, file_glob)
    writer = stream.writeStream.foreachBatch(update_batch(base)).option(
        "checkpointLocation", f"{base}/checkpoint"
    )
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_summary(spark: SparkSession, base: str) -> DataFrame:
    snap = _latest_snapshot(spark, base)
    if snap is None:
        return spark.createDataFrame([], SUMMARY)
    return snap


def run_to_completion(spark: SparkSession, source: str, base: str, file_glob: str | None = None) -> DataFrame:
    query = start(spark, source, base, file_glob=file_glob)
    query.awaitTermination()
    return current_summary(spark, base)
