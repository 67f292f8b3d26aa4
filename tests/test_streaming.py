"""Streams answer every delivered row once, across restarts, like the batch job."""

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_match
from vecrec.operators.latency import latency_summary
from vecrec.plans import jobs
from vecrec.sources.generate import generate_catalog
from vecrec.sources.tables import read_table
from vecrec.streaming import latency_stream, recommend_stream


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` arrival files (copies of the real table's rows)."""
    pieces = df.randomSplit([1.0] * parts, seed=7)
    for i, piece in enumerate(pieces):
        piece.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part-{i}")


def test_latency_stream_counts_copies_once(spark, sf001, tmp_path):
    log = read_table(spark, sf001, "request_log")
    _split(log, str(tmp_path / "stage"), 3)
    import shutil

    landing, base = tmp_path / "landing", str(tmp_path / "out")
    landing.mkdir()
    for i in range(3):
        for f in (tmp_path / "stage" / f"part-{i}").glob("*.parquet"):
            shutil.copy(f, landing / f"r{i}.parquet")
        latency_stream.start(spark, str(landing), base).awaitTermination()
    got = latency_stream.current_summary(spark, base).toPandas()
    want = latency_summary(log).toPandas()
    assert_match(got, want, ("endpoint", "concurrent_requests"))


def _as_folder(df, data_dir, name, parts):
    df.repartition(parts).write.parquet(f"{data_dir}/{name}.parquet")


def test_stream_jobs_read_tables_stored_as_folders(spark, sf001, tmp_path):
    data_dir = str(tmp_path / "tables")
    for name, parts in (("search_queries", 3), ("product_catalog", 2), ("request_log", 3)):
        _as_folder(read_table(spark, sf001, name), data_dir, name, parts)
    got = jobs.recommend_stream_job(spark, data_dir).toPandas()
    assert_match(got, jobs.recommend_exact(spark, sf001).toPandas(), ("query_id", "rank"), tie_col="similarity")
    got = jobs.latency_summary_stream_job(spark, data_dir).toPandas()
    assert_match(got, jobs.latency_summary(spark, sf001).toPandas(), ("endpoint", "concurrent_requests"))


def test_streams_go_on_after_a_stop_during_the_first_write(spark, sf001, tmp_path):
    queries, catalog = read_table(spark, sf001, "search_queries").limit(50), read_table(spark, sf001, "product_catalog")
    base = tmp_path / "answers"
    (base / "seen" / "_temporary").mkdir(parents=True)  # what an interrupted first write leaves
    recommend_stream.answer_batch(catalog, str(base), False)(queries, 0)
    assert recommend_stream.results(spark, str(base)).count() > 0

    log = read_table(spark, sf001, "request_log")
    base = str(tmp_path / "summary")
    latency_stream.update_batch(base)(log.limit(0), 0)  # an empty first file
    latency_stream.update_batch(base)(log, 1)
    got = latency_stream.current_summary(spark, base).toPandas()
    assert_match(got, latency_summary(log).toPandas(), ("endpoint", "concurrent_requests"))


def test_latency_stream_on_a_made_up_log(spark, tmp_path):
    """Two groups over three batches: copies, a late line, ties and failures."""
    batches = [
        [(1, 1, "a", 1, 0.2), (2, 1, "a", 1, 0.4), (3, 1, "b", 1, float("inf"))],
        [(4, 2, "a", 1, 3.0), (5, 2, "a", 1, 0.4), (5, 2, "a", 1, 0.4)],
        [(1, 1, "a", 1, 0.2), (6, 1, "a", 1, 1.0)],
    ]
    base, seen = str(tmp_path / "made-up"), []
    schema = "request_id long, run_id long, endpoint string, concurrent_requests int, latency_s double"
    for i, rows in enumerate(batches):
        latency_stream.update_batch(base)(spark.createDataFrame(rows, schema), i)
        summary = latency_stream.current_summary(spark, base).collect()
        seen.append({r.endpoint: (r.total_requests, r.median_latency, r.min_latency, r.max_latency) for r in summary})
    assert [s["b"] for s in seen] == [(0, None, None, None)] * 3
    assert seen[0]["a"] == (2, pytest.approx(0.3), 0.2, 0.4)
    assert seen[1]["a"] == (4, 0.4, 0.2, 3.0)
    assert seen[2]["a"] == (5, 0.4, 0.2, 3.0)
    last = next(r for r in summary if r.endpoint == "a")
    assert last.mean_latency == pytest.approx(1.0) and last.throughput == pytest.approx(1.0)


def test_a_backlog_of_small_files_is_one_batch(spark, sf001, tmp_path):
    landing, base = str(tmp_path / "landing"), tmp_path / "out"
    read_table(spark, sf001, "search_queries").limit(60).repartition(6).write.parquet(landing)
    recommend_stream.start(spark, landing, read_table(spark, sf001, "product_catalog"), str(base)).awaitTermination()
    assert [f.name for f in (base / "results").glob("batch_id=*")] == ["batch_id=0"]


def test_a_backlog_of_small_log_files_is_one_batch(spark, sf001, tmp_path):
    landing, base = str(tmp_path / "landing"), tmp_path / "out"
    read_table(spark, sf001, "request_log").limit(600).repartition(6).write.parquet(landing)
    latency_stream.start(spark, landing, str(base)).awaitTermination()
    assert [f.name for f in (base / "summary").glob("batch_id=*")] == ["batch_id=0"]


@pytest.mark.parametrize("approximate", [False, True])
def test_a_batch_is_read_once(spark, tmp_path, approximate):
    """Every pass over a batch goes through the state store, so a batch must not be read again for each step."""
    read = spark.sparkContext.accumulator(0)

    def count(query_id):
        read.add(1)
        return query_id

    ids = spark.range(30).select(F.udf(count, "long").asNondeterministic()("id").alias("query_id"))
    batch = ids.withColumn("query", F.concat(F.lit("made-up text "), F.col("query_id") % 7))
    prepared = recommend_stream.prepare_catalog(generate_catalog(spark, 50, dim=8, seed=1), str(tmp_path / "catalog"), approximate, 8)
    recommend_stream.answer_batch(prepared, str(tmp_path), approximate, 8)(batch, 0)
    assert read.value == 30
    assert recommend_stream.results(spark, str(tmp_path)).select("query_id").distinct().count() == 30
