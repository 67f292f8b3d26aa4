"""Search semantics on small hand-made catalogs (vectors of 2 components)."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from vecrec.operators import search
from vecrec.operators.products import price_passes, valid_rows
from vecrec.operators.search import exact_top_k, first_k_passing

# row_id, embedding, price; similarity to the query [1, 0] in the comment.
TINY = [
    (0, [1.0, 0.0], 20.00),   # 1.0, price exactly at the bound fails
    (1, [4.0, 3.0], 20.01),   # 0.8, not unit length
    (3, [6.0, 8.0], 15.0),    # 0.6, wins the tie with row 2 (larger row_id)
    (2, [3.0, 4.0], 500.0),   # 0.6, reached only by over-fetching
    (5, [0.0, 0.0], 10.0),    # zero vector scores 0
    (4, [0.0, 1.0], 12.0),    # orthogonal
    (6, [-1.0, 0.0], 999.0),  # -1
]
SCHEMA = "row_id long, embedding array<double>, price double"


@pytest.fixture
def tiny(spark):
    return spark.createDataFrame(TINY, SCHEMA)


@pytest.fixture
def one_query(spark):
    return spark.createDataFrame([("q", [1.0, 0.0])], "query string, query_embedding array<double>")


def _search(query, products, fetch, k, slices=2):
    hits = exact_top_k(query, products, fetch, ["query"], ["price"], dim=2, slices=slices, blocks=1)
    kept = first_k_passing(hits, price_passes(F.col("price")), k, ["query"])
    return [r["row_id"] for r in kept.orderBy("rank").collect()]


def test_top_k_order_and_ties(tiny, one_query):
    rows = exact_top_k(one_query, tiny, 7, ["query"], dim=2, slices=3, blocks=1).orderBy("rank").collect()
    assert [r["row_id"] for r in rows] == [0, 1, 3, 2, 5, 4, 6]
    assert [round(r["similarity"], 12) for r in rows] == [1.0, 0.8, 0.6, 0.6, 0.0, 0.0, -1.0]


def test_filter_runs_after_top_k(tiny, one_query):
    assert _search(one_query, tiny, fetch=3, k=3) == [1]


def test_overfetch_then_filter(tiny, one_query):
    assert _search(one_query, tiny, fetch=6, k=3) == [1, 2]


def test_no_refill_gives_empty_answer(tiny, one_query):
    assert _search(one_query, tiny, fetch=1, k=1) == []


def test_k_above_row_count_returns_what_exists(tiny, one_query):
    rows = exact_top_k(one_query, tiny, 50, ["query"], dim=2, slices=2, blocks=1).collect()
    assert len(rows) == len(TINY)


@pytest.mark.parametrize("slices,blocks", [(1, 1), (3, 1), (5, 2)])
def test_answer_independent_of_layout(tiny, one_query, slices, blocks):
    rows = exact_top_k(one_query, tiny, 4, ["query"], dim=2, slices=slices, blocks=blocks).orderBy("rank")
    assert [r["row_id"] for r in rows.collect()] == [0, 1, 3, 2]


def test_scaling_a_vector_keeps_its_rank(spark, one_query):
    scaled = [(r, [x * 7.5 for x in v], p) for r, v, p in TINY]
    products = spark.createDataFrame(scaled, SCHEMA)
    rows = exact_top_k(one_query, products, 7, ["query"], dim=2, slices=2, blocks=1).orderBy("rank").collect()
    assert [r["row_id"] for r in rows] == [0, 1, 3, 2, 5, 4, 6]


def test_empty_catalog(spark, one_query):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_top_k(one_query, empty, 3, ["query"], dim=2, slices=2, blocks=1).count() == 0


def test_invalid_vectors_are_not_searchable(spark):
    # Made-up rows: one usable vector and one of each unusable kind.
    rows = [
        (1, [1.0, 0.0], 50.0),
        (2, None, 50.0),
        (3, [float("nan"), 1.0], 50.0),
        (4, [1.0, 0.0, 0.0], 50.0),
        (5, [float("inf"), 0.0], 50.0),
        (6, [], 50.0),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    assert sorted(r["row_id"] for r in valid_rows(df, dim=2).collect()) == [1]


def test_repeated_products_count_once(spark, one_query):
    df = spark.createDataFrame(TINY + TINY[:3], SCHEMA)
    rows = exact_top_k(one_query, df, 7, ["query"], dim=2, slices=3, blocks=1).collect()
    assert sorted(r["row_id"] for r in rows) == list(range(7))


def test_price_rule(spark):
    df = spark.createDataFrame(
        [(20.0,), (20.01,), (None,), (float("nan"),), (999.0,)], "price double"
    )
    kept = [r["price"] for r in df.where(price_passes(F.col("price"))).collect()]
    assert kept == [20.01, 999.0]


def test_broadcast_block_path_matches_blocked_path(spark, one_query):
    # copies of every product spread over several partitions
    products = spark.createDataFrame(TINY * 3, SCHEMA).repartition(4)
    scan = exact_top_k(one_query, products, 5, ["query"], ["price"], dim=2).orderBy("rank").collect()
    blocked = exact_top_k(one_query, products, 5, ["query"], ["price"], dim=2, slices=3, blocks=2)
    assert [r["row_id"] for r in scan] == [0, 1, 3, 2, 5]
    assert [(r["row_id"], r["rank"]) for r in scan] == [
        (r["row_id"], r["rank"]) for r in blocked.orderBy("rank").collect()
    ]


def test_broadcast_block_path_many_queries(spark):
    import math

    queries = spark.createDataFrame(
        [(f"q{i}", [math.cos(i / 10), math.sin(i / 10)]) for i in range(30)],
        "query string, query_embedding array<double>",
    )
    products = spark.createDataFrame(TINY, SCHEMA).repartition(3)
    scan = exact_top_k(queries, products, 3, ["query"], dim=2)
    blocked = exact_top_k(queries, products, 3, ["query"], dim=2, slices=2, blocks=3)
    a = sorted((r["query"], r["rank"], r["row_id"]) for r in scan.collect())
    b = sorted((r["query"], r["rank"], r["row_id"]) for r in blocked.collect())
    assert a == b and len(a) == 90


def test_cosine_columns(spark):
    from vecrec.functions.vectors import cosine_distance, cosine_similarity, distance_to_similarity

    df = spark.createDataFrame(
        [([1.0, 0.0], [3.0, 4.0]), ([0.0, 0.0], [1.0, 1.0]), ([1.0, 2.0], [1.0, 2.0, 3.0])],
        "a array<double>, b array<double>",
    )
    rows = df.select(
        cosine_similarity(F.col("a"), F.col("b")).alias("s"),
        distance_to_similarity(cosine_distance(F.col("a"), F.col("b"))).alias("back"),
    ).collect()
    assert rows[0]["s"] == pytest.approx(0.6) and rows[0]["back"] == pytest.approx(0.6)
    assert rows[1]["s"] == 0.0  # a zero vector scores 0, not NaN
    assert rows[2]["s"] is None  # unequal lengths are not comparable


def test_a_rare_value_lies_in_one_slice(spark, monkeypatch):
    """Searching apart by a column, each slice answers for its own values; a common one is spread over several."""
    rng = np.random.default_rng(3)
    values = ["common"] * 300 + [f"rare {i % 10}" for i in range(100)]
    rows = [(i, rng.standard_normal(4).tolist(), v) for i, v in enumerate(values)]
    products = spark.createDataFrame(rows, "row_id long, embedding array<double>, category string")
    queries = spark.createDataFrame([(str(i), rng.standard_normal(4).tolist()) for i in range(5)], "query string, query_embedding array<double>")
    settings = dict(k=2, payload=["category"], dim=4, blocks=1, per="category")

    def found(slices):
        return sorted(map(tuple, search.exact_top_k(queries, products, slices=slices, **settings).select("query", "category", "rank", "row_id").collect()))

    assert found(4) == found(1)
    monkeypatch.setattr(search, "top_k", lambda found, *_: found)
    counts = search.exact_top_k(queries, products, slices=4, **settings).groupBy("query", "category").count().collect()
    assert {r["count"] for r in counts if r.category != "common"} == {2}
    assert all(r["count"] > 2 for r in counts if r.category == "common")


def test_thousands_of_texts_leave_the_vectors_in_place(spark, capsys):
    queries = spark.range(3000).selectExpr("string(id) query", "array(1D, double(id)) query_embedding")
    products = spark.range(20).selectExpr("id row_id", "array(double(id), 1D) embedding")
    search.exact_top_k(queries, products, 2, dim=2).explain()
    assert "CoGroup" not in capsys.readouterr().out


def test_candidates_do_not_grow_with_the_files_of_a_catalog(spark, one_query):
    rows = [(i, [1.0, float(i)]) for i in range(2_000)]
    products = spark.createDataFrame(rows, "row_id long, embedding array<double>").repartition(200)
    candidates = search.broadcast_score(one_query, products, 5, ["query"], dim=2).count()
    assert candidates <= 5 * search.scan_tasks(products) < 5 * 200


def test_candidates_are_ranked_in_tasks_by_their_number(spark):
    alike = spark.range(100).selectExpr("CAST(id % 7 AS string) AS query", "id AS row_id", "0.5D AS similarity")
    ranked = search.top_k(alike, 1, rows=4 * search.RANK_ROWS)
    assert ranked.rdd.getNumPartitions() == 4
    assert sorted(r["row_id"] for r in ranked.collect()) == list(range(93, 100))
