"""The text-to-vector recipe in Spark agrees with plain Python."""

import numpy as np

from vecrec.functions.embedding import embed_texts, text_vector_numpy

# Made-up query texts covering case, white space, scripts and emoji.
TEXTS = ["electronics", "ELECTRONICS", " electronics", "electronics\t", "", "   ", "书籍", "café ☕", "ﬁle"]


def test_matches_python_and_is_unit(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "query string")
    got = {r["query"]: np.array(r["query_embedding"]) for r in embed_texts(df).collect()}
    for t in TEXTS:
        want = text_vector_numpy(t)
        assert np.allclose(got[t], want, atol=1e-14), t
        assert abs(np.linalg.norm(got[t]) - 1.0) < 1e-12


def test_first_components_of_default_query():
    v = text_vector_numpy("electronics", dim=64)
    raw = v * np.linalg.norm(v)  # only the direction is compared below
    assert np.allclose(v[:3] / v[0], np.array([-0.178830, -1.526572, -1.164317]) / -0.178830, atol=1e-5)
    assert raw.shape == (64,)


def test_null_text_gives_null(spark):
    df = spark.createDataFrame([(None,)], "query string")
    assert embed_texts(df).collect()[0]["query_embedding"] is None


def test_pluggable_encoder_is_normalised(spark):
    import pandas as pd
    from pyspark.sql.functions import pandas_udf

    @pandas_udf("array<double>")
    def char_counts(texts: pd.Series) -> pd.Series:
        # a toy encoder made up for the test: counts of 'a', 'b' and other characters
        return texts.map(lambda t: [float(t.count("a")), float(t.count("b")), float(len(t) - t.count("a") - t.count("b"))])

    df = spark.createDataFrame([("aab",), ("",)], "query string")
    rows = {r["query"]: r["query_embedding"] for r in embed_texts(df, dim=3, encoder=char_counts).collect()}
    assert np.allclose(rows["aab"], np.array([2.0, 1.0, 0.0]) / np.sqrt(5.0))
    assert rows[""] == [0.0, 0.0, 0.0]
