"""Deterministic text-to-vector embedding.

The service's query encoder is a stand-in for a real model: it maps a text to
a pseudo-random Gaussian unit vector that depends only on the text's bytes.
Component ``j`` draws two uniforms from the MD5 digest of ``text + ':' + j``
and applies the Box-Muller transform:

* ``h``  = lower-case hex MD5 of the UTF-8 bytes of ``f"{text}:{j}"``
* ``u1`` = (int(h[0:8], 16) + 0.5) / 2**32, ``u2`` = (int(h[8:16], 16) + 0.5) / 2**32
* component = sqrt(-2 ln u1) * cos(2 pi u2); the vector is then normalised.

The whole recipe is a Spark expression, so embedding runs in the JVM,
partitioned like any projection.  A real encoder can be supplied as a
vectorised (Arrow-batched) pandas UDF through ``encoder``.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vecrec.functions.vectors import with_unit_vector

DEFAULT_DIM = 384
_TWO_POW_32 = float(2**32)


def _uniform(hexdigits: Column) -> Column:
    return (F.conv(hexdigits, 16, 10).cast("double") + F.lit(0.5)) / F.lit(_TWO_POW_32)


def raw_text_vector(text: Column, dim: int = DEFAULT_DIM) -> Column:
    """The un-normalised Gaussian vector of ``text`` (NULL text gives NULL)."""

    def component(j: Column) -> Column:
        h = F.md5(F.concat(text, F.lit(":"), j.cast("string")))
        u1 = _uniform(F.substring(h, 1, 8))
        u2 = _uniform(F.substring(h, 9, 8))
        return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)

    return F.when(text.isNotNull(), F.transform(F.sequence(F.lit(0), F.lit(dim - 1)), component))


def embed_texts(
    df: DataFrame,
    text_col: str = "query",
    out_col: str = "query_embedding",
    dim: int = DEFAULT_DIM,
    encoder: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Add the unit query vector of ``text_col`` as ``out_col``.

    ``encoder``, when given, is a column function (typically a pandas UDF
    returning ``array<double>``) used in place of the hash recipe; its output
    is normalised the same way.
    """
    raw = encoder(F.col(text_col)) if encoder is not None else raw_text_vector(F.col(text_col), dim)
    return with_unit_vector(df.withColumn("_raw_vec", raw), "_raw_vec", out_col).drop("_raw_vec")


def embed_text_set(texts: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """Unit vectors of a set of distinct texts (column ``query``).

    A set of distinct texts is small in bytes but costly to embed (``dim``
    digests per text), and adaptive execution would pack it into one task;
    an explicit round-robin spread over the task slots keeps the work
    parallel.
    """
    from vecrec.session import default_parallelism

    spread = texts.select("query").repartition(default_parallelism(texts.sparkSession))
    return embed_texts(spread, "query", "query_embedding", dim)


def embed_distinct_queries(queries: DataFrame, dim: int = DEFAULT_DIM) -> DataFrame:
    """One row per distinct non-null query text with its unit vector.

    Distinct texts are found with a hash aggregate whose map-side partial
    step collapses repeats of a hot text before the shuffle, so a text that
    makes up a large share of the queries costs one row per task.
    """
    texts = queries.where(F.col("query").isNotNull()).select("query").distinct()
    return embed_text_set(texts, dim)


def text_vector_numpy(text: str, dim: int = DEFAULT_DIM) -> np.ndarray:
    """Plain-Python form of the recipe, for tests and single lookups."""
    out = np.empty(dim)
    for j in range(dim):
        h = hashlib.md5(f"{text}:{j}".encode("utf-8")).hexdigest()
        u1 = (int(h[0:8], 16) + 0.5) / _TWO_POW_32
        u2 = (int(h[8:16], 16) + 0.5) / _TWO_POW_32
        out[j] = math.sqrt(-2.0 * math.log(u1)) * math.cos(2.0 * math.pi * u2)
    return out / np.linalg.norm(out)


# --- Reference SQL (DuckDB, raw tables registered as views) ------------------

# Unit query vector of every distinct non-null text, by the MD5 recipe above.
QUERY_VECTORS_SQL = """
WITH texts AS (SELECT DISTINCT query FROM search_queries WHERE query IS NOT NULL),
parts AS (
    SELECT query, j, md5(query || ':' || j::VARCHAR) AS h
    FROM texts CROSS JOIN range(384) AS t(j)
),
comps AS (
    SELECT query, j,
           sqrt(-2 * ln((('0x' || substr(h, 1, 8))::BIGINT + 0.5) / 4294967296.0))
           * cos(2 * pi() * (('0x' || substr(h, 9, 8))::BIGINT + 0.5) / 4294967296.0) AS x
    FROM parts
),
raw AS (SELECT query, list(x ORDER BY j) AS v FROM comps GROUP BY query)
SELECT query, list_transform(v, lambda x: x / sqrt(list_sum(list_transform(v, lambda y: y * y)))) AS query_embedding
FROM raw
"""
