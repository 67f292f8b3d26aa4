"""Vector column functions built from Spark's higher-order array functions.

These run inside the JVM (no Python worker).  They are the readable
definition of the maths and serve small inputs and row-wise preparation;
the all-pairs scoring in :mod:`vecrec.operators.search` uses an Arrow kernel
instead, because per-element interpretation is slow for matrix products.

A norm is always computed into its own column before dividing by it: an
expression like ``transform(v, x -> x / norm(v))`` would recompute the norm
for every element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INF = float("inf")


def dot(a: Column, b: Column) -> Column:
    """Dot product; NULL when the lengths differ (``zip_with`` pads with NULL)."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def sum_of_squares(v: Column) -> Column:
    return F.aggregate(v, F.lit(0.0), lambda s, x: s + x * x)


def l2_norm(v: Column) -> Column:
    """Euclidean norm of an array<double>."""
    return F.sqrt(sum_of_squares(v))


def scale_by_norm(v: Column, norm: Column) -> Column:
    """Divide ``v`` by a precomputed ``norm`` column; a zero vector stays zeros."""
    return F.when(norm > 0, F.transform(v, lambda x: x / norm)).otherwise(
        F.transform(v, lambda x: F.lit(0.0))
    )


def with_unit_vector(df: DataFrame, src: str, dst: str, norm_col: str = "_norm") -> DataFrame:
    """Add ``dst`` = ``src`` divided by its Euclidean norm (zeros stay zeros)."""
    return (
        df.withColumn(norm_col, l2_norm(F.col(src)))
        .withColumn(dst, scale_by_norm(F.col(src), F.col(norm_col)))
        .drop(norm_col)
    )


def cosine_similarity(a: Column, b: Column) -> Column:
    """Dot product over the product of norms; 0 when either vector is zero.

    Inputs need not be unit length.  Unequal lengths give NULL, never 0.
    """
    na, nb = l2_norm(a), l2_norm(b)
    d = dot(a, b)
    return F.when(d.isNull(), F.lit(None).cast("double")).when(
        (na == 0) | (nb == 0), F.lit(0.0)
    ).otherwise(d / (na * nb))


def cosine_distance(a: Column, b: Column) -> Column:
    """The index metric: ``1 - cosine_similarity``."""
    return F.lit(1.0) - cosine_similarity(a, b)


def distance_to_similarity(d: Column) -> Column:
    return F.lit(1.0) - d


def all_finite(v: Column) -> Column:
    """True when every component is a finite number (no NULL, NaN or infinity).

    Uses native array functions rather than a lambda, which keeps the check
    in generated code: Spark orders NaN above every number, so ``array_max``
    is NaN or infinite whenever any component is; ``array_compact`` drops
    NULLs, so a size change reveals them.
    """
    return F.coalesce(
        (F.array_max(v) < F.lit(INF))
        & (F.array_min(v) > F.lit(-INF))
        & (F.size(F.array_compact(v)) == F.size(v)),
        F.lit(False),
    )


def vector_problem(v: Column, dim: int) -> Column:
    """Why a vector is unusable for search, or NULL when it is usable.

    Reasons: ``null_embedding``, ``wrong_length`` (not ``dim`` components) and
    ``non_finite_component`` (a NULL, NaN or infinite component).
    """
    return (
        F.when(v.isNull(), F.lit("null_embedding"))
        .when(F.size(v) != dim, F.lit("wrong_length"))
        .when(~all_finite(v), F.lit("non_finite_component"))
        .otherwise(F.lit(None).cast("string"))
    )


def is_zero_vector(v: Column) -> Column:
    """All components zero (for a vector already known to be finite)."""
    return (F.array_max(v) == 0.0) & (F.array_min(v) == 0.0)