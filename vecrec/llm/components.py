"""Connected components of an edge table, computed by Spark joins only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecrec.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every node of ``edges(a, b)``; the component is its smallest node.

    Each pass links all neighbours of a node to the smallest one, first for
    the larger neighbours, then for the smaller ones, until every component is
    a star around its smallest node.  The number of passes grows with the
    logarithm of a component's diameter.  A node with millions of neighbours
    is no single task: minima are combined before the shuffle, and Spark
    splits skewed joins.
    """
    pairs = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    current, seen = stored(pairs.distinct(), "edges"), None
    while True:
        state = current.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or state[0] == 0:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                current.select("b", F.col("b").alias("c")).distinct()
            )
        seen = state
        both = current.union(current.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(low, "a").select(
            F.explode(
                F.array(
                    F.struct(F.col("a"), F.col("low").alias("b")),
                    F.struct(F.col("b").alias("a"), F.col("low").alias("b")),
                )
            ).alias("e")
        )
        current = stored(small.select("e.a", "e.b").where("a > b").distinct(), "edges")
