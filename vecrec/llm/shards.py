"""Uniform shuffling of rows into shards of exact size, with DataFrame operations only."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vecrec.llm.storage import shuffle_partitions

#: Most partitions and shard blocks; the matrix of counts has at most this number squared.
MAX_PARTS = 1000


def _hypergeometric(rng: np.random.Generator, good: int, bad: int, draws: int) -> int:
    """How many of ``draws`` balls out of ``good + bad`` are good; for counts of any size."""
    low, high = max(0, draws - bad), min(good, draws)
    total = good + bad
    if low == high:
        return low
    mean = draws * good / total
    spread = 12 * math.sqrt(mean * (bad / total) * (total - draws) / max(1, total - 1)) + 30
    k = np.arange(max(low, int(mean - spread)), min(high, int(mean + spread)) + 1, dtype=np.float64)
    steps = np.log((good - k[:-1]) * (draws - k[:-1])) - np.log((k[:-1] + 1) * (bad - draws + k[:-1] + 1))
    weights = np.concatenate([[0.0], np.cumsum(steps)])
    weights = np.cumsum(np.exp(weights - weights.max()))
    return int(k[min(len(k) - 1, np.searchsorted(weights, rng.random() * weights[-1], "right"))])


def communication_matrix(rows: list[int], columns: list[int], seed: int) -> np.ndarray:
    """How many rows each partition sends to each block in a uniform shuffle.

    The draw is exact: row sums are ``rows`` and column sums are ``columns``.
    """
    rng, free = np.random.default_rng(seed), np.array(columns, np.int64)
    matrix = np.zeros((len(rows), len(columns)), np.int64)
    for i, left in enumerate(rows):
        others = int(free.sum())
        for j, room in enumerate(free.tolist()):
            if not left:
                break
            others -= room
            matrix[i, j] = _hypergeometric(rng, room, others, left)
            left -= int(matrix[i, j])
        free -= matrix[i]
    return matrix


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Add ``shard`` and ``slot`` so that rows lie in uniformly random order over shards of equal size.

    Shard sizes differ by one row at most, and slots count from 0 in each
    shard.  Rows with null or equal values are rows like any others; existing
    columns named ``shard`` or ``slot`` are replaced.  The input needs the
    columns ``doc_id`` and ``text``.

    Rows fall into partitions by hash.  From the partition sizes alone, the
    driver draws the matrix of how many rows each partition sends to each
    block of each shard.  Every partition orders its rows at random and deals
    them out by those counts; every block orders what it gets at random again.
    A shard has several blocks when there are more partitions than shards, so
    no task holds a whole shard.
    """
    parts = min(MAX_PARTS, shuffle_partitions(docs.sparkSession))
    blocks = math.ceil(parts / shards)
    drawn = docs.withColumn("_part", F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(parts)).cast("int"))
    drawn = drawn.withColumn("_mark", F.xxhash64("text"))
    found = {r["_part"]: r["count"] for r in drawn.groupBy("_part").count().collect()}
    rows = [found.get(p, 0) for p in range(parts)]
    size = [sum(rows) // shards + (s < sum(rows) % shards) for s in range(shards)]
    columns = [n // blocks + (b < n % blocks) for n in size for b in range(blocks)]
    ends = communication_matrix(rows, columns, seed).cumsum(axis=1).tolist()
    starts = [sum(columns[j - j % blocks : j]) for j in range(len(columns))]

    order = [F.xxhash64("doc_id", F.lit(seed + 1)), F.col("doc_id"), F.col("_mark")]
    rank = F.row_number().over(Window.partitionBy("_part").orderBy(*order)) - 1
    dealt = drawn.withColumn("_rank", rank)
    limits = F.get(F.from_json(F.lit(str(ends)), "array<array<long>>"), F.col("_part"))
    block = F.size(F.filter(limits, lambda end: end <= F.col("_rank")))
    dealt = dealt.withColumn("_block", block).drop("_part", "_rank", "shard", "slot")
    again = [F.xxhash64("doc_id", F.lit(seed + 2)), *order[1:]]
    slot = F.row_number().over(Window.partitionBy("_block").orderBy(*again)) - 1
    first = F.get(F.from_json(F.lit(str(starts)), "array<long>"), F.col("_block"))
    return (
        dealt.withColumn("slot", slot + first)
        .withColumn("shard", F.floor(F.col("_block") / blocks).cast("int"))
        .drop("_block", "_mark")
    )
