"""Exact order statistics per group without gathering a group in one task.

Spark's ``percentile``/``median`` aggregates merge a whole group's values in
one task, which breaks down when one endpoint holds a third of all requests.
Here values are instead globally sorted by ``(group, value)`` with range
partitioning, so a large group spreads over many tasks:

1. range-partition and sort on ``(keys, value)``;
2. inside each partition, a row's position is read off its monotonically
   increasing id; the numbered rows are checkpointed so that every later
   step sees the same partition bounds; per ``(partition, group)`` we keep
   the first id and count;
3. a running sum of those counts over partitions (at most one row per
   partition and group) gives each partition's offset within the group;
4. ``pos`` = offset + local position, 1-based within the group.

Only the rows at the positions a statistic needs are then picked out, by a
join against a small table of wanted positions.  The checkpointed table also
serves every algebraic statistic of the same values, so the input is
de-duplicated and sorted only once per report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vecrec.session import shuffle_partitions

# Percent points of the "served within" table of a load-test report.
SERVED_WITHIN_PERCENTS = (50, 66, 75, 80, 90, 95, 98, 99, 100)


class RankedValues:
    """Values sorted within their groups, stored once, with 1-based positions.

    ``table`` holds ``keys, value, _pid, _mid`` as checkpointed; algebraic
    statistics (count, mean, min, max, standard deviation) aggregate it
    directly, and :meth:`pick` fetches values at chosen positions.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], value: str, partitions: int | None = None):
        self.keys, self.value = list(keys), value
        n_parts = partitions or shuffle_partitions(df.sparkSession)
        self.table = (
            df.select(*self.keys, value)
            .repartitionByRange(n_parts, *self.keys, value)
            .sortWithinPartitions(*self.keys, value)
            .withColumn("_pid", F.spark_partition_id())
            .withColumn("_mid", F.monotonically_increasing_id())
            # Later steps must all see the same partition bounds and ids; a
            # reliable checkpoint (in the shared checkpoint folder) pins them
            # and survives the loss of executors.
            .checkpoint(eager=True)
        )

    def counts(self) -> DataFrame:
        return self.table.groupBy(*self.keys).agg(F.count(F.lit(1)).alias("n"))

    def positions(self) -> DataFrame:
        """``keys, value, pos``: each value's 1-based position within its group."""
        spans = self.table.groupBy("_pid", *self.keys).agg(
            F.min("_mid").alias("_first"), F.count(F.lit(1)).alias("_cnt")
        )
        before = Window.partitionBy(*self.keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
        spans = spans.withColumn("_offset", F.coalesce(F.sum("_cnt").over(before), F.lit(0)))
        return self.table.join(spans.drop("_cnt"), ["_pid", *self.keys]).select(
            *self.keys, self.value, (F.col("_offset") + F.col("_mid") - F.col("_first") + 1).alias("pos")
        )

    def pick(self, wanted: Column, counts: DataFrame | None = None) -> DataFrame:
        """Values at wanted positions: ``keys, name, value``.

        ``wanted`` is an expression over the group size ``n`` giving
        ``array<struct<name string, pos long>>``.  The wanted table has a
        handful of rows per group and is joined to the positions on
        ``(keys, pos)``.
        """
        counts = counts if counts is not None else self.counts()
        want = counts.where(F.col("n") > 0).select(*self.keys, F.explode(wanted).alias("_w")).select(
            *self.keys, F.col("_w.name").alias("name"), F.col("_w.pos").cast("long").alias("pos")
        )
        return self.positions().join(want, [*self.keys, "pos"]).select(*self.keys, "name", self.value)

    def pick_wide(self, wanted: Column, names: Sequence[str], counts: DataFrame | None = None) -> DataFrame:
        """``keys`` plus one column per wanted name."""
        picked = self.pick(wanted, counts)
        return picked.groupBy(*self.keys).pivot("name", list(names)).agg(F.first(self.value))


def _w(name: str, pos: Column) -> Column:
    return F.struct(F.lit(name).alias("name"), pos.cast("long").alias("pos"))


def median_positions(n: Column) -> list[Column]:
    """The two middle positions (equal when ``n`` is odd)."""
    return [_w("med_lo", F.floor((n + 1) / 2)), _w("med_hi", F.floor(n / 2) + 1)]


def exclusive_positions(n: Column, percent: int) -> list[Column]:
    """Positions ``j`` and ``j + 1`` of the exclusive quantile at ``percent``/100.

    ``h = p (n + 1)``; ``j = floor(h)`` clamped to ``1..n-1`` (``1`` when
    ``n = 1``); computed from integers so that ``h`` is exact.
    """
    j = _exclusive_j(n, percent)
    return [_w(f"p{percent}_lo", j), _w(f"p{percent}_hi", F.least(j + 1, n))]


def _exclusive_j(n: Column, percent: int) -> Column:
    raw = F.floor(F.lit(percent) * (n + 1) / F.lit(100))
    return F.greatest(F.least(raw, n - 1), F.lit(1))


def exclusive_value(n: Column, percent: int, lo: Column, hi: Column) -> Column:
    """``x_j + (h - j)(x_(j+1) - x_j)``; the single value when ``n = 1``."""
    j = _exclusive_j(n, percent)
    frac = (F.lit(percent) * (n + 1) - j * F.lit(100)) / F.lit(100.0)
    return F.when(n == 1, lo).otherwise(lo + frac * (hi - lo))


def median_value(lo: Column, hi: Column) -> Column:
    return F.when(lo == hi, lo).otherwise((lo + hi) / 2)


def served_within_positions(n: Column, percents: Sequence[int] = SERVED_WITHIN_PERCENTS) -> list[Column]:
    """Position ``ceil(percent * n / 100)`` for each percent."""
    return [_w(f"s{p}", F.ceil(F.lit(p) * n / F.lit(100))) for p in percents]
