"""Dense new ids for appended rows, assigned without a single-task window.

A sequence has no Parquet equivalent. Rows to append are first written as a
table in the shared folder together with their partition and their position in
it, as files read back come in another order; each partition then counts its rows, the per-partition counts (one row per
partition, so bounded by the partition count) become running offsets, and
every row gets ``base + offset + position in its partition``. The result is
dense, unique and repeatable after an executor is lost.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.session import stage

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the in-partition position in the low bits


def dense_ids(df: DataFrame, base: int, id_col: str = "id",
              order_by: list[str] | None = None) -> DataFrame:
    """Add ``id_col`` numbered ``base + 1``, ``base + 2``, ... to every row of ``df``.

    With ``order_by``, rows are range-partitioned and sorted on those columns
    first, so ids follow that order across the whole table; without it, ids
    follow the existing partitioning and are only unique and dense.
    """
    staged = (df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
              if order_by else df)
    positioned = stage(staged.withColumn("_pid", F.spark_partition_id())
                       .withColumn("_pos", F.monotonically_increasing_id()
                                   - F.shiftleft(F.spark_partition_id().cast("long"), _LOCAL_BITS)))
    counts = positioned.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (positioned.join(F.broadcast(offsets), "_pid")
            .withColumn(id_col, F.lit(base) + F.col("_off") + F.col("_pos") + F.lit(1))
            .drop("_pid", "_pos", "_off"))


def max_id(df: DataFrame, col: str = "id") -> int:
    """Largest value of ``col`` (0 for an empty table), as one scalar on the driver."""
    value = df.agg(F.max(col)).first()[0]
    return int(value) if value is not None else 0


#: Keys are looked at in blocks of so many.
KEY_BLOCK = 1 << 16


def key_ranges(keys: DataFrame, key: str, most: int = 32) -> list[tuple[int, int]]:
    """At most ``most`` ranges, ends included, that hold every ``key``, with the widest gaps between them.

    Blocks of keys reach the driver, not keys; of a batch of new rows, these are few.
    """
    blocks = sorted(r.b for r in keys.filter(F.col(key).isNotNull())
                    .select(F.floor(F.col(key) / KEY_BLOCK).alias("b")).distinct().collect())
    gaps = [(a, b) for a, b in zip(blocks, blocks[1:]) if b > a + 1]
    gaps = sorted(sorted(gaps, key=lambda g: g[0] - g[1])[:most - 1])
    starts, ends = blocks[:1] + [b for _, b in gaps], [a for a, _ in gaps] + blocks[-1:]
    return [(a * KEY_BLOCK, (b + 1) * KEY_BLOCK - 1) for a, b in zip(starts, ends)]


def in_ranges(key: str, ranges: list[tuple[int, int]]) -> Column:
    """Whether ``key`` lies in one of the ranges, as a filter that skips files without such keys."""
    return reduce(lambda a, b: a | b, [F.col(key).between(*r) for r in ranges], F.lit(False))
