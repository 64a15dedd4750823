"""Running sums and latest values that split hot groups.

A plain ``sum().over(partitionBy(key).orderBy(id))`` sends every row of a key
to one task, so one busy user could hold a third of the data in a single task.
Here the order is cut into chunks: so many ids, or an hour. Chunk totals are
aggregated (with map-side combine), carried over the chunks per key, and
joined back; the row-level window then runs per ``(key, chunk)``. Join and window share the
same partitioning keys, so rows are shuffled once, never by the key alone.

Keys must be non-null; callers filter null keys first.
"""

from __future__ import annotations

from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CHUNK_SIZE = 1 << 20


def hour_chunk(time: Column) -> Column:
    """Hours since 1970 of a timestamp without time zone."""
    return F.unix_date(time.cast("date")).cast("bigint") * 24 + F.hour(time)


def _running(rows: DataFrame, keys: list[str], order: list[str], chunk: Column, value_col: str, out_col: str,
             total: Callable, merge: Callable, groups: DataFrame | None, how: str) -> DataFrame:
    chunked = rows.withColumn("_chunk", chunk)
    totals = chunked.groupBy(*keys, "_chunk").agg(total(value_col).alias("_ct"))
    added = []
    if groups is not None:
        totals = totals.join(groups, [k for k in keys if k in groups.columns], how)
        added = [c for c in groups.columns if c not in keys]
    before = (Window.partitionBy(*keys).orderBy("_chunk")
              .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select(*keys, "_chunk", *added, total("_ct").over(before).alias("_off"))
    upto = (Window.partitionBy(*keys, "_chunk").orderBy(*order)
            .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    return (chunked.join(offsets, [*keys, "_chunk"])
            .withColumn(out_col, merge(F.col("_off"), total(value_col).over(upto)))
            .drop("_chunk", "_off"))


def running_sum(rows: DataFrame, keys: list[str], order_col: str, value_col: str,
                out_col: str, groups: DataFrame | None = None,
                chunk_size: int = CHUNK_SIZE, then_by: list[str] | None = None, how: str = "inner") -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over rows of the same ``keys``
    whose ``order_col`` is not above the row's own.

    ``order_col`` is an integer or, with ``then_by``, a timestamp; columns of ``then_by`` order rows
    that are equal in it. ``groups`` has at most one row per group, identified by some of the
    ``keys``, and rows get its other columns. Only rows of these groups are kept, or all if ``how``
    is 'left'. It meets the chunk totals, not the rows.
    """
    chunk = F.expr(f"`{order_col}` div {int(chunk_size)}") if then_by is None else hour_chunk(F.col(order_col))
    return _running(rows, keys, [order_col, *(then_by or [])], chunk, value_col, out_col, F.sum,
                    lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)), groups, how)


def latest_before(rows: DataFrame, events: DataFrame, keys: list[str], time: str, out_col: str) -> DataFrame:
    """Add ``out_col``: the largest ``event`` of the same ``keys`` at or before each row's ``time``, or null.

    ``events`` has the ``keys``, ``time`` and ``event``, a struct that starts with the time, so the
    largest is the latest; its next fields settle ties. ``time`` is a timestamp without time zone.
    """
    kind = events.schema["event"].dataType
    both = (rows.withColumn("_event", F.lit(None).cast(kind)).withColumn("_row", F.lit(True))
            .unionByName(events.select(*keys, time, F.col("event").alias("_event")), allowMissingColumns=True))
    return (_running(both, keys, [time], hour_chunk(F.col(time)), "_event", out_col, F.max, F.greatest, None, "inner")
            .filter("_row").drop("_row", "_event"))
