"""Helpers to feed streaming jobs: Parquet files that arrive one after another."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import types as T


def arrow_type(t: T.DataType) -> pa.DataType:
    if isinstance(t, T.LongType):
        return pa.int64()
    if isinstance(t, T.IntegerType):
        return pa.int32()
    if isinstance(t, T.StringType):
        return pa.string()
    if isinstance(t, T.DoubleType):
        return pa.float64()
    if isinstance(t, T.BooleanType):
        return pa.bool_()
    if isinstance(t, T.DateType):
        return pa.date32()
    if isinstance(t, (T.TimestampType, T.TimestampNTZType)):
        return pa.timestamp("us")
    if isinstance(t, T.DecimalType):
        return pa.decimal128(t.precision, t.scale)
    if isinstance(t, T.BinaryType):
        return pa.binary()
    raise TypeError(t)


def write_part(folder: str, name: str, schema: T.StructType, rows: list[tuple], order: int) -> str:
    """Write ``rows`` as one Parquet file whose modification time follows ``order``."""
    os.makedirs(folder, exist_ok=True)
    arrow_schema = pa.schema([(f.name, arrow_type(f.dataType)) for f in schema.fields])
    columns = list(zip(*rows)) if rows else [[] for _ in schema.fields]
    table = pa.table({f.name: pa.array(list(col), type=arrow_schema.field(f.name).type)
                      for f, col in zip(schema.fields, columns)})
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(table, path)
    stamp = 1_700_000_000 + order * 60
    os.utime(path, (stamp, stamp))
    return path
