"""Schema-checked Parquet readers.

Each table is read with its declared schema so that Catalyst can prune
columns and push filters into the scan. Before reading, the files' own schema
is compared with the declared one: a missing column or a column of another
type is an error, never a silently empty or null-filled result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from spendlake import schemas


class SchemaMismatch(ValueError):
    """The stored files do not hold the declared columns and types."""


def _compatible(declared: T.DataType, actual: T.DataType) -> bool:
    if declared == actual:
        return True
    # Timestamps written without zone information may be read either way.
    stamps = (T.TimestampType, T.TimestampNTZType)
    return isinstance(declared, stamps) and isinstance(actual, stamps)


def check_schema(actual: T.StructType, declared: T.StructType, where: str) -> None:
    found = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in found:
            problems.append(f"missing column {field.name}")
        elif not _compatible(field.dataType, found[field.name]):
            problems.append(
                f"column {field.name} is {found[field.name].simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{where}: " + "; ".join(problems))


def read_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema`` after checking the files fit it.

    The check reads only file footers. A missing path raises Spark's own
    path-not-found error.
    """
    actual = spark.read.parquet(path).schema
    check_schema(actual, schema, path)
    return spark.read.schema(schema).parquet(path)


class Tables:
    """The engine's tables stored as ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.path(name), schemas.TABLES[name])

    def __getattr__(self, name: str) -> DataFrame:
        if name in schemas.TABLES:
            return self.read(name)
        raise AttributeError(name)
