"""Shared pieces of the jobs: defaults, table access and writing results."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from spendlake.session import new_run_dir
from spendlake.sources.tables import Tables

DEFAULT_AS_OF = dt.date(2025, 3, 15)
DEFAULT_FIRST_MONTH = dt.date(2022, 1, 1)
DEFAULT_LAST_MONTH = dt.date(2025, 12, 1)
DEFAULT_VOCABULARY = "personal"


def tables(spark: SparkSession, tables_dir: str) -> Tables:
    return Tables(spark, tables_dir)


def out_dir(spark: SparkSession, job: str, given: str | None) -> str:
    return given if given else new_run_dir(spark, job)


def write_and_read(df: DataFrame, path: str, partition_by: list[str] | None = None,
                   mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back from storage."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
