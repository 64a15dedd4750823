"""Table access and settings shared by the text operators' jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

_BATCH_ROWS = "spark.sql.execution.arrow.maxRecordsPerBatch"


def small_batches(spark: SparkSession, rows: int = 1_000) -> None:
    """Send texts to Python in batches of ``rows``, unless the session has a number of its own.

    Spark counts rows, not bytes; its usual 10,000 texts take more memory than a small worker has.
    """
    if spark.conf.get(_BATCH_ROWS, None) is None:
        spark.conf.set(_BATCH_ROWS, str(rows))


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``<folder>/<name>.parquet``."""
    small_batches(spark)
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
