"""Shared plumbing for the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from spendlake.sources.ledger_store import read_or_empty


def read_stream(spark: SparkSession, path: str, schema: T.StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Arriving Parquet files at ``path`` (a folder or one file) with a declared schema.

    A file source watches folders, so a single file is watched through its
    folder with a name filter. Files are taken oldest first;
    ``max_files_per_trigger`` bounds each micro-batch.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    folder, name = _watch_target(spark, path, schema)
    if name:
        reader = reader.option("pathGlobFilter", name)
    return reader.parquet(folder)


def _watch_target(spark: SparkSession, path: str,
                  schema: T.StructType) -> tuple[str, str | None]:
    """``(folder, file name)`` when ``path`` is one file, else ``(path, None)``.

    A folder that exists but holds no files yet is watched as it is.
    """
    try:
        files = spark.read.schema(schema).parquet(path).inputFiles()
    except AnalysisException:
        return path, None
    clean = path.rstrip("/")
    if len(files) == 1 and files[0].rstrip("/").endswith(clean.split(":", 1)[-1]):
        folder, _, name = clean.rpartition("/")
        return folder or "/", name
    return path, None


def start(writer, every: str | None) -> StreamingQuery:
    """Start a stream: until the files present are processed (``every=None``), or
    continuously with a micro-batch every ``every`` (for example ``"1 minute"``)."""
    writer = (writer.trigger(availableNow=True) if every is None
              else writer.trigger(processingTime=every))
    return writer.start()


def run_available(query: StreamingQuery) -> None:
    """Wait until an ``availableNow`` query has processed everything, then surface errors."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {query.exception()}")


def versioned_path(root: str, batch_id: int) -> str:
    return f"{root}/version={batch_id}"


def publish(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's full result as version ``batch_id``.

    Re-running the same batch after a restart overwrites the same version.
    """
    df.write.mode("overwrite").parquet(versioned_path(root, batch_id))


def _snapshots(log_root: str) -> str:
    return f"{log_root}_snapshots"


def current_rows(spark: SparkSession, log_root: str, schema: T.StructType, keys: list[str],
                 base: DataFrame | None = None, before: int | None = None,
                 only: DataFrame | None = None) -> DataFrame:
    """The newest version of every key in a change log (null keys included).

    The log holds one version per micro-batch under ``version=<batch id>``.
    Reads the newest snapshot and only the versions after it (the filter on
    the ``version`` partition column prunes older folders from the scan);
    before the first snapshot, ``base`` rows count as the oldest version.
    With ``before``, only versions and snapshots older than that batch count,
    so a replayed batch sees exactly the input it saw the first time. With
    ``only``, rows are first semi-joined to it on its columns, so the newest
    version is computed (and shuffled) for those rows alone.
    """
    with_upto = T.StructType(list(schema.fields) + [T.StructField("upto", T.LongType())])
    snaps = read_or_empty(spark, _snapshots(log_root), with_upto)
    logged = T.StructType(list(schema.fields) + [T.StructField("version", T.LongType())])
    log = read_or_empty(spark, log_root, logged)
    if before is not None:
        snaps = snaps.filter(F.col("upto") < before)
        log = log.filter(F.col("version") < before)
    upto = snaps.agg(F.max("upto")).first()[0]
    if upto is not None:
        older = snaps.filter(F.col("upto") == upto).withColumnRenamed("upto", "version")
        log = older.unionByName(log.filter(F.col("version") > upto))
    elif base is not None:
        log = base.select(*schema.fieldNames(), F.lit(-1).cast("long").alias("version")) \
            .unionByName(log)
    if only is not None:
        log = log.join(only, only.columns, "left_semi")
    values = [c for c in schema.fieldNames() if c not in keys]
    latest = log.groupBy(*keys).agg(
        F.max_by(F.struct(*values), F.col("version")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def write_snapshot(spark: SparkSession, log_root: str, schema: T.StructType, keys: list[str],
                   batch_id: int, base: DataFrame | None = None) -> None:
    """Record the current rows as of ``batch_id`` so readers skip the versions they cover."""
    current = current_rows(spark, log_root, schema, keys, base, before=batch_id + 1)
    current.write.mode("overwrite").parquet(f"{_snapshots(log_root)}/upto={batch_id}")
