"""Session helpers: where jobs keep their durable intermediate data.

Jobs that must survive lost executors cut lineage with ``checkpoint()`` or by
writing a table into the shared folder the cluster names in
``spark.checkpoint.dir``. The folder is read from the session and never
invented here, so a cluster never falls back to machine-local storage.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as configured on the session."""
    folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "checkpoints and intermediate tables"
        )
    return folder.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder under the shared folder for one run of ``job``."""
    stamp = _dt.datetime.now().strftime("%Y%m%dT%H%M%S")
    return f"{shared_dir(spark)}/spendlake-runs/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def load_time() -> _dt.datetime:
    """Wall-clock time of a load, taken once on the driver.

    Using one literal for a whole load keeps ``created_at`` identical across
    task retries, which ``current_timestamp()`` inside a retried task would not
    guarantee for a recomputed partition.
    """
    return _dt.datetime.now().replace(microsecond=0)


def ship_with_tasks(module) -> None:
    """Send ``module``'s functions to executors by value with each Python task.

    Python code that runs on executors (pandas functions, state handlers,
    user callables) is normally pickled by reference and must be importable
    there. Registering the package for by-value pickling lets jobs run on a
    cluster whose executors do not have it installed; where they do, this
    only makes each task's closure a little larger.
    """
    from pyspark import cloudpickle

    cloudpickle.register_pickle_by_value(module)


def stage(df):
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    This cuts lineage the way a reliable checkpoint does, but computes the
    data once and stores it columnar; the table read back has a fixed
    partitioning and row order, so positions within partitions are stable.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "stage")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
