"""A ledger in one folder per month of transaction date, into which small loads are merged.

Files are written once and never changed. Each merge writes its new rows as one run of files in
the folders of their months, and then publishes a manifest: the runs that make up every month. Readers
follow the newest manifest alone. So a merge that stops half way leaves files that nobody reads, and
merging the same rows again adds only those that aren't there yet. A month that has gathered
``MOST_RUNS`` runs is written anew as one. Runs that no manifest names any more are left for whoever
looks after the storage.

Rows are told apart by ``id``. One merge may run at a time; readers may run meanwhile.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from spendlake import schemas
from spendlake.session import stage
from spendlake.sources.ledger_store import read_or_empty

MOST_RUNS = 8
MONTH_ROWS = T.StructType([*schemas.LEDGER_APPENDS.fields, T.StructField("month", T.DateType())])
_FILES = T.StructType([*MONTH_ROWS.fields, T.StructField("run", T.StringType())])
_MANIFEST = T.StructType([T.StructField("version", T.LongType()), T.StructField("month", T.DateType()),
                          T.StructField("run", T.StringType())])


class MonthLedger:
    """The ledger under ``path``; rows have the columns of ``ledger_appends``, and their ``month``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.files = f"{path}/months"
        self.manifests = f"{path}/manifests"

    def runs(self) -> tuple[int, set[tuple]]:
        """The newest version and its (month, run) pairs: a few for each month."""
        manifests = read_or_empty(self.spark, self.manifests, _MANIFEST)
        version = manifests.agg(F.max("version")).first()[0] or 0
        return version, {(r.month, r.run) for r in manifests.filter(F.col("version") == version).collect()}

    def _rows(self, runs: set[tuple]) -> DataFrame:
        """The rows of some runs; other folders are not read."""
        if not runs:
            return self.spark.createDataFrame([], MONTH_ROWS)
        wanted = [F.col("month").eqNullSafe(F.lit(month)) & F.col("run").isin([r for m, r in runs if m == month])
                  for month in {m for m, _ in runs}]
        files = self.spark.read.schema(_FILES).parquet(self.files)
        return files.filter(reduce(lambda a, b: a | b, wanted)).select(*MONTH_ROWS.fieldNames())

    def read(self) -> DataFrame:
        """Every row, once."""
        return self._rows(self.runs()[1])

    def merge(self, rows: DataFrame) -> None:
        """Add the rows whose ``id`` isn't in the ledger yet; a row keeps its date."""
        version, runs = self.runs()
        rows = rows.withColumn("month", F.trunc("transaction_date", "month"))
        if runs:
            months = {r.month for r in rows.select("month").distinct().collect()}
            known = self._rows({(m, r) for m, r in runs if m in months})
            rows = stage(rows.join(known.select("id"), "id", "left_anti"))
        months = {r.month for r in rows.select("month").distinct().collect()}
        if not months:
            return
        full = {m for m in months if sum(1 for month, _ in runs if month == m) >= MOST_RUNS - 1}
        replaced = {(m, r) for m, r in runs if m in full}
        run = uuid.uuid4().hex
        (rows.select(*MONTH_ROWS.fieldNames()).unionByName(self._rows(replaced)).withColumn("run", F.lit(run))
         .repartitionByRange("month", "id").write.mode("append").partitionBy("month", "run").parquet(self.files))
        self._publish(version + 1, (runs - replaced) | {(m, run) for m in months})

    def _publish(self, version: int, runs: set[tuple]) -> None:
        """Make ``runs`` the ledger, by writing one file."""
        named = self.spark.createDataFrame([(version, month, run) for month, run in runs], _MANIFEST)
        named.coalesce(1).write.mode("append").parquet(self.manifests)
