"""An appendable ledger: a stored base table plus a folder of appended loads.

Appended rows carry the key of what produced them (``entry_id`` for keyed-in
entries, ``receipt_id`` for receipts) and a ``load_id``. Before a load is
written, rows whose key is already in the folder are dropped, so re-running a
load that failed half way, or replaying a micro-batch, appends nothing twice.
New ids continue above the largest id of the base and of every earlier load.
Files of earlier loads are skipped unless they hold keys in the range of the new
ones, or ids above the largest one recorded so far.
Rejected rows go to a quarantine folder with their reason, keyed the same way.

Stored files never change. When a receipt's row changes later, its new state is appended
to a folder of revisions, and readers take the newest state of every receipt. A revision holds all
of its row, so a run that stops half way has revised some receipts fully and the others not at all.
One run at a time may write.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from spendlake import schemas
from spendlake.functions.ids import dense_ids, in_ranges, key_ranges, max_id
from spendlake.session import stage

KEY_COLUMNS = ("entry_id", "receipt_id")
#: The largest id is recorded again once it has grown by so much.
RECORDED_IDS = 1 << 20
_LARGEST = T.StructType([T.StructField("id", T.LongType())])

APPENDED = T.StructType(list(schemas.EXPENSES.fields) + [
    T.StructField("entry_id", T.LongType(), True),
    T.StructField("receipt_id", T.LongType(), True),
    T.StructField("load_id", T.StringType(), True),
])

#: States of receipts' rows after a change; removed rows have a reason.
REVISIONS = T.StructType([*APPENDED.fields, T.StructField("removed_reason", T.StringType()),
                          T.StructField("revision", T.LongType())])

QUARANTINE = T.StructType([
    T.StructField("entry_id", T.LongType(), True),
    T.StructField("receipt_id", T.LongType(), True),
    T.StructField("user_id", T.LongType(), True),
    T.StructField("stage", T.StringType(), True),
    T.StructField("reject_reason", T.StringType(), True),
    T.StructField("record", T.StringType(), True),
    T.StructField("load_id", T.StringType(), True),
    T.StructField("quarantined_at", schemas.TS, True),
])


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty one when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


class LedgerStore:
    def __init__(self, spark: SparkSession, base: DataFrame, append_path: str,
                 quarantine_path: str):
        self.spark = spark
        self.base = base
        self.append_path = append_path
        self.quarantine_path = quarantine_path

    def appended(self) -> DataFrame:
        return read_or_empty(self.spark, self.append_path, APPENDED)

    def quarantined(self) -> DataFrame:
        return read_or_empty(self.spark, self.quarantine_path, QUARANTINE)

    def revisions(self) -> DataFrame:
        return read_or_empty(self.spark, f"{self.append_path.rstrip('/')}-revisions", REVISIONS)

    def _unrevised(self, rows: DataFrame) -> DataFrame:
        """``rows`` without those of receipts that were revised, where there are any."""
        revisions = self.revisions()
        if "receipt_id" not in rows.columns or not revisions.inputFiles():
            return rows
        # Rows of other sources have no receipt_id and stay out of the join.
        return rows.filter(F.col("receipt_id").isNull()).unionByName(
            rows.filter(F.col("receipt_id").isNotNull()).join(revisions.select("receipt_id"), "receipt_id", "left_anti"))

    def _newest(self, revisions: DataFrame) -> DataFrame:
        """The last state of every revised receipt."""
        return (revisions.groupBy("receipt_id").agg(F.max_by(F.struct(*REVISIONS.fieldNames()), "revision").alias("r"))
                .select("r.*"))

    def ledger(self) -> DataFrame:
        """The whole ledger as it is now: base, appended and revised rows, ledger columns only."""
        rows = [self._unrevised(self.base), self._unrevised(self.appended())]
        if self.revisions().inputFiles():
            rows.append(self._newest(self.revisions()).filter("removed_reason is null"))
        return reduce(DataFrame.unionByName, [r.select(*schemas.LEDGER_COLUMNS) for r in rows])

    def removed(self) -> DataFrame:
        """Receipts' rows that a later change removed from the ledger, with the reason."""
        return self._newest(self.revisions()).filter("removed_reason is not null")

    def first_saved(self, keys: DataFrame) -> DataFrame:
        """The ledger rows of the receipts in ``keys`` as they were loaded, before any revision."""
        near = in_ranges("receipt_id", key_ranges(keys, "receipt_id"))
        return self._keyed("receipt_id").filter(near).join(keys.select("receipt_id"), "receipt_id", "left_semi")

    def receipt_states(self, keys: DataFrame) -> DataFrame:
        """The ledger rows of the receipts in ``keys`` as they are now, removed ones included."""
        near = in_ranges("receipt_id", key_ranges(keys, "receipt_id"))
        first = self._unrevised(self._keyed("receipt_id").filter(near)).withColumn("removed_reason", F.lit(None).cast("string"))
        later = self._newest(self.revisions().filter(near)).drop("revision")
        return first.unionByName(later).join(keys.select("receipt_id"), "receipt_id", "left_semi")

    def revise(self, receipts: DataFrame, fields: list[str], at: dt.datetime) -> None:
        """Bring the ledger rows of ``receipts`` to the given state.

        ``receipts`` has one row per receipt, with ledger columns but ``id`` and ``created_at``, and a
        ``reject_reason`` where the receipt is not to be in the ledger. Only rows that differ in
        ``fields``, are missing or are too many are written. A receipt keeps the id that it once got.
        """
        own = [c for c in receipts.columns if c in APPENDED.fieldNames() and c != "receipt_id"]
        states = self.receipt_states(receipts)
        old = states.select("receipt_id", F.struct(*[c for c in states.columns if c != "receipt_id"]).alias("old"))
        saved = F.col("old.id").isNotNull() & F.col("old.removed_reason").isNull()
        wanted = F.col("reject_reason").isNull()
        differs = reduce(lambda a, b: a | b, [~F.col(f).eqNullSafe(F.col(f"old.{f}")) for f in fields])
        changed = stage(receipts.join(old, "receipt_id", "left").filter((wanted != saved) | (wanted & differs)).select(
            "receipt_id", *[F.when(wanted, F.col(c)).otherwise(F.col(f"old.{c}")).alias(c) for c in own],
            F.col("old.id").alias("id"), F.col("old.entry_id").alias("entry_id"), F.col("old.load_id").alias("load_id"),
            F.coalesce("old.created_at", F.lit(at).cast(schemas.TS)).alias("created_at"),
            F.col("reject_reason").alias("removed_reason")))
        added = dense_ids(changed.filter("id is null").drop("id"), self.high_water(), order_by=["receipt_id"])
        number = max_id(self.revisions(), "revision") + 1
        (changed.filter("id is not null").unionByName(added).withColumn("revision", F.lit(number).cast("long"))
         .select(*REVISIONS.fieldNames()).write.mode("append").parquet(f"{self.append_path.rstrip('/')}-revisions"))

    def known_corrections(self, corrections: DataFrame) -> DataFrame:
        """Keep ``corrections``, and return all that were ever kept for the same receipts."""
        path = f"{self.append_path.rstrip('/')}-corrections"
        names = schemas.RECEIPT_CORRECTIONS.fieldNames()
        near = in_ranges("receipt_id", key_ranges(corrections, "receipt_id"))
        kept = read_or_empty(self.spark, path, schemas.RECEIPT_CORRECTIONS).filter(near)
        corrections.select(*names).subtract(kept.select(*names)).write.mode("append").parquet(path)
        return (read_or_empty(self.spark, path, schemas.RECEIPT_CORRECTIONS).filter(near)
                .join(corrections.select("receipt_id"), "receipt_id", "left_semi"))

    def high_water(self) -> int:
        """Largest id in the ledger, of base, appended and revised rows as they are now.

        Only ids above the recorded one are looked for, so files without any are skipped.
        """
        path = f"{self.append_path.rstrip('/')}-largest-id"
        recorded = max_id(read_or_empty(self.spark, path, _LARGEST))
        newer = [max_id(rows.select("id").filter(F.col("id") > recorded)) for rows in (self.base, self.appended(), self.revisions())]
        largest = max(recorded, *newer)
        if largest >= recorded + RECORDED_IDS or largest and not recorded:
            self.spark.createDataFrame([(largest,)], _LARGEST).coalesce(1).write.mode("append").parquet(path)
        return largest

    def loaded(self, keys: DataFrame, key: str) -> DataFrame:
        """Every ledger row that came from one of ``keys``, by this load or an earlier one."""
        if key == "receipt_id" and self.revisions().inputFiles():
            return self.receipt_states(keys).filter("removed_reason is null").drop("removed_reason")
        return self._keyed(key).filter(in_ranges(key, key_ranges(keys, key))).join(keys.select(key), key, "left_semi")

    def _keyed(self, key: str) -> DataFrame:
        """Appended rows, and those of a base that keeps load keys, as a compacted ledger does."""
        rows = self.appended()
        if key in self.base.columns:
            columns = [F.col(f.name).cast(f.dataType) for f in APPENDED.fields]
            rows = rows.unionByName(self.base.filter(F.col(key).isNotNull()).select(*columns))
        return rows

    def undecided(self, rows: DataFrame, key: str) -> DataFrame:
        """``rows`` whose key is neither appended nor quarantined yet."""
        near = in_ranges(key, key_ranges(rows, key))
        done = self._keyed(key).select(key).unionByName(self.quarantined().select(key))
        return rows.join(done.filter(near), key, "left_anti")

    def append(self, rows: DataFrame, key: str, created_at: dt.datetime,
               load_id: str | None = None, undecided: bool = False) -> DataFrame:
        """Append ``rows`` (ledger columns without ``id`` and ``created_at``, plus ``key``).

        Rows whose key is already appended or quarantined are skipped, unless
        the caller has removed them already (``undecided``). Returns this
        load's appended rows as stored.
        """
        load_id = load_id or uuid.uuid4().hex
        fresh = rows if undecided else self.undecided(rows, key)
        numbered = dense_ids(fresh, self.high_water(), "id", order_by=[key])
        out = numbered.withColumn("created_at", F.lit(created_at).cast(schemas.TS))
        for k in KEY_COLUMNS:
            if k not in out.columns:
                out = out.withColumn(k, F.lit(None).cast("bigint"))
        out = out.withColumn("load_id", F.lit(load_id))
        out.select(*APPENDED.fieldNames()).write.mode("append").parquet(self.append_path)
        return self.appended().filter(F.col("load_id") == load_id)

    def quarantine(self, rejected: DataFrame, key: str, stage: str | Column, at: dt.datetime,
                   load_id: str | None = None, undecided: bool = False) -> DataFrame:
        """Record rejected rows (``key``, ``reject_reason`` and any payload) once per key.

        ``stage`` names the step that rejected them, as text or as a column;
        ``undecided`` says the caller already removed keys decided earlier.
        """
        load_id = load_id or uuid.uuid4().hex
        fresh = rejected if undecided else self.undecided(rejected, key)
        stage_col = F.lit(stage) if isinstance(stage, str) else stage
        fresh = fresh.withColumn("_stage", stage_col)
        payload = [c for c in fresh.columns if c not in (key, "reject_reason", "_stage")]
        out = fresh.select(
            F.col(key),
            (F.col("user_id") if "user_id" in fresh.columns else F.lit(None)).cast("bigint")
            .alias("user_id"),
            F.col("_stage").alias("stage"), "reject_reason",
            F.to_json(F.struct(*payload)).alias("record"),
            F.lit(load_id).alias("load_id"),
            F.lit(at).cast(schemas.TS).alias("quarantined_at"))
        for k in KEY_COLUMNS:
            if k not in out.columns:
                out = out.withColumn(k, F.lit(None).cast("bigint"))
        out.select(*QUARANTINE.fieldNames()).write.mode("append").parquet(self.quarantine_path)
        return self.quarantined().filter(F.col("load_id") == load_id)
