"""Budget limit changes applied as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spendlake import schemas
from spendlake.functions.ids import max_id
from spendlake.operators.budgets import KEYS, UPSERT_COLUMNS, latest_changes, merge_latest
from spendlake.plans.common import out_dir, tables
from spendlake.session import stage
from spendlake.sources.ledger_store import read_or_empty
from spendlake.streaming.common import (current_rows, publish, read_stream, run_available,
                                        start, write_snapshot)

PUBLISHED = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("category", T.StringType()), T.StructField("monthly_limit", schemas.MONEY),
    T.StructField("created_at", schemas.TS), T.StructField("is_new", T.BooleanType()),
    T.StructField("last_change", T.StructType([T.StructField("changed_at", schemas.TS),
                                               T.StructField("change_id", T.LongType())])),
])


COMPACT_EVERY = 20  # batches between snapshots of the budget change log
LOGGED = T.StructType(list(PUBLISHED.fields) + [T.StructField("version", T.LongType())])


def _base(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (tables(spark, tables_dir).budgets.withColumn("is_new", F.lit(False))
            .withColumn("last_change", F.lit(None).cast(PUBLISHED["last_change"].dataType))
            .select(*PUBLISHED.fieldNames()))


def start_budget_upsert_stream(spark: SparkSession, tables_dir: str, work_dir: str,
                               source: str | None = None,
                               max_files_per_trigger: int | None = None,
                               every: str | None = None) -> StreamingQuery:
    """Start keeping the budget table current as changes arrive, in any order.

    The table is the stored budgets plus a change log under
    ``<work_dir>/budgets``: each micro-batch merges its per-key winners into
    the current rows of the keys it touches (only those rows are gathered and
    shuffled) and writes only those rows and inserted keys as version
    ``batch_id``. Rows remember which change set
    their limit, so a change arriving after a newer one for the same key does
    not override it. A replayed batch rewrites the same version from the same
    predecessors; every ``COMPACT_EVERY`` batches a snapshot lets readers skip
    older versions.
    """
    t = tables(spark, tables_dir)
    log_root = f"{work_dir}/budgets"
    base = _base(spark, tables_dir)
    base_max = max_id(base)

    def apply(batch: DataFrame, batch_id: int) -> None:
        winners = stage(latest_changes(batch))
        touched = current_rows(spark, log_root, PUBLISHED, ["id"], base, before=batch_id,
                               only=winners.select(*KEYS))
        logged = read_or_empty(spark, log_root, LOGGED).filter(F.col("version") < batch_id)
        merged = merge_latest(touched, winners, max(base_max, max_id(logged)))
        publish(merged.select(*PUBLISHED.fieldNames()), log_root, batch_id)
        if batch_id % COMPACT_EVERY == COMPACT_EVERY - 1:
            write_snapshot(spark, log_root, PUBLISHED, ["id"], batch_id, base)

    changes = read_stream(spark, source or t.path("budget_changes"), schemas.BUDGET_CHANGES,
                          max_files_per_trigger)
    writer = changes.writeStream.foreachBatch(apply).option("checkpointLocation",
                                                            f"{work_dir}/checkpoint")
    return start(writer, every)


def current_budgets(spark: SparkSession, tables_dir: str, work_dir: str) -> DataFrame:
    """The budget table as of the last processed micro-batch."""
    current = current_rows(spark, f"{work_dir}/budgets", PUBLISHED, ["id"],
                           _base(spark, tables_dir))
    return current.select(*UPSERT_COLUMNS)


def budget_upsert_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                         source: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Apply the changes that have arrived; return the current budget table."""
    root = out_dir(spark, "budget_upsert_stream", work_dir)
    run_available(start_budget_upsert_stream(spark, tables_dir, root, source,
                                             max_files_per_trigger))
    return current_budgets(spark, tables_dir, root)
