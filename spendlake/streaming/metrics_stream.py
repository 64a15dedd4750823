"""Spending metrics kept current as ledger rows arrive.

Both streams keep exact running aggregates in Spark's state store, keyed
finely enough that the published figures can be derived from them (per user
and category for the headline metrics, per user, category and month for
monthly spending). The queries run in update mode: each micro-batch writes
only the groups it changed, with their new totals, as version ``batch_id`` of
a change log. The current table is the latest version of every key, so a
batch costs work in proportion to what it touched, a replayed batch
overwrites its own version, and the state checkpoint guarantees no row is
counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spendlake import schemas
from spendlake.functions.money import zero_sum
from spendlake.plans.common import out_dir, tables
from spendlake.streaming.common import (current_rows, publish, read_stream, run_available,
                                        start, write_snapshot)


PAIRS = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("category", T.StringType()),
    T.StructField("total", schemas.MONEY_SUM), T.StructField("n_amounts", T.LongType()),
    T.StructField("n_rows", T.LongType()),
])
MONTHS = T.StructType([
    T.StructField("user_id", T.LongType()), T.StructField("category", T.StringType()),
    T.StructField("month", T.DateType()), T.StructField("spent", schemas.MONEY_SUM),
    T.StructField("n_rows", T.LongType()),
])


COMPACT_EVERY = 20  # batches between snapshots of the change log


def _start(aggregated: DataFrame, work_dir: str, keys: list[str], every: str | None,
           compact_every: int | None = None) -> StreamingQuery:
    """Start an update-mode aggregation that logs each batch's changed groups.

    Every ``compact_every`` batches the current rows are written as a snapshot
    so that readers skip the versions it covers.
    """
    changes = f"{work_dir}/changes"
    schema = aggregated.schema
    compact_every = COMPACT_EVERY if compact_every is None else compact_every

    def write(batch: DataFrame, batch_id: int) -> None:
        publish(batch, changes, batch_id)
        if compact_every and batch_id % compact_every == compact_every - 1:
            write_snapshot(batch.sparkSession, changes, schema, keys, batch_id)

    writer = (aggregated.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", f"{work_dir}/checkpoint"))
    return start(writer, every)


def kpis_from_pairs(pairs: DataFrame) -> DataFrame:
    """Per-user headline metrics from per-(user, category) running totals."""
    total = F.sum("total")
    n_amounts = F.sum("n_amounts")
    return (pairs.groupBy("user_id")
            .agg(F.coalesce(total.cast(schemas.MONEY_SUM), zero_sum()).alias("total_spent"),
                 F.when(n_amounts > 0, (total / n_amounts).cast(schemas.MEAN)).alias("mean_amount"),
                 F.sum("n_rows").cast("long").alias("n_transactions"),
                 F.count("category").alias("n_categories")))


def start_dashboard_kpis_stream(spark: SparkSession, tables_dir: str, work_dir: str,
                                source: str | None = None,
                                max_files_per_trigger: int | None = None,
                                every: str | None = None) -> StreamingQuery:
    """Start keeping per-(user, category) totals of arriving ledger rows."""
    t = tables(spark, tables_dir)
    ledger = read_stream(spark, source or t.path("expenses"), schemas.EXPENSES,
                         max_files_per_trigger)
    pairs = ledger.groupBy("user_id", "category").agg(
        F.sum("amount").cast(schemas.MONEY_SUM).alias("total"),
        F.count("amount").alias("n_amounts"), F.count(F.lit(1)).alias("n_rows"))
    return _start(pairs, work_dir, ["user_id", "category"], every)


def current_kpis(spark: SparkSession, work_dir: str) -> DataFrame:
    """Per-user headline metrics as of the last processed micro-batch."""
    return kpis_from_pairs(current_rows(spark, f"{work_dir}/changes", PAIRS,
                                        ["user_id", "category"]))


def dashboard_kpis_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                          source: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-user headline metrics over every ledger row that has arrived."""
    root = out_dir(spark, "dashboard_kpis_stream", work_dir)
    run_available(start_dashboard_kpis_stream(spark, tables_dir, root, source,
                                              max_files_per_trigger))
    return current_kpis(spark, root)


def start_monthly_spend_stream(spark: SparkSession, tables_dir: str, work_dir: str,
                               source: str | None = None,
                               max_files_per_trigger: int | None = None,
                               every: str | None = None) -> StreamingQuery:
    """Start keeping spending per user, category and month of arriving dated rows."""
    t = tables(spark, tables_dir)
    ledger = read_stream(spark, source or t.path("expenses"), schemas.EXPENSES,
                         max_files_per_trigger)
    monthly = (ledger.filter(F.col("transaction_date").isNotNull())
               .groupBy("user_id", "category",
                        F.trunc("transaction_date", "month").alias("month"))
               .agg(F.coalesce(F.sum("amount"), zero_sum()).cast(schemas.MONEY_SUM)
                    .alias("spent"), F.count(F.lit(1)).alias("n_rows")))
    return _start(monthly, work_dir, ["user_id", "category", "month"], every)


def current_monthly_spend(spark: SparkSession, work_dir: str) -> DataFrame:
    """Spending per user, category and month as of the last processed micro-batch."""
    return current_rows(spark, f"{work_dir}/changes", MONTHS, ["user_id", "category", "month"])


def monthly_spend_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                         source: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Spending per user, category and month over every dated ledger row that has arrived."""
    root = out_dir(spark, "monthly_spend_stream", work_dir)
    run_available(start_monthly_spend_stream(spark, tables_dir, root, source,
                                             max_files_per_trigger))
    return current_monthly_spend(spark, root)


# Reference SQL, in DuckDB's dialect, over the tables registered under their names.

MONTHLY_SPEND_SQL = """
SELECT user_id, category, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
       CAST(COALESCE(SUM(amount), 0) AS DECIMAL(20,2)) AS spent, COUNT(*) AS n_rows
FROM expenses WHERE transaction_date IS NOT NULL
GROUP BY ALL
"""
