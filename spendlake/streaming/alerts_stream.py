"""Budget alerts emitted as ledger rows arrive.

Each micro-batch adds its rows to the month-to-date spending that earlier batches
stored per user, category and month, and writes its alerts. Rows are processed in id order
within a micro-batch, every source adds to the spending, and only manual entries
raise alerts. No watermark is used: back-dated rows count in their own month
however late they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from spendlake import schemas
from spendlake.operators.alerts import (KEYS, MONTH_KEYS, budgeted_keys, dated_spending,
                                        month_alerts)
from spendlake.plans.common import out_dir, tables
from spendlake.session import stage
from spendlake.sources.ledger_store import read_or_empty
from spendlake.streaming.common import (current_rows, publish, read_stream, run_available, start,
                                        write_snapshot)

ALERTS = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("user_id", T.LongType()),
    T.StructField("category", T.StringType()), T.StructField("month", T.DateType()),
    T.StructField("spent", schemas.MONEY_SUM), T.StructField("monthly_limit", schemas.MONEY),
    T.StructField("level", T.StringType()), T.StructField("percentage", T.DoubleType()),
])
SPENT = T.StructType([ALERTS[name] for name in [*MONTH_KEYS, "spent"]])
SNAPSHOT_EVERY = 20  # batches between snapshots of the stored spending


def start_budget_alerts_stream(spark: SparkSession, tables_dir: str, work_dir: str,
                               source: str | None = None,
                               max_files_per_trigger: int | None = None,
                               every: str | None = None) -> StreamingQuery:
    """Start alerting on arriving manual entries into ``<work_dir>/alerts``.

    A batch writes its alerts, and the new spending of the months it touched, as version
    ``batch_id``. A replayed batch starts from the spending before it and overwrites
    its own version, so no alert is lost or repeated across restarts.
    """
    t = tables(spark, tables_dir)
    spent_root = f"{work_dir}/spent"

    def apply(batch: DataFrame, batch_id: int) -> None:
        rows = dated_spending(batch)
        arrived = (rows.groupBy(*MONTH_KEYS).agg(F.coalesce(F.sum("amount"), F.lit(0)).alias("arrived"))
                   .join(budgeted_keys(t.budgets), KEYS))
        earlier = current_rows(spark, spent_root, SPENT, MONTH_KEYS, before=batch_id,
                               only=arrived.select(*MONTH_KEYS))
        months = stage(arrived.join(earlier, MONTH_KEYS, "left")
                       .withColumn("before", F.coalesce("spent", F.lit(0))).drop("spent"))
        alerts = month_alerts(rows, months.drop("arrived"))
        publish(alerts.select(*ALERTS.fieldNames()), f"{work_dir}/alerts", batch_id)
        total = (F.col("before") + F.col("arrived")).cast(schemas.MONEY_SUM)
        publish(months.select(*MONTH_KEYS, total.alias("spent")), spent_root, batch_id)
        if batch_id % SNAPSHOT_EVERY == SNAPSHOT_EVERY - 1:
            write_snapshot(spark, spent_root, SPENT, MONTH_KEYS, batch_id)

    ledger = read_stream(spark, source or t.path("expenses"), schemas.EXPENSES,
                         max_files_per_trigger)
    writer = ledger.writeStream.foreachBatch(apply).option("checkpointLocation",
                                                           f"{work_dir}/checkpoint")
    return start(writer, every)


def budget_alerts_stream(spark: SparkSession, tables_dir: str, work_dir: str | None = None,
                         source: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame:
    """Alert on the manual entries that have arrived; return every alert emitted so far."""
    root = out_dir(spark, "budget_alerts_stream", work_dir)
    run_available(start_budget_alerts_stream(spark, tables_dir, root, source,
                                             max_files_per_trigger))
    return read_or_empty(spark, f"{root}/alerts", ALERTS).select(*ALERTS.fieldNames())
