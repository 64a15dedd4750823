"""Regular payments: weekly and monthly series of one user at one vendor.

A payment day is a date on which a user paid a vendor, however often. A series is a run of payment days,
each 6 to 8 days after the one before (weekly) or 26 to 33 (monthly), that no other day extends.
Amounts may vary. Days are counted before they are sorted, so a busy user and vendor take
no more room than their days; ids are gathered for the rows of series alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.functions.vendors import vendor_key
from spendlake.schemas import MONEY_SUM

#: Days from one payment to the next, by frequency.
GAPS = {"weekly": (6, 8), "monthly": (26, 33)}
MIN_PAYMENTS = 3
KEYS = ["user_id", "vendor"]


def payments(tx: DataFrame) -> DataFrame:
    """Rows that can belong to a series, with the vendor as it is compared."""
    return (tx.select("id", "user_id", vendor_key(F.col("vendor")).alias("vendor"), "transaction_date", "amount")
            .filter(F.col("user_id").isNotNull() & F.col("transaction_date").isNotNull()
                    & (F.col("amount") > 0) & (F.col("vendor") != "")))


def _series(days: DataFrame, frequency: str, min_payments: int) -> DataFrame:
    """Runs of payment days whose gaps fit the frequency."""
    order = Window.partitionBy(*KEYS).orderBy("transaction_date")
    least, most = GAPS[frequency]
    gap = F.datediff("transaction_date", F.lag("transaction_date").over(order))
    runs = (days.withColumn("starts", F.when(gap.between(least, most), 0).otherwise(1))
            .withColumn("run", F.sum("starts").over(order)))
    return (runs.groupBy(*KEYS, "run")
            .agg(F.min("transaction_date").alias("first_date"), F.max("transaction_date").alias("last_date"),
                 F.count("*").alias("n_payments"), F.collect_list("transaction_date").alias("days"))
            .filter(F.col("n_payments") >= min_payments)
            .withColumn("frequency", F.lit(frequency)).drop("run"))


def recurring_expenses(tx: DataFrame, min_payments: int = MIN_PAYMENTS) -> DataFrame:
    """One row per series: its dates, number of payment days, total, and the ids of its rows."""
    rows = payments(tx)
    days = rows.select(*KEYS, "transaction_date").distinct()
    series = _series(days, "weekly", min_payments).unionByName(_series(days, "monthly", min_payments))
    named = series.select(*KEYS, "frequency", "first_date", "last_date", "n_payments",
                          F.explode("days").alias("transaction_date"))
    return (rows.join(named, [*KEYS, "transaction_date"])
            .groupBy(*KEYS, "frequency", "first_date", "last_date", "n_payments")
            .agg(F.sum("amount").cast(MONEY_SUM).alias("spent"), F.sort_array(F.collect_list("id")).alias("ids")))


def mark_recurring(tx: DataFrame, series: DataFrame) -> DataFrame:
    """The ledger with ``is_recurring`` true for the rows of ``series`` and false for all others."""
    marked = series.select(F.explode("ids").alias("id")).distinct().withColumn("_marked", F.lit(True))
    return (tx.join(marked, "id", "left").withColumn("is_recurring", F.coalesce("_marked", F.lit(False)))
            .select(*tx.columns))


# Reference SQL, in DuckDB's dialect, over the tables registered under their names.

RECURRING_EXPENSES_SQL = r"""
WITH p AS (
  SELECT id, user_id, lower(trim(vendor, E' \t\r\n')) AS vendor, transaction_date, amount
  FROM expenses
  WHERE user_id IS NOT NULL AND transaction_date IS NOT NULL AND amount > 0 AND trim(vendor, E' \t\r\n') <> ''
), d AS (
  SELECT DISTINCT user_id, vendor, transaction_date, f.frequency, f.least, f.most
  FROM p, (VALUES ('weekly', 6, 8), ('monthly', 26, 33)) f(frequency, least, most)
), g AS (
  SELECT *, COALESCE(transaction_date - LAG(transaction_date) OVER w NOT BETWEEN least AND most, TRUE) AS starts
  FROM d WINDOW w AS (PARTITION BY user_id, vendor, frequency ORDER BY transaction_date)
), r AS (
  SELECT *, SUM(CAST(starts AS INT)) OVER (PARTITION BY user_id, vendor, frequency ORDER BY transaction_date) AS run
  FROM g
)
SELECT user_id, vendor, frequency, MIN(transaction_date) AS first_date, MAX(transaction_date) AS last_date,
       COUNT(DISTINCT transaction_date) AS n_payments, CAST(SUM(amount) AS DECIMAL(20,2)) AS spent,
       list_sort(list(id)) AS ids
FROM r JOIN p USING (user_id, vendor, transaction_date)
GROUP BY user_id, vendor, frequency, run
HAVING COUNT(DISTINCT transaction_date) >= 3
"""
