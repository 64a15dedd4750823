"""Ledger amounts that look mistyped: far above what is usual at the vendor.

The usual amount is the vendor's median: the smallest amount that at least half of its rows don't
exceed. Rows are counted per vendor and amount before they are sorted, so a large vendor costs its
distinct amounts only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendlake.functions.vendors import vendor_key

FACTOR = 100
MIN_ROWS = 5


def suspect_amounts(tx: DataFrame, factor: int = FACTOR, min_rows: int = MIN_ROWS) -> DataFrame:
    """Rows above ``factor`` times the usual amount, at vendors with at least ``min_rows`` rows."""
    rows = (tx.select("id", "user_id", "vendor", "amount", vendor_key(F.col("vendor")).alias("key"))
            .filter((F.col("amount") > 0) & (F.col("key") != "")))
    counts = rows.groupBy("key", "amount").agg(F.count("*").alias("n"))
    vendor = Window.partitionBy("key")
    usual = (counts.withColumn("upto", F.sum("n").over(vendor.orderBy("amount")))
             .withColumn("n_vendor_rows", F.sum("n").over(vendor))
             .filter((F.col("upto") * 2 >= F.col("n_vendor_rows")) & (F.col("n_vendor_rows") >= min_rows))
             .groupBy("key", "n_vendor_rows").agg(F.min("amount").alias("usual_amount")))
    return (rows.join(usual, "key").filter(F.col("amount") > F.col("usual_amount") * factor)
            .select("id", "user_id", "vendor", "amount", "usual_amount", "n_vendor_rows"))


# Reference SQL, in DuckDB's dialect, over the tables registered under their names.

SUSPECT_AMOUNTS_SQL = r"""
WITH r AS (
  SELECT id, user_id, vendor, amount, lower(trim(vendor, E' \t\r\n')) AS key
  FROM expenses WHERE amount > 0 AND trim(vendor, E' \t\r\n') <> ''
), u AS (
  SELECT key, quantile_disc(amount, 0.5) AS usual_amount, COUNT(*) AS n_vendor_rows FROM r GROUP BY key
)
SELECT id, user_id, vendor, amount, usual_amount, n_vendor_rows
FROM r JOIN u USING (key) WHERE n_vendor_rows >= 5 AND amount > 100 * usual_amount
"""
