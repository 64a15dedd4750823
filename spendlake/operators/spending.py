"""Spending metrics for the dashboard and sidebar.

Every metric takes ``by``: an empty list gives one answer over the whole
ledger, ``["user_id"]`` one answer per user (a null user_id being one group).
All metrics of a view are computed in one aggregation, which Spark runs as a
partial (map-side) and a final hash aggregate, so a user holding a large
share of the ledger costs one partial row per task, not a hot task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlake.functions.ids import dense_ids
from spendlake.functions.documents import field, is_number, with_document
from spendlake.functions.money import MONEY_LIMIT, amount_text, exact_sum, ratio, zero_sum
from spendlake.functions.sql_text import half_up_div, mean_6, paise
from spendlake.schemas import MEAN, MONEY_SUM

LIST_COLUMNS = ["id", "user_id", "vendor", "amount", "category", "transaction_date",
                "description", "source_type"]
HLL_LG_K = 14  # 2^14 registers: about 0.8% relative standard error
PERCENTILE_ACCURACY = 10_000


def newest_first() -> list[Column]:
    """Newest first: transaction date descending with null dates first, then id descending."""
    return [F.desc_nulls_first("transaction_date"), F.desc("id")]


def kpi_aggregates() -> list[Column]:
    return [exact_sum(F.col("amount")).alias("total_spent"),
            F.avg("amount").cast(MEAN).alias("mean_amount"),
            F.count(F.lit(1)).alias("n_transactions"),
            F.count_distinct("category").alias("n_categories")]


def dashboard_kpis(tx: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Total spent, mean transaction, number of transactions and of distinct categories.

    Over the whole ledger an empty ledger gives no row at all.
    """
    by = by or []
    if by:
        return tx.groupBy(*by).agg(*kpi_aggregates())
    return tx.agg(*kpi_aggregates()).filter(F.col("n_transactions") > 0)


def spend_by_category(tx: DataFrame, by: list[str] | None = None) -> DataFrame:
    """All-time total per non-null category and its share of the total in scope.

    Per user the share's denominator is a window over that user's category
    rows only; over the whole ledger it is a scalar subquery, so no step moves
    all groups into one task.
    """
    by = by or []
    grouped = (tx.filter(F.col("category").isNotNull())
               .groupBy(*by, "category").agg(exact_sum(F.col("amount")).alias("total")))
    if by:
        scope_total = F.sum("total").over(Window.partitionBy(*by))
    else:
        scope_total = grouped.select(F.sum("total")).scalar()
    return grouped.withColumn("share", ratio(F.col("total"), scope_total))


def ledger_quick_stats(tx: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Row count and exact total; over the whole ledger always exactly one row."""
    by = by or []
    aggs = [F.count(F.lit(1)).alias("n_transactions"), exact_sum(F.col("amount")).alias("total")]
    return tx.groupBy(*by).agg(*aggs) if by else tx.agg(*aggs)


def newest_rows(tx: DataFrame, n: int, by: list[str]) -> DataFrame:
    """Each group's ``n`` newest rows (all when ``n`` is 0) with their ``position`` from 1.

    ``row_number() <= n`` lets Spark insert a per-task group limit before the
    shuffle, so a busy group ships at most ``n`` rows per task. Without groups
    this is the whole ledger's top ``n``.
    """
    if not by:
        return _global_newest(tx, n)
    w = Window.partitionBy(*by).orderBy(*newest_first())
    numbered = tx.withColumn("position", F.row_number().over(w))
    return numbered.filter(F.col("position") <= n) if n else numbered


def latest_n_kpis(tx: DataFrame, n: int = 50, by: list[str] | None = None) -> DataFrame:
    """Headline metrics over each user's ``n`` newest rows."""
    by = by if by is not None else ["user_id"]
    return dashboard_kpis(newest_rows(tx, n, by).drop("position"), by)


def latest_n_spend_by_category(tx: DataFrame, n: int = 50,
                               by: list[str] | None = None) -> DataFrame:
    """Spending per category over each user's ``n`` newest rows, with shares."""
    by = by if by is not None else ["user_id"]
    return spend_by_category(newest_rows(tx, n, by).drop("position"), by)


def latest_n_dashboard(tx: DataFrame, n: int = 50,
                       by: list[str] | None = None) -> tuple[DataFrame, DataFrame]:
    """Headline metrics and category shares over each user's ``n`` newest rows.

    Budget figures are not limited this way; they always use every row of the
    month (see :func:`spendlake.operators.budgets.budget_summary`).
    """
    return latest_n_kpis(tx, n, by), latest_n_spend_by_category(tx, n, by)


def spending_trends(tx: DataFrame) -> DataFrame:
    """Each user's spending per calendar month, and its change from the month before.

    Rows without a date are left out; rows without a user are one group. A month
    without rows counts as 0.00 for the month after it, so gaps are not skipped.
    """
    months = (tx.filter(F.col("transaction_date").isNotNull())
              .groupBy("user_id", F.trunc("transaction_date", "month").alias("month"))
              .agg(F.count(F.lit(1)).alias("n_transactions"), exact_sum(F.col("amount")).alias("spent")))
    before = Window.partitionBy("user_id").orderBy("month")
    follows = F.lag("month").over(before) == F.add_months("month", -1)
    previous = F.when(follows, F.lag("spent").over(before)).otherwise(zero_sum())
    return (months.withColumn("previous_spent", previous)
            .withColumn("change", (F.col("spent") - F.col("previous_spent")).cast("decimal(21,2)"))
            .withColumn("change_percent", F.when(F.col("previous_spent") > 0, F.round(
                F.col("change") * 100 / F.col("previous_spent"), 1).cast("double"))))


def receipt_item_spend(tx: DataFrame) -> DataFrame:
    """What each user buys, from the line items in the stored receipt documents.

    Only documents that are one strict JSON object count. Items need a text name;
    a price counts when it is a number below 100,000,000 in size.
    """
    parsed = with_document(tx.select("id", "user_id", "transaction_date", "raw_data"),
                           F.col("raw_data"), "receipt", 0)
    items = parsed.select("id", "user_id", "transaction_date", F.explode(
        F.try_variant_get("receipt_doc", "$.items", "array<variant>")).alias("entry"))
    name, price = field(F.col("entry"), "$.name"), field(F.col("entry"), "$.price")
    amount = F.try_variant_get(price, "$", "decimal(38,10)")
    bought = items.select(
        "id", "user_id", "transaction_date",
        F.when(F.schema_of_variant(name) == "STRING", F.try_variant_get(name, "$", "string")).alias("item"),
        F.when(is_number(price) & (F.abs(amount) < MONEY_LIMIT), F.round(amount, 2).cast("decimal(11,2)"))
        .alias("price")).filter(F.col("item").isNotNull())
    per_row = bought.groupBy("user_id", "item", "id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("spent"), F.min("price").alias("low"),
        F.max("price").alias("high"), F.max("transaction_date").alias("day"))
    return per_row.groupBy("user_id", "item").agg(
        F.sum("n").alias("n_items"), F.count(F.lit(1)).alias("n_transactions"),
        F.coalesce(F.sum("spent"), F.lit(0)).cast(MONEY_SUM).alias("spent"),
        F.min("low").alias("min_price"), F.max("high").alias("max_price"), F.max("day").alias("last_bought"))


def _days_of_newest(tx: DataFrame, n: int) -> Column:
    """A condition that holds for the days of the ``n`` newest rows, from one count per day."""
    days = tx.groupBy("transaction_date").agg(F.count(F.lit(1)).alias("rows"))
    newest = F.desc_nulls_first("transaction_date")
    last = (days.withColumn("so_far", F.sum("rows").over(Window.orderBy(newest)))
            .filter(F.col("so_far") >= n).orderBy(newest).first())
    if last is None:
        return F.lit(True)
    undated = F.col("transaction_date").isNull()
    if last["transaction_date"] is None:
        return undated
    return undated | (F.col("transaction_date") >= F.lit(last["transaction_date"]))


def _global_newest(tx: DataFrame, n: int | None) -> DataFrame:
    """The ``n`` newest rows (all when ``n`` is 0 or None) with ``position`` from 1."""
    wanted = tx.filter(_days_of_newest(tx, n)) if n else tx
    numbered = dense_ids(wanted, 0, "position", order_by=newest_first())
    return numbered.filter(F.col("position") <= n) if n else numbered


def list_transactions(tx: DataFrame, n: int | None = 100) -> DataFrame:
    """The ``n`` newest rows of the whole ledger with ``position``; 0 or None means all.

    Only days that can hold these rows are sorted. They are range-partitioned on
    the sort order and numbered by per-partition offsets, never through a single task.
    """
    numbered = _global_newest(tx.select(*LIST_COLUMNS), n)
    return (numbered.select(F.col("position").cast("int").alias("position"), *LIST_COLUMNS)
            .orderBy("position"))


def list_transactions_by_user(tx: DataFrame, n: int = 10) -> DataFrame:
    """Each user's ``n`` newest rows, with ``position`` counted within the user."""
    return (newest_rows(tx, n, ["user_id"])
            .select(F.col("position").cast("int").alias("position"), *LIST_COLUMNS))


def recent_transactions(tx: DataFrame, n: int = 10) -> DataFrame:
    """Each user's recent-transactions table; positions 1 to 3 are the short list.

    ``amount_text`` is the rupee amount with two decimals; ``label`` is
    ``vendor: amount_text``.
    """
    rows = newest_rows(tx, n, ["user_id"])
    text = amount_text(F.col("amount"))
    return rows.select("user_id", F.col("position").cast("int").alias("position"), "vendor",
                       text.alias("amount_text"), "category", "transaction_date",
                       "source_type", F.concat(F.col("vendor"), F.lit(": "), text).alias("label"))


def dashboard_kpis_approx(tx: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Per-user totals with HyperLogLog estimates of distinct categories and vendors.

    Sketches merge map-side, so no ``(user, vendor)`` pairs are shuffled; in
    their exact (list) mode small counts come out exact.
    """
    by = by if by is not None else ["user_id"]

    def estimate(col: str) -> Column:
        # Sketches skip empty strings; a fixed prefix keeps '' countable and values distinct.
        value = F.concat(F.lit("#"), F.col(col))
        return F.hll_sketch_estimate(F.hll_sketch_agg(value, HLL_LG_K)).cast("double")

    return tx.groupBy(*by).agg(exact_sum(F.col("amount")).alias("total_spent"),
                               F.count(F.lit(1)).alias("n_transactions"),
                               estimate("category").alias("n_categories_approx"),
                               estimate("vendor").alias("n_vendors_approx"))


def amount_percentiles_approx(tx: DataFrame, accuracy: int = PERCENTILE_ACCURACY) -> DataFrame:
    """Per category: row count and approximate median and 90th percentile amount."""
    pct = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return (tx.filter(F.col("category").isNotNull() & F.col("amount").isNotNull())
            .groupBy("category")
            .agg(F.count(F.lit(1)).alias("n_rows"), pct.alias("_p"))
            .select("category", "n_rows", F.col("_p")[0].alias("p50"),
                    F.col("_p")[1].alias("p90")))


# Reference SQL, in DuckDB's dialect, over the tables registered under their names.

_KPIS = f"""CAST(COALESCE(SUM(amount), 0) AS DECIMAL(20,2)) AS total_spent,
       {mean_6("SUM(amount)", "COUNT(amount)")} AS mean_amount,
       COUNT(*) AS n_transactions, COUNT(DISTINCT category) AS n_categories"""

DASHBOARD_KPIS_SQL = f"""
SELECT {_KPIS}
FROM expenses
HAVING COUNT(*) > 0
"""

DASHBOARD_KPIS_BY_USER_SQL = f"""
SELECT user_id, {_KPIS}
FROM expenses
GROUP BY user_id
"""

SPEND_BY_CATEGORY_SQL = """
WITH g AS (
  SELECT category, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(20,2)) AS total
  FROM expenses WHERE category IS NOT NULL GROUP BY category
)
SELECT category, total,
       CASE WHEN SUM(total) OVER () = 0 THEN NULL
            ELSE CAST(total AS DOUBLE) / CAST(SUM(total) OVER () AS DOUBLE) END AS share
FROM g
"""

SPEND_BY_CATEGORY_BY_USER_SQL = """
WITH g AS (
  SELECT user_id, category, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(20,2)) AS total
  FROM expenses WHERE category IS NOT NULL GROUP BY user_id, category
)
SELECT user_id, category, total,
       CASE WHEN SUM(total) OVER (PARTITION BY user_id) = 0 THEN NULL
            ELSE CAST(total AS DOUBLE) / CAST(SUM(total) OVER (PARTITION BY user_id) AS DOUBLE) END AS share
FROM g
"""

LEDGER_QUICK_STATS_SQL = """
SELECT COUNT(*) AS n_transactions, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(20,2)) AS total
FROM expenses
"""

LEDGER_QUICK_STATS_BY_USER_SQL = """
SELECT user_id, COUNT(*) AS n_transactions, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(20,2)) AS total
FROM expenses GROUP BY user_id
"""

_NEWEST_50 = """
WITH r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id
                               ORDER BY transaction_date DESC NULLS FIRST, id DESC) AS position
  FROM expenses
), latest AS (SELECT * FROM r WHERE position <= 50)
"""

LATEST_N_KPIS_SQL = _NEWEST_50 + f"""
SELECT user_id, {_KPIS}
FROM latest GROUP BY user_id
"""

LATEST_N_SPEND_BY_CATEGORY_SQL = _NEWEST_50 + """
, g AS (
  SELECT user_id, category, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(20,2)) AS total
  FROM latest WHERE category IS NOT NULL GROUP BY user_id, category
)
SELECT user_id, category, total,
       CASE WHEN SUM(total) OVER (PARTITION BY user_id) = 0 THEN NULL
            ELSE CAST(total AS DOUBLE) / CAST(SUM(total) OVER (PARTITION BY user_id) AS DOUBLE) END AS share
FROM g
"""

LIST_TRANSACTIONS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY transaction_date DESC NULLS FIRST, id DESC) AS INTEGER) AS position,
       id, user_id, vendor, amount, category, transaction_date, description, source_type
FROM expenses
ORDER BY transaction_date DESC NULLS FIRST, id DESC
LIMIT 100
"""

LIST_TRANSACTIONS_BY_USER_SQL = """
SELECT * FROM (
  SELECT CAST(ROW_NUMBER() OVER (PARTITION BY user_id
              ORDER BY transaction_date DESC NULLS FIRST, id DESC) AS INTEGER) AS position,
         id, user_id, vendor, amount, category, transaction_date, description, source_type
  FROM expenses) t
WHERE position <= 10
"""

RECENT_TRANSACTIONS_SQL = """
SELECT user_id, position, vendor, amount_text, category, transaction_date, source_type,
       vendor || ': ' || amount_text AS label
FROM (
  SELECT user_id, CAST(ROW_NUMBER() OVER (PARTITION BY user_id
              ORDER BY transaction_date DESC NULLS FIRST, id DESC) AS INTEGER) AS position,
         vendor, '₹' || CAST(amount AS VARCHAR) AS amount_text, category, transaction_date,
         source_type
  FROM expenses) t
WHERE position <= 10
"""

SPENDING_TRENDS_SQL = f"""
WITH m AS (
  SELECT user_id, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
         COUNT(*) AS n_transactions, CAST(COALESCE(SUM(amount), 0) AS DECIMAL(20,2)) AS spent
  FROM expenses WHERE transaction_date IS NOT NULL GROUP BY ALL
), p AS (
  SELECT m.*, CAST(COALESCE(b.spent, 0) AS DECIMAL(20,2)) AS previous_spent
  FROM m LEFT JOIN m b ON b.user_id IS NOT DISTINCT FROM m.user_id
                      AND b.month = m.month - INTERVAL 1 MONTH
)
SELECT *, CAST(spent - previous_spent AS DECIMAL(21,2)) AS change,
       CASE WHEN previous_spent > 0 THEN
         {half_up_div(paise("spent - previous_spent") + " * 1000", paise("previous_spent"))} / 10.0
       END AS change_percent
FROM p
"""
