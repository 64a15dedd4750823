"""Monthly budgets: spending against limits, status, chart data and upserts.

A budget is one current ``monthly_limit`` per ``(user_id, category)``. Keys
compare exactly: case and spaces matter and a null key matches nothing.
Spending is always aggregated per key *before* it meets the budgets, so the
join sees one row per key instead of every ledger row, and the month filter
is a half-open date range that Parquet can use to skip row groups.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions.ids import dense_ids, max_id
from spendlake.functions.money import exact_sum, zero_sum
from spendlake.schemas import MONEY_SUM

KEYS = ["user_id", "category"]
OVER, WARNING, ON_TRACK = "Over Budget", "Warning", "On Track"


def month_start(day: dt.date) -> dt.date:
    return day.replace(day=1)


def next_month(day: dt.date) -> dt.date:
    first = month_start(day)
    return (first.replace(year=first.year + 1, month=1) if first.month == 12
            else first.replace(month=first.month + 1))


def in_month(date_col: Column, as_of: dt.date) -> Column:
    """True for dates in ``as_of``'s calendar month, any day of it."""
    return (date_col >= F.lit(month_start(as_of))) & (date_col < F.lit(next_month(as_of)))


def month_transactions(tx: DataFrame, as_of: dt.date) -> DataFrame:
    """Ledger rows dated in the same calendar month and year as ``as_of``."""
    return tx.filter(in_month(F.col("transaction_date"), as_of))


def month_spend(tx: DataFrame, as_of: dt.date) -> DataFrame:
    """Per ``(user_id, category)``: the exact sum of this month's non-null amounts."""
    return (month_transactions(tx, as_of)
            .filter(F.col("user_id").isNotNull() & F.col("category").isNotNull())
            .groupBy(*KEYS).agg(exact_sum(F.col("amount")).alias("spent")))


def budget_summary(budgets: DataFrame, tx: DataFrame, as_of: dt.date) -> DataFrame:
    """Every budget with its spending in ``as_of``'s month (0.00 when none)."""
    spend = month_spend(tx, as_of)
    return (budgets.select("user_id", "category", "monthly_limit")
            .join(spend, KEYS, "left")
            .withColumn("spent", F.coalesce(F.col("spent"), zero_sum())))


def status_of(spent: Column, limit: Column) -> Column:
    """Budget status, decided on exact decimals before any rounding."""
    positive = limit > 0
    return (F.when(positive & (spent > limit), F.lit(OVER))
            .when(positive & (spent * 5 > limit * 4), F.lit(WARNING))
            .otherwise(F.lit(ON_TRACK)))


def budget_status(summary: DataFrame) -> DataFrame:
    """Add remaining, percentage, status and progress to a budget summary."""
    spent, limit = F.col("spent"), F.col("monthly_limit")
    percentage = F.when(limit > 0, (spent * 100 / limit).cast("double")).otherwise(F.lit(0.0))
    return (summary
            .withColumn("remaining", limit - spent)
            .withColumn("percentage", percentage)
            .withColumn("status", status_of(spent, limit))
            .withColumn("progress", F.least(F.col("percentage") / 100, F.lit(1.0))))


STATUS_COLUMNS = ["user_id", "category", "monthly_limit", "spent", "remaining", "percentage",
                  "status", "progress"]


def budget_status_report(budgets: DataFrame, tx: DataFrame, as_of: dt.date) -> DataFrame:
    """Every budget's spending in ``as_of``'s month with remaining, percentage and status."""
    return budget_status(budget_summary(budgets, tx, as_of)).select(*STATUS_COLUMNS)


def month_range(first_month: dt.date, last_month: dt.date) -> Column:
    """Array of month starts from ``first_month`` to ``last_month`` inclusive."""
    return F.sequence(F.lit(month_start(first_month)), F.lit(month_start(last_month)),
                      F.expr("INTERVAL 1 MONTH"))


def budget_status_all_months(budgets: DataFrame, tx: DataFrame, first_month: dt.date,
                             last_month: dt.date) -> DataFrame:
    """Status of every budget in every month of a range, against the current limits.

    Each budget row is expanded into its months with a generator (no join),
    and spending is aggregated per ``(user_id, category, month)`` over only the
    range's rows before the join.
    """
    spend = (tx.filter((F.col("transaction_date") >= F.lit(month_start(first_month)))
                       & (F.col("transaction_date") < F.lit(next_month(last_month)))
                       & F.col("user_id").isNotNull() & F.col("category").isNotNull())
             .groupBy(*KEYS, F.trunc("transaction_date", "month").alias("month"))
             .agg(exact_sum(F.col("amount")).alias("spent")))
    months = (budgets.select("user_id", "category", "monthly_limit",
                             F.explode(month_range(first_month, last_month)).alias("month")))
    summary = (months.join(spend, [*KEYS, "month"], "left")
               .withColumn("spent", F.coalesce(F.col("spent"), zero_sum())))
    return budget_status(summary).select("month", *STATUS_COLUMNS)


def users_over_budget(status: DataFrame) -> DataFrame:
    """Per user, how many budgets are Over Budget and how many in Warning."""
    alarming = status.filter(F.col("status").isin(OVER, WARNING))
    return (alarming.groupBy("user_id")
            .agg(F.count(F.when(F.col("status") == OVER, 1)).alias("n_over"),
                 F.count(F.when(F.col("status") == WARNING, 1)).alias("n_warning")))


def budget_vs_spend(summary: DataFrame) -> DataFrame:
    """Chart data: per budget a ``monthly_limit`` series row and a ``spent`` series row."""
    wide = summary.select("user_id", "category",
                          F.col("monthly_limit").cast(MONEY_SUM).alias("monthly_limit"),
                          F.col("spent").cast(MONEY_SUM).alias("spent"))
    return wide.unpivot(["user_id", "category"], ["monthly_limit", "spent"], "series", "value")


# Budget upserts ---------------------------------------------------------

def applicable_changes(changes: DataFrame) -> DataFrame:
    """Changes with a full key and a limit of at least 0; the rest are ignored."""
    return changes.filter(F.col("user_id").isNotNull() & F.col("category").isNotNull()
                          & F.col("monthly_limit").isNotNull() & (F.col("monthly_limit") >= 0))


def latest_changes(changes: DataFrame) -> DataFrame:
    """Per key, the winning limit: latest ``changed_at``, ties to the larger ``change_id``.

    Exact repeats carry the same ordering and limit, so they count once
    without a separate de-duplication shuffle.
    """
    order = F.struct("changed_at", "change_id")
    return (applicable_changes(changes).groupBy(*KEYS)
            .agg(F.max_by("monthly_limit", order).alias("new_limit"),
                 F.max(order).alias("last_change"),
                 F.min("changed_at").alias("first_changed_at")))


UPSERT_COLUMNS = ["id", "user_id", "category", "monthly_limit", "created_at", "is_new"]


def merge_latest(budgets: DataFrame, latest: DataFrame, base_id: int) -> DataFrame:
    """Merge per-key winners into a budget table.

    ``budgets`` may carry ``last_change`` (the ordering of the change that set
    its limit); a winner older than it does not override the limit.
    """
    if "last_change" not in budgets.columns:
        budgets = budgets.withColumn(
            "last_change", F.lit(None).cast(latest.schema["last_change"].dataType))
    if "is_new" not in budgets.columns:
        budgets = budgets.withColumn("is_new", F.lit(False))
    cur = budgets.select("id", *KEYS, "monthly_limit", "created_at", "is_new",
                         F.col("last_change").alias("cur_change"))
    merged = cur.join(latest, KEYS, "full_outer")
    newer = F.col("new_limit").isNotNull() & (
        F.col("cur_change").isNull() | (F.col("last_change") > F.col("cur_change")))
    existing = (merged.filter(F.col("id").isNotNull())
                .select("id", *KEYS,
                        F.when(newer, F.col("new_limit")).otherwise(F.col("monthly_limit"))
                        .alias("monthly_limit"),
                        F.when(F.col("is_new") & F.col("first_changed_at").isNotNull(),
                               F.least("created_at", "first_changed_at"))
                        .otherwise(F.col("created_at")).alias("created_at"),
                        "is_new",
                        F.when(newer, F.col("last_change")).otherwise(F.col("cur_change"))
                        .alias("last_change")))
    inserted = (merged.filter(F.col("id").isNull())
                .select(*KEYS, F.col("new_limit").alias("monthly_limit"),
                        F.col("first_changed_at").alias("created_at"),
                        F.lit(True).alias("is_new"), "last_change"))
    inserted = dense_ids(inserted, base_id, order_by=KEYS)
    return existing.unionByName(inserted.select(*existing.columns))


def budget_upsert(budgets: DataFrame, changes: DataFrame) -> DataFrame:
    """Insert new ``(user_id, category)`` budgets and replace limits of existing ones.

    New keys get ids above every existing id and the time of their first
    applicable change as ``created_at``; ``is_new`` marks the keys inserted by
    this merge. Applying the same changes to the result changes no limit, id
    or time and inserts nothing.
    """
    current = budgets.drop("is_new", "last_change")
    merged = merge_latest(current, latest_changes(changes), max_id(current))
    return merged.select(*UPSERT_COLUMNS)


# Reference SQL, in DuckDB's dialect, over the tables registered under their names.

BUDGET_STATUS_REPORT_SQL = """
WITH spend AS (
  SELECT user_id, category, SUM(amount) AS spent
  FROM expenses
  WHERE transaction_date >= DATE '2025-03-01' AND transaction_date < DATE '2025-04-01'
    AND user_id IS NOT NULL AND category IS NOT NULL
  GROUP BY user_id, category
), s AS (
  SELECT b.user_id, b.category, b.monthly_limit,
         CAST(COALESCE(sp.spent, 0) AS DECIMAL(20,2)) AS spent
  FROM budgets b LEFT JOIN spend sp ON b.user_id = sp.user_id AND b.category = sp.category
), p AS (
  SELECT *, CASE WHEN monthly_limit > 0 THEN CAST(spent AS DOUBLE) * 100 / CAST(monthly_limit AS DOUBLE)
                 ELSE 0.0 END AS percentage
  FROM s
)
SELECT user_id, category, monthly_limit, spent,
       CAST(monthly_limit - spent AS DECIMAL(21,2)) AS remaining, percentage,
       CASE WHEN monthly_limit > 0 AND spent > monthly_limit THEN 'Over Budget'
            WHEN monthly_limit > 0 AND spent > 0.8 * monthly_limit THEN 'Warning'
            ELSE 'On Track' END AS status,
       LEAST(percentage / 100, 1.0) AS progress
FROM p
"""

BUDGET_STATUS_ALL_MONTHS_SQL = """
WITH months AS (
  SELECT CAST(m AS DATE) AS month
  FROM range(DATE '2022-01-01', DATE '2026-01-01', INTERVAL 1 MONTH) t(m)
), spend AS (
  SELECT user_id, category, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
         SUM(amount) AS spent
  FROM expenses
  WHERE transaction_date >= DATE '2022-01-01' AND transaction_date < DATE '2026-01-01'
    AND user_id IS NOT NULL AND category IS NOT NULL
  GROUP BY ALL
), s AS (
  SELECT m.month, b.user_id, b.category, b.monthly_limit,
         CAST(COALESCE(sp.spent, 0) AS DECIMAL(20,2)) AS spent
  FROM budgets b CROSS JOIN months m
  LEFT JOIN spend sp ON b.user_id = sp.user_id AND b.category = sp.category AND sp.month = m.month
), p AS (
  SELECT *, CASE WHEN monthly_limit > 0 THEN CAST(spent AS DOUBLE) * 100 / CAST(monthly_limit AS DOUBLE)
                 ELSE 0.0 END AS percentage
  FROM s
)
SELECT month, user_id, category, monthly_limit, spent,
       CAST(monthly_limit - spent AS DECIMAL(21,2)) AS remaining, percentage,
       CASE WHEN monthly_limit > 0 AND spent > monthly_limit THEN 'Over Budget'
            WHEN monthly_limit > 0 AND spent > 0.8 * monthly_limit THEN 'Warning'
            ELSE 'On Track' END AS status,
       LEAST(percentage / 100, 1.0) AS progress
FROM p
"""

USERS_OVER_BUDGET_SQL = """
WITH spend AS (
  SELECT user_id, category, SUM(amount) AS spent
  FROM expenses
  WHERE transaction_date >= DATE '2025-03-01' AND transaction_date < DATE '2025-04-01'
  GROUP BY user_id, category
), s AS (
  SELECT b.user_id, b.monthly_limit AS lim, COALESCE(sp.spent, 0) AS spent
  FROM budgets b LEFT JOIN spend sp ON b.user_id = sp.user_id AND b.category = sp.category
)
SELECT user_id,
       COUNT(*) FILTER (WHERE lim > 0 AND spent > lim) AS n_over,
       COUNT(*) FILTER (WHERE lim > 0 AND spent <= lim AND spent > 0.8 * lim) AS n_warning
FROM s
GROUP BY user_id
HAVING COUNT(*) FILTER (WHERE lim > 0 AND spent > 0.8 * lim) > 0
"""

MONTH_TRANSACTIONS_SQL = """
SELECT id, user_id, vendor, amount, category, transaction_date, source_type
FROM expenses
WHERE transaction_date >= DATE '2025-03-01' AND transaction_date < DATE '2025-04-01'
"""

BUDGET_VS_SPEND_SQL = """
WITH spend AS (
  SELECT user_id, category, SUM(amount) AS spent
  FROM expenses
  WHERE transaction_date >= DATE '2025-03-01' AND transaction_date < DATE '2025-04-01'
  GROUP BY user_id, category
), s AS (
  SELECT b.user_id, b.category, b.monthly_limit,
         CAST(COALESCE(sp.spent, 0) AS DECIMAL(20,2)) AS spent
  FROM budgets b LEFT JOIN spend sp ON b.user_id = sp.user_id AND b.category = sp.category
)
SELECT user_id, category, 'monthly_limit' AS series, CAST(monthly_limit AS DECIMAL(20,2)) AS value FROM s
UNION ALL
SELECT user_id, category, 'spent' AS series, spent AS value FROM s
"""

BUDGET_UPSERT_SQL = """
WITH ok AS (
  SELECT DISTINCT * FROM budget_changes
  WHERE user_id IS NOT NULL AND category IS NOT NULL AND monthly_limit IS NOT NULL
    AND monthly_limit >= 0
), ranked AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY user_id, category
                               ORDER BY changed_at DESC, change_id DESC) AS rn,
            MIN(changed_at) OVER (PARTITION BY user_id, category) AS first_at
  FROM ok
), win AS (SELECT * FROM ranked WHERE rn = 1),
top AS (SELECT COALESCE(MAX(id), 0) AS m FROM budgets),
existing AS (
  SELECT b.id, b.user_id, b.category, COALESCE(w.monthly_limit, b.monthly_limit) AS monthly_limit,
         b.created_at, FALSE AS is_new
  FROM budgets b LEFT JOIN win w ON b.user_id = w.user_id AND b.category = w.category
), inserted AS (
  SELECT (SELECT m FROM top) + ROW_NUMBER() OVER (ORDER BY w.user_id, w.category) AS id,
         w.user_id, w.category, w.monthly_limit, w.first_at AS created_at, TRUE AS is_new
  FROM win w
  WHERE NOT EXISTS (SELECT 1 FROM budgets b WHERE b.user_id = w.user_id AND b.category = w.category)
)
SELECT * FROM existing UNION ALL SELECT * FROM inserted
"""
