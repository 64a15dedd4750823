"""Budget alerts raised by manual entries.

For each manual entry whose ``(user_id, category)`` has a budget, the month's
spending so far (every source, ids up to the entry's) is compared with the
current limit: above it is ``exceeded``, above 80% of it is ``near``.
Running sums use :func:`spendlake.functions.running.running_sum`, so a busy
user or category never lands in a single task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.functions.running import latest_before, running_sum
from spendlake.operators.budgets import in_month, month_start
from spendlake.schemas import MONEY_SUM
from spendlake.functions.sql_text import percent_1
from spendlake.operators.ledger import ACCEPTED_ENTRIES_SQL

KEYS = ["user_id", "category"]
MONTH_KEYS = [*KEYS, "month"]
MANUAL = "manual_entry"
EXCEEDED, NEAR = "exceeded", "near"
ALERT_COLUMNS = ["id", "user_id", "category", "month", "spent", "monthly_limit", "level",
                 "percentage"]


def budgeted_keys(budgets: DataFrame) -> DataFrame:
    return (budgets.filter(F.col("monthly_limit").isNotNull()
                           & F.col("user_id").isNotNull() & F.col("category").isNotNull())
            .select(*KEYS, "monthly_limit"))


def is_manual_entry() -> Column:
    """A manual entry with every field an alert needs."""
    return ((F.col("source_type") == MANUAL) & F.col("amount").isNotNull()
            & F.col("user_id").isNotNull() & F.col("category").isNotNull()
            & F.col("transaction_date").isNotNull())


def alert_level(spent: Column, limit: Column) -> Column:
    return (F.when(spent > limit, F.lit(EXCEEDED))
            .when(spent * 5 > limit * 4, F.lit(NEAR)))


def alert_percentage(spent: Column, limit: Column) -> Column:
    """100 * spent / limit rounded half up to one decimal; null for a zero limit."""
    return F.when(limit != 0, F.round(spent * 100 / limit, 1).cast("double"))


def _finish(rows: DataFrame, more: list[str] | None = None) -> DataFrame:
    spent, limit = F.col("spent"), F.col("monthly_limit")
    return (rows.withColumn("level", alert_level(spent, limit))
            .filter(F.col("level").isNotNull())
            .withColumn("percentage", alert_percentage(spent, limit))
            .select(*ALERT_COLUMNS, *(more or [])))


def dated_spending(tx: DataFrame) -> DataFrame:
    """Ledger rows that count towards a month's spending; ``entry`` marks those that can alert."""
    return (tx.filter(F.col("user_id").isNotNull() & F.col("category").isNotNull()
                      & F.col("transaction_date").isNotNull())
            .select("id", *KEYS, F.trunc("transaction_date", "month").alias("month"), "amount",
                    is_manual_entry().alias("entry")))


def month_alerts(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Alerts of ``dated_spending`` rows.

    ``groups`` has each budget's ``monthly_limit`` and what was spent ``before`` these rows, per
    user and category, or per month as well.
    """
    running = running_sum(rows, MONTH_KEYS, "id", "amount", "spent", groups)
    return _finish(running.filter("entry")
                   .withColumn("spent", (F.col("before") + F.col("spent")).cast(MONEY_SUM)))


def budget_alerts(tx: DataFrame, budgets: DataFrame) -> DataFrame:
    """One alert row per manual entry whose month-to-date spending is near or over its limit."""
    return month_alerts(dated_spending(tx), budgeted_keys(budgets).withColumn("before", F.lit(0)))


def budget_alerts_summary_mode(tx: DataFrame, budgets: DataFrame, as_of: dt.date) -> DataFrame:
    """Alerts computed from the month summary read back after each manual entry.

    Spending is the summary of ``as_of``'s month over rows up to the entry
    (the entry included when dated in that month) plus the entry's amount
    again, whatever its date. ``month`` is ``as_of``'s month.
    """
    in_summary = F.coalesce(in_month(F.col("transaction_date"), as_of), F.lit(False))
    rows = (tx.filter(F.col("user_id").isNotNull() & F.col("category").isNotNull()
                      & (in_summary | is_manual_entry()))
            .select("id", *KEYS, "amount", F.when(in_summary, F.col("amount")).alias("counted"),
                    is_manual_entry().alias("entry")))
    running = running_sum(rows, KEYS, "id", "counted", "summary", budgeted_keys(budgets))
    return _finish(running.filter("entry")
                   .withColumn("spent", (F.col("summary") + F.col("amount")).cast(MONEY_SUM))
                   .withColumn("month", F.lit(month_start(as_of))))


def budget_history_alerts(tx: DataFrame, history: DataFrame) -> DataFrame:
    """Alerts of manual entries, each judged against the limit in force when it was made.

    That is the latest limit of its user and category whose ``valid_from`` is not after the entry's
    ``created_at``; of several at one time, the one with the largest ``history_id``. Entries before the
    first limit, without a ``created_at``, or under a null limit raise no alert.
    """
    history = history.filter(F.col("user_id").isNotNull() & F.col("category").isNotNull()
                             & F.col("valid_from").isNotNull())
    limits = history.select(*KEYS, F.col("valid_from").alias("created_at"),
                            F.struct("valid_from", "history_id", "monthly_limit").alias("event"))
    rows = (tx.filter(F.col("user_id").isNotNull() & F.col("category").isNotNull()
                      & F.col("transaction_date").isNotNull())
            .select("id", *KEYS, F.trunc("transaction_date", "month").alias("month"), "amount", "created_at",
                    (is_manual_entry() & F.col("created_at").isNotNull()).alias("entry")))
    spent = (running_sum(rows, MONTH_KEYS, "id", "amount", "spent", history.select(*KEYS).distinct())
             .filter("entry").select("id", *MONTH_KEYS, "created_at", F.col("spent").cast(MONEY_SUM).alias("spent")))
    judged = latest_before(spent, limits, KEYS, "created_at", "limit")
    alerts = _finish(judged.select("*", "limit.monthly_limit", "limit.valid_from"), ["valid_from"])
    return (alerts.withColumn("percentage", F.when(F.col("monthly_limit") > 0, F.col("percentage")))
            .select("id", *MONTH_KEYS, "spent", "monthly_limit", "valid_from", "level", "percentage"))


def entry_alerts(entries: DataFrame, tx: DataFrame, budgets: DataFrame) -> DataFrame:
    """Whether each new entry brings its category near or over budget: a row for every entry.

    ``entries`` are accepted entries with ``entry_id`` and ``submitted_at``, the order in which they count, on top
    of what the stored rows ``tx`` already spent in the month. Without a budget, limit and level are null.
    """
    stored = (tx.filter(F.col("user_id").isNotNull() & F.col("category").isNotNull()
                        & F.col("transaction_date").isNotNull())
              .groupBy(*KEYS, F.trunc("transaction_date", "month").alias("month")).agg(F.sum("amount").alias("stored")))
    rows = entries.select("entry_id", *KEYS, F.trunc("transaction_date", "month").alias("month"), "amount", "submitted_at")
    groups = (rows.select(*MONTH_KEYS).distinct().join(stored, MONTH_KEYS, "left")
              .join(budgeted_keys(budgets), KEYS, "left"))
    spent, limit = F.col("spent"), F.col("monthly_limit")
    return (running_sum(rows, MONTH_KEYS, "submitted_at", "amount", "new", groups, then_by=["entry_id"])
            .withColumn("spent", (F.coalesce("stored", F.lit(0)) + F.col("new")).cast(MONEY_SUM))
            .select("entry_id", *MONTH_KEYS, "amount", "spent", "monthly_limit",
                    alert_level(spent, limit).alias("level"),
                    F.when(limit > 0, alert_percentage(spent, limit)).alias("percentage")))


def alert_counts(alerts: DataFrame) -> DataFrame:
    """Per user and month, how many near and exceeded alerts were raised."""
    return (alerts.groupBy("user_id", "month")
            .agg(F.count(F.when(F.col("level") == NEAR, 1)).alias("n_near"),
                 F.count(F.when(F.col("level") == EXCEEDED, 1)).alias("n_exceeded")))


# Reference SQL, in DuckDB's dialect, over the tables registered under their names.

_ALERT_ROWS_SQL = """
WITH b AS (
  SELECT user_id, category, monthly_limit FROM budgets WHERE monthly_limit IS NOT NULL
), r AS (
  SELECT e.id, e.user_id, e.category, CAST(date_trunc('month', e.transaction_date) AS DATE) AS month,
         e.amount, e.source_type, b.monthly_limit
  FROM expenses e JOIN b ON e.user_id = b.user_id AND e.category = b.category
  WHERE e.transaction_date IS NOT NULL
), w AS (
  SELECT *, CAST(COALESCE(SUM(amount) OVER (PARTITION BY user_id, category, month ORDER BY id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 0) AS DECIMAL(20,2)) AS spent
  FROM r
), a AS (
  SELECT id, user_id, category, month, spent, monthly_limit,
         CASE WHEN spent > monthly_limit THEN 'exceeded'
              WHEN spent > 0.8 * monthly_limit THEN 'near' END AS level
  FROM w WHERE source_type = 'manual_entry' AND amount IS NOT NULL
)
"""

BUDGET_ALERTS_SQL = _ALERT_ROWS_SQL + f"""
SELECT id, user_id, category, month, spent, monthly_limit, level,
       {percent_1("spent", "monthly_limit")} AS percentage
FROM a WHERE level IS NOT NULL
"""

ALERT_COUNTS_SQL = _ALERT_ROWS_SQL + """
SELECT user_id, month, COUNT(*) FILTER (WHERE level = 'near') AS n_near,
       COUNT(*) FILTER (WHERE level = 'exceeded') AS n_exceeded
FROM a WHERE level IS NOT NULL
GROUP BY user_id, month
"""

BUDGET_ALERTS_SUMMARY_MODE_SQL = f"""
WITH b AS (
  SELECT user_id, category, monthly_limit FROM budgets WHERE monthly_limit IS NOT NULL
), entries AS (
  SELECT e.id, e.user_id, e.category, e.amount, b.monthly_limit
  FROM expenses e JOIN b ON e.user_id = b.user_id AND e.category = b.category
  WHERE e.source_type = 'manual_entry' AND e.amount IS NOT NULL AND e.transaction_date IS NOT NULL
), s AS (
  SELECT en.*, CAST(en.amount + COALESCE((
      SELECT SUM(m.amount) FROM expenses m
      WHERE m.user_id = en.user_id AND m.category = en.category AND m.id <= en.id
        AND m.transaction_date >= DATE '2025-03-01' AND m.transaction_date < DATE '2025-04-01'), 0)
      AS DECIMAL(20,2)) AS spent
  FROM entries en
), a AS (
  SELECT id, user_id, category, DATE '2025-03-01' AS month, spent, monthly_limit,
         CASE WHEN spent > monthly_limit THEN 'exceeded'
              WHEN spent > 0.8 * monthly_limit THEN 'near' END AS level
  FROM s
)
SELECT id, user_id, category, month, spent, monthly_limit, level,
       {percent_1("spent", "monthly_limit")} AS percentage
FROM a WHERE level IS NOT NULL
"""

BUDGET_HISTORY_ALERTS_SQL = f"""
WITH rows AS (
  SELECT *, CAST(date_trunc('month', transaction_date) AS DATE) AS month,
         CAST(COALESCE(SUM(amount) OVER (PARTITION BY user_id, category, date_trunc('month', transaction_date)
              ORDER BY id), 0) AS DECIMAL(20,2)) AS spent
  FROM expenses
  WHERE user_id IS NOT NULL AND category IS NOT NULL AND transaction_date IS NOT NULL
), a AS (
  SELECT e.id, e.user_id, e.category, e.month, e.spent, h.monthly_limit, h.valid_from,
         ROW_NUMBER() OVER (PARTITION BY e.id ORDER BY h.valid_from DESC, h.history_id DESC) AS place
  FROM rows e JOIN budget_history h
    ON e.user_id = h.user_id AND e.category = h.category AND h.valid_from <= e.created_at
  WHERE e.source_type = 'manual_entry' AND e.amount IS NOT NULL
)
SELECT id, user_id, category, month, spent, monthly_limit, valid_from,
       CASE WHEN spent > monthly_limit THEN 'exceeded' ELSE 'near' END AS level,
       CASE WHEN monthly_limit > 0 THEN {percent_1("spent", "monthly_limit")} END AS percentage
FROM a WHERE place = 1 AND (spent > monthly_limit OR spent > 0.8 * monthly_limit)
"""

ENTRY_LOAD_ALERTS_SQL = ACCEPTED_ENTRIES_SQL + f"""
, n AS (
  SELECT *, CAST(date_trunc('month', transaction_date) AS DATE) AS month FROM accepted
), s AS (
  SELECT user_id, category, CAST(date_trunc('month', transaction_date) AS DATE) AS month, SUM(amount) AS stored
  FROM expenses GROUP BY ALL
), a AS (
  SELECT n.entry_id, n.user_id, n.category, n.month, n.amount, b.monthly_limit,
         CAST(COALESCE(s.stored, 0) + SUM(n.amount) OVER (
           PARTITION BY n.user_id, n.category, n.month ORDER BY n.submitted_at, n.entry_id) AS DECIMAL(20,2)) AS spent
  FROM n LEFT JOIN s USING (user_id, category, month) LEFT JOIN budgets b USING (user_id, category)
)
SELECT entry_id, user_id, category, month, amount, spent, monthly_limit,
       CASE WHEN spent > monthly_limit THEN 'exceeded' WHEN spent > 0.8 * monthly_limit THEN 'near' END AS level,
       CASE WHEN monthly_limit > 0 THEN {percent_1("spent", "monthly_limit")} END AS percentage
FROM a
"""
