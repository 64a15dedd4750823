"""Spending jobs: dashboard metrics, category breakdowns and transaction lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendlake.operators import recurring, spending, suspects, twice
from spendlake.plans.common import out_dir, tables
from spendlake.session import stage


def dashboard_kpis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total spent, mean, row count and distinct categories over the whole ledger."""
    return spending.dashboard_kpis(tables(spark, tables_dir).expenses)


def dashboard_kpis_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The headline metrics for every user."""
    return spending.dashboard_kpis(tables(spark, tables_dir).expenses, ["user_id"])


def spend_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time total and share per category over the whole ledger."""
    return spending.spend_by_category(tables(spark, tables_dir).expenses)


def spend_by_category_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All-time total and share per user and category."""
    return spending.spend_by_category(tables(spark, tables_dir).expenses, ["user_id"])


def ledger_quick_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and total of the whole ledger; one row even when empty."""
    return spending.ledger_quick_stats(tables(spark, tables_dir).expenses)


def ledger_quick_stats_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and total per user."""
    return spending.ledger_quick_stats(tables(spark, tables_dir).expenses, ["user_id"])


def latest_n_kpis(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """Headline metrics over each user's ``n`` newest rows."""
    return spending.latest_n_kpis(tables(spark, tables_dir).expenses, n)


def latest_n_spend_by_category(spark: SparkSession, tables_dir: str, n: int = 50) -> DataFrame:
    """Category totals and shares over each user's ``n`` newest rows."""
    return spending.latest_n_spend_by_category(tables(spark, tables_dir).expenses, n)


def list_transactions(spark: SparkSession, tables_dir: str, n: int | None = 100) -> DataFrame:
    """The ``n`` newest ledger rows with their position (0 or None: all rows)."""
    return spending.list_transactions(tables(spark, tables_dir).expenses, n)


def list_transactions_by_user(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Each user's ``n`` newest rows with their position."""
    return spending.list_transactions_by_user(tables(spark, tables_dir).expenses, n)


def recent_transactions(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """Each user's recent rows with a rupee amount text and a one-line label."""
    return spending.recent_transactions(tables(spark, tables_dir).expenses, n)


def dashboard_kpis_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user totals with sketch estimates of distinct categories and vendors."""
    return spending.dashboard_kpis_approx(tables(spark, tables_dir).expenses)


def amount_percentiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per category: row count, approximate median and 90th percentile amount."""
    return spending.amount_percentiles_approx(tables(spark, tables_dir).expenses)


def spending_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's spending month by month, with its change from the month before."""
    return spending.spending_trends(tables(spark, tables_dir).expenses)


def receipt_item_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number, prices and total of every item that each user's scanned receipts list."""
    return spending.receipt_item_spend(tables(spark, tables_dir).expenses)


def recurring_expenses(spark: SparkSession, tables_dir: str, min_payments: int = recurring.MIN_PAYMENTS,
                       output: str | None = None) -> DataFrame:
    """Regular weekly and monthly payments; the ledger is written to a new folder with them marked."""
    tx = tables(spark, tables_dir).expenses
    series = stage(recurring.recurring_expenses(tx, min_payments))
    recurring.mark_recurring(tx, series).write.parquet(out_dir(spark, "recurring_expenses", output))
    return series


def suspect_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ledger rows whose amount is far above what is usual at their vendor."""
    return suspects.suspect_amounts(tables(spark, tables_dir).expenses)


def purchases_recorded_twice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Purchases that their user both typed in and scanned, each row in one pair at most."""
    return twice.purchases_recorded_twice(tables(spark, tables_dir).expenses)
